"""Removing lines that repeat, in one document or across several, word for word or nearly so.

A line is compared by its words alone: letters A-Z in either case, any digits and any punctuation
count as equal.  Lines with equal words are merged first.  Longer lines are alike if one word in ten
at most has to be inserted, deleted or replaced to turn one into the other.  To meet, they must share
one of the few runs of four words with the lowest hashes in each.  An edit changes four runs at most, so
lines one edit apart always meet; with the most edits allowed, evenly spread, up to one pair in 200 is
missed.  Of each connected group the first line, by doc_id and position, stays.

Short lines must have equal words.  Lines without a word always stay, and null and empty texts have no lines.
Rows that share a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.signatures import EditIndex, near_members, near_pairs, shared
from sedge.llm.tables import documents, kept, with_lengths
from sedge.llm.words import (LOOSE, SPACE_OR_PUNCTUATION, byte_set, sequence_hashes, shingle_hashes, text_bytes, text_slices,
                             word_hashes, word_spans)
from sedge.operators.graph import components

MAX_EDIT_PERCENT = 10
# One edit makes a line of nine words one of ten; no shorter line may have any.
MIN_FUZZY_WORDS = 9
RUN_WORDS = 4
# Runs that a line is looked up by: enough for any single edit, and more where more edits are allowed.
RUNS, LONG_RUNS = RUN_WORDS + 1, 8
LONG_WORDS = 20
INDEX = EditIndex(slots=8, max_percent=MAX_EDIT_PERCENT)

_NEWLINE = byte_set(b"\n")


def lookup_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest hashes of each line's runs of words, and their n + 1 offsets."""
    hashes, rows = shingle_hashes(words, offsets, RUN_WORDS)
    taken = np.minimum(np.diff(rows), np.where(np.diff(offsets) < LONG_WORDS, RUNS, LONG_RUNS))
    ends = np.append(0, np.cumsum(taken))
    return hashes[np.repeat(rows[:-1] - ends[:-1], taken) + np.arange(ends[-1])], ends


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        raw, offsets = text_bytes(batch.column("text"))
        # Numbers count every line of a text, empty ones too, as split() by line feed does.
        first, stop, rows = word_spans(raw, offsets, _NEWLINE)
        feeds = np.append(0, np.cumsum(raw == 10))
        of = np.repeat(np.arange(batch.num_rows), np.diff(rows))
        number = feeds[first] - feeds[offsets[:-1][of]]
        words, at = word_hashes(raw, np.append(first, len(raw)), LOOSE, SPACE_OR_PUNCTUATION)
        n_words = np.diff(at)
        chosen = np.flatnonzero(n_words > 0)
        keys = sequence_hashes(words, at).view(np.int64)
        fuzzy = np.flatnonzero(n_words >= MIN_FUZZY_WORDS)
        inside = np.repeat(n_words >= MIN_FUZZY_WORDS, n_words)
        fuzzy_words, fuzzy_at = words[inside], np.append(0, np.cumsum(n_words[fuzzy]))
        runs, ends = lookup_runs(fuzzy_words, fuzzy_at)
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs.view(np.int64)))
        signatures = pa.array([row.tobytes() for row in INDEX.signatures(fuzzy_words, fuzzy_at)], pa.binary())
        place = np.cumsum(n_words >= MIN_FUZZY_WORDS)[chosen] - 1
        place = pa.array(place, mask=n_words[chosen] < MIN_FUZZY_WORDS)  # null for lines without runs
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(of[chosen])), pa.array(number[chosen], pa.int32()), pa.array(keys[chosen]),
             pa.array(n_words[chosen]), signatures.take(place), runs.take(place)],
            ["doc_id", "line", "key", "n_words", "signature", "runs"])


def _plain(text):
    """A line as it is compared: lower-case words and zeros for digits, single spaces between."""
    spaced = F.regexp_replace(F.lower(text), r"[\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+", " ")
    return F.trim(F.regexp_replace(spaced, "[0-9]", "0"))


def word_edits(a: list[str], b: list[str]) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``.

    Bit-parallel edit distance: one integer holds a whole column of the distance table.
    """
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, edits = every, 0, len(a)
    for word in b:
        match = places.get(word, 0)
        same = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(same | up) & every, up & same
        edits += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(same | more)) & every, more & same & every
    return edits


def few_edits(a: str, b: str) -> bool:
    """Whether two plain lines are within the edit distance."""
    a, b = a.split(" "), b.split(" ")
    most = MAX_EDIT_PERCENT * max(len(a), len(b)) // 100
    # Replaced words alone are counted faster than edits of all kinds.
    if len(a) == len(b) and sum(map(ne, a, b)) <= most:
        return True
    # What both begin and end with needs no edits.
    start = next(compress(count(), map(ne, a, b)), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next(compress(count(), map(ne, reversed(a), reversed(b))), min(len(a), len(b)))
    return word_edits(a[:len(a) - end], b[:len(b) - end]) <= most


def line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``id, detail``: the plain text of the lines at ``places(id, doc_id, line)``."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("id", "line")).alias("wanted"))
    return kept(docs.select("doc_id", F.split("text", "\n").alias("all")).dropDuplicates(["doc_id"]).join(wanted, "doc_id")
                .select("all", F.inline("wanted")).select("id", _plain(F.get("all", F.col("line"))).alias("detail")), "line_texts")


def line_groups(docs: DataFrame) -> DataFrame:
    """Per repeated line: ``doc_id, line, group_doc_id, group_line, kept``.

    ``line`` counts from 0 over the text split by line feeds.  ``group_doc_id`` and ``group_line``
    name the first line of the group, the only one that is ``kept``.  Lines without a like elsewhere have no row.
    """
    lines = kept(docs.select(F.col("doc_id").cast("long"), "text")
                 .mapInArrow(_line_rows, "doc_id long, line int, key long, n_words long, signature binary, runs array<long>"), "lines")
    place = F.struct("doc_id", "line")
    classes = kept(lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("copies"),
                                            F.first("n_words").alias("size"), F.first("signature").alias("signature"),
                                            F.first("runs").alias("runs")),
                   "line_classes")
    fuzzy = classes.where("signature IS NOT NULL").select(F.col("key").alias("id"), "size", "signature")
    places = classes.select(F.col("key").alias("id"), "first.doc_id", "first.line")
    met = shared(classes.select(F.explode("runs").alias("key"), F.lit(0).alias("number"), F.col("key").alias("id")))
    members = near_members(fuzzy, INDEX, met)
    details = line_texts(docs, places.join(members.select("id").distinct(), "id"))
    grouped = components(near_pairs(fuzzy.join(details, "id"), INDEX, members, few_edits))
    repeated = (classes.join(grouped, classes.key == grouped.node, "left").where("copies > 1 OR component IS NOT NULL")
                .select("key", "first", F.coalesce("component", "key").alias("group")))
    leaders = repeated.groupBy("group").agg(F.min("first").alias("leader"))
    return (lines.select("key", "doc_id", "line").join(repeated.join(leaders, "group").select("key", "leader"), "key")
            .select("doc_id", "line", F.col("leader.doc_id").alias("group_doc_id"), F.col("leader.line").alias("group_line"),
                    (place == F.col("leader")).alias("kept")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that stand earlier in the same document or in another.

    A document left without any word held nothing of its own and goes; all others keep their row.
    """
    gone = line_groups(docs).where("NOT kept").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    # The caller's columns travel in a struct, where no name of theirs can clash.
    joined = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")).join(gone, "doc_id", "left")
    pieces = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(pieces, "\n"))
    shorter = joined.select("gone", F.col("row").withField("text", text).alias("row"))
    return with_lengths(shorter.where(F.col("gone").isNull() | F.col("row.text").rlike(r"[^\x09-\x0D\x20]")).select("row.*"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the documents table that repeat, with their group and whether they stay."""
    return line_groups(documents(spark, folder))
