"""Line-first cleaning: drop lines that fail a rule, then documents that lose too much.

Every line is judged on its own:

- navigation: words joined by bars, bullets or arrows, as in menus;
- punctuation: symbols or exclamation marks in place of prose;
- boilerplate: cookie notices, licence and copyright lines, script warnings.  Prose may mention such a
  phrase; a line fails where the phrases make up a good share of its words.

A document is kept unless the lines that fail hold more than ``MAX_LOSS_PERCENT`` of its words, or
it is too short or too repetitive to begin with.  Null and empty texts have no words and fail.
Lines without words never fail.  Rows are judged one by one, so repeated rows fare alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import documents, with_lengths
from sedge.llm.words import EXACT, SPACE, byte_set, mix, shingle_hashes, text_bytes, text_slices, word_hashes, word_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS_PERCENT = 50
# Share of a line's words that may be separators, carry symbols or exclamation marks, or belong to boilerplate phrases.
MAX_SEPARATORS = 0.2
MAX_SYMBOLS = 0.3
MAX_EXCLAMATIONS = 0.3
MAX_BOILERPLATE = 0.2

# Phrases of lines that belong to the page or the publisher, not to the text.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "enable javascript",
    "licensed under the",
    "privacy policy",
    "terms of service",
    "terms of use",
    "this site uses cookies",
    "we use cookies",
    "work is licensed under",
)
SYMBOLS = b"#*$%&|<>"

_NEWLINE = byte_set(b"\n")
_PHRASES = re.compile("|".join(BOILERPLATE), re.IGNORECASE)
_COUNTED = {"separators": byte_set(b"|"), "symbols": byte_set(b"#*$%&<>=~^{}\\"), "exclamations": byte_set(b"!")}
_WIDE_SEPARATORS = ("•", "·", "»", "›", "→")

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
          "n_lines_removed long, n_words_removed long, clean_text string")


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring bounds."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _phrase_words(lines: pa.Array) -> np.ndarray:
    """How many words of each line belong to boilerplate phrases."""
    found = np.zeros(len(lines), dtype=np.int64)
    holds = pc.match_substring_regex(lines, _PHRASES.pattern, ignore_case=True).to_numpy(zero_copy_only=False).astype(bool)
    for i in np.flatnonzero(holds):
        found[i] = sum(len(phrase.split()) for phrase in _PHRASES.findall(lines[i].as_py()))
    return found


def _repeated_words(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a run of three words found twice or more in that row."""
    n = len(words)
    if n < 3:
        return np.zeros(len(rows) - 1, dtype=np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    runs = np.flatnonzero(row[2:] == row[:-2])
    value = mix(mix(words[runs] + row[runs].astype(np.uint64)) + mix(words[runs + 1]) * np.uint64(3) + words[runs + 2])
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(n, dtype=bool)
    for k in range(3):
        covered[runs[again] + k] = True
    return _sums(covered, rows)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = batch.column("text").cast(pa.large_string())
        raw, offsets = text_bytes(texts)
        words, rows = word_hashes(raw, offsets, EXACT)
        starts, _, _ = word_spans(raw, offsets)
        spaces = SPACE[raw]
        # Lines that hold a word, their hashes within their text, and what fails the rules.
        line_hash, line_rows = word_hashes(raw, offsets, EXACT, _NEWLINE)
        first, stop, _ = word_spans(raw, offsets, _NEWLINE)
        bounds = np.stack([first, stop], 1).ravel()
        line_words = np.diff(np.searchsorted(starts, bounds))[::2] if len(first) else np.zeros(0, dtype=np.int64)
        worded = line_words > 0
        line_offsets = np.append(0, np.cumsum(worded))[line_rows]
        distinct = np.diff(shingle_hashes(line_hash[worded], line_offsets, 1)[1])
        counts = {name: _sums(table[raw], bounds)[::2] if len(first) else line_words for name, table in _COUNTED.items()}
        lines = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(np.append(first, len(raw)).astype(np.int64)), pa.py_buffer(raw))
        for mark in _WIDE_SEPARATORS:
            if pc.any(pc.match_substring(texts, mark)).as_py():
                counts["separators"] = counts["separators"] + pc.count_substring(lines, mark).to_numpy()
        fails = worded & ((counts["separators"] > MAX_SEPARATORS * line_words)
                          & (counts["separators"] > 2)
                          | (counts["symbols"] > MAX_SYMBOLS * line_words) & (counts["symbols"] > 2)
                          | (counts["exclamations"] > MAX_EXCLAMATIONS * line_words) & (counts["exclamations"] > 2)
                          | (_phrase_words(lines) > MAX_BOILERPLATE * line_words))
        removed = _sums(fails, line_rows)
        clean = texts.to_pylist() if removed.any() else None
        if clean:
            line_of = np.append(0, np.cumsum(raw == 10))
            for i in np.flatnonzero(removed):
                a, b = line_rows[i], line_rows[i + 1]
                numbers = line_of[first[a:b][fails[a:b]]] - line_of[offsets[i]]
                gone = set(numbers.tolist())
                clean[i] = "\n".join(x for k, x in enumerate(clean[i].split("\n")) if k not in gone)
        measures = {
            "n_words": np.diff(rows),
            "word_chars": _sums(~spaces & ((raw & 0xC0) != 0x80), offsets),
            "n_symbols": _sums(byte_set(SYMBOLS)[raw], offsets),
            "n_dup_lines": np.diff(line_offsets) - distinct,
            "n_repeat_words": _repeated_words(words, rows),
            "n_lines": np.diff(line_offsets),
            "n_lines_removed": removed,
            "n_words_removed": np.diff(np.append(0, np.cumsum(line_words * fails))[line_rows]),
        }
        carried = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in carried), *(pa.array(v, pa.int64()) for v in measures.values()),
             pa.array(clean, pa.string()) if clean else texts.cast(pa.string())], [*carried, *measures, "clean_text"])


def clean_lines(docs: DataFrame, *carry: str) -> DataFrame:
    """Per row of ``docs(text)``: the ``carry`` columns, its measures, the verdict and the text without failed lines.

    ``base_failed`` marks texts too short or too repetitive, ``kept`` those that pass everything.
    """
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry), SCHEMA])
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (docs.select(*carry, "text").mapInArrow(_measured, schema).withColumn("base_failed", F.expr(base_failed))
            .withColumn("kept", F.expr(f"NOT base_failed AND 100 * n_words_removed <= {MAX_LOSS_PERCENT} * n_words")))


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without the lines that failed; ``n_chars`` follows the text where it was there."""
    carried = [c for c in docs.columns if c != "text"]
    named = docs.select("text", *(F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(carried)))
    good = clean_lines(named, *(f"in_{i}" for i in range(len(carried)))).where("kept")
    return with_lengths(good.select(*(F.col(f"in_{carried.index(c)}" if c != "text" else "clean_text").alias(c) for c in docs.columns)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document; the cleaned text is left out."""
    return clean_lines(documents(spark, folder), "doc_id").drop("clean_text")
