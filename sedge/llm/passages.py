"""Removing passages that an earlier document already has, word for word.

Earlier means a smaller doc_id.  Every word that lies in a repeated run of ``WINDOW`` words goes.

Documents are cut into blocks of ``BLOCK`` words, end to end, and the blocks are indexed with the first
document that has them.  Rolling windows of the same width look the blocks up.  Any run of ``WINDOW`` words
holds a whole stretch of ``BLOCK`` neighbouring windows if a stretch begins every ``STRIDE`` words, and one
of a stretch's windows always meets a whole block of the other document, whatever the shift between the two.
So windows between the stretches need no look-up, and no repeat is missed.  Hits are then extended: around
them, and around the blocks they hit, all runs of ``WINDOW`` words are compared by hash, and runs that touch
join up to the maximal repeats.  Texts that repeat as a whole are settled by themselves, without look-ups.

Null texts have no words.  Rows that share a doc_id never count as earlier than one another, and rows without
one keep all their words.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import documents, kept
from sedge.llm.words import EXACT, run_hashes, text_bytes, text_slices, word_hashes

WINDOW = 50
BLOCK = 10
STRIDE = WINDOW - 2 * BLOCK + 2

# A place is a word's number in its text, below 32 bits of the text's hash: rows that share a doc_id don't mix.
_PLACES = "key long, doc_id long, place long"


def _placed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a batch; per word its row, its number in the text and how many words are left from it on."""
    words, offsets = word_hashes(*text_bytes(batch.column("text")), EXACT)
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    at = np.arange(len(words))
    return words, row, at - offsets[row], offsets[row + 1] - at


def _rows(batch: pa.RecordBatch, hashes: np.ndarray, row: np.ndarray, number: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    tags = batch.column("tag").to_numpy()[row[chosen]].astype(np.int64) << 32
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[chosen].view(np.int64)), batch.column("doc_id").take(pa.array(row[chosen])), pa.array(tags | number[chosen])],
        ["key", "doc_id", "place"])


def _anchors(select: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Hashes of the runs of ``BLOCK`` words whose number ``select`` takes, in texts long enough to hold a repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, row, number, left = _placed(batch)
            chosen = np.flatnonzero((left >= BLOCK) & (number + left >= WINDOW) & select(number))
            yield _rows(batch, run_hashes(words, BLOCK), row, number, chosen)
    return run


def _own(column: pa.ListArray, row: int, tag: int) -> np.ndarray:
    """The word numbers in a row's list of places that belong to its text."""
    places = column[row].values
    places = places.to_numpy() if places is not None else np.zeros(0, dtype=np.int64)
    return places[places >> 32 == tag] & 0xFFFFFFFF


def _covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``width`` from one of the ``starts``."""
    change = np.bincount(starts, minlength=length + width + 1) - np.bincount(starts + width, minlength=length + width + 1)
    return np.cumsum(change)[:length] > 0


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs of ``WINDOW`` words that hold one of the text's ``places``."""
    reach = WINDOW - BLOCK
    for batch in text_slices(batches):
        words, row, number, left = _placed(batch)
        near = []
        for k, (tag, length) in enumerate(zip(batch.column("tag").to_pylist(), np.bincount(row, minlength=batch.num_rows).tolist())):
            # Runs that begin up to ``reach`` words before an anchor hold it.
            near.append(_covered(_own(batch.column("places"), k, tag), reach + 1, length + reach)[reach:])
        chosen = np.flatnonzero(np.concatenate(near) & (left >= WINDOW))
        yield _rows(batch, run_hashes(words, WINDOW), row, number, chosen)


def _repeats(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The ``rows(key, doc_id, place)`` whose key a smaller doc_id has in ``firsts(key, first)``."""
    return rows.join(firsts, "key").where("first < doc_id").drop("first")


def _copies(texts: DataFrame) -> DataFrame:
    """``doc_id, tag`` of the texts that a smaller doc_id has as a whole."""
    keyed = texts.select("doc_id", "tag", F.sha2("text", 256).alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return kept(_repeats(keyed, firsts.drop("last")).select("doc_id", "tag").distinct(), "passage_copies")


def repeated_runs(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id, place`` of every run of ``WINDOW`` words that an earlier document has, but for ``copies``."""
    blocks = texts.mapInArrow(_anchors(lambda number: number % BLOCK == 0), _PLACES)
    probes = texts.mapInArrow(_anchors(lambda number: number % STRIDE < BLOCK), _PLACES)
    hits = _repeats(probes, blocks.groupBy("key").agg(F.min("doc_id").alias("first")))
    copied = copies.withColumnRenamed("doc_id", "copy")
    hits = kept(hits.join(copied, (hits.doc_id == copied.copy) & (F.shiftright("place", 32) == copied.tag), "left_anti"), "passage_hits")
    sources = blocks.join(hits.select("key").distinct(), "key", "left_semi")
    places = hits.union(sources).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = kept(texts.join(places, "doc_id").select("doc_id", "tag", "text", "places").mapInArrow(_windows, _PLACES), "passage_windows")
    firsts = windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return _repeats(windows, firsts.drop("last")).select("doc_id", "place")


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, sizes, removed = [], [], []
        for k, (text, tag, copies) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("text", "tag", "copies")))):
            words = (text or "").encode().split()
            gone = _covered(_own(batch.column("places"), k, tag), WINDOW, len(words))
            if tag in (copies or ()) and len(words) >= WINDOW:
                gone[:] = True
            texts.append(b" ".join(compress(words, ~gone)))
            sizes.append(len(words))
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                                          pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, text, n_words, n_removed``: the words that stay, one space between, and how many there were and went."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("tag"))
    copies = _copies(texts)
    runs = repeated_runs(texts, copies).select("doc_id", "place", F.lit(None).cast("int").alias("copy"))
    whole = copies.select("doc_id", F.lit(None).cast("long").alias("place"), F.col("tag").alias("copy"))
    facts = runs.union(whole).groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_set("copy").alias("copies"))
    return (texts.join(facts, "doc_id", "left")
            .mapInArrow(_remaining, "doc_id long, text string, n_words long, n_removed long"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages over the whole documents table, with a digest of what is left of each text."""
    return (without_repeated_passages(documents(spark, folder))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
