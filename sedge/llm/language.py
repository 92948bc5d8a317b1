"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its runs of one to three bytes (letters in
lower case, anything else as a space), hashed to ``DIMENSIONS`` places.
Document frequencies cover every training document.  The centroids come from a bounded sample of
about ``SAMPLE_PER_LANGUAGE`` training documents per language, clustered by cosine into
``CENTROIDS`` groups each.  A text takes the language of the centroid nearest by cosine; ``accepted``
is false where even that one is too far away.

Texts without a letter, and nulls, are ``und`` with score 0.  So is everything if nothing was there
to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import documents
from sedge.llm.words import mix, text_bytes, text_slices

DIMENSIONS = 2048
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
MIN_COSINE = 0.3
UNKNOWN = "und"

# Lower-case letters; digits, punctuation and white space all read as a space.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = 32
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_PLACES = np.uint64(53)


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed run of one to three bytes occurs in each text."""
    raw, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(offsets) - 1) * DIMENSIONS, np.diff(offsets))
    letters = _FOLD[raw]
    run = letters.copy()
    counts = np.zeros((len(offsets) - 1) * DIMENSIONS, dtype=np.int64)
    for n in range(3):
        if n:
            run = run[:-1] << np.uint64(8) | letters[n:]
        place = ((run + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15) >> _PLACES).astype(np.int64)
        spaces = sum(32 << 8 * k for k in range(n + 1))
        inside = (rows[:len(place)] == rows[n:]) & (run != np.uint64(spaces))
        counts += np.bincount((place + rows[:len(place)])[inside], minlength=len(counts))
    return counts.reshape(-1, DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.vectors(term_counts(texts)) @ self.centroids.T
        return cosines.argmax(1), np.clip(cosines.max(1), 0, 1)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(DIMENSIONS, dtype=np.int64)
    for batch in text_slices(batches):
        total += (term_counts(batch.column("text")) > 0).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], ["place", "n"])


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts = term_counts(batch.column("text")).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([row.tobytes() for row in counts], pa.binary())], ["lang", "counts"])


def _clusters(vectors: np.ndarray, n: int, turns: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors far apart."""
    centres = vectors[:1]
    while len(centres) < min(n, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(turns):
        member = (vectors @ centres.T).argmax(1)
        centres = _unit(np.stack([vectors[member == k].sum(0) if (member == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def fit_languages(training: DataFrame) -> LanguageModel | None:
    """A model of ``training(doc_id, text, lang)``; None without a labelled text."""
    known = training.where("lang IS NOT NULL AND text IS NOT NULL")
    frequencies = np.zeros(DIMENSIONS, dtype=np.int64)
    for place, n in known.select("text").mapInArrow(_document_frequencies, "place int, n long").groupBy("place").agg(F.sum("n")).collect():
        frequencies[place] = n
    per_language = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not per_language:
        return None
    total = sum(per_language.values())
    shell = LanguageModel([], np.zeros((0, DIMENSIONS)), np.log((1 + total) / (1 + frequencies)) + 0.1)
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in per_language.items() for x in (lang, SAMPLE_PER_LANGUAGE / n))), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40)).select("lang", "text")
    rows = sample.mapInArrow(_term_rows, "lang string, counts binary").collect()
    languages, centroids = [], []
    for lang in sorted({row.lang for row in rows}):
        counts = np.stack([np.frombuffer(row.counts, dtype=np.int32) for row in rows if row.lang == lang])
        found = _clusters(shell.vectors(counts), CENTROIDS)
        languages += [lang] * len(found)
        centroids.append(found)
    return LanguageModel(languages, np.vstack(centroids), shell.idf)


def predict_languages(docs: DataFrame, model: LanguageModel | None, *carry: str) -> DataFrame:
    """The ``carry`` columns with ``lang_pred``, ``score`` (cosine) and ``accepted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            best, score = model.nearest(batch.column("text"))
            kept = batch.select([*carry, "lettered"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.array(model.languages, dtype=object)[best], pa.string()), pa.array(score)],
                                             [*kept.schema.names, "nearest", "cosine"])

    lettered = docs.select(*carry, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if model is None:
        found = lettered.select(*carry, F.lit(False).alias("lettered"), F.lit(UNKNOWN).alias("nearest"), F.lit(0.0).alias("cosine"))
    else:
        types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
        found = lettered.mapInArrow(run, f"{types}, lettered boolean, nearest string, cosine double")
    return found.select(*carry, F.when(F.col("lettered"), F.col("nearest")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("cosine")).otherwise(0.0).alias("score"),
                        (F.col("lettered") & (F.col("cosine") >= MIN_COSINE)).alias("accepted"))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = fit_languages(docs.where("NOT held_out"))
    return predict_languages(docs.select("doc_id", "text", "held_out"), model, "doc_id", "held_out")
