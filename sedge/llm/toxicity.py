"""Toxicity scores from weak supervision.

Terms are words and the first four, five and six bytes of words, which catch the endings of a word
family.  A bounded sample of labelled documents yields the lexicons: terms far commoner in toxic
documents than in others, dealt out over many small voters, beside pattern voters that look at how
many and how dense the hits are.  A generative model then estimates, without labels, how often each
voter fires on toxic and on clean documents, and how far voters repeat one another; correlated voters
share their say.  Its posterior labels train a logistic regression over terms, and that classifier
scores every document.

Null and empty texts have no terms and get the score of a document without any.  With no labelled
toxic document to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.language import fold
from sedge.llm.tables import documents, kept
from sedge.llm.words import FOLDED, SPACE_OR_PUNCTUATION, mix, powers, text_bytes, text_slices, word_hashes, word_spans
from sedge.sources.tables import read_table

# Labelled documents that the model learns from, at most.
SAMPLE_DOCUMENTS = 8000
LEXICON_TERMS = 600
LEXICON_VOTERS = 24
CLASSIFIER_TERMS = 2000
MIN_TERM_DOCUMENTS = 3
STEMS = (4, 5, 6)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and 64-bit hash of every term occurrence."""
    raw, offsets = text_bytes(texts)
    whole, rows = word_hashes(raw, offsets, FOLDED, SPACE_OR_PUNCTUATION)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    if not len(whole):
        return row, whole
    first, stop, _ = word_spans(raw, offsets, SPACE_OR_PUNCTUATION)
    values = np.append(FOLDED[raw], np.zeros(max(STEMS), dtype=np.uint64))
    factors = powers(max(STEMS) + 2)[0]
    found, of = [whole], [row]
    stem = np.zeros(len(first), dtype=np.uint64)
    for k in range(max(STEMS)):
        stem += values[first + k] * factors[k + 1]
        if k + 1 in STEMS:
            long_enough = stop - first > k
            found.append(mix(stem[long_enough] + np.uint64(k)))
            of.append(row[long_enough])
    return np.concatenate(of), np.concatenate(found)


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        row, term = terms(batch.column("text"))
        sets = [np.unique(term[row == i]).view(np.int64) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.list_(pa.int64()))], ["toxic", "terms"])


def _features(known: np.ndarray) -> Callable:
    """Which of the ``known`` terms each document has, one bit each, and how many terms it has in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.asarray(s.values) for s in batch.column("terms")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([np.packbits(np.isin(known, s)).tobytes() for s in sets], pa.binary())], ["toxic", "n_terms", "found"])
    return run


def telling_terms(rows: DataFrame, n_documents: int, n_toxic: int) -> list:
    """The ``CLASSIFIER_TERMS`` most telling terms of ``rows(toxic, terms)`` as ``term, lift``, best first.

    How much a term tells is its lift, weighed by how many toxic documents it covers.
    """
    toxic, clean = F.sum("toxic"), F.count("*") - F.sum("toxic")
    return (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count("*").alias("n"), ((toxic + 0.1) / (n_toxic + 1)).alias("share"), ((clean + 1) / (n_documents - n_toxic + 1)).alias("other"))
            .where(F.col("n") >= MIN_TERM_DOCUMENTS).select("term", "share", F.log(F.col("share") / F.col("other")).alias("lift"))
            .orderBy(F.desc(F.col("lift") * F.col("share")), "term").limit(CLASSIFIER_TERMS).select("term", "lift").collect())


def label_model(votes: np.ndarray, prior: float, turns: int = 50) -> np.ndarray:
    """Posterior probability of the positive class from binary votes, by expectation maximisation.

    Each voter has its own rate of firing on either class.  What two voters share beyond their class
    is their correlation, and a voter's say is divided by the sum of its correlations.
    """
    posterior = np.clip(votes.mean(1) / max(votes.mean(), 1e-9) * prior, 0.001, 0.999)
    say = np.ones(votes.shape[1])
    for turn in range(turns):
        weight = posterior.sum(), (1 - posterior).sum()
        fires = (posterior @ votes + 0.1) / (weight[0] + 1), ((1 - posterior) @ votes + 0.01) / (weight[1] + 1)
        if turn % 10 == 9:
            rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
            spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
            say = 1 / np.maximum(np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread)).clip(0, 1).sum(0), 1)
        odds = (np.log(prior / (1 - prior)) + votes @ (say * np.log(fires[0] / fires[1]))
                + (1 - votes) @ (say * np.log((1 - fires[0]) / (1 - fires[1]))))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, term = terms(texts)
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[place] == term
        pairs = np.unique(row[known] * len(self.terms) + place[known])
        totals = np.bincount(pairs // len(self.terms), self.weights[pairs % len(self.terms)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(totals + self.bias, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model of ``docs(doc_id, text)`` from at most ``SAMPLE_DOCUMENTS`` rows of ``labels(doc_id, toxic)``."""
    # The sample is bounded, so only its few ids travel, not the texts.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = kept(docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
                .mapInArrow(_term_sets, "toxic int, terms array<long>"), "labelled_terms")
    n_documents, n_toxic = (x or 0 for x in rows.agg(F.count("*"), F.sum("toxic")).first())
    if n_toxic in (0, n_documents):
        return None
    telling = telling_terms(rows, n_documents, n_toxic)
    known, lift = np.array([t.term for t in telling], dtype=np.int64), np.array([t.lift for t in telling])
    lexicon = np.flatnonzero(lift[:LEXICON_TERMS] > 2)
    if not len(lexicon):
        return None
    # One bit for each document and term comes back, however long the texts are.
    sample = rows.mapInArrow(_features(known), "toxic int, n_terms int, found binary").collect()
    toxic, n_terms = (np.array([row[c] for row in sample], dtype=float) for c in ("toxic", "n_terms"))
    found = np.unpackbits(np.frombuffer(b"".join(row.found for row in sample), np.uint8).reshape(len(sample), -1), axis=1)[:, :len(known)]
    used = np.flatnonzero(lift > 1.5)
    used = used[np.argsort(known[used].view(np.uint64))]
    features = found[:, used].astype(np.float32)

    in_lexicon = found[:, lexicon]
    hits = in_lexicon.sum(1)
    votes = np.zeros((len(sample), LEXICON_VOTERS + 3))
    for voter in range(LEXICON_VOTERS):
        votes[:, voter] = in_lexicon[:, voter::LEXICON_VOTERS].any(1)
    votes[:, -3:] = np.stack([hits >= 2, hits >= 4, hits >= 0.01 * n_terms + 1], 1)
    posterior = label_model(votes, toxic.mean())

    weights, bias = np.zeros(features.shape[1], dtype=np.float32), float(np.log(toxic.mean() / (1 - toxic.mean())))
    speed = np.full(features.shape[1], 1e-6, dtype=np.float32)
    for _ in range(300):  # full-batch gradient steps, scaled per term
        error = posterior - 1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30)))
        step = features.T @ error.astype(np.float32) / len(sample) - 1e-4 * weights
        speed += step ** 2
        weights += 0.3 * step / np.sqrt(speed)
        bias += 2 * float(error.mean())
    return ToxicityModel(known[used].view(np.uint64), weights.astype(float), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, *carry: str) -> DataFrame:
    """The ``carry`` columns with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(model.scores(batch.column("text")))],
                                             [*carry, "score"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    scored = (docs.select(*carry, F.lit(0.0).alias("score")) if model is None
              else docs.select(*carry, "text").mapInArrow(run, f"{types}, score double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    docs = documents(spark, folder).select("doc_id", "text", (fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs.select("doc_id", "text"), labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs, model, "doc_id", "held_out")
