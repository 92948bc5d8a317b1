"""Fixed-size document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every run of five words is hashed once.  The top seven bits of a hash choose one of 128 bins, and a
bin keeps its smallest hash.  An empty bin borrows the value of a filled one, tried in an order of its
own (optimal densification), so short texts compare like long ones.  Of each value the four lowest
bits are stored, which makes 128 hex digits.  Two unrelated digits agree once in 16 times; the
likeness of two fingerprints is corrected for that.

A text with fewer than five words has its whole sequence as one run.  Nulls and texts without words
have an empty fingerprint, like one another (1) and unlike all others (0).
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import documents, kept, ranked

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
# Bins that an empty bin tries one by one before it ranks all filled ones at once.
TRIES = 16
_SPACES = r"[\x09-\x0D\x20]+"


def _probes() -> list[list[int]]:
    """For each try, the bin that every bin looks at; no bin looks at one twice."""
    orders = []
    for bin_ in range(BINS):
        others = [b for b in range(BINS) if b != bin_]
        random.Random(bin_).shuffle(others)
        orders.append(others[:TRIES])
    return [list(turn) for turn in zip(*orders)]


def with_digits(docs: DataFrame, text: str, digits: str) -> DataFrame:
    """``docs`` with ``digits``: the 128 four-bit values of the text's fingerprint, or null without words."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), _SPACES)
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))),
                       lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE_WORDS))))

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")

    lowest = F.filter("_runs", lambda value, i: (i == 0) | (bin_of(value.bitwiseXOR(F.get("_runs", i - 1))) != 0))
    filled = F.map_from_arrays(F.transform("_lowest", bin_of), F.transform("_lowest", lambda v: v.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("tinyint")))
    probes = [F.array(*map(F.lit, turn)) for turn in _probes()]

    def next_filled(b: Column) -> Column:
        """The digit of the filled bin that comes first in an order of bin ``b``'s own."""
        return F.array_min(F.transform("_bins", lambda v, i: F.when(v.isNotNull(), F.struct(F.xxhash64(b, i).alias("turn"), v.alias("digit")))))["digit"]

    dense = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(
        F.get("_bins", b), *(F.get("_bins", F.get(turn, b)) for turn in probes), next_filled(b)))
    return (docs.withColumn("_words", hashed).withColumn("_runs", F.sort_array(runs)).withColumn("_lowest", lowest)
            .withColumn("_filled", filled)
            # The second mention of the map keeps the optimizer from building it anew for every bin.
            .withColumn("_bins", F.when(F.size("_filled") > 0, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at("_filled", b))))
            .withColumn(digits, F.when(F.col(text).rlike(r"[^\x09-\x0D\x20]"), dense))
            .drop("_words", "_runs", "_lowest", "_filled", "_bins"))


def packed(digits: Column) -> Column:
    """The fingerprint as text, one hex digit per bin; empty without words."""
    return F.coalesce(F.array_join(F.transform(digits, lambda d: F.lower(F.hex(d.cast("int")))), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common five-word runs, from 0 to 1."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / (1 << DIGIT_BITS)
    return (F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0)
            .otherwise(F.greatest((agree - chance) / (1 - chance), F.lit(0.0))))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy's last third is replaced by the beginning of the next text in descending doc_id, the
    last document being followed by the first.  ``near_next`` compares a text with that next one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = kept(ranked(texts.select("doc_id", F.length("text").cast("long").alias("n_chars")), F.desc("doc_id")), "document_order")
    n = order.count()
    follows = order.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("rank") - 1, F.lit(max(n, 1))).alias("rank"))
    edits = order.join(follows, "rank").select("doc_id", "n_chars", "next_id", F.floor(F.col("n_chars") / 3).cast("int").alias("moved"))
    heads = (texts.join(edits.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("owner"), "n_chars", "moved"), "doc_id")
             .select(F.col("owner").alias("doc_id"), F.col("doc_id").alias("next_id"), "n_chars", "moved", F.expr("left(text, moved)").alias("head")))
    edited = texts.join(heads, "doc_id").withColumn("edited", F.expr("concat(left(text, CAST(n_chars AS INT) - moved), head)"))
    digits = with_digits(with_digits(edited, "text", "digits"), "edited", "edited_digits")
    own = kept(digits.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "digits", "edited_digits"),
               "fingerprints")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("digits").alias("next_digits"))
    return own.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", packed(F.col("digits")).alias("fingerprint"),
        packed(F.col("edited_digits")).alias("edited_fingerprint"), likeness(F.col("digits"), F.col("edited_digits")).alias("near_edited"),
        likeness(F.col("digits"), F.col("next_digits")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints over the whole documents table."""
    return edited_fingerprints(documents(spark, folder))
