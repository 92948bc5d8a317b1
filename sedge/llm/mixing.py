"""Mixing sources to target weights by repeating documents.

Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3 and so on, and share the whole corpus
by weight.  No source is repeated more than ``MAX_REPEATS`` times; what it can't take goes to the
others by weight.  A source's repetition rate is its target over its size.  Every document is taken
``floor(rate)`` times, plus once more if its coin falls below the fraction.  Coins are hashes of the
doc_id and a seed, so reruns agree; each source uses the one of ``SEEDS`` seeds that brings it
closest to its target.

Sizes count words.  Null and empty texts have size 0; a source without any words has rate 1.
Repeated rows share their coin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.tables import documents, kept, ranked

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEEDS = 32


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from one row per source with its size."""
    table = kept(ranked(sizes, F.asc_nulls_last("source"))
                 .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int")))
                 .select("source", "source_size", "weight"), "source_weights")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * MAX_REPEATS
    share = 0.0  # words for each unit of weight; it only rises as sources reach their limit
    while total:
        full = F.col("weight") * F.lit(share) >= most
        limited, weight = table.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        new = (total - limited) / weight if weight else share
        if new <= share:
            break
        share = new
    return table.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(float(share))).alias("target"))


def _copies(rate: Column, seed: Column) -> Column:
    coin = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (coin < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(sized: DataFrame) -> DataFrame:
    """``source, source_size, target, rate, seed`` from ``sized(doc_id, source, size)``."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rates = kept(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)),
                 "source_rates")
    named = rates.select(F.col("source").alias("name"), "rate")
    takes = (sized.join(named, F.col("source").eqNullSafe(F.col("name"))).groupBy("source")
             .agg(F.array(*(F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k))) for k in range(SEEDS))).alias("takes"))
             .withColumnRenamed("source", "name"))
    misses = F.transform("takes", lambda taken: F.abs(taken - F.col("target")))
    return kept(rates.join(takes, F.col("source").eqNullSafe(F.col("name")))
                .withColumn("seed", (F.array_position(misses, F.array_min(misses)) - 1).cast("int"))
                .select("source", "source_size", "target", "rate", "seed"), "source_seeds")


def with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows(doc_id, source, ...)`` with ``copies``, ``source_size`` and ``target`` of their source."""
    named = rates.withColumnRenamed("source", "rate_source")
    return (rows.join(named, F.col("source").eqNullSafe(F.col("rate_source")))
            .withColumn("copies", _copies(F.col("rate"), F.col("seed"))).drop("rate_source", "rate", "seed"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Every document as often as the mix takes it, one row a time."""
    sized = kept(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document_sizes")
    rates = source_rates(sized).select("source", "rate", "seed")
    taken = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "doc_id", "source")
    named = rates.withColumnRenamed("source", "rate_source")
    return (taken.join(named, F.col("source").eqNullSafe(F.col("rate_source")))
            .select("doc", _copies(F.col("rate"), F.col("seed")).alias("copies")).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    sized = kept(documents(spark, folder).select("doc_id", "source", n_words(F.col("text")).alias("size")), "document_sizes")
    return (with_copies(sized, source_rates(sized))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
