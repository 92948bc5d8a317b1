"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.session import output_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    return write_and_read(df, output_dir(df.sparkSession, name))


def ranked(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` with ``rank``: its 0-based place in the global order, without sorting in one task.

    The rows are range-sorted and written once with their partition-local place; the partitions'
    row counts (one small row each) then give every partition its start.
    """
    placed = kept(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("part", "place", "start"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has one, set to the length of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
