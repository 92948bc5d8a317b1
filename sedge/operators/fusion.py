"""Fusing sensor series with imagery: latest earlier observation per series time (as-of join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedge.functions.times import plus_micros, step_micros


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_values: Sequence[str], tie: str, tolerance: str | int = "10 days") -> DataFrame:
    """For each left row, the right row of the same key with the latest time at or before the left time.

    Ties in right time go to the greatest ``tie`` value; a match older than
    ``tolerance`` counts as none.  Both sides are stacked into one table and
    scanned once per key in time order, carrying the last right row forward
    (``last ... ignore nulls``), so no pairs are formed and each left row
    meets exactly one candidate.  Right rows sort before left rows of equal
    time, which makes "at or before" inclusive.
    """
    tol = step_micros(tolerance)
    obs = F.struct(*[F.col(c) for c in [right_time, tie, *right_values]])
    r = right.select(F.col(key), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                     F.col(tie).alias("_tie"), obs.alias("_obs"))
    left_cols = left.columns
    l_rows = left.select(F.col(key), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                         F.lit(None).cast(right.schema[tie].dataType).alias("_tie"),
                         F.lit(None).cast(r.schema["_obs"].dataType).alias("_obs"),
                         F.struct(*left_cols).alias("_left"))
    stacked = r.withColumn("_left", F.lit(None).cast(l_rows.schema["_left"].dataType)).unionByName(l_rows)
    w = (Window.partitionBy(key).orderBy("_t", "_side", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = stacked.withColumn("_m", F.last("_obs", ignorenulls=True).over(w)).filter(F.col("_side") == 1)
    fresh = F.col(f"_m.{right_time}") >= plus_micros(F.col("_t"), -tol)
    match = F.when(fresh, F.col("_m"))
    return carried.select(*[F.col(f"_left.{c}").alias(c) for c in left_cols],
                          *[match[c].alias(c) for c in [right_time, tie, *right_values]])
