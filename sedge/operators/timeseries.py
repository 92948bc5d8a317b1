"""Time-series operators: fixed-step resampling, grid completion, gap filling, rolling anomalies.

Series are keyed by columns such as ``(sensor_id, parameter)``; a null key
value is its own series.  Resampling aggregates first (with map-side partial
aggregation), so the per-series windows that follow run over at most one row
per bin, whatever the raw message volume of a sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sedge.functions.times import MICROS_PER_HOUR, floor_time, plus_micros, step_micros

OUT_OF_RANGE = "out_of_range"


def usable_values(measurements: DataFrame) -> DataFrame:
    """Rows fit for averaging: a parameter, a time, a finite-or-infinite non-NaN value, not out of range."""
    return measurements.filter(
        F.col("parameter").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
        & ~F.isnan("value") & (F.col("flag").isNull() | (F.col("flag") != OUT_OF_RANGE)))


def resample_mean(values: DataFrame, step: str = "1 hour", keys: Sequence[str] = ("sensor_id", "parameter"),
                  value: str = "value", ts: str = "ts") -> DataFrame:
    """Mean and count of ``value`` per key and time bin; bins are left-closed and labelled by their start.

    Bins are anchored at the epoch, i.e. at UTC midnight for steps dividing 24 hours.
    Only non-empty bins appear.
    """
    step_us = step_micros(step)
    if (24 * MICROS_PER_HOUR) % step_us != 0:
        raise ValueError("step must divide 24 hours")
    return (values.withColumn("bin_start", floor_time(F.col(ts), step_us))
            .groupBy(*keys, "bin_start")
            .agg(F.avg(value).alias("mean"), F.count(F.lit(1)).alias("n")))


def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("bin_start")


def _with_next(resampled: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    w = _series_window(keys)
    return resampled.withColumns({
        "_t1": F.lead("bin_start").over(w),
        "_v1": F.lead(value).over(w),
    })


def _expand_gaps(df: DataFrame, step_us: int) -> DataFrame:
    """Each non-empty bin followed by the empty bins up to the next non-empty one (``_k`` = 0, 1, ...)."""
    n_empty = F.coalesce(
        ((F.unix_micros("_t1") - F.unix_micros("bin_start")) / F.lit(step_us)).cast("long") - 1, F.lit(0))
    return (df.withColumn("_e", n_empty)
            .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_e"))))
            .withColumn("_t0", F.col("bin_start"))
            .withColumn("bin_start", plus_micros(F.col("_t0"), F.col("_k") * F.lit(step_us))))


def time_grid(resampled: DataFrame, step: str = "1 hour", keys: Sequence[str] = ("sensor_id", "parameter")) -> DataFrame:
    """Every bin from each series' first to last non-empty bin; empty bins have mean null and n 0."""
    step_us = step_micros(step)
    df = _expand_gaps(_with_next(resampled, keys, "mean"), step_us)
    first = F.col("_k") == 0
    return df.select(*keys, "bin_start",
                     F.when(first, F.col("mean")).alias("mean"),
                     F.when(first, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n"))


def _interpolated(step_us: int) -> F.Column:
    t = F.unix_micros("bin_start").cast("double")
    t0 = F.unix_micros("_t0").cast("double")
    t1 = F.unix_micros("_t1").cast("double")
    return F.col("mean") + (F.col("_v1") - F.col("mean")) * (t - t0) / (t1 - t0)


def gap_interpolate(resampled: DataFrame, step: str = "1 hour", limit: int = 6,
                    keys: Sequence[str] = ("sensor_id", "parameter")) -> DataFrame:
    """The completed grid with empty bins filled time-linearly, at most ``limit`` bins into each gap.

    A gap lies between non-empty bins (t0, v0) and (t1, v1); its k-th empty bin
    gets v0 + (v1 - v0)(t - t0)/(t1 - t0) when k <= limit and stays null after.
    Only one window (``lead`` over the non-empty bins) is needed.
    """
    step_us = step_micros(step)
    df = _expand_gaps(_with_next(resampled, keys, "mean"), step_us)
    first = F.col("_k") == 0
    fill = (F.col("_k") <= limit)
    value = F.when(first, F.col("mean")).when(fill, _interpolated(step_us))
    return df.select(*keys, "bin_start",
                     value.alias("value"),
                     F.when(first, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n_readings"),
                     (~first & fill).alias("filled"))


def gap_flags(resampled: DataFrame, step: str = "1 hour", max_gap: str = "6 hours",
              keys: Sequence[str] = ("sensor_id", "parameter")) -> DataFrame:
    """Gaps shorter than ``max_gap`` filled wholly; longer gaps left empty and flagged ``long_gap``."""
    step_us = step_micros(step)
    max_us = step_micros(max_gap)
    df = _expand_gaps(_with_next(resampled, keys, "mean"), step_us)
    first = F.col("_k") == 0
    short = (F.col("_e") * F.lit(step_us)) < F.lit(max_us)
    return df.select(*keys, "bin_start",
                     F.when(first, F.col("mean")).when(short, _interpolated(step_us)).alias("value"),
                     (~first & short).alias("filled"),
                     (~first & ~short).alias("long_gap"))


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    """What a set of values adds to a mean and a variance: count, mean, squared deviations, least and greatest."""
    over = (lambda c: c.over(window)) if window is not None else (lambda c: c)
    n = over(F.count(value)).cast("double")
    return F.struct(n.alias("n"), over(F.avg(value)).alias("mean"), (over(F.var_pop(value)) * n).alias("m2"),
                    over(F.min(value)).alias("low"), over(F.max(value)).alias("high"))


def _merged(a: Column, b: Column) -> Column:
    """The moments of two sets together.  Nothing is subtracted, so small deviations of large values survive."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    both = F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                    (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2"),
                    F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))
    return F.when(b["n"] == 0, a).when(a["n"] == 0, b).otherwise(both)


def rolling_zscore(values: DataFrame, keys: Sequence[str] = ("sensor_id", "parameter"), ts: str = "ts",
                   value: str = "value", window: str = "24 hours", threshold: float = 3.0,
                   bucket: str = "1 hour") -> DataFrame:
    """z-score of each value against the same series' values in the preceding ``window`` (earlier only).

    Every partition is bounded by one ``bucket`` of one series (plus the
    bucket one window earlier), so a series holding a large share of all rows
    still spreads over many tasks.  With ``k = window / bucket`` and ``b`` the
    bucket of a row at time ``t``, the window ``[t - window, t)`` is made up of

    * whole buckets ``b-k+1 .. b-1``: their moments, aggregated map-side, are
      gathered over a range frame on a table with one row per series and bucket;
    * rows of bucket ``b`` before ``t``: running moments in partition (series, b);
    * rows of bucket ``b-k`` at or after ``t - window``: those rows, shifted
      forward by ``window`` into partition (series, b), from the last one back.

    Running frames start at the partition's first row, which Spark maintains
    incrementally.  The z-score is null where the window holds fewer than two
    values or only equal ones.
    """
    window_us = step_micros(window)
    bucket_us = step_micros(bucket)
    if window_us % bucket_us != 0:
        raise ValueError("the window must be a whole number of buckets")
    k = window_us // bucket_us
    # series key as text, so that series with null key columns join and group like the others
    rows = values.withColumns({"_key": F.to_json(F.struct(*keys)), "_us": F.unix_micros(F.col(ts))})
    rows = rows.withColumns({"_b": F.floor(F.col("_us") / F.lit(bucket_us)), "_v": F.col(value).cast("double")})
    inner = Window.partitionBy("_key").orderBy("_b").rangeBetween(-(k - 1), -1)
    totals = rows.groupBy("_key", "_b").agg(_moments(F.col("_v")).alias("_all"))
    whole = totals.select("_key", "_b", F.collect_list("_all").over(inner).alias("_whole"))
    shifted = (rows.withColumns({"_b": F.col("_b") + F.lit(k), "_us": F.col("_us") + F.lit(window_us)})
               .withColumn("_own", F.lit(False)))
    series = Window.partitionBy("_key", "_b")
    before = series.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    since = series.orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (rows.withColumn("_own", F.lit(True)).unionByName(shifted)
             .withColumns({"_earlier": _moments(F.when(F.col("_own"), F.col("_v")), before),
                           "_oldest": _moments(F.when(~F.col("_own"), F.col("_v")), since)})
             .filter(F.col("_own")).join(whole, ["_key", "_b"]))
    stats = parts.withColumn("_m", F.aggregate("_whole", _merged(F.col("_earlier"), F.col("_oldest")), _merged))
    sd = F.sqrt(F.col("_m.m2") / (F.col("_m.n") - 1))
    z = F.when((F.col("_m.n") >= 2) & (F.col("_m.low") < F.col("_m.high")), F.try_divide(F.col("_v") - F.col("_m.mean"), sd))
    out = stats.withColumn("z", z).withColumn("anomaly", F.coalesce(F.abs("z") > F.lit(threshold), F.lit(False)))
    return out.select(*values.columns, "z", "anomaly")
