"""Estimating a slowly measured parameter from the others that were measured in the same hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hourly_parameters(hourly: DataFrame, target: str) -> DataFrame:
    """``sensor_id, bin_start, target, others`` from ``hourly(sensor_id, parameter, bin_start, mean)``.

    ``others`` lists the hour's other parameters as ``(parameter, mean)``; hours without any are left out.
    """
    is_target = F.col("parameter") == target
    return (hourly.groupBy("sensor_id", "bin_start")
            .agg(F.max(F.when(is_target, F.col("mean"))).alias("target"),
                 F.collect_list(F.when(~is_target, F.struct("parameter", "mean"))).alias("others"))
            .filter(F.size("others") > 0))


def fitted_lines(known: DataFrame) -> DataFrame:
    """One row with the model learned from ``known(target, others)``: a line per parameter and the mean of the target.

    A line's weight is the inverse of its error, counted as if one more hour had missed by the target's whole spread:
    a line through a handful of points that happens to fit well gets little weight.
    """
    x, y = F.col("other.mean"), F.col("target")
    spread = F.regr_syy(y, x)
    missed = spread - F.regr_sxy(y, x) * F.regr_slope(y, x)
    n = F.count("*")
    lines = (known.select("target", F.explode("others").alias("other")).groupBy("other.parameter")
             .agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                  ((n - 1) / (F.greatest(missed, F.lit(0.0)) + spread / n)).alias("weight"))
             .filter("slope IS NOT NULL AND weight > 0"))
    model = lines.agg(F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("slope", "intercept", "weight")))).alias("lines"))
    return model.crossJoin(known.agg(F.avg("target").alias("usual")))


def estimate() -> Column:
    """The weighted mean of what each line says about an hour; the usual value where there is no line for it."""
    line = lambda other: F.try_element_at("lines", other["parameter"])
    says = F.transform("others", lambda o: F.struct(line(o)["weight"].alias("weight"), (line(o)["intercept"] + line(o)["slope"] * o["mean"]).alias("value")))
    total = lambda part: F.aggregate(F.filter(says, lambda s: s["value"].isNotNull()), F.lit(0.0), lambda sum_, s: sum_ + part(s))
    return F.coalesce(F.try_divide(total(lambda s: s["weight"] * s["value"]), total(lambda s: s["weight"])), F.col("usual"))
