"""How well the sites treat water: pollutant loads and estimated BOD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.times import parse_iso_utc, utc_date
from sedge.operators import estimates as E
from sedge.operators import timeseries as ts
from sedge.plans import telemetry as tp
from sedge.plans import timeseries as tsp
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import read_table

POLLUTANTS = ("bod", "cod", "tss", "nh4_n", "no3_n", "po4_p")
# A flow of 1 m3/s moves this many m3 in an hour, and at 1 mg/L this many kg.
M3_PER_HOUR, KG_PER_HOUR = 3600.0, 3.6


def pollutant_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mass of each pollutant passing a water-quality sensor, over the hours with both a concentration and a flow.

    Days without such an hour keep their row with null loads, so that unknown flow isn't taken for no load.
    """
    telemetry = read_table(spark, data_dir, "telemetry")
    measured = tp.ingest_messages(telemetry, tsp.WATER_QUALITY_FEED)[0].filter(
        (F.col("sensor_type") == "water_quality") & F.col("parameter").isin(list(POLLUTANTS)))
    stations = read_table(spark, data_dir, "stations").filter(F.col("sensor_type") == "water_quality").select("sensor_id", "site_id")
    concentrations = tsp.harmonise(measured).filter(F.col("value").isNotNull()).join(stations, "sensor_id")
    flows = (tsp.site_flow_series(spark, data_dir).groupBy("site_id", "bin_start").agg(F.avg("flow_mean").alias("flow"))
             .filter(F.col("flow").isNotNull()))
    return (concentrations.join(flows, ["site_id", "bin_start"], "left")
            .groupBy("sensor_id", "site_id", "parameter", utc_date(F.col("bin_start")).alias("day"))
            .agg(F.count("flow").alias("n_hours"), F.sum(F.col("flow") * M3_PER_HOUR).alias("volume_m3"),
                 F.sum(F.col("value") * F.col("flow") * KG_PER_HOUR).alias("load_kg")))


def bod_estimate(spark: SparkSession, data_dir: str, split: str = "2025-05-01T00:00:00Z") -> DataFrame:
    """Hourly BOD beside an estimate from the other water-quality parameters, learned from the hours before ``split``."""
    hourly = ts.resample_mean(ts.usable_values(tp.decode_water_quality(spark, data_dir)))
    hours = write_and_read(E.hourly_parameters(hourly, "bod"), f"{output_dir(spark, 'bod_estimate')}/hours")
    known = hours.filter((F.col("bin_start") < parse_iso_utc(F.lit(split))) & F.col("target").isNotNull())
    estimated = hours.crossJoin(F.broadcast(E.fitted_lines(known))).withColumn("bod_est", E.estimate())
    # A line may run below zero, a concentration can't.
    return estimated.select("sensor_id", "bin_start", F.col("target").alias("bod"),
                            F.when(F.col("bod_est") < 0, 0.0).otherwise(F.col("bod_est")).alias("bod_est"))
