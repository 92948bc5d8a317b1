"""Hourly sensor series jobs: resampling, grid completion, gap filling, anomalies and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions.times import MICROS_PER_HOUR, floor_time, utc_date
from sedge.operators import telemetry as tm
from sedge.operators import timeseries as ts
from sedge.plans import telemetry as tp
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import read_table

SERIES_KEYS = ("sensor_id", "parameter")
DEFAULT_BOD_LIMIT = 25.0


def _hourly(spark: SparkSession, data_dir: str, step: str = "1 hour") -> DataFrame:
    return ts.resample_mean(ts.usable_values(tp.telemetry_measurements(spark, data_dir)), step, SERIES_KEYS)


def resample_mean(spark: SparkSession, data_dir: str, step: str = "1 hour") -> DataFrame:
    """Mean and count of each sensor parameter per time bin (non-empty bins only)."""
    return _hourly(spark, data_dir, step).select(*SERIES_KEYS, "bin_start", "mean", "n")


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly series completed from its first to its last non-empty bin."""
    return ts.time_grid(_hourly(spark, data_dir), "1 hour", SERIES_KEYS)


def gap_interpolate(spark: SparkSession, data_dir: str, limit: int = 6) -> DataFrame:
    """Hourly series with empty bins filled time-linearly, at most ``limit`` bins into each gap."""
    return (ts.gap_interpolate(_hourly(spark, data_dir), "1 hour", limit, SERIES_KEYS)
            .select(*SERIES_KEYS, "bin_start", "value", "filled"))


def gap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series with gaps under 6 hours filled wholly and longer gaps flagged."""
    return ts.gap_flags(_hourly(spark, data_dir), "1 hour", "6 hours", SERIES_KEYS)


def harmonise(measurements: DataFrame, step: str = "1 hour", limit: int = 6) -> DataFrame:
    """Measurements to gap-filled series per (sensor_id, parameter)."""
    resampled = ts.resample_mean(ts.usable_values(measurements), step, SERIES_KEYS)
    return (ts.gap_interpolate(resampled, step, limit, SERIES_KEYS)
            .select(*SERIES_KEYS, "bin_start", "value", "n_readings", "filled"))


def sensor_harmonise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gap-filled series of every subscribed sensor parameter, written as a table."""
    series = harmonise(tp.telemetry_measurements(spark, data_dir))
    return write_and_read(series, f"{output_dir(spark, 'sensor_harmonise')}/series")


# Subscription of the water-quality feed: BOD jobs decode only these messages.
WATER_QUALITY_FEED = ("nbs/+/water_quality/#",)


def _bod_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    telemetry = read_table(spark, data_dir, "telemetry")
    measurements = tp.ingest_messages(telemetry, WATER_QUALITY_FEED)[0].filter(
        (F.col("sensor_type") == "water_quality") & (F.col("parameter") == "bod"))
    series = harmonise(measurements)
    hourly = series.select("sensor_id", "bin_start", F.col("value").alias("bod"), "filled",
                           (F.col("value") > F.lit(DEFAULT_BOD_LIMIT)).alias("exceeds"))
    return hourly, measurements


def hourly_bod_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly BOD per water-quality sensor, gaps filled, with the hours above 25 mg/L."""
    return _bod_series(spark, data_dir)[0]


def daily_site_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day: sensor-hours of BOD, those above the site's discharge limit, and the maximum.

    A sensor belongs to every site its BOD messages were published under.
    The decoded BOD rows are aggregated once per (sensor, site, hour) with the
    sum and count of usable values; the sensor-to-site pairs and the hourly
    series both come from that one aggregation, so the feed is decoded once.
    The pairs are a small distinct set that adaptive execution broadcasts when
    its measured size allows.
    """
    telemetry = read_table(spark, data_dir, "telemetry")
    rows = tp.ingest_messages(telemetry, WATER_QUALITY_FEED)[0].filter(
        (F.col("sensor_type") == "water_quality") & (F.col("parameter") == "bod"))
    usable = (F.col("ts").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
              & (F.col("flag").isNull() | (F.col("flag") != tm.OUT_OF_RANGE)))
    per_site = (rows.withColumn("bin_start", F.when(usable, floor_time(F.col("ts"), MICROS_PER_HOUR)))
                .groupBy("sensor_id", "site_id", "bin_start")
                .agg(F.sum(F.when(usable, F.col("value"))).alias("_sum"), F.count_if(usable).alias("_n")))
    pairs = per_site.select(F.col("sensor_id").alias("_sid"), "site_id").distinct()
    resampled = (per_site.filter(F.col("_n") > 0)
                 .groupBy("sensor_id", "bin_start")
                 .agg((F.sum("_sum") / F.sum("_n")).alias("mean"), F.sum("_n").alias("n"))
                 .withColumn("parameter", F.lit("bod")))
    hourly = ts.gap_interpolate(resampled, "1 hour", 6, SERIES_KEYS).select(
        "sensor_id", "bin_start", F.col("value").alias("bod"))
    limits = read_table(spark, data_dir, "sites").select(
        "site_id", F.coalesce(F.col("discharge_limit_bod"), F.lit(DEFAULT_BOD_LIMIT)).alias("limit"))
    joined = (hourly.filter(F.col("bod").isNotNull())
              .join(pairs, F.col("sensor_id").eqNullSafe(F.col("_sid")))
              .join(limits, "site_id", "left")
              .withColumn("limit", F.coalesce(F.col("limit"), F.lit(DEFAULT_BOD_LIMIT))))
    return (joined.groupBy("site_id", utc_date(F.col("bin_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.count_if(F.col("bod") > F.col("limit")).alias("n_exceed"),
                 F.max("bod").alias("max_bod")))


def anomaly_flags(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Water-quality values with their z-score against the same series' preceding 24 hours.

    The usable decoded values are written once and read back: the z-score
    reads them in several branches (series means, hourly totals, the current
    and the shifted rows), and the written copy keeps the decode from running
    once per branch.
    """
    values = tp.decode_water_quality(spark, data_dir).filter(
        F.col("value").isNotNull() & ~F.isnan("value") & F.col("ts").isNotNull()
        & (F.col("flag").isNull() | (F.col("flag") != tm.OUT_OF_RANGE)))
    values = write_and_read(values, f"{output_dir(spark, 'anomaly_flags')}/values")
    scored = ts.rolling_zscore(values, SERIES_KEYS, "ts", "value", "24 hours", threshold)
    return scored.select("message_id", "received_at", "sensor_id", "parameter", "ts", "value", "z", "anomaly")


def site_flow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean stage and derived weir flow per water-level sensor and site."""
    telemetry = read_table(spark, data_dir, "telemetry")
    rows = tp.water_level_measurements(telemetry, read_table(spark, data_dir, "sites")).filter(
        F.col("ts").isNotNull() & F.col("value").isNotNull() & F.col("parameter").isin("stage_m", "flow")
        & (F.col("flag").isNull() | (F.col("flag") != tm.OUT_OF_RANGE)))
    stage = F.col("parameter") == "stage_m"
    return (ts.resample_mean(rows.withColumn("_v", F.col("value")), "1 hour", ("sensor_id", "site_id", "parameter"),
                             value="_v")
            .groupBy("sensor_id", "site_id", "bin_start")
            .agg(F.max(F.when(stage, F.col("mean"))).alias("stage_mean"),
                 F.max(F.when(~stage, F.col("mean"))).alias("flow_mean"),
                 F.coalesce(F.max(F.when(stage, F.col("n"))), F.lit(0)).cast("long").alias("n_stage")))


def reading_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic sensor: reading times, range failures, id agreement and parameter completeness."""
    readings = tm.decode_readings(tm.topic_filter(read_table(spark, data_dir, "telemetry")))
    decoded = readings.filter(F.col("outcome") == tm.DECODED)
    n_params = None
    for sensor_type, spec in S.SENSOR_SPECS.items():
        test = F.col("sensor_type") == sensor_type
        n_params = F.when(test, F.lit(len(spec))) if n_params is None else n_params.when(test, F.lit(len(spec)))
    ts_col, rec = F.col("reading_ts"), F.col("received_at")
    per_reading = decoded.select(
        "topic_sensor", "sensor_type",
        (~F.col("ts_present")).alias("no_time"),
        (ts_col.isNull() | (ts_col > rec)).alias("bad_time"),
        (F.unix_micros(rec) - F.unix_micros(ts_col) > F.lit(3_600_000_000)).alias("late"),
        (~F.col("reading_sensor_id").eqNullSafe(F.col("topic_sensor"))).alias("mismatch"),
        F.size(F.filter("measurements", lambda m: m["flag"] == tm.OUT_OF_RANGE)).alias("n_oor"),
        F.size("measurements").alias("n_present"),
        n_params.alias("n_expected"))
    return (per_reading.groupBy("topic_sensor", "sensor_type")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if("no_time").alias("n_no_time"),
                 F.count_if("bad_time").alias("n_bad_time"),
                 F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("n_late"),
                 F.count_if("mismatch").alias("n_id_mismatch"),
                 F.sum("n_oor").cast("long").alias("n_out_of_range"),
                 F.sum("n_present").alias("_present"),
                 F.sum("n_expected").alias("_expected"))
            .select("topic_sensor", "sensor_type", "n_readings", "n_no_time", "n_bad_time", "n_late",
                    "n_id_mismatch", "n_out_of_range",
                    F.try_divide(F.col("_present").cast("double"), F.col("_expected")).alias("completeness"),
                    F.col("topic_sensor").rlike("^[a-z]{2}_[a-z0-9_]+$").alias("id_ok")))
