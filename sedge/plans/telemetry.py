"""Sensor message jobs: decoding, routing, dead letters, flags and reading reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.operators import telemetry as tm
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read, write_parquet
from sedge.sources.tables import read_table


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def decode_water_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water-quality messages as flagged long-form measurements with units."""
    return tm.decode_sensor_type(_telemetry(spark, data_dir), "water_quality")


def decode_soil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil probe messages as flagged long-form measurements with units."""
    return tm.decode_sensor_type(_telemetry(spark, data_dir), "soil")


def decode_microclimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microclimate station messages as flagged long-form measurements with units."""
    return tm.decode_sensor_type(_telemetry(spark, data_dir), "microclimate")


def decode_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full weather station messages as flagged long-form measurements with units."""
    return tm.decode_sensor_type(_telemetry(spark, data_dir), "weather_station")


def water_level_measurements(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Water-level measurements plus a derived ``flow`` row per in-range stage reading.

    Flow is ``c * max(stage - h0, 0) ** b`` with the rating curve of the site
    named in the topic; sites without a weir rating give no flow row.  The
    rating is joined to each decoded reading (the site registry is broadcast
    when its estimated size is under the limit) and the flow items are added
    to the reading's measurement array, so the payloads are decoded once and
    one explode yields both kinds of row.  Keeps ``site_id`` beside the
    measurement columns.
    """
    levels = F.split("topic", "/", -1)
    of_type = telemetry.filter(F.coalesce(F.get(levels, 2), F.lit("unknown")) == "water_level")
    readings = tm.decode_readings(of_type, tm.builtin_registry(["water_level"]))
    ratings = sites.select("site_id", "rating_c", "rating_h0", "rating_b").filter(
        F.col("rating_c").isNotNull() & F.col("rating_h0").isNotNull() & F.col("rating_b").isNotNull())
    rated = readings.join(ratings, "site_id", "left")
    stages = F.filter("measurements", lambda m: (m["parameter"] == "stage_m") & m["flag"].isNull())
    flows = F.transform(stages, lambda m: F.struct(
        F.lit("flow").alias("parameter"),
        (F.col("rating_c") * F.pow(F.greatest(m["value"] - F.col("rating_h0"), F.lit(0.0)), F.col("rating_b")))
        .alias("value"),
        F.lit(S.FLOW_UNIT).alias("unit"), F.lit(None).cast("string").alias("flag"))).cast(
        f"array<{tm.MEASUREMENT_TYPE}>")
    with_flow = F.when(F.col("rating_c").isNotNull(), F.concat(F.col("measurements"), flows)).otherwise(
        F.col("measurements"))
    rated = rated.withColumn("measurements", F.when(F.col("outcome") == tm.DECODED, with_flow))
    return tm.explode_measurements(rated).select(*tm.MEASUREMENT_COLUMNS, "site_id")


def decode_water_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water-level messages as flagged measurements, with derived weir flow."""
    return water_level_measurements(_telemetry(spark, data_dir), _sites(spark, data_dir)).select(*tm.MEASUREMENT_COLUMNS)


def topic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its topic split into site, sensor type, sensor id and measurement."""
    return (tm.parse_topics(_telemetry(spark, data_dir))
            .select("message_id", "received_at", "topic", "site_id", "sensor_type",
                    F.col("topic_sensor").alias("sensor_id"), "measurement"))


def topic_filter(spark: SparkSession, data_dir: str, patterns: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS) -> DataFrame:
    """Messages whose topic matches a subscription pattern."""
    return tm.topic_filter(_telemetry(spark, data_dir), patterns).select("message_id", "topic", "received_at")


def decoder_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message routed to its sensor type's decoder, with the outcome."""
    return tm.route_summary(tm.decode_readings(_telemetry(spark, data_dir)))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter table of messages that no decoder takes or whose decoder rejects them."""
    return tm.rejected(tm.decode_readings(_telemetry(spark, data_dir)))


def _core_measurements(telemetry: DataFrame) -> DataFrame:
    return tm.explode_measurements(tm.decode_readings(telemetry))


def range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded values of every message with a boolean out-of-range flag."""
    return (tm.range_flags(_core_measurements(_telemetry(spark, data_dir)))
            .select("message_id", "received_at", "sensor_type", "sensor_id", "parameter", "value", "out_of_range"))


def regulatory_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """BOD, COD and TSS values with whether they exceed the discharge limit."""
    return (tm.regulatory_flags(decode_water_quality(spark, data_dir))
            .select("message_id", "received_at", "sensor_id", "parameter", "value", "exceeds"))


def ingest_messages(telemetry: DataFrame, subscriptions: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS,
                    registry: tm.DecoderRegistry | None = None) -> tuple[DataFrame, DataFrame]:
    """(measurements, dead letters) of the messages matching the subscriptions."""
    readings = tm.decode_readings(tm.topic_filter(telemetry, subscriptions), registry)
    measurements = tm.explode_measurements(readings).select(*tm.INGEST_COLUMNS)
    return measurements, tm.rejected(readings)


INGEST_ROWS_SCHEMA = ("message_id bigint, topic string, received_at timestamp, site_id string, sensor_type string, "
                      "sensor_id string, ts timestamp, parameter string, value double, unit string, flag string, "
                      "payload binary, reason string, kind string")


def read_ingest_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(measurements, dead letters) of an ingest output folder written by :func:`write_ingest_tables`."""
    rows = spark.read.schema(INGEST_ROWS_SCHEMA).parquet(path)
    measurements = rows.filter(F.col("kind") == tm.MEASUREMENT_KIND).select(*tm.INGEST_COLUMNS)
    dead = rows.filter(F.col("kind") == tm.DEAD_LETTER_KIND).select("message_id", "topic", "payload", "received_at",
                                                                   "reason")
    return measurements, dead


def write_ingest_tables(readings: DataFrame, path: str) -> None:
    """Writes measurements and dead letters of decoded readings as the two ``kind`` partitions of ``path``."""
    tm.ingest_rows(readings).write.mode("overwrite").partitionBy("kind").parquet(path)


def telemetry_ingest_tables(spark: SparkSession, data_dir: str,
                            subscriptions: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS) -> tuple[DataFrame, DataFrame]:
    """Decode the subscribed messages once and write measurements and dead letters.

    One pass decodes every message and one write stores both tables, as the
    ``kind=measurement`` and ``kind=dead_letter`` partitions of the output
    folder; the returned DataFrames read those partitions back.
    """
    telemetry = _telemetry(spark, data_dir)
    readings = tm.decode_readings(tm.topic_filter(telemetry, subscriptions))
    out = f"{output_dir(spark, 'telemetry_ingest')}/tables"
    write_ingest_tables(readings, out)
    return read_ingest_tables(spark, out)


def telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, flagged measurements of the subscribed messages (dead letters written beside them)."""
    return telemetry_ingest_tables(spark, data_dir)[0]


def telemetry_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of the subscribed messages, not written out (for jobs that build on them)."""
    return ingest_messages(_telemetry(spark, data_dir))[0]


def sensor_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of all five decoders stacked by column name."""
    telemetry = _telemetry(spark, data_dir)
    parts = []
    for sensor_type in ("water_quality", "soil", "microclimate", "weather_station"):
        parts.append(tm.decode_sensor_type(telemetry, sensor_type).withColumn("sensor_type", F.lit(sensor_type)))
    parts.append(water_level_measurements(telemetry, _sites(spark, data_dir)).drop("site_id")
                 .withColumn("sensor_type", F.lit("water_level")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("message_id", "received_at", "sensor_type", "sensor_id", "ts", "parameter", "value", "unit", "flag")


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published message once: its earliest delivery and how often it was delivered."""
    return tm.dedup_deliveries(_telemetry(spark, data_dir))


def reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings per sensor type and sensor."""
    return tm.reading_counts(decoder_route(spark, data_dir))


def timestamp_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each decoded reading: its time text, the UTC time and where that time came from."""
    return tm.timestamp_sources(_telemetry(spark, data_dir))


def sensor_battery(spark: SparkSession, data_dir: str, low_volts: float = 3.3,
                   subscriptions: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS) -> DataFrame:
    """Per subscribed sensor and UTC day: readings, battery voltages reported and whether it ran low."""
    readings = tm.decode_readings(tm.topic_filter(_telemetry(spark, data_dir), subscriptions),
                                  extra_fields=["battery_v"])
    return tm.battery_report(readings, low_volts)


def custom_decoder(spark: SparkSession, data_dir: str, registry: tm.DecoderRegistry | None = None,
                   sensor_type: str = "noise") -> DataFrame:
    """Messages of a user-registered sensor type decoded with its specification given as data.

    By default a sound level meter type ``noise`` is registered with
    ``level_db`` 0-140 dB and then registered again with 0-120 dB; the second
    registration replaces the first.
    """
    if registry is None:
        registry = tm.DecoderRegistry()
        registry.register("noise", [("level_db", 0.0, 140.0, "dB")])
        registry.register("noise", [("level_db", 0.0, 120.0, "dB")])
    return tm.decode_sensor_type(_telemetry(spark, data_dir), sensor_type, registry)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

TOPIC_PARSE_SQL = """
SELECT message_id, received_at, topic,
       string_split(topic, '/')[2] AS site_id,
       coalesce(string_split(topic, '/')[3], 'unknown') AS sensor_type,
       coalesce(string_split(topic, '/')[4], 'unknown') AS sensor_id,
       string_split(topic, '/')[5] AS measurement
FROM telemetry
"""

TOPIC_FILTER_SQL = """
SELECT message_id, topic, received_at FROM telemetry
WHERE regexp_matches(topic, '^nbs/[^/]*/water_quality(/.*)?$')
   OR regexp_matches(topic, '^nbs/[^/]*/soil(/.*)?$')
   OR regexp_matches(topic, '^nbs/[^/]*/microclimate(/.*)?$')
"""

TELEMETRY_DEDUP_SQL = """
SELECT message_id, arg_min(topic, received_at) AS topic, arg_min(payload, received_at) AS payload,
       min(received_at) AS received_at, count(*)::INTEGER AS n_deliveries
FROM telemetry GROUP BY message_id
"""
