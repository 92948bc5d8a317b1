"""Provenance operators: reading ledger records, Dublin Core records and catalogue extents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions import geometry as G
from sedge.operators.telemetry import DECODED

# Defaults of a Dublin Core record when the description leaves a field empty.
DC_TYPE = "Dataset"
DC_FORMAT = "application/x-zarr"
DC_RIGHTS = "CC-BY 4.0"
DC_LANGUAGE = "en"


def reading_records(readings: DataFrame) -> DataFrame:
    """One ledger record per decoded reading (rows of :func:`sedge.operators.telemetry.decode_readings`)."""
    decoded = readings.filter(F.col("outcome") == DECODED)
    source = F.coalesce(F.col("reading_sensor_id"), F.lit("unknown"))
    flagged = F.filter("measurements", lambda m: m["flag"].isNotNull())
    flags = F.map_from_entries(F.transform(flagged, lambda m: F.struct(m["parameter"], m["flag"])))
    values = F.map_from_entries(F.transform(
        "measurements", lambda m: F.struct(m["parameter"], F.struct(m["value"].alias("value"), m["unit"].alias("unit")))))
    return decoded.select(
        "message_id",
        source.alias("source_id"),
        F.lit("mqtt").alias("source_type"),
        F.concat(F.lit("MQTT sensor reading: "), source).alias("title"),
        F.col("reading_ts").alias("ts"),
        F.lit(S.RECORD_CRS).alias("crs"),
        F.lit("JSON").alias("format"),
        F.to_json(flags).alias("quality_flags"),
        F.to_json(F.struct(F.col("topic"), values.alias("measurements"))).alias("metadata"),
        F.lit(None).cast("string").alias("local_path"),
    )


def dublin_core(datasets: DataFrame, default_publisher: str, as_of_date: Column) -> DataFrame:
    """A Dublin Core record per described dataset, with the documented defaults for empty fields."""
    temporal = F.col("coverage_temporal")
    parts = F.split(temporal, "/", 2)
    relation = F.col("relation")
    spatial = F.col("coverage_spatial")
    return datasets.select(
        "dataset_id", "title",
        F.coalesce(F.col("creators"), F.array().cast("array<string>")).alias("creator"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.col("subjects").alias("subject"),
        F.coalesce(F.col("publisher"), F.lit(default_publisher)).alias("publisher"),
        F.coalesce(F.col("issued"), F.date_format(as_of_date, "yyyy-MM-dd")).alias("date"),
        F.coalesce(F.col("resource_type"), F.lit(DC_TYPE)).alias("type"),
        F.coalesce(F.col("format"), F.lit(DC_FORMAT)).alias("format"),
        F.coalesce(F.col("identifier"), F.lit("")).alias("identifier"),
        F.coalesce(F.col("rights"), F.lit(DC_RIGHTS)).alias("rights"),
        F.lit(DC_LANGUAGE).alias("language"),
        F.when(spatial != "", spatial).alias("coverage_spatial"),
        F.get(parts, 0).alias("coverage_start"),
        F.get(parts, 1).alias("coverage_end"),
        F.when(relation.isNotNull() & (relation != ""), F.array(relation)).alias("relation"),
    )


def site_extents(sites: DataFrame, measurements: DataFrame, scene_pairs: DataFrame) -> DataFrame:
    """Per site: area bounding box, sensors and time span of its measurements, and its scenes' time span.

    Both inputs are reduced by site with map-side aggregation before the
    joins, so the joins only see one row per site.
    """
    sensors = (measurements.filter(F.col("ts").isNotNull())
               .groupBy("site_id")
               .agg(F.countDistinct("sensor_id").alias("n_sensors"), F.min("ts").alias("first_ts"),
                    F.max("ts").alias("last_ts")))
    scenes = (scene_pairs.groupBy("site_id")
              .agg(F.countDistinct("scene_id").alias("n_scenes"), F.min("acquired_at").alias("first_scene"),
                   F.max("acquired_at").alias("last_scene")))
    base = sites.select("site_id", G.ring_bbox(G.first_ring(F.col("aoi"))).alias("bbox"))
    return (base.join(sensors, "site_id", "left").join(scenes, "site_id", "left")
            .select("site_id", "bbox",
                    F.coalesce(F.col("n_sensors"), F.lit(0)).cast("long").alias("n_sensors"),
                    "first_ts", "last_ts",
                    F.coalesce(F.col("n_scenes"), F.lit(0)).cast("long").alias("n_scenes"),
                    "first_scene", "last_scene"))


def catalogue_items(extents: DataFrame) -> DataFrame:
    """STAC-like catalogue items (JSON text) from site extents."""
    item = F.struct(
        F.lit("Feature").alias("type"),
        F.col("site_id").alias("id"),
        F.col("bbox"),
        F.struct(
            F.col("n_sensors"), F.col("n_scenes"),
            F.array(F.least("first_ts", "first_scene"), F.greatest("last_ts", "last_scene")).alias("interval"),
        ).alias("properties"),
    )
    return extents.select("site_id", F.to_json(item).alias("item"))
