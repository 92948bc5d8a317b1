"""Imagery over a season: monthly composites, index series of the sites, open water, and features beside sensor data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.operators import observations as O
from sedge.operators import raster as R
from sedge.operators.fusion import asof_latest
from sedge.operators.surfaces import connected_surfaces
from sedge.plans import raster as rp
from sedge.plans import timeseries as tsp
from sedge.plans.catalog import catalogue
from sedge.sources.tables import read_table

# Sensor columns of the feature table: name -> (sensor type, parameter).
FEATURES = {**{p: ("water_quality", p) for p in ("bod", "cod", "tss", "nh4_n", "no3_n", "po4_p")},
            "vwc": ("soil", "vwc"), "air_temperature": ("microclimate", "temperature"), "precipitation": ("microclimate", "precipitation")}


def monthly_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cloud-free image a month: each pixel's median reflectance over the scenes that see it clearly."""
    dated = catalogue(spark, data_dir).filter(F.col("acquired_at").isNotNull()).select("scene_id", "acquired_at")
    files = rp.readable_files(spark, data_dir, S.BANDS_10M).join(dated, "scene_id")
    cells = R.located_cells(read_table(spark, data_dir, "band_cells"), files)
    pixels = O.observations(cells, rp.scene_classes(spark, data_dir), ["scene_id", "crs"]).join(dated, "scene_id")
    month = F.trunc(F.to_date("acquired_at"), "month")
    return (O.median_composite(pixels, month, "month")
            .select("crs", "x", "y", "month", "n_scenes", "n_clear", *S.BANDS_10M))


def site_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDVI, NDWI and EVI of each site's clear pixels in every scene that covers some of it."""
    inside = R.clip_to_polygons(read_table(spark, data_dir, "band_cells"), rp.readable_files(spark, data_dir, S.BANDS_10M),
                                read_table(spark, data_dir, "sites"))
    pixels = O.observations(inside, rp.scene_classes(spark, data_dir), ["site_id", "scene_id"])
    acquired = catalogue(spark, data_dir).select("scene_id", "acquired_at")
    return (O.area_indices(pixels).join(acquired, "scene_id", "left")
            .select("site_id", "scene_id", "acquired_at", "n_pixels", "n_clear", "ndvi", "ndwi", "evi"))


def site_feature_table(spark: SparkSession, data_dir: str, max_age_days: int = 10) -> DataFrame:
    """Daily means of each site's sensors beside its latest clear NDVI, as input for models of treatment performance."""
    stations = read_table(spark, data_dir, "stations").select("sensor_id", "site_id", "sensor_type")
    hourly = tsp.sensor_harmonise(spark, data_dir).filter(F.col("value").isNotNull()).join(stations, "sensor_id")
    mean = lambda kind, parameter: F.avg(F.when((F.col("sensor_type") == kind) & (F.col("parameter") == parameter), F.col("value")))
    days = (hourly.groupBy("site_id", F.to_date("bin_start").alias("day")).agg(*[mean(*source).alias(name) for name, source in FEATURES.items()])
            .filter(F.coalesce(*FEATURES).isNotNull())
            # The last instant of the day: a scene counts if it was taken before the day's end.
            .withColumn("until", F.timestamp_micros(F.unix_micros((F.date_add("day", 1)).cast("timestamp")) - 1)))
    scenes = (site_index_series(spark, data_dir).filter(F.col("ndvi").isNotNull() & F.col("acquired_at").isNotNull())
              .select("site_id", "scene_id", "acquired_at", "ndvi"))
    joined = asof_latest(days, scenes, "site_id", "until", "acquired_at", ["ndvi"], "scene_id", max_age_days * 86_400_000_000 - 1)
    return joined.select("site_id", "day", *FEATURES, "scene_id", "ndvi")


PIXEL_AREA = 100.0  # m2 of a 10 m pixel


def water_bodies(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Every connected surface of open water in each scene, with its area and position."""
    pixels = R.compute_indices(rp.masked_pixels(spark, data_dir), ["NDWI"])
    water = F.coalesce((F.col("ndwi") > threshold) & ~F.isnan("ndwi"), F.lit(False))
    bodies = connected_surfaces(pixels.select("scene_id", "iy", "ix", "x", "y", water.alias("chosen"), "masked"))
    return bodies.select("scene_id", "iy", "ix", "n_pixels", (F.col("n_pixels") * PIXEL_AREA).alias("area_m2"), "x", "y", "cut_off")
