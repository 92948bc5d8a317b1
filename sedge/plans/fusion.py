"""Jobs that relate sensor series to imagery at the sensors' locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.operators.fusion import asof_latest
from sedge.plans import catalog as cp
from sedge.plans import raster as rp
from sedge.plans import timeseries as tsp
from sedge.sources.tables import read_table


def scene_asof_join(spark: SparkSession, data_dir: str, tolerance: str = "10 days") -> DataFrame:
    """Hourly BOD of each station beside the latest cloud-free NDVI at its pixel, at or before the hour.

    The observation must be no older than ``tolerance``; ties in acquisition
    time go to the greatest scene id.
    """
    stations = read_table(spark, data_dir, "stations").select("sensor_id")
    bod = (tsp.hourly_bod_exceedance(spark, data_dir)
           .join(stations, "sensor_id", "left_semi")
           .select("sensor_id", "bin_start", "bod"))
    acquired = cp.catalogue(spark, data_dir).select("scene_id", "acquired_at")
    views = (rp.point_to_raster(spark, data_dir)
             .filter((F.col("masked") == F.lit(False)) & F.col("ndvi").isNotNull())
             .join(acquired, "scene_id")
             .filter(F.col("acquired_at").isNotNull())
             .select("sensor_id", "scene_id", "acquired_at", "ndvi"))
    joined = asof_latest(bod, views, "sensor_id", "bin_start", "acquired_at", ["ndvi"], "scene_id", tolerance)
    return joined.select("sensor_id", "bin_start", "bod", "ndvi", "scene_id", "acquired_at")


ALIGN_COLUMNS = ["kind", "scene_id", "band", "crs", "iy", "ix", "x", "y", "sensor_id", "parameter", "bin_start",
                 "value", "n_readings", "filled"]


def align(spark: SparkSession, data_dir: str, target_crs: str = "EPSG:3035", step: str = "1 hour",
          limit: int = 6) -> DataFrame:
    """Raster cells warped to ``target_crs`` beside sensor series resampled to ``step``, in one table.

    ``kind`` is ``raster`` for a warped band cell (scene, band, target grid
    position and centre) and ``series`` for a bin of a gap-filled sensor
    series; columns of the other kind are null.  The two share no dimension,
    so they are stacked rather than joined; :func:`scene_asof_join` relates
    them at station locations.
    """
    from sedge.plans import telemetry as tp

    cells = rp.raster_reproject(spark, data_dir, target_crs).select(
        F.lit("raster").alias("kind"), "scene_id", "band", "crs", "iy", "ix", "x", "y", "value")
    series = tsp.harmonise(tp.telemetry_measurements(spark, data_dir), step, limit).select(
        F.lit("series").alias("kind"), "sensor_id", "parameter", "bin_start", "value", "n_readings", "filled")
    return cells.unionByName(series, allowMissingColumns=True).select(*ALIGN_COLUMNS)
