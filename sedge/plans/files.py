"""Jobs that write or fetch files: GeoTIFF tiles, the Zarr store and scene asset downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.operators import catalog as C
from sedge.plans import catalog as cp
from sedge.plans import raster as rp
from sedge.plans import timeseries as tsp
from sedge.plans import telemetry as tp
from sedge.session import output_dir
from sedge.sinks import files as sinks
from sedge.sinks.tables import write_and_read
from sedge.sources import files as sources
from sedge.sources.tables import read_table

PIXEL_VARIABLES = (*S.BANDS_10M, "ndvi", "ndwi", "evi")


def _once(status: DataFrame, name: str) -> DataFrame:
    """Runs a job that writes files now, and only now: later actions read the written status table."""
    return write_and_read(status, output_dir(status.sparkSession, name))


def safe_name(text: F.Column) -> F.Column:
    """A file-name-safe form of an id: other characters become '_' plus a short digest of the original."""
    cleaned = F.regexp_replace(text, "[^A-Za-z0-9_.-]", "_")
    digest = F.substring(F.sha2(text, 256), 1, 8)
    return (F.when(text.isNull(), F.lit("_null"))
            .when(cleaned == text, text)
            .otherwise(F.concat(cleaned, F.lit("-"), digest)))


def scene_grids(spark: SparkSession, data_dir: str, bands: Sequence[str] = S.BANDS_10M) -> DataFrame:
    """Per scene: the grid header (crs, origin, cell size, extent) of its readable 10 m band files."""
    files = rp.readable_files(spark, data_dir, bands)
    pick = F.struct("crs", "x0", "y0", "dx", "dy", "width", "height")
    return (files.groupBy("scene_id").agg(F.min_by(pick, F.col("band")).alias("_g"))
            .select("scene_id", "_g.*"))


def geotiff_sink(spark: SparkSession, data_dir: str, out: str | None = None, tile: int = 256) -> DataFrame:
    """Writes the cloud-masked 10 m bands and the indices of every scene as GeoTIFF tiles.

    One file per scene, variable and tile; returns one row per file with its
    size and SHA-256 digest.
    """
    out = out or f"{output_dir(spark, 'geotiff_sink')}/tiles"
    pixels = rp.monitored_pixels(spark, data_dir).join(scene_grids(spark, data_dir).drop("width", "height"),
                                                       "scene_id")
    return _once(sinks.geotiff_tiles(pixels, out, PIXEL_VARIABLES, tile), "geotiff_status")


def zarr_sink(spark: SparkSession, data_dir: str, store: str | None = None, chunk: int = 256) -> DataFrame:
    """Writes the harmonised pixels and hourly series as one Zarr store; returns one row per file written.

    Arrays: ``pixels/<scene>/<variable>`` over (row, column) of the scene's
    10 m grid, and ``series/<sensor>/<parameter>`` over one row and the hours
    since the series' first bin.  Every run writes a complete new version of
    the store and then makes it the valid one (see
    :func:`sedge.sinks.files.current_version`); earlier versions stay on disk
    until their owner removes them.
    """
    store = store or f"{output_dir(spark, 'zarr_sink')}/store"
    pixels = rp.monitored_pixels(spark, data_dir)
    grids = scene_grids(spark, data_dir)
    pixel_cells = pixels.withColumn("array", F.concat_ws("/", F.lit("pixels"), safe_name(F.col("scene_id"))))
    pixel_shapes = (grids.select("scene_id", "height", "width")
                    .withColumn("variable", F.explode(F.array(*[F.lit(v) for v in PIXEL_VARIABLES])))
                    .select(F.concat_ws("/", F.lit("pixels"), safe_name(F.col("scene_id")), "variable").alias("array"),
                            F.col("height").alias("n_rows"), F.col("width").alias("n_cols")))
    # Cells, first bins and shapes all come from the series, so they are written once instead of decoding all messages for each.
    series = write_and_read(tsp.harmonise(tp.telemetry_measurements(spark, data_dir)), output_dir(spark, "zarr_series"))
    key = F.concat_ws("/", F.lit("series"), safe_name(F.col("sensor_id")), safe_name(F.col("parameter")))
    starts = series.groupBy("sensor_id", "parameter").agg(F.min("bin_start").alias("_t0"),
                                                          F.max("bin_start").alias("_t1"))
    hours = lambda t: ((F.unix_micros(t) - F.unix_micros("_t0")) / F.lit(3_600_000_000)).cast("long")
    first_bins = starts.select(F.col("sensor_id").alias("_sid"), F.col("parameter").alias("_par"), "_t0")
    series_cells = (series.join(first_bins, F.col("sensor_id").eqNullSafe(F.col("_sid"))
                                & (F.col("parameter") == F.col("_par")))
                    .select(key.alias("array"), F.lit(0).alias("iy"), hours(F.col("bin_start")).alias("ix"),
                            F.col("value")))
    series_shapes = starts.select(key.alias("array"), F.lit(1).alias("n_rows"),
                                  (hours(F.col("_t1")) + 1).alias("n_cols"))
    version = sinks.new_version(store)
    # A series has a single row, and so have its chunks: square ones would be padding for the most part.
    written = _once(sinks.zarr_arrays(pixel_cells, version, "array", "iy", "ix", PIXEL_VARIABLES, pixel_shapes, chunk)
                    .unionByName(sinks.zarr_arrays(series_cells, version, "array", "iy", "ix", "value", series_shapes, (1, chunk))),
                    "zarr_status")
    sinks.publish(version)
    return written


def asset_fetch(spark: SparkSession, data_dir: str, dest_root: str | None = None,
                schemes: Sequence[str] = ("file",)) -> DataFrame:
    """Copies every pending asset of the catalogue into the download folder; one status row per asset.

    Pending assets are the manifest entries without a file in the listing.
    Only the given URL schemes are fetched; the rest are reported as skipped.
    """
    dest_root = dest_root or f"{output_dir(spark, 'asset_fetch')}/download"
    pending = C.assets_pending(C.asset_manifest(cp.catalogue(spark, data_dir)),
                               read_table(spark, data_dir, "scene_files"))
    return _once(sources.fetch_assets(pending, dest_root, schemes), "fetch_status")
