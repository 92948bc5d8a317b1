"""Provenance jobs: reading records, Dublin Core records, output catalogue and the shared ingest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.operators import catalog as C
from sedge.operators import provenance as PV
from sedge.operators import telemetry as tm
from sedge.plans import catalog as cp
from sedge.plans import lorawan as lp
from sedge.plans import telemetry as tp
from sedge.session import ledger_path, output_dir
from sedge.sinks.ledger import LEDGER_COLUMNS, append_to_ledger
from sedge.sources.tables import read_table

DEFAULT_AS_OF = "2025-06-03T00:00:00Z"


def reading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ingest ledger record per decoded reading of the mixed feed."""
    return PV.reading_records(tm.decode_readings(read_table(spark, data_dir, "telemetry")))


def dublin_core(spark: SparkSession, data_dir: str, default_publisher: str = "",
                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A Dublin Core metadata record for every described dataset."""
    return PV.dublin_core(read_table(spark, data_dir, "datasets"), default_publisher,
                          F.to_timestamp(F.lit(as_of)))


def output_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: spatial and time extent of its sensor and scene outputs, also written as JSON items."""
    sites = read_table(spark, data_dir, "sites")
    pairs = C.aoi_pairs(cp.catalogue(spark, data_dir), sites).select("site_id", "scene_id", "acquired_at")
    extents = PV.site_extents(sites, tp.telemetry_measurements(spark, data_dir), pairs)
    out = output_dir(spark, "output_catalog")
    extents.write.mode("overwrite").parquet(f"{out}/extents")
    written = spark.read.parquet(f"{out}/extents")
    items = PV.catalogue_items(written).select("item", "site_id")
    items.write.mode("overwrite").partitionBy("site_id").text(f"{out}/items")
    return written.select("site_id", "bbox", "n_sensors", "first_ts", "last_ts", "n_scenes", "first_scene",
                          "last_scene")


def ledger_records(spark: SparkSession, data_dir: str, as_of: str = lp.DEFAULT_AS_OF) -> DataFrame:
    """Scene, reading and device records as ledger rows, matched by column name."""
    scenes = cp.scene_records(spark, data_dir)
    readings = reading_records(spark, data_dir).drop("message_id")
    devices = lp.device_records(spark, data_dir, as_of)
    return (scenes.unionByName(readings, allowMissingColumns=True)
            .unionByName(devices, allowMissingColumns=True)
            .select(*LEDGER_COLUMNS))


def ingest_ledger(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Appends every source's ingest records to one ledger partitioned by source type.

    Returns the rows of this append; earlier appends stay untouched.
    """
    return append_to_ledger(ledger_records(spark, data_dir), path or ledger_path(spark))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

DUBLIN_CORE_SQL = """
SELECT dataset_id, title, coalesce(creators, []::VARCHAR[]) AS creator, coalesce(description, '') AS description,
       subjects AS subject, coalesce(publisher, '') AS publisher, coalesce(issued, '2025-06-03') AS date,
       coalesce(resource_type, 'Dataset') AS type, coalesce(format, 'application/x-zarr') AS format,
       coalesce(identifier, '') AS identifier, coalesce(rights, 'CC-BY 4.0') AS rights, 'en' AS language,
       CASE WHEN coverage_spatial <> '' THEN coverage_spatial END AS coverage_spatial,
       CASE WHEN strpos(coverage_temporal, '/') > 0 THEN substr(coverage_temporal, 1, strpos(coverage_temporal, '/') - 1)
            ELSE coverage_temporal END AS coverage_start,
       CASE WHEN strpos(coverage_temporal, '/') > 0 THEN substr(coverage_temporal, strpos(coverage_temporal, '/') + 1)
            END AS coverage_end,
       CASE WHEN relation IS NOT NULL AND relation <> '' THEN [relation] END AS relation
FROM datasets
"""
