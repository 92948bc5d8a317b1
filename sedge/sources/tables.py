"""Reading the monitoring tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sedge.session import prepare

TABLES = ("telemetry", "uplinks", "scene_items", "scene_files", "band_cells", "stations", "sites", "datasets")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))
