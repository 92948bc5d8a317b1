"""From a folder of field logger exports to hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.functions.times import parse_iso_utc
from sedge.plans.timeseries import harmonise
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.loggers import logger_values
from sedge.sources.tables import read_table


def read_logger_folder(files: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(measurements, quarantine)`` of a folder's ``files(path, content)``; every file is parsed once.

    Only ``.json`` and ``.jsonl`` files count.  The parsed values and the quarantine table are written under ``out``; the
    quarantine lists every file that can't be read with its ``path`` and the ``reason``, and none of its records are used.
    """
    exports = files.filter(F.endswith("path", F.lit(".json")) | F.endswith("path", F.lit(".jsonl")))
    parsed = write_and_read(logger_values(exports), f"{out}/values")
    unreadable = parsed.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    quarantine = write_and_read(unreadable, f"{out}/quarantine")
    # Loggers come without a specification, so nothing is known to be out of range.
    measurements = parsed.filter(F.col("error").isNull()).select(
        "sensor_id", "parameter", parse_iso_utc(F.col("time")).alias("ts"), "value", F.lit(None).cast("string").alias("flag"))
    return measurements, quarantine


def sensor_folder_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Gap-filled hourly series of every logger in the folder; unreadable files are listed under ``out``."""
    files = read_table(spark, data_dir, "sensor_files")
    return harmonise(read_logger_folder(files, out or output_dir(spark, "logger_folder"))[0])
