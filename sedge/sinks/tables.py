"""Writing result tables and reading them back.

Writing a result and returning the written copy cuts the lineage, so a later
action does not recompute the job, and a lost executor only costs the tasks of
the stage it was running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table with the original column order."""
    write_parquet(df, path, partition_by, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
