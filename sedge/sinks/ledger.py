"""The append-only ingest ledger.

Every ingest job appends its records to one table partitioned by
``source_type``.  Each append carries a fresh ``run_id``, so a job can read
back exactly the rows it wrote while earlier rows stay untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["source_id", "source_type", "title", "ts", "bbox", "crs", "local_path", "format",
                  "quality_flags", "metadata", "checksum"]
LEDGER_SCHEMA = ("source_id string, source_type string, title string, ts timestamp, bbox array<double>, "
                 "crs string, local_path string, format string, quality_flags string, metadata string, "
                 "checksum string, run_id string")


def to_ledger_rows(records: DataFrame) -> DataFrame:
    """Records with every ledger column, absent ones null, in ledger order."""
    types = dict(part.strip().split(" ", 1) for part in LEDGER_SCHEMA.split(", ") if not part.startswith("run_id"))
    cols = [F.col(c).cast(types[c]) if c in records.columns else F.lit(None).cast(types[c]).alias(c)
            for c in LEDGER_COLUMNS]
    return records.select(*cols)


def append_to_ledger(records: DataFrame, path: str) -> DataFrame:
    """Appends records to the ledger at ``path`` and returns the rows of this append as written."""
    run_id = uuid.uuid4().hex
    rows = to_ledger_rows(records).withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").partitionBy("source_type").parquet(path)
    written = records.sparkSession.read.schema(LEDGER_SCHEMA).parquet(path)
    return written.filter(F.col("run_id") == run_id).select(*LEDGER_COLUMNS)


def read_ledger(spark, path: str) -> DataFrame:
    """The whole ledger."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)
