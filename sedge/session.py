"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects.  Times are instants; the UTC session zone only
# matters for display and for parsing text without a zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Message decoding builds one wide projection of CASE expressions; inferring
    # constraints through it costs minutes of planning and prunes nothing here.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Session settings the jobs apply to a running session before planning.
JOB_CONF = {
    # The JVM only interprets methods of over 8,000 bytes.  Spark then splits the code of wide projections, such as the
    # decoding of messages, into methods that are compiled.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A key repeated in a JSON object keeps its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Applies the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside the block; the caller's own come back after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "sedge") -> SparkSession:
    """A local session configured the way the jobs expect (for tests and notebooks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("SEDGE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this is a distributed file system path visible to every
    executor.  Only when the setting is absent (a local session, as in tests)
    is a fresh local folder created and registered.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
        configured = tempfile.mkdtemp(prefix="sedge-checkpoint-")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return configured.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    root = spark.conf.get("sedge.output.dir", None) or f"{shared_dir(spark)}/sedge-output"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def ledger_path(spark: SparkSession) -> str:
    """The one ingest ledger that all jobs and runs under the same shared folder append to.

    Spark adds a folder of its own for each application to the checkpoint folder, so the configured
    one counts, or the parent of the application's.
    """
    root = spark.conf.get("sedge.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(root or shared_dir(spark).rpartition('/')[0]).rstrip('/')}/ingest-ledger"
