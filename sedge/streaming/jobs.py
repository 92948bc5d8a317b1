"""Structured Streaming jobs over a message table: continuous decode, drain-on-call and hourly means.

Sources are any file folder (or file) of messages with the telemetry schema,
read with ``readStream``; new files appended to the folder are picked up by
the next micro-batch.  The sink is one Parquet folder partitioned by
micro-batch id and ``kind`` (measurement or dead letter).  A micro-batch
overwrites only its own ``batch_id=N`` folder, so when a restarted query replays a
batch that was not committed to its checkpoint, the replay replaces that
batch's output instead of adding to it: every row lands exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sedge import specs as S
from sedge.operators import telemetry as tm
from sedge.operators import timeseries as ts
from sedge.plans import telemetry as tp
from sedge.session import output_dir, prepare, settings, shared_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import table_path

MESSAGE_SCHEMA = "message_id bigint, topic string, payload binary, received_at timestamp"
STAGED_COLUMNS = ["message_id", "topic", "received_at", "site_id", "sensor_type", "outcome",
                  "reading_sensor_id", "reading_ts", "measurements", "payload"]


# Keeps large states on the executors' disks, where the default store would hold every row as objects in their memory.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Messages of a folder (or file) of Parquet files, read as a stream."""
    prepare(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    size = _file_size(spark, source) if source.rstrip("/").endswith(".parquet") else None
    if size is None:
        return reader.parquet(source)
    # a single file: watch its folder for that name
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _file_size(spark: SparkSession, path: str) -> int | None:
    """Size in bytes of ``path`` when it is a single file, else None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    return int(status.getLen()) if status.isFile() else None


def _staged(messages: DataFrame, subscriptions: Iterable[str]) -> DataFrame:
    """Decoded readings of the subscribed messages; payloads kept only for rejected ones."""
    readings = tm.decode_readings(tm.topic_filter(messages, subscriptions))
    return readings.select(*STAGED_COLUMNS[:-1],
                           F.when(F.col("outcome") != tm.DECODED, F.col("payload")).alias("payload"))


def _batch_writer(out: str):
    """foreachBatch function writing one micro-batch's measurements and dead letters idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (tm.ingest_rows(batch).write.mode("overwrite").partitionBy("kind")
         .parquet(f"{out}/rows/batch_id={batch_id}"))

    return write


MEASUREMENT_SCHEMA = ("message_id bigint, received_at timestamp, site_id string, sensor_type string, "
                      "sensor_id string, ts timestamp, parameter string, value double, unit string, flag string, "
                      "batch_id bigint")
ROWS_SCHEMA = ("message_id bigint, topic string, received_at timestamp, site_id string, sensor_type string, "
               "sensor_id string, ts timestamp, parameter string, value double, unit string, flag string, "
               "payload binary, reason string, kind string, batch_id bigint")


def start_decode(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 subscriptions: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS):
    """Starts the decode stream writing under ``out``; returns the running query."""
    writer = (_staged(messages, subscriptions).writeStream
              .foreachBatch(_batch_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_measurements(spark: SparkSession, out: str, batch_ids: Iterable[int] | None = None) -> DataFrame:
    """Measurements written by a decode stream, optionally of some micro-batches only."""
    df = spark.read.schema(ROWS_SCHEMA).parquet(f"{out}/rows").filter(F.col("kind") == tm.MEASUREMENT_KIND)
    if batch_ids is not None:
        df = df.filter(F.col("batch_id").isin(list(batch_ids)))
    return df.select(*tm.INGEST_COLUMNS)


def read_dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """Dead letters written by a decode stream."""
    return (spark.read.schema(ROWS_SCHEMA).parquet(f"{out}/rows").filter(F.col("kind") == tm.DEAD_LETTER_KIND)
            .select("message_id", "topic", "payload", "received_at", "reason"))


def stream_decode(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decodes the telemetry table read as a stream until all rows are in, then returns the measurements.

    Measurements and dead letters are appended to file sinks under ``out``
    with a checkpoint beside them; running again with the same ``out``
    resumes from the checkpoint and processes only new files.
    """
    out = out or output_dir(spark, "stream_decode")
    query = start_decode(message_stream(spark, table_path(data_dir, "telemetry")), out, f"{out}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _empty_if_missing(spark, out, lambda: read_measurements(spark, out))


def _empty_if_missing(spark: SparkSession, out: str, read) -> DataFrame:
    try:
        return read()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        cols = [c for c in MEASUREMENT_SCHEMA.split(", ") if not c.startswith("batch_id")]
        return spark.createDataFrame([], ", ".join(cols))


def drain_state_dir(spark: SparkSession, source: str) -> str:
    """Where drain progress of ``source`` is kept unless the caller names a folder.

    The session setting ``sedge.state.dir`` names a lasting folder, shared by all applications that drain the source
    in turn.  Without it every application keeps its own progress and starts from the first row.
    """
    lasting = spark.conf.get("sedge.state.dir", None)
    owner = "" if lasting else spark.sparkContext.applicationId
    key = hashlib.sha256(f"{source}|{owner}".encode()).hexdigest()[:16]
    return f"{(lasting or shared_dir(spark)).rstrip('/')}/sedge-drain/{key}"


def _batches(spark: SparkSession, folder: str) -> set[int]:
    """The micro-batches recorded in a table with a ``batch_id`` column; none if there is no table yet."""
    try:
        return {r.batch_id for r in spark.read.schema("batch_id bigint").parquet(folder).select("batch_id").distinct().collect()}
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return set()


def drain(spark: SparkSession, source: str, state_dir: str | None = None,
          subscriptions: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS) -> DataFrame:
    """Decodes every message added to ``source`` since the previous call, once, and stops.

    Progress lives under ``state_dir``: the stream's checkpoint, its output, and a record of the micro-batches that were
    handed over.  A batch is recorded when a call returns it, so what a failed call had already decoded comes with the
    next one, whichever application makes it.
    """
    state = state_dir or drain_state_dir(spark, source)
    out, record = f"{state}/output", f"{state}/handed_over"
    query = start_decode(message_stream(spark, source), out, f"{state}/_checkpoint", True, subscriptions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    new = sorted(_batches(spark, f"{out}/rows") - _batches(spark, record))
    if not new:
        return spark.createDataFrame([], ", ".join(c for c in MEASUREMENT_SCHEMA.split(", ")
                                                  if not c.startswith("batch_id")))
    rows = read_measurements(spark, out, new)
    spark.createDataFrame([(b,) for b in new], "batch_id bigint").coalesce(1).write.mode("append").parquet(record)
    return rows


def stream_drain(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Measurements of every telemetry row added since the previous call."""
    return drain(spark, table_path(data_dir, "telemetry"), state_dir)


RESAMPLE_SCHEMA = "sensor_id string, parameter string, window_start timestamp, mean double, n bigint"


def hourly_means_stream(messages: DataFrame, retention: str = "2 hours",
                        subscriptions: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS) -> DataFrame:
    """Streaming hourly means per (sensor_id, parameter) on event time, in append mode.

    Redeliveries are dropped per ``message_id`` while within the watermark
    (``retention`` behind the greatest event time seen); rows older than the
    watermark may be dropped as late, and a window is emitted once the
    watermark passes its end.
    """
    readings = tm.decode_readings(tm.topic_filter(messages, subscriptions))
    decoded = readings.filter(F.col("outcome") == tm.DECODED)
    values = ts.usable_values(tm.explode_measurements(decoded))
    return (values.withWatermark("ts", retention)
            .dropDuplicatesWithinWatermark(["message_id", "parameter"])
            .groupBy("sensor_id", "parameter", F.window("ts", "1 hour").alias("w"))
            .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"))
            .select("sensor_id", "parameter", F.col("w.start").alias("window_start"), "mean", "n"))


def open_windows(spark: SparkSession, checkpoint: str, buffers: str = "sum:double,n_values:bigint,n:bigint") -> DataFrame:
    """Windows still held in the aggregation state of a stopped hourly-means stream, as result rows.

    Reads the query's checkpoint with Spark's state data source; ``buffers``
    names what the state keeps per window: the running sum, the count behind
    the mean and, where they differ, the row count.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r["operatorId"] for r in meta.filter(F.col("operatorName") == "stateStoreSave").collect()]
    if not ops:
        return spark.createDataFrame([], RESAMPLE_SCHEMA)
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    value = F.col("value").cast(f"struct<{buffers}>")
    values = value["n_values"] if "n_values" in buffers else value["n"]
    return state.select(F.col("key.sensor_id").alias("sensor_id"), F.col("key.parameter").alias("parameter"),
                        F.col("key.window.start").alias("window_start"),
                        (value["sum"] / values).alias("mean"), value["n"].alias("n"))


def stream_resample(spark: SparkSession, data_dir: str, retention: str = "2 hours",
                    out: str | None = None, flush_on_end: bool = True) -> DataFrame:
    """Hourly means over the telemetry stream with a retention watermark, written in append mode.

    The stream emits a window once the watermark passes its end.  When the
    run ends (available-now trigger) and ``flush_on_end`` is set, the windows
    the final watermark has not passed are read from the query's state and
    written beside the stream's output, so the result holds every window of
    the finite stream.  Leave it off for a stream that will be resumed later,
    which would then emit those windows itself.

    A micro-batch takes files up to a size, not one file each: every batch opens and commits all state partitions, so the
    number of batches must follow the amount of data, however many files it comes in.
    """
    out = out or output_dir(spark, "stream_resample")
    checkpoint = f"{out}/_checkpoint"
    messages = message_stream(spark, table_path(data_dir, "telemetry"), max_bytes_per_trigger=256 << 20)
    with settings(spark, DISK_STATE):
        query = (hourly_means_stream(messages, retention)
                 .writeStream.format("parquet").outputMode("append")
                 .option("path", f"{out}/windows").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    emitted = spark.read.schema(RESAMPLE_SCHEMA).parquet(f"{out}/windows")
    if not flush_on_end:
        return emitted
    open_windows(spark, checkpoint).write.mode("overwrite").parquet(f"{out}/flushed")
    return emitted.unionByName(spark.read.schema(RESAMPLE_SCHEMA).parquet(f"{out}/flushed"))


def land_by_day(values: DataFrame, out: str) -> str:
    """Measurements as one file per UTC day of arrival, in order, in a new landing folder under ``out``.

    A day's rows are first summed up per sensor, parameter and hour.  A stream treats all rows of a window in one batch
    alike, so the sums with the latest ``ts`` behind them stand for the rows, and a day's file stays small.
    """
    spark = values.sparkSession
    hourly = (values.groupBy(F.to_date("received_at").alias("day"), "sensor_id", "parameter", F.date_trunc("hour", "ts").alias("hour"))
              .agg(F.max("ts").alias("ts"), F.sum("value").alias("total"), F.count("*").alias("n")).drop("hour"))
    sums = write_and_read(hourly.hint("rebalance", "day"), f"{out}/sums", ["day"])
    for (day,) in sums.select("day").distinct().orderBy("day").collect():
        # The file source takes files in the order in which they were written.
        sums.filter(F.col("day") == F.lit(day)).drop("day").coalesce(1).write.mode("append").parquet(f"{out}/landing")
    return f"{out}/landing"


def replayed_means(values: DataFrame, retention: str, out: str) -> DataFrame:
    """Hourly means of ``values`` replayed as a stream of daily batches, in order of arrival; late rows are dropped.

    A batch's watermark lies ``retention`` behind the greatest ``ts`` of all earlier batches.  A window closes at the end of
    the first batch whose watermark has reached the window's end.  What is open at the end of the replay counts too.
    """
    spark = values.sparkSession
    schema = "sensor_id string, parameter string, ts timestamp, total double, n bigint"
    if values.isEmpty():
        return spark.createDataFrame([], RESAMPLE_SCHEMA)
    days = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land_by_day(values, out))
    means = (days.withWatermark("ts", retention)
             .groupBy("sensor_id", "parameter", F.window("ts", "1 hour").alias("w"))
             .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
             .select("sensor_id", "parameter", F.col("w.start").alias("window_start"), (F.col("total") / F.col("n")).alias("mean"), "n"))
    # Every batch opens and commits the state of every partition, however little is in it.  The open hours of summed-up
    # series are few, so one partition per core holds them, and a day's batch takes about as long as its rows need.
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        query = (means.writeStream.format("parquet").outputMode("append").option("path", f"{out}/windows")
                 .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    still_open = write_and_read(open_windows(spark, f"{out}/_checkpoint", "sum:double,n:bigint"), f"{out}/open")
    return spark.read.schema(RESAMPLE_SCHEMA).parquet(f"{out}/windows").unionByName(still_open)


def stream_resample_replay(spark: SparkSession, data_dir: str, retention: str = "2 hours", out: str | None = None) -> DataFrame:
    """Hourly means per sensor and parameter as a live stream would have given them, day by day, without the late rows."""
    values = ts.usable_values(tp.telemetry_measurements(spark, data_dir))
    return replayed_means(values, retention, out or output_dir(spark, "stream_replay"))
