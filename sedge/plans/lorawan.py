"""LoRaWAN device jobs: status, uplink history files, frame validation and device ingest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions.times import MICROS_PER_HOUR, plus_micros
from sedge.operators import lorawan as L
from sedge.session import ledger_path, output_dir
from sedge.sinks.ledger import append_to_ledger
from sedge.sources.tables import read_table

# Reporting time used when a job is run without one, so that reruns agree.
DEFAULT_AS_OF = "2025-04-15T00:00:00Z"
HISTORY_HOURS = 24

UPLINK_SCHEMA = ("dev_eui string, received_at timestamp, ts timestamp, f_cnt bigint, f_port int, "
                 "gateway_id string, rssi double, snr double, spreading_factor int, crc_ok boolean, "
                 "frm_payload string")
# Microsecond timestamps survive the JSON round trip only with an explicit pattern.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _window_bounds(as_of: str, since: str | None):
    until = F.to_timestamp(F.lit(as_of))
    start = F.to_timestamp(F.lit(since)) if since else plus_micros(until, -HISTORY_HOURS * MICROS_PER_HOUR)
    return start, until


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.registered_devices(read_table(spark, data_dir, "stations"))


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: last seen, latest signal, uplink and frame counts, and whether it is registered."""
    return L.device_status(read_table(spark, data_dir, "uplinks"), devices(spark, data_dir))


def write_history(window: DataFrame, path: str) -> DataFrame:
    """Writes uplinks as one JSON-lines folder per device and returns the rows as written."""
    (window.write.mode("overwrite").partitionBy("dev_eui")
     .option("timestampFormat", JSON_TIME_FORMAT).json(path))
    written = (window.sparkSession.read.schema(UPLINK_SCHEMA)
               .option("timestampFormat", JSON_TIME_FORMAT).json(path))
    return written.select(*L.UPLINK_COLUMNS)


def uplink_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   since: str | None = None) -> DataFrame:
    """Registered devices' uplinks in ``[since, as_of)``, written as JSON lines per device."""
    start, until = _window_bounds(as_of, since)
    window = L.uplink_window(read_table(spark, data_dir, "uplinks"), devices(spark, data_dir), start, until)
    return write_history(window, f"{output_dir(spark, 'uplink_history')}/uplinks")


def uplink_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: frame counter, CRC, time order and signal checks over all its uplinks."""
    return L.uplink_validate(read_table(spark, data_dir, "uplinks"))


def device_records(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   application_id: str = S.DEFAULT_APPLICATION_ID) -> DataFrame:
    """One ingest ledger record per registered device."""
    return L.device_records(devices(spark, data_dir), F.to_timestamp(F.lit(as_of)), application_id)


def lorawan_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, since: str | None = None,
                   application_id: str = S.DEFAULT_APPLICATION_ID) -> DataFrame:
    """Each registered device's recent uplinks written as JSON lines, validated, and recorded in the ledger.

    The window is written once and read back; validation and counts run over
    the written copy, so the upstream scan is not repeated.
    """
    start, until = _window_bounds(as_of, since)
    regs = devices(spark, data_dir)
    out = output_dir(spark, "lorawan_ingest")
    window = write_history(L.uplink_window(read_table(spark, data_dir, "uplinks"), regs, start, until),
                           f"{out}/uplinks")
    report = L.uplink_validate(window).select("dev_eui", "valid")
    counts = window.groupBy("dev_eui").agg(F.count(F.lit(1)).alias("n_uplinks"))
    records = L.device_records(regs, until, application_id)
    append_to_ledger(records, ledger_path(spark))
    return (records.join(counts, records["source_id"] == counts["dev_eui"], "left").drop("dev_eui")
            .join(report, records["source_id"] == report["dev_eui"], "left")
            .select("source_id", "source_type", "title", "ts", "local_path", "format",
                    F.lit(application_id).alias("application_id"), F.lit(S.LORAWAN_PROTOCOL).alias("protocol"),
                    F.coalesce(F.col("n_uplinks"), F.lit(0)).cast("long").alias("n_uplinks"),
                    F.coalesce(F.col("valid"), F.lit(True)).alias("valid")))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

DEVICE_STATUS_SQL = """
WITH reg AS (SELECT DISTINCT dev_eui FROM stations WHERE dev_eui IS NOT NULL),
     stats AS (SELECT dev_eui, max(received_at) AS last_seen, count(*) AS n_uplinks,
                      count(DISTINCT f_cnt) AS n_frames FROM uplinks GROUP BY dev_eui),
     latest AS (SELECT dev_eui, rssi, snr, gateway_id FROM uplinks
                QUALIFY row_number() OVER (PARTITION BY dev_eui
                                           ORDER BY received_at DESC, rssi DESC, gateway_id ASC) = 1)
SELECT coalesce(reg.dev_eui, stats.dev_eui) AS dev_eui, reg.dev_eui IS NOT NULL AS registered,
       stats.last_seen, latest.rssi, latest.snr, latest.gateway_id,
       coalesce(stats.n_uplinks, 0)::BIGINT AS n_uplinks, coalesce(stats.n_frames, 0)::BIGINT AS n_frames
FROM reg FULL OUTER JOIN stats ON reg.dev_eui = stats.dev_eui
LEFT JOIN latest ON latest.dev_eui = coalesce(reg.dev_eui, stats.dev_eui)
"""

UPLINK_VALIDATE_SQL = """
WITH frames AS (SELECT dev_eui, f_cnt, frm_payload, min(received_at) AS frame_at,
                       arg_min(ts, received_at) AS frame_ts
                FROM uplinks GROUP BY dev_eui, f_cnt, frm_payload),
     ordered AS (SELECT *, lag(f_cnt) OVER w AS prev_cnt,
                        last_value(frame_ts IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                            AS prev_ts
                 FROM frames WINDOW w AS (PARTITION BY dev_eui ORDER BY frame_at, f_cnt)),
     checks AS (SELECT dev_eui, count(*) AS n_frames,
                       coalesce(sum(CASE WHEN f_cnt > prev_cnt THEN f_cnt - prev_cnt - 1 ELSE 0 END), 0) AS n_lost,
                       count(*) FILTER (WHERE f_cnt <= prev_cnt) AS n_resets,
                       count(*) FILTER (WHERE frame_ts < prev_ts) AS n_time_disorder
                FROM ordered GROUP BY dev_eui),
     rows AS (SELECT dev_eui, count(*) FILTER (WHERE NOT crc_ok) AS n_crc_fail,
                     count(*) FILTER (WHERE rssi <= -120 OR snr <= -20) AS n_weak
              FROM uplinks GROUP BY dev_eui)
SELECT dev_eui, n_frames::BIGINT AS n_frames, n_lost::BIGINT AS n_lost, n_resets::BIGINT AS n_resets,
       n_crc_fail::BIGINT AS n_crc_fail, n_time_disorder::BIGINT AS n_time_disorder, n_weak::BIGINT AS n_weak,
       n_crc_fail = 0 AND n_time_disorder = 0 AND n_weak = 0 AS valid
FROM checks JOIN rows USING (dev_eui)
"""

DEVICE_RECORDS_SQL = """
SELECT dev_eui AS source_id, 'lorawan' AS source_type, 'LoRaWAN device ' || dev_eui AS title,
       TIMESTAMPTZ '2025-04-15 00:00:00+00' AS ts, 'EPSG:4326' AS crs, dev_eui || '_uplinks.jsonl' AS local_path,
       'JSONL' AS format,
       json_object('device_eui', dev_eui, 'application_id', 'nbs-monitoring', 'protocol', 'LoRaWAN EU868')::VARCHAR
           AS metadata
FROM (SELECT DISTINCT dev_eui FROM stations WHERE dev_eui IS NOT NULL)
"""

UPLINK_HISTORY_SQL = """
SELECT dev_eui, received_at, ts, f_cnt, f_port, gateway_id, rssi, snr, spreading_factor, crc_ok, frm_payload
FROM uplinks
WHERE dev_eui IN (SELECT dev_eui FROM stations WHERE dev_eui IS NOT NULL)
  AND received_at >= TIMESTAMPTZ '2025-04-14 00:00:00+00' AND received_at < TIMESTAMPTZ '2025-04-15 00:00:00+00'
"""

LORAWAN_INGEST_SQL = f"""
WITH reg AS (SELECT DISTINCT dev_eui FROM stations WHERE dev_eui IS NOT NULL),
     win AS (SELECT * FROM uplinks
             WHERE dev_eui IN (SELECT dev_eui FROM reg)
               AND received_at >= TIMESTAMPTZ '2025-04-14 00:00:00+00'
               AND received_at < TIMESTAMPTZ '2025-04-15 00:00:00+00'),
     counts AS (SELECT dev_eui, count(*) AS n_uplinks FROM win GROUP BY dev_eui),
     report AS ({UPLINK_VALIDATE_SQL.replace("FROM uplinks", "FROM win")})
SELECT reg.dev_eui AS source_id, 'lorawan' AS source_type, 'LoRaWAN device ' || reg.dev_eui AS title,
       TIMESTAMPTZ '2025-04-15 00:00:00+00' AS ts, reg.dev_eui || '_uplinks.jsonl' AS local_path, 'JSONL' AS format,
       'nbs-monitoring' AS application_id, 'LoRaWAN EU868' AS protocol,
       coalesce(counts.n_uplinks, 0)::BIGINT AS n_uplinks, coalesce(report.valid, true) AS valid
FROM reg LEFT JOIN counts USING (dev_eui) LEFT JOIN report USING (dev_eui)
"""
