"""LoRaWAN uplink operators: device status, uplink windows, frame validation and device records.

An uplink table holds one row per gateway reception, so a frame heard by
three gateways appears three times.  Per-device reports first collapse
receptions into frames with an aggregation (map-side combined), so the
per-device window that orders frames runs over one row per frame, and the
window is partitioned by device and by day so that one chatty device never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions.times import MICROS_PER_DAY

UPLINK_COLUMNS = ["dev_eui", "received_at", "ts", "f_cnt", "f_port", "gateway_id", "rssi", "snr",
                  "spreading_factor", "crc_ok", "frm_payload"]

# Signal at or below these is weak.
WEAK_RSSI_DBM = -120.0
WEAK_SNR_DB = -20.0


def registered_devices(stations: DataFrame) -> DataFrame:
    """Distinct non-null device EUIs of the sensor registry."""
    return stations.filter(F.col("dev_eui").isNotNull()).select("dev_eui").distinct()


def device_status(uplinks: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device: last reception, the signal of that reception, and uplink and frame counts.

    Ties on the last reception go to the greater RSSI, then the smaller
    gateway id.  Devices in ``devices`` without uplinks appear with nulls and
    zero counts; unregistered devices that sent uplinks appear too.  All
    aggregates combine map-side, so a device's receptions never gather in one task.
    """
    # min_by over (-time, -rssi, gateway) picks the latest, strongest, then smallest gateway id
    key = F.struct((-F.unix_micros("received_at")).alias("t"), (-F.col("rssi")).alias("r"),
                   F.col("gateway_id").alias("g"))
    stats = (uplinks.groupBy("dev_eui")
             .agg(F.max("received_at").alias("last_seen"),
                  F.min_by(F.struct("rssi", "snr", "gateway_id"), key).alias("_last"),
                  F.count(F.lit(1)).alias("n_uplinks"),
                  F.countDistinct("f_cnt").alias("n_frames")))
    reg = devices.select("dev_eui", F.lit(True).alias("registered"))
    return (reg.join(stats, "dev_eui", "full")
            .select("dev_eui",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
                    "last_seen",
                    F.col("_last.rssi").alias("rssi"), F.col("_last.snr").alias("snr"),
                    F.col("_last.gateway_id").alias("gateway_id"),
                    F.coalesce(F.col("n_uplinks"), F.lit(0)).cast("long").alias("n_uplinks"),
                    F.coalesce(F.col("n_frames"), F.lit(0)).cast("long").alias("n_frames")))


def uplink_window(uplinks: DataFrame, devices: DataFrame, since: Column, until: Column) -> DataFrame:
    """Uplinks of registered devices with ``since <= received_at < until``, repeats kept.

    The device list is a semi-join; the time predicate reaches the Parquet scan.
    """
    window = uplinks.filter((F.col("received_at") >= since) & (F.col("received_at") < until))
    return window.join(devices.select("dev_eui"), "dev_eui", "left_semi").select(*UPLINK_COLUMNS)


def frames(uplinks: DataFrame) -> DataFrame:
    """One row per frame ``(dev_eui, f_cnt, frm_payload)``: earliest reception and device time."""
    return (uplinks.groupBy("dev_eui", "f_cnt", "frm_payload")
            .agg(F.min("received_at").alias("frame_at"),
                 F.min_by(F.col("ts"), F.col("received_at")).alias("frame_ts")))


def frame_order_checks(framed: DataFrame) -> DataFrame:
    """Per frame: counter gap, reset and time disorder against the device's previous frame.

    Frames are ordered by time, then counter.  The ordering window runs per
    device and UTC day, so a device's whole history never sits in one task;
    the first frame of each day takes its predecessor from a per-day summary
    (last counter and last known device time of the device's earlier days),
    which has one row per device and day.
    """
    order = F.struct("frame_at", "f_cnt")
    df = framed.withColumn("_day", day_of(F.col("frame_at")))
    w = Window.partitionBy("dev_eui", "_day").orderBy("frame_at", "f_cnt")
    df = df.withColumns({
        "_prev_cnt": F.lag("f_cnt").over(w),
        "_prev_ts": F.last("frame_ts", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    })
    days = (framed.withColumn("_day", day_of(F.col("frame_at")))
            .groupBy("dev_eui", "_day")
            .agg(F.max_by("f_cnt", order).alias("_last_cnt"),
                 F.max_by("frame_ts", F.when(F.col("frame_ts").isNotNull(), order)).alias("_last_ts")))
    dw = Window.partitionBy("dev_eui").orderBy("_day")
    carry = days.select(
        "dev_eui", "_day",
        F.lag("_last_cnt").over(dw).alias("_carry_cnt"),
        F.last("_last_ts", ignorenulls=True).over(dw.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_ts"))
    joined = df.join(carry, ["dev_eui", "_day"], "left")
    prev_cnt = F.coalesce(F.col("_prev_cnt"), F.col("_carry_cnt"))
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("_carry_ts"))
    return joined.select(
        "dev_eui", "f_cnt", "frame_at", "frame_ts",
        F.when(F.col("f_cnt") > prev_cnt, F.col("f_cnt") - prev_cnt - 1).otherwise(F.lit(0)).alias("lost"),
        F.coalesce(F.col("f_cnt") <= prev_cnt, F.lit(False)).alias("reset"),
        F.coalesce(F.col("frame_ts") < prev_ts, F.lit(False)).alias("disorder"),
    )


def uplink_validate(uplinks: DataFrame) -> DataFrame:
    """Per device: frames, lost frames, counter resets, CRC failures, time disorder and weak receptions.

    Valid when there are no CRC failures, no time disorder and no weak receptions.
    """
    rows = (uplinks.groupBy("dev_eui")
            .agg(F.count_if(~F.col("crc_ok")).alias("n_crc_fail"),
                 F.count_if((F.col("rssi") <= F.lit(WEAK_RSSI_DBM)) | (F.col("snr") <= F.lit(WEAK_SNR_DB)))
                 .alias("n_weak")))
    checks = (frame_order_checks(frames(uplinks))
              .groupBy("dev_eui")
              .agg(F.count(F.lit(1)).alias("n_frames"),
                   F.sum("lost").cast("long").alias("n_lost"),
                   F.count_if("reset").alias("n_resets"),
                   F.count_if("disorder").alias("n_time_disorder")))
    out = checks.join(rows, "dev_eui")
    return out.select(
        "dev_eui", "n_frames", "n_lost", "n_resets", "n_crc_fail", "n_time_disorder", "n_weak",
        ((F.col("n_crc_fail") == 0) & (F.col("n_time_disorder") == 0) & (F.col("n_weak") == 0)).alias("valid"))


def device_records(devices: DataFrame, as_of: Column, application_id: str = S.DEFAULT_APPLICATION_ID) -> DataFrame:
    """One ingest ledger record per registered device."""
    eui = F.col("dev_eui")
    return devices.select(
        eui.alias("source_id"),
        F.lit("lorawan").alias("source_type"),
        F.concat(F.lit("LoRaWAN device "), eui).alias("title"),
        as_of.alias("ts"),
        F.lit(S.RECORD_CRS).alias("crs"),
        F.concat(eui, F.lit("_uplinks.jsonl")).alias("local_path"),
        F.lit("JSONL").alias("format"),
        F.to_json(F.struct(eui.alias("device_eui"), F.lit(application_id).alias("application_id"),
                           F.lit(S.LORAWAN_PROTOCOL).alias("protocol"))).alias("metadata"),
    )


def day_of(ts: Column) -> Column:
    """Whole UTC days since the epoch, used to spread long per-device histories over partitions."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
