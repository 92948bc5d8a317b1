"""Hourly means from a replay in order of arrival, against a plain Python replay."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from sedge.operators import timeseries as ts
from sedge.plans import telemetry as tp
from sedge.streaming import jobs

HOUR = dt.timedelta(hours=1)


def expected(rows, retention):
    """(sensor, parameter, window) -> (mean, n), and how many rows were late."""
    days = defaultdict(list)
    for r in rows:
        days[r.received_at.date()].append(r)
    kept, closed_before, greatest, late = defaultdict(list), None, None, 0
    for day in sorted(days):
        for r in days[day]:
            window = r.ts.replace(minute=0, second=0, microsecond=0)
            if closed_before is not None and window + HOUR <= closed_before:
                late += 1
            else:
                kept[r.sensor_id, r.parameter, window].append(r.value)
        # Windows up to this batch's watermark close with it.
        closed_before = greatest and greatest - retention
        greatest = max([r.ts for r in days[day]] + ([greatest] if greatest else []))
    return {k: (sum(v) / len(v), len(v)) for k, v in kept.items()}, late


def assert_same(found, want):
    got = {(r.sensor_id, r.parameter, r.window_start): (r.mean, r.n) for r in found}
    assert len(got) == len(found) and set(got) == set(want)
    for key, (mean, n) in got.items():
        assert n == want[key][1] and abs(mean - want[key][0]) <= 1e-9 * max(1, abs(mean))


def test_late_rows_are_dropped_when_their_hour_is_closed(spark, tmp_path):
    at = lambda day, hour, minute=0: dt.datetime(2025, 4, day, hour, minute)
    rows = [("a", "ph", at(1, 10), 7.0, at(1, 10, 1)), ("a", "ph", at(1, 23, 30), 8.0, at(1, 23, 31)), (None, "ph", at(1, 23, 59), 1.0, at(2, 0, 0)),
            # The second day still takes rows for any hour; it closes those up to 21:30 of the first.
            ("a", "ph", at(1, 10, 5), 9.0, at(2, 1)), ("b", "ph", at(1, 3), 5.0, at(2, 2)), ("a", "ph", at(2, 12), 6.0, at(2, 12)),
            ("a", "ph", at(1, 10, 9), 99.0, at(3, 1)), ("b", "ph", at(1, 4), 99.0, at(3, 1)), ("a", "ph", at(1, 21, 10), 2.0, at(3, 2)),
            # A day without rows makes no batch.
            ("a", "ph", at(2, 9, 59), 99.0, at(6, 1)), ("a", "ph", at(2, 11), 4.0, at(6, 1)), ("a", "ph", at(2, 11), 4.0, at(6, 1))]
    values = spark.createDataFrame(rows, "sensor_id string, parameter string, ts timestamp, value double, received_at timestamp")
    want, late = expected(values.collect(), 2 * HOUR)
    assert late == 3 and want["a", "ph", at(1, 10)] == (8.0, 2) and ("b", "ph", at(1, 4)) not in want
    assert_same(jobs.replayed_means(values, "2 hours", str(tmp_path)).collect(), want)
    assert jobs.replayed_means(values.limit(0), "2 hours", str(tmp_path)).collect() == []


def test_replay_of_the_telemetry_table(spark, small, tmp_path):
    values = ts.usable_values(tp.telemetry_measurements(spark, small))
    want, late = expected(values.collect(), 2 * HOUR)
    assert late > 0
    assert_same(jobs.stream_resample_replay(spark, small, out=str(tmp_path)).collect(), want)


def test_replay_keeps_no_more_state_partitions_than_cores(spark, tmp_path):
    at = dt.datetime(2025, 4, 1, 10)
    values = spark.createDataFrame([("a", "ph", at, 7.0, at)], "sensor_id string, parameter string, ts timestamp, value double, received_at timestamp")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        assert jobs.replayed_means(values, "2 hours", str(tmp_path)).count() == 1
        state = spark.read.format("state-metadata").load(f"{tmp_path}/_checkpoint").collect()
        assert [r.numPartitions for r in state] == [spark.sparkContext.defaultParallelism]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
