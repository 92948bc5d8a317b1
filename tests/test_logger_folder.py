"""Logger exports against a plain Python reading of the same files.  The handmade records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sedge.plans import logger_folder

GOOD = '{"timestamp": "2025-03-01T00:10:00Z", "sensor_id": "a", "ph": 7}'
FILES = {
    "x/array.json": f"[{GOOD},\n {GOOD}]", "x/lines.jsonl": f"{GOOD}\r\n\n  \n{GOOD}", "x/none.json": "[]",
    "x/odd.json": json.dumps([
        {"timestamp": "2025-03-01T02:10:00+01:00", "sensor_id": "a", "ph": 8.5, "flag": True, "note": "9", "gone": None, "list": [1], "in": {"ph": 1}},
        {"timestamp": "clock not set", "sensor_id": "a", "ph": 1}, {"timestamp": 5, "sensor_id": "a", "ph": 1}, {"timestamp": "2025-03-01", "ph": 1},
        {"timestamp": "2025-03-01", "sensor_id": 4, "ph": 1}, {}, {"timestamp": "2025-03-01T05:00:00", "sensor_id": " é\ud800", "ph": 10 ** 400}]),
    "x/text_after.json": f"[{GOOD}] x", "x/object.json": GOOD, "x/numbers.json": "[1]", "x/array.jsonl": f"[{GOOD}]", "x/cut.jsonl": f"{GOOD}\n{GOOD[:30]}",
    "x/two_a_line.jsonl": f"{GOOD} {GOOD}", "x/empty.json": "", "x/blank.jsonl": " \n", "x/deep.json": "[" * 100_000, "x/page.json": "<html></html>",
}
UNREADABLE = {"x/text_after.json", "x/object.json", "x/numbers.json", "x/array.jsonl", "x/cut.jsonl", "x/two_a_line.jsonl", "x/empty.json", "x/blank.jsonl",
              "x/deep.json", "x/page.json", "x/latin.json", "x/null.json"}


def test_odd_files(spark, tmp_path):
    rows = [(path, text.encode()) for path, text in FILES.items()]
    rows += [("x/latin.json", f'[{GOOD}, "é"]'.encode("latin-1")), ("x/null.json", None), ("x/other.JSON", b"x"), ("x/part.json.tmp", b"x")]
    files = spark.createDataFrame(rows, "path string, content binary")
    measurements, quarantine = logger_folder.read_logger_folder(files, str(tmp_path))
    bad = quarantine.collect()
    assert sorted(r.path for r in bad) == sorted(UNREADABLE) and all(r.reason for r in bad)
    values = sorted((r.sensor_id, r.parameter, r.ts, r.value) for r in measurements.filter("ts IS NOT NULL").collect())
    at = dt.datetime(2025, 3, 1)
    assert values == [(" é?", "ph", at.replace(hour=5), float("inf")), *[("a", "ph", at.replace(minute=10), 7.0)] * 4, ("a", "ph", at.replace(hour=1, minute=10), 8.5)]
    assert logger_folder.read_logger_folder(files.limit(0), f"{tmp_path}/none")[0].collect() == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_series_match_a_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    bins = {}
    for r in spark.read.parquet(f"{folder}/sensor_files.parquet").collect():
        if r.path.endswith((".json", ".jsonl")):
            try:
                text = bytes(r.content).decode()
                found = json.loads(text) if r.path.endswith(".json") else [json.loads(line) for line in text.split("\n") if line.strip()]
            except ValueError:
                continue
            for record in found:
                try:
                    time = dt.datetime.fromisoformat(record["timestamp"])
                    sensor = record["sensor_id"]
                except (KeyError, ValueError, TypeError):
                    continue
                if time.tzinfo:
                    time = time.astimezone(dt.timezone.utc).replace(tzinfo=None)
                for key, value in record.items():
                    if type(value) in (int, float) and isinstance(sensor, str):
                        bins.setdefault((sensor, key), {}).setdefault(time.replace(minute=0, second=0, microsecond=0), []).append(value)
    rows = {(r.sensor_id, r.parameter, r.bin_start): r for r in logger_folder.sensor_folder_ingest(spark, folder).collect()}
    hours = lambda a, b: int((b - a) / dt.timedelta(hours=1))
    assert bins and len(rows) == sum(hours(min(s), max(s)) + 1 for s in bins.values())
    for (sensor, parameter), series in bins.items():
        before = None
        for start in sorted(series):
            row = rows[sensor, parameter, start]
            mean = sum(series[start]) / len(series[start])
            assert (row.n_readings, row.filled) == (len(series[start]), False) and row.value == pytest.approx(mean)
            for k in range(1, hours(before[0], start) if before else 0):
                gap = rows[sensor, parameter, before[0] + dt.timedelta(hours=k)]
                assert (gap.n_readings, gap.filled) == (0, k <= 6)
                assert gap.value == (pytest.approx(before[1] + (mean - before[1]) * k / hours(before[0], start)) if k <= 6 else None)
            before = start, mean
