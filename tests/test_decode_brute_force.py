"""Decoders against a plain-Python decode of every telemetry row (json.loads and float())."""

from __future__ import annotations

import datetime as dt
import math
import re
import json

import pyarrow.parquet as pq
import pytest

from sedge import specs as S
from sedge.plans import telemetry as tp
from tests.compare import normalised

UTC = dt.timezone.utc


def _time(value, received_at):
    if not isinstance(value, str):
        return None
    try:
        t = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    if t.tzinfo is None:
        return t
    return t.astimezone(UTC).replace(tzinfo=None)


def _flag(value, spec):
    if not (spec.min <= value <= spec.max):
        return "out_of_range"
    if spec.limit is not None and value > spec.limit:
        return "exceeds_regulatory_limit"
    return None


def python_decode(data_dir, sensor_type, with_topic=False):
    spec = S.SENSOR_SPECS[sensor_type]
    table = pq.read_table(f"{data_dir}/telemetry.parquet").to_pylist()
    out = []
    for row in table:
        levels = row["topic"].split("/")
        if (levels[2] if len(levels) > 2 else "unknown") != sensor_type:
            continue
        topic_sensor = levels[3] if len(levels) > 3 else "unknown"
        received = row["received_at"].astimezone(UTC).replace(tzinfo=None) if row["received_at"].tzinfo else row["received_at"]
        text = row["payload"].decode("utf-8", errors="replace")
        try:
            doc = json.loads(text)
        except ValueError:
            sid = "unknown" if sensor_type == "water_quality" else topic_sensor
            out.append((row["message_id"], received, sid, received, None, None, None, None)
                       + ((row["topic"],) if with_topic else ()))
            continue
        if not isinstance(doc, dict):
            continue
        try:
            values = {s.parameter: float(doc[s.parameter]) for s in spec if s.parameter in doc}
        except (TypeError, ValueError):
            continue
        sid = doc["sensor_id"] if "sensor_id" in doc else topic_sensor
        if sid is not None and not isinstance(sid, str):
            sid = json.dumps(sid)
        ts = _time(doc["timestamp"], received) if "timestamp" in doc else received
        if not values:
            out.append((row["message_id"], received, sid, ts, None, None, None, None)
                       + ((row["topic"],) if with_topic else ()))
        for s in spec:
            if s.parameter in values:
                v = values[s.parameter]
                out.append((row["message_id"], received, sid, ts, s.parameter, v, s.unit, _flag(v, s))
                           + ((row["topic"],) if with_topic else ()))
    return out


@pytest.mark.parametrize("sensor_type", ["water_quality", "soil", "microclimate", "weather_station"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_decoder_matches_python_decode(spark, request, which, sensor_type):
    data_dir = request.getfixturevalue(which)
    job = getattr(tp, f"decode_{sensor_type}")
    got = normalised(job(spark, data_dir).collect())
    want = normalised(python_decode(data_dir, sensor_type))
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
    assert sum(want.values()) > 0 or sensor_type == "weather_station"


def python_battery(data_dir, low=3.3):
    subscribed = re.compile(r"^nbs/[^/]*/(water_quality|soil|microclimate)(/.*)?$")
    out = {}
    for row in pq.read_table(f"{data_dir}/telemetry.parquet").to_pylist():
        topic = row["topic"]
        if not subscribed.match(topic):
            continue
        levels = topic.split("/")
        sensor_type, topic_sensor = levels[2], (levels[3] if len(levels) > 3 else "unknown")
        received = row["received_at"].astimezone(UTC).replace(tzinfo=None)
        invalid = False
        try:
            doc = json.loads(row["payload"].decode("utf-8", errors="replace"))
        except ValueError:
            invalid = True
            sid, ts, volts = ("unknown" if sensor_type == "water_quality" else topic_sensor), received, None
        if not invalid:
            if not isinstance(doc, dict):
                continue
            try:
                for s in S.SENSOR_SPECS[sensor_type]:
                    if s.parameter in doc:
                        float(doc[s.parameter])
            except (TypeError, ValueError):
                continue
            sid = doc["sensor_id"] if "sensor_id" in doc else topic_sensor
            if sid is not None and not isinstance(sid, str):
                sid = json.dumps(sid)
            ts = _time(doc["timestamp"], received) if "timestamp" in doc else received
            try:
                volts = float(doc["battery_v"]) if "battery_v" in doc else None
            except (TypeError, ValueError):
                volts = None
            if volts is not None and not math.isfinite(volts):
                volts = None
        if ts is None:
            continue
        entry = out.setdefault((sid, ts.date()), [0, []])
        entry[0] += 1
        if volts is not None:
            entry[1].append((ts, volts))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sensor_battery_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = python_battery(data_dir)
    got = {(r.sensor_id, r.day): r for r in tp.sensor_battery(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (n, volts) in want.items():
        r = got[key]
        assert (r.n_readings, r.n_battery) == (n, len(volts))
        if volts:
            assert r.min_battery_v == min(v for _, v in volts)
            latest = max(t for t, _ in volts)
            assert r.last_battery_v in {v for t, v in volts if t == latest}
            assert r.low == (min(v for _, v in volts) < 3.3)
        else:
            assert r.min_battery_v is None and r.low is False


def python_reading_validate(data_dir):
    subscribed = re.compile(r"^nbs/[^/]*/(water_quality|soil|microclimate)(/.*)?$")
    id_ok = re.compile(r"^[a-z]{2}_[a-z0-9_]+$")
    out = {}
    for row in pq.read_table(f"{data_dir}/telemetry.parquet").to_pylist():
        topic = row["topic"]
        if not subscribed.match(topic):
            continue
        levels = topic.split("/")
        sensor_type, topic_sensor = levels[2], (levels[3] if len(levels) > 3 else "unknown")
        spec = S.SENSOR_SPECS[sensor_type]
        received = row["received_at"].astimezone(UTC).replace(tzinfo=None)
        invalid = False
        try:
            doc = json.loads(row["payload"].decode("utf-8", errors="replace"))
        except ValueError:
            invalid = True
        if invalid:
            sid = "unknown" if sensor_type == "water_quality" else topic_sensor
            has_time, ts, values = False, received, {}
        else:
            if not isinstance(doc, dict):
                continue
            try:
                values = {s.parameter: float(doc[s.parameter]) for s in spec if s.parameter in doc}
            except (TypeError, ValueError):
                continue
            sid = doc["sensor_id"] if "sensor_id" in doc else topic_sensor
            if sid is not None and not isinstance(sid, str):
                sid = json.dumps(sid)
            has_time = "timestamp" in doc
            ts = _time(doc["timestamp"], received) if has_time else received
        e = out.setdefault((topic_sensor, sensor_type), [0, 0, 0, 0, 0, 0, 0, len(spec)])
        e[0] += 1
        e[1] += not has_time
        e[2] += ts is None or ts > received
        e[3] += ts is not None and (received - ts) > dt.timedelta(hours=1)
        e[4] += sid != topic_sensor
        e[5] += sum(1 for s in spec if s.parameter in values and _flag(values[s.parameter], s) == "out_of_range")
        e[6] += len(values)
    return {k: (v[0], v[1], v[2], v[3], v[4], v[5], v[6] / (v[0] * v[7]), bool(id_ok.match(k[0])))
            for k, v in out.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reading_validate_matches_python(spark, request, which):
    from sedge.plans import timeseries as tsp
    data_dir = request.getfixturevalue(which)
    want = python_reading_validate(data_dir)
    got = {(r.topic_sensor, r.sensor_type): r for r in tsp.reading_validate(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (n, no_time, bad_time, late, mismatch, oor, completeness, ok) in want.items():
        r = got[key]
        assert (r.n_readings, r.n_no_time, r.n_bad_time, r.n_late, r.n_id_mismatch, r.n_out_of_range, r.id_ok) == (
            n, no_time, bad_time, late, mismatch, oor, ok), key
        assert math.isclose(r.completeness, completeness, rel_tol=1e-12)


def test_anomaly_flags_match_python_on_odd_rows(spark, odd):
    import numpy as np
    from sedge.plans import timeseries as tsp
    rows = [r for r in python_decode(odd, "water_quality")
            if r[4] is not None and r[3] is not None and not math.isnan(r[5]) and r[7] != "out_of_range"]
    series: dict = {}
    for r in rows:
        series.setdefault((r[2], r[4]), []).append((r[3], r[5]))
    want = []
    for (sensor, param), points in series.items():
        points.sort()
        times = [t for t, _ in points]
        for t, v in points:
            lo = t - dt.timedelta(hours=24)
            window = [x for (u, x) in points if lo <= u < t]
            z = None
            if len(window) >= 2 and np.std(window, ddof=1) > 0:
                z = (v - np.mean(window)) / np.std(window, ddof=1)
            want.append((sensor, param, t, v, z))
        assert times == sorted(times)
    got = [(r.sensor_id, r.parameter, r.ts, r.value, r.z) for r in tsp.anomaly_flags(spark, odd).collect()]
    assert len(got) == len(want)
    key = lambda r: (str(r[0]), r[1], r[2], r[3])
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert key(g) == key(w)
        assert (g[4] is None) == (w[4] is None), (g, w)
        if w[4] is not None:
            assert math.isclose(g[4], w[4], rel_tol=1e-9, abs_tol=1e-9), (g, w)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_water_level_with_flow_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ratings = {s["site_id"]: (s["rating_c"], s["rating_h0"], s["rating_b"])
               for s in pq.read_table(f"{data_dir}/sites.parquet").to_pylist()
               if None not in (s["rating_c"], s["rating_h0"], s["rating_b"])}
    want = []
    for row in python_decode(data_dir, "water_level", with_topic=True):
        want.append(row[:8])
        levels = row[8].split("/")
        site = levels[1] if len(levels) > 1 else None
        if row[4] == "stage_m" and row[7] is None and site in ratings:
            c, h0, b = ratings[site]
            want.append(row[:4] + ("flow", c * max(row[5] - h0, 0.0) ** b, "m3/s", None))
    got = normalised(tp.decode_water_level(spark, data_dir).collect())
    assert got == normalised(want)
    assert any(r[4] == "flow" for r in want)
