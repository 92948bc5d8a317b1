"""Hourly BOD series and daily compliance against pandas over the plain-Python decode of the tables."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from sedge.plans import timeseries as tsp
from tests.test_decode_brute_force import python_decode

SUBSCRIBED = re.compile(r"^nbs/[^/]*/water_quality(/.*)?$")


def expected_hourly(data_dir):
    rows = python_decode(data_dir, "water_quality", with_topic=True)
    frame = pd.DataFrame(rows, columns=["message_id", "received_at", "sensor_id", "ts", "parameter", "value",
                                        "unit", "flag", "topic"])
    frame = frame[frame.topic.map(lambda t: bool(SUBSCRIBED.match(t)))]
    frame = frame[(frame.parameter == "bod") & frame.ts.notna() & frame.value.notna()
                  & ~frame.value.map(lambda v: isinstance(v, float) and math.isnan(v))
                  & (frame.flag != "out_of_range")]
    frame = frame.assign(sensor_id=frame.sensor_id.fillna("\0null"), bin=pd.to_datetime(frame.ts).dt.floor("h"))
    out = {}
    for sensor, group in frame.groupby("sensor_id"):
        means = group.groupby("bin").value.mean()
        index = pd.date_range(means.index.min(), means.index.max(), freq="h")
        series = means.reindex(index).interpolate(method="time", limit=6, limit_area="inside")
        for t, v in series.items():
            out[(None if sensor == "\0null" else sensor, t.to_pydatetime())] = (
                None if np.isnan(v) else float(v), t not in means.index and not np.isnan(v))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hourly_bod_matches_pandas(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = expected_hourly(data_dir)
    got = {(r.sensor_id, r.bin_start): r for r in tsp.hourly_bod_exceedance(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (value, filled) in want.items():
        row = got[key]
        assert row.filled == filled
        if value is None:
            assert row.bod is None and row.exceeds is None
        else:
            assert math.isclose(row.bod, value, rel_tol=1e-9, abs_tol=1e-9)
            assert row.exceeds == (row.bod > 25)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_site_compliance_matches_pandas(spark, request, which):
    import pyarrow.parquet as pq
    data_dir = request.getfixturevalue(which)
    hourly = expected_hourly(data_dir)
    pairs = set()
    for row in python_decode(data_dir, "water_quality", with_topic=True):
        if row[4] == "bod" and SUBSCRIBED.match(row[8]):
            pairs.add((row[2], row[8].split("/")[1]))
    limits = {s["site_id"]: (s["discharge_limit_bod"] if s["discharge_limit_bod"] is not None else 25.0)
              for s in pq.read_table(f"{data_dir}/sites.parquet").to_pylist()}
    want: dict = {}
    for (sensor, t), (bod, _) in hourly.items():
        if bod is None:
            continue
        for site in {site for (s, site) in pairs if s == sensor}:
            entry = want.setdefault((site, t.date()), [0, 0, -math.inf])
            entry[0] += 1
            entry[1] += bod > limits.get(site, 25.0)
            entry[2] = max(entry[2], bod)
    got = {(r.site_id, r.day): r for r in tsp.daily_site_compliance(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (n, n_exceed, top) in want.items():
        assert (got[key].n_hours, got[key].n_exceed) == (n, n_exceed)
        assert math.isclose(got[key].max_bod, top, rel_tol=1e-9)


def expected_gap_flags(data_dir):
    subscribed = re.compile(r"^nbs/[^/]*/(water_quality|soil|microclimate)(/.*)?$")
    rows = []
    for sensor_type in ("water_quality", "soil", "microclimate"):
        rows += [r for r in python_decode(data_dir, sensor_type, with_topic=True) if subscribed.match(r[8])]
    frame = pd.DataFrame(rows, columns=["message_id", "received_at", "sensor_id", "ts", "parameter", "value",
                                        "unit", "flag", "topic"])
    frame = frame[frame.parameter.notna() & frame.ts.notna() & frame.value.notna()
                  & ~frame.value.map(lambda v: isinstance(v, float) and math.isnan(v))
                  & (frame.flag != "out_of_range")]
    frame = frame.assign(sensor_id=frame.sensor_id.fillna("\0null"), bin=pd.to_datetime(frame.ts).dt.floor("h"))
    out = {}
    for (sensor, parameter), group in frame.groupby(["sensor_id", "parameter"]):
        means = group.groupby("bin").value.mean()
        index = pd.date_range(means.index.min(), means.index.max(), freq="h")
        series = means.reindex(index)
        empty = series.isna().to_numpy()
        run_lengths = np.zeros(len(series), dtype=int)
        i = 0
        while i < len(series):
            if empty[i]:
                j = i
                while j < len(series) and empty[j]:
                    j += 1
                run_lengths[i:j] = j - i
                i = j
            else:
                i += 1
        filled = series.interpolate(method="time", limit_area="inside")
        sid = None if sensor == "\0null" else sensor
        for pos, t in enumerate(index):
            short = empty[pos] and run_lengths[pos] < 6
            value = series.iloc[pos] if not empty[pos] else (filled.iloc[pos] if short else None)
            out[(sid, parameter, t.to_pydatetime())] = (value, bool(short), bool(empty[pos] and not short))
    return out


def test_gap_flags_match_pandas_on_odd_rows(spark, odd):
    want = expected_gap_flags(odd)
    got = {(r.sensor_id, r.parameter, r.bin_start): r for r in tsp.gap_flags(spark, odd).collect()}
    assert set(got) == set(want)
    for key, (value, filled, long_gap) in want.items():
        r = got[key]
        assert (r.filled, r.long_gap) == (filled, long_gap), key
        if value is None:
            assert r.value is None
        else:
            assert math.isclose(r.value, value, rel_tol=1e-9, abs_tol=1e-9), key
