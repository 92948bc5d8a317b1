"""Resampling, grid completion, gap filling and rolling z-scores against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd

from sedge.operators import timeseries as ts

H = dt.timedelta(hours=1)
T0 = dt.datetime(2025, 3, 1)


def hourly(spark, sensor, values):
    """A resampled series: one bin per non-None value, hourly from T0."""
    rows = [(sensor, "bod", T0 + i * H, float(v), 1) for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "sensor_id string, parameter string, bin_start timestamp, mean double, n bigint")


def filled(df):
    return [r.value for r in sorted(df.collect(), key=lambda r: r.bin_start)]


def test_interpolates_short_gap(spark):
    assert filled(ts.gap_interpolate(hourly(spark, "a", [0, None, None, 3]))) == [0, 1, 2, 3]


def test_limit_counts_bins_into_the_gap(spark):
    out = filled(ts.gap_interpolate(hourly(spark, "a", [0] + [None] * 8 + [9]), limit=6))
    assert out == [0, 1, 2, 3, 4, 5, 6, None, None, 9]


def test_gap_flags_fill_short_and_flag_long(spark):
    short = ts.gap_flags(hourly(spark, "a", [0, None, None, 3])).collect()
    assert sorted((r.value, r.filled, r.long_gap) for r in short) == [
        (0, False, False), (1, True, False), (2, True, False), (3, False, False)]
    long = ts.gap_flags(hourly(spark, "a", [0] + [None] * 6 + [7])).collect()
    assert sum(r.long_gap for r in long) == 6 and all(r.value is None for r in long if r.long_gap)


def test_time_grid_has_every_bin_with_zero_counts(spark):
    out = sorted(ts.time_grid(hourly(spark, "a", [1, None, 2])).collect(), key=lambda r: r.bin_start)
    assert [(r.mean, r.n) for r in out] == [(1.0, 1), (None, 0), (2.0, 1)]


def test_resample_matches_pandas(spark):
    rng = random.Random(7)
    rows = []
    for sensor in ["s1", "s2", None]:
        for _ in range(300):
            t = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 48))
            rows.append((sensor, "bod", t, rng.uniform(0, 50), None))
    rows.append(("s1", "bod", T0, float("nan"), None))
    rows.append(("s1", "bod", T0, 900.0, "out_of_range"))
    df = spark.createDataFrame(rows, "sensor_id string, parameter string, ts timestamp, value double, flag string")
    got = {(r.sensor_id, r.bin_start): (r.mean, r.n) for r in ts.resample_mean(ts.usable_values(df)).collect()}
    pdf = pd.DataFrame(rows, columns=["sensor_id", "parameter", "ts", "value", "flag"])
    pdf = pdf[pdf.value.notna() & pdf.flag.isna()]
    pdf["sensor_id"] = pdf.sensor_id.fillna("<null>")
    want = pdf.groupby(["sensor_id", pdf.ts.dt.floor("h")]).value.agg(["mean", "count"])
    assert len(got) == len(want)
    for (sensor, t), (mean, n) in want.iterrows():
        g = got[(None if sensor == "<null>" else sensor, t.to_pydatetime())]
        assert math.isclose(g[0], mean, rel_tol=1e-12) and g[1] == n


def test_gap_interpolate_matches_pandas_time_interpolation(spark):
    rng = random.Random(3)
    values = [rng.uniform(0, 10) if rng.random() < 0.4 else None for _ in range(200)]
    values[0] = 1.0
    values[-1] = 2.0
    got = filled(ts.gap_interpolate(hourly(spark, "a", values), limit=6))
    index = pd.date_range(T0, periods=len(values), freq="h")
    want = pd.Series([np.nan if v is None else v for v in values], index=index).interpolate(
        method="time", limit=6, limit_area="inside")
    for g, w in zip(got, want):
        assert (g is None and math.isnan(w)) or math.isclose(g, w, rel_tol=1e-9)


def test_rolling_zscore_matches_brute_force_across_chunks(spark):
    rng = random.Random(11)
    rows = [("s", "bod", T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 10)), rng.gauss(10, 2)) for _ in range(400)]
    rows.append(("s", "bod", T0 + dt.timedelta(days=4, minutes=1), 90.0))
    df = spark.createDataFrame(rows, "sensor_id string, parameter string, ts timestamp, value double")
    got = sorted(((r.ts, r.value, r.z) for r in ts.rolling_zscore(df).collect()))
    for t, v, z in got:
        window = [x for (_, _, u, x) in rows if t - dt.timedelta(hours=24) <= u < t]
        if len(window) < 2 or np.std(window, ddof=1) == 0:
            assert z is None
        else:
            assert math.isclose(z, (v - np.mean(window)) / np.std(window, ddof=1), rel_tol=1e-9, abs_tol=1e-9)


def test_rolling_zscore_constant_window_gives_null(spark):
    rows = [("s", "bod", T0 + dt.timedelta(minutes=10 * i), 5.1) for i in range(50)]
    rows.append(("s", "bod", T0 + dt.timedelta(minutes=501), 7.3))
    df = spark.createDataFrame(rows, "sensor_id string, parameter string, ts timestamp, value double")
    out = ts.rolling_zscore(df).collect()
    assert all(r.z is None for r in out) and not any(r.anomaly for r in out)


def test_rolling_zscore_null_keys_and_coarse_buckets_match_brute_force(spark):
    rng = random.Random(19)
    rows = []
    for sensor in [None, "s"]:
        for _ in range(300):
            rows.append((sensor, "bod", T0 + dt.timedelta(seconds=rng.randrange(0, 3600 * 24 * 4)),
                         rng.gauss(100, 5)))
    df = spark.createDataFrame(rows, "sensor_id string, parameter string, ts timestamp, value double")
    for bucket in ("1 hour", "6 hours", "24 hours"):
        got = {(r.sensor_id, r.ts, r.value): r.z for r in ts.rolling_zscore(df, bucket=bucket).collect()}
        assert len(got) == len(set((s, t, v) for s, _, t, v in rows))
        for (sensor, t, v), z in got.items():
            window = [x for (s2, _, u, x) in rows if s2 == sensor and t - dt.timedelta(hours=24) <= u < t]
            if len(window) < 2:
                assert z is None
            else:
                want = (v - np.mean(window)) / np.std(window, ddof=1)
                assert math.isclose(z, want, rel_tol=1e-9, abs_tol=1e-9), (bucket, sensor, t)


def test_zscores_of_small_deviations_around_large_values(spark):
    import statistics
    from fractions import Fraction

    start = dt.datetime(2025, 3, 1)
    values = [10.0] * 240 + [400.0, 400.0001] * 15 + [401.0] + [7.1] * 30 + [7.2]
    rows = [("a", "bod", start + dt.timedelta(hours=h), v) for h, v in enumerate(values)]
    rows += [("b", "bod", start + dt.timedelta(minutes=7 * k), 1e6 + k % 3 / 1000) for k in range(500)]
    df = spark.createDataFrame(rows, "sensor_id string, parameter string, ts timestamp, value double")
    for r in ts.rolling_zscore(df).collect():
        earlier = [Fraction(v) for s, _, t, v in rows if s == r.sensor_id and r.ts - dt.timedelta(hours=24) <= t < r.ts]
        sd = statistics.stdev(earlier) if len(earlier) > 1 else 0
        if sd == 0:
            assert r.z is None and not r.anomaly
        else:
            z = float(Fraction(r.value) - statistics.mean(earlier)) / float(sd)
            assert abs(r.z - z) <= 1e-5 * max(1, abs(z)) and r.anomaly == (abs(z) > 3)
    assert round(ts.rolling_zscore(df).filter("value = 401").first().z) == 19578
