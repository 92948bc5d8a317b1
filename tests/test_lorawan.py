"""Uplink frame checks and device status against brute force, including day boundaries."""

from __future__ import annotations

import datetime as dt
import random

from sedge.operators import lorawan as L

SCHEMA = ("dev_eui string, received_at timestamp, ts timestamp, f_cnt bigint, f_port int, gateway_id string, "
          "rssi double, snr double, spreading_factor int, crc_ok boolean, frm_payload string")
T0 = dt.datetime(2025, 3, 1, 20, 0)


def uplinks(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(rows):
    frames = {}
    for dev, rec, ts, cnt, _, _, _, _, _, _, payload in rows:
        key = (dev, cnt, payload)
        if key not in frames or rec < frames[key][0]:
            frames[key] = (rec, ts)
    out = {}
    for dev in {k[0] for k in frames}:
        seq = sorted(((rec, cnt, ts) for (d, cnt, _), (rec, ts) in frames.items() if d == dev))
        lost = resets = disorder = 0
        prev_cnt, prev_ts = None, None
        for rec, cnt, ts in seq:
            if prev_cnt is not None:
                if cnt > prev_cnt:
                    lost += cnt - prev_cnt - 1
                else:
                    resets += 1
            if ts is not None and prev_ts is not None and ts < prev_ts:
                disorder += 1
            prev_cnt = cnt
            prev_ts = ts if ts is not None else prev_ts
        out[dev] = (len(seq), lost, resets, disorder)
    return out


def test_frame_checks_match_brute_force_across_days(spark):
    rng = random.Random(5)
    rows = []
    for dev in ["70B3D5000000000A", "70B3D5000000000B"]:
        cnt = 1
        for i in range(300):
            rec = T0 + dt.timedelta(minutes=37 * i)
            cnt = 1 if rng.random() < 0.02 else cnt + (2 if rng.random() < 0.1 else 1)
            ts = None if rng.random() < 0.3 else rec - dt.timedelta(hours=rng.choice([0, 0, 0, 5]))
            for g in range(rng.choice([1, 1, 2, 3])):
                rows.append((dev, rec + dt.timedelta(milliseconds=g), ts, cnt, 1, f"gw{g}", -100.0, 5.0, 7, True,
                             f"p{cnt}"))
    got = {r.dev_eui: (r.n_frames, r.n_lost, r.n_resets, r.n_time_disorder)
           for r in L.uplink_validate(uplinks(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_device_status_ties_and_unheard_devices(spark):
    rows = [("D1", T0, None, 1, 1, "gw-b", -90.0, 1.0, 7, True, "x"),
            ("D1", T0, None, 1, 1, "gw-a", -90.0, 2.0, 7, True, "x"),
            ("D1", T0 - dt.timedelta(hours=1), None, 0, 1, "gw-c", -50.0, 3.0, 7, False, "y"),
            ("D9", T0, None, 5, 1, "gw-z", -130.0, -25.0, 7, True, "z")]
    devices = spark.createDataFrame([("D1",), ("D2",)], "dev_eui string")
    out = {r.dev_eui: r for r in L.device_status(uplinks(spark, rows), devices).collect()}
    assert out["D1"].gateway_id == "gw-a" and out["D1"].snr == 2.0 and out["D1"].n_uplinks == 3
    assert out["D1"].n_frames == 2 and out["D1"].registered
    assert out["D2"].last_seen is None and out["D2"].n_uplinks == 0
    assert not out["D9"].registered
    report = {r.dev_eui: r for r in L.uplink_validate(uplinks(spark, rows)).collect()}
    assert report["D1"].n_crc_fail == 1 and not report["D1"].valid
    assert report["D9"].n_weak == 1 and not report["D9"].valid


def test_uplink_history_writes_one_json_lines_folder_per_device(spark):
    import json
    import os
    import tempfile

    from sedge.plans import lorawan as lp

    rows = [("D1", T0, T0, 1, 1, "gw", -90.0, 1.5, 7, True, "aa"),
            ("D1", T0.replace(microsecond=123456), None, 2, 1, "gw", -91.0, 1.0, 7, True, "bb"),
            ("D2", T0, T0, 7, 2, "gw", -80.0, 2.0, 9, False, "cc")]
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "uplinks")
    written = lp.write_history(uplinks(spark, rows), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("dev_eui=")) == ["dev_eui=D1", "dev_eui=D2"]
    lines = []
    for name in os.listdir(os.path.join(path, "dev_eui=D1")):
        if name.endswith(".json"):
            lines += [json.loads(x) for x in open(os.path.join(path, "dev_eui=D1", name)) if x.strip()]
    assert sorted(x["f_cnt"] for x in lines) == [1, 2]
    assert sorted(map(tuple, written.collect())) == sorted(rows)
