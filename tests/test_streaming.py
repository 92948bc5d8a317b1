"""Streams equal the batch job, survive restarts without repeats, and drain only new rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from sedge.operators import timeseries as ts
from sedge.plans import telemetry as tp
from sedge.streaming import jobs
from tests.compare import normalised


def landing_copy(small: str, parts: int = 3) -> tuple[str, list[str]]:
    """The telemetry table split into arrival-ordered Parquet files, in a new landing folder."""
    table = pq.read_table(f"{small}/telemetry.parquet").sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="landing-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def test_stream_decode_equals_batch_and_restart_adds_nothing(spark, small):
    folder, paths = landing_copy(small)
    staging = tempfile.mkdtemp(prefix="held-")
    held = shutil.move(paths[-1], os.path.join(staging, os.path.basename(paths[-1])))
    out = tempfile.mkdtemp(prefix="stream-out-")
    query = jobs.start_decode(jobs.message_stream(spark, folder, 1), out, f"{out}/_checkpoint")
    query.awaitTermination()
    shutil.move(held, paths[-1])
    query = jobs.start_decode(jobs.message_stream(spark, folder, 1), out, f"{out}/_checkpoint")
    query.awaitTermination()
    query = jobs.start_decode(jobs.message_stream(spark, folder, 1), out, f"{out}/_checkpoint")
    query.awaitTermination()
    streamed = jobs.read_measurements(spark, out).collect()
    batch = tp.telemetry_ingest_tables(spark, small)
    assert normalised(streamed) == normalised(batch[0].collect())
    assert normalised(jobs.read_dead_letters(spark, out).collect()) == normalised(batch[1].collect())


def test_drain_hands_over_new_rows_once(spark, small):
    folder, paths = landing_copy(small, 2)
    staging = tempfile.mkdtemp(prefix="held-")
    held = shutil.move(paths[-1], os.path.join(staging, "x.parquet"))
    state = tempfile.mkdtemp(prefix="drain-")
    first = jobs.drain(spark, folder, state).collect()
    assert jobs.drain(spark, folder, state).count() == 0
    shutil.move(held, paths[-1])
    second = jobs.drain(spark, folder, state).collect()
    assert jobs.drain(spark, folder, state).count() == 0
    whole = tp.telemetry_measurements(spark, small).collect()
    assert normalised(first + second) == normalised(whole)


def test_drain_returns_what_a_failed_call_had_decoded(spark, small):
    folder, _ = landing_copy(small, 2)
    state = tempfile.mkdtemp(prefix="drain-")
    # The stream ran, but the call ended before it could hand anything over.
    jobs.start_decode(jobs.message_stream(spark, folder), f"{state}/output", f"{state}/_checkpoint").awaitTermination()
    rows = jobs.drain(spark, folder, state).collect()
    assert normalised(rows) == normalised(tp.telemetry_measurements(spark, small).collect())
    assert jobs.drain(spark, folder, state).count() == 0


def test_drain_progress_can_outlast_an_application(spark, small):
    first = jobs.drain_state_dir(spark, small)
    assert first != jobs.drain_state_dir(spark, f"{small}/other")
    spark.conf.set("sedge.state.dir", "/lasting")
    try:
        assert jobs.drain_state_dir(spark, small).startswith("/lasting/sedge-drain/")
    finally:
        spark.conf.unset("sedge.state.dir")


def test_stream_resample_windows_match_batch_means(spark, small):
    out = tempfile.mkdtemp(prefix="resample-")
    streamed = {(r.sensor_id, r.parameter, r.window_start): (r.mean, r.n)
                for r in jobs.stream_resample(spark, small, out=out).collect()}
    deduped = tp.telemetry_measurements(spark, small).dropDuplicates(["message_id", "parameter"])
    batch = {(r.sensor_id, r.parameter, r.bin_start): (r.mean, r.n)
             for r in ts.resample_mean(ts.usable_values(deduped)).collect()}
    # one micro-batch: no row is late, so after the end-of-stream flush every window matches the batch
    assert set(streamed) == set(batch)
    for key, (mean, n) in streamed.items():
        assert n == batch[key][1] and abs(mean - batch[key][0]) < 1e-9


def test_stream_resample_takes_small_files_in_one_batch(spark, small, tmp_path):
    folder, _ = landing_copy(small, 3)
    shutil.copytree(folder, tmp_path / "telemetry.parquet")
    jobs.stream_resample(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert [n for n in os.listdir(tmp_path / "out/_checkpoint/sources/0") if not n.startswith(".")] == ["0"]
