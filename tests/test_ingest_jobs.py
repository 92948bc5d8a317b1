"""Ingest jobs over the tables: ledgers append without rewriting, records follow the reports."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from sedge.plans import catalog as cp
from sedge.plans import lorawan as lp
from sedge.plans import provenance as pv
from sedge.plans import telemetry as tp


def test_ingest_ledger_appends_and_keeps_earlier_rows(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    first = pv.ingest_ledger(spark, small, path)
    n_first = first.count()
    expected = (cp.scene_records(spark, small).count() + pv.reading_records(spark, small).count()
                + lp.device_records(spark, small).count())
    assert n_first == expected
    before = sorted(map(tuple, spark.read.parquet(path).drop("run_id").collect()), key=str)
    pv.ingest_ledger(spark, small, path)
    after = spark.read.parquet(path)
    assert after.count() == 2 * n_first
    assert set(os.listdir(path)) >= {"source_type=mqtt", "source_type=lorawan"}
    assert after.select("run_id").distinct().count() == 2
    kept = sorted(map(tuple, after.filter(F.col("run_id") == after.select(F.min("run_id")).first()[0])
                      .drop("run_id").collect()), key=str)
    other = sorted(map(tuple, after.filter(F.col("run_id") == after.select(F.max("run_id")).first()[0])
                       .drop("run_id").collect()), key=str)
    assert before in (kept, other)


def test_scene_records_carry_the_validation_report(spark, small):
    records = {r.source_id: r for r in cp.scene_records(spark, small).collect()}
    reports = {r.scene_id: r for r in cp.scene_validate(spark, small).collect()}
    assert set(records) == {r.scene_id for r in cp.scene_catalog_scan(spark, small).collect()}
    for sid, rec in records.items():
        flags = json.loads(rec.quality_flags)
        assert flags["valid"] == reports[sid].valid and flags["bands_missing"] == reports[sid].bands_missing
        assert set(flags) == {"valid", "bands_present", "bands_missing", "crs_consistent", "nodata_fraction", "errors", "n_errors"}
        assert flags["n_errors"] == len(reports[sid].errors)
        assert {"cloud_cover", "processing_level", "platform", "instruments", "dublin_core"} == set(json.loads(rec.metadata))
        assert rec.title == f"Sentinel scene {sid}" and rec.crs == "EPSG:3035" and rec.format == "GeoTIFF"
        meta = json.loads(rec.metadata)
        assert meta["dublin_core"]["creator"] == "European Space Agency (ESA)"
        assert rec.source_type in ("sentinel-2", "sentinel-1")


def test_scene_ingest_selects_searched_scenes_over_the_site(spark, small):
    sites = [r.site_id for r in spark.read.parquet(f"{small}/sites.parquet").select("site_id").collect()]
    pairs = {(r.site_id, r.scene_id) for r in cp.scene_aoi_filter(spark, small).collect()}
    searched = {r.scene_id for r in cp.scene_search(spark, small, time_range=("2025-03-01", "2025-06-03")).collect()}
    for site in sites:
        got = {r.source_id for r in cp.scene_ingest(spark, small, site_id=site).collect()}
        assert got == {s for (t, s) in pairs if t == site} & searched


def test_every_subscribed_message_lands_once(spark, small):
    from sedge.operators import telemetry as tm
    measurements, dead = tp.telemetry_ingest_tables(spark, small)
    readings = tm.decode_readings(tm.topic_filter(spark.read.parquet(f"{small}/telemetry.parquet")))
    subscribed = tp.topic_filter(spark, small).count()
    decoded = readings.filter(F.col("outcome") == "decoded")
    assert decoded.count() + dead.count() == subscribed
    expected_rows = decoded.select(F.sum(F.greatest(F.size("measurements"), F.lit(1)))).first()[0]
    assert measurements.count() == expected_rows


def test_lorawan_ingest_counts_the_window(spark, small):
    out = {r.source_id: r for r in lp.lorawan_ingest(spark, small, as_of="2025-04-15T00:00:00Z",
                                                      since="2025-03-01T00:00:00Z").collect()}
    window = (spark.read.parquet(f"{small}/uplinks.parquet")
              .filter((F.col("received_at") >= F.lit("2025-03-01 00:00:00").cast("timestamp"))
                      & (F.col("received_at") < F.lit("2025-04-15 00:00:00").cast("timestamp")))
              .groupBy("dev_eui").count().collect())
    counts = {r.dev_eui: r["count"] for r in window}
    for eui, rec in out.items():
        assert rec.n_uplinks == counts.get(eui, 0)
    assert set(out) == {r.dev_eui for r in lp.devices(spark, small).collect()}


def test_scene_validate_agrees_with_its_parts(spark, odd):
    report = {r.scene_id: r for r in cp.scene_validate(spark, odd).collect()}
    completeness = {r.scene_id: r for r in cp.band_completeness(spark, odd).collect()}
    consistency = {r.scene_id: r.crs_consistent for r in cp.crs_consistency(spark, odd).collect()}
    shares: dict = {}
    for r in cp.nodata_fraction(spark, odd).collect():
        shares.setdefault(r.scene_id, {})[r.band] = r.nodata_fraction
    latest = {(r.scene_id, r.band): r for r in cp.latest_files(spark, odd).collect()}
    expected_bands = ["B02", "B03", "B04", "B08", "B05", "B06", "B07", "B8A", "B11", "B12", "SCL"]
    assert set(report) == set(completeness)
    for sid, r in report.items():
        assert r.bands_present == completeness[sid].bands_present
        assert r.bands_missing == completeness[sid].bands_missing
        assert r.crs_consistent == consistency.get(sid, True)
        assert dict(r.nodata_fraction) == shares.get(sid, {})
        unreadable = [b for b in expected_bands if (sid, b) in latest and latest[(sid, b)].error is not None]
        assert r.n_errors == len(unreadable) + (0 if r.crs_consistent else 1) == len(r.errors)
        assert r.valid == (r.n_errors == 0)
