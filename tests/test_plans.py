"""Physical plans: no Python evaluation on the per-row path, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from sedge.plans import catalog, fusion, lorawan, raster, telemetry, timeseries

PER_ROW_JOBS = {
    "decoder_route": telemetry.decoder_route,
    "decode_water_quality": telemetry.decode_water_quality,
    "range_flags": telemetry.range_flags,
    "resample_mean": timeseries.resample_mean,
    "gap_interpolate": timeseries.gap_interpolate,
    "anomaly_flags": timeseries.anomaly_flags,
    "band_stack": raster.band_stack,
    "cloud_mask": raster.cloud_mask,
    "compute_indices": raster.compute_indices,
    "raster_resample": raster.raster_resample,
    "reflectance_scale": raster.reflectance_scale,
    "raster_reproject": raster.raster_reproject,
    "scene_aoi_filter": catalog.scene_aoi_filter,
    "raster_clip": raster.raster_clip,
    "point_to_raster": raster.point_to_raster,
    "scene_asof_join": fusion.scene_asof_join,
    "uplink_validate": lorawan.uplink_validate,
}

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PER_ROW_JOBS))
def test_no_python_and_no_pairs(spark, small, name):
    plan = plan_text(PER_ROW_JOBS[name](spark, small))
    assert not [op for op in PYTHON_OPERATORS if op in plan]
    assert not [op for op in PAIR_OPERATORS if op in plan]


def test_uplink_window_filter_reaches_the_scan(spark, small):
    from pyspark.sql import functions as F
    from sedge.operators import lorawan as L
    from sedge.sources.tables import read_table
    window = L.uplink_window(read_table(spark, small, "uplinks"), lorawan.devices(spark, small),
                             F.to_timestamp(F.lit("2025-04-14T00:00:00Z")), F.to_timestamp(F.lit("2025-04-15T00:00:00Z")))
    scans = [line for line in plan_text(window).split("\n") if "uplinks.parquet" in line]
    assert scans and all("GreaterThanOrEqual(received_at" in line and "LessThan(received_at" in line
                         for line in scans)


def test_cell_scans_read_only_needed_columns(spark, small):
    plan = plan_text(raster.cloud_fraction(spark, small))
    scans = [line for line in plan.split("\n") if "band_cells" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<path:string,value:double>" in line for line in scans)
