"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sedge.plans import catalog, lorawan, provenance, raster, telemetry
from tests.compare import assert_same_rows

CASES = {
    "scene_catalog_scan": (catalog.scene_catalog_scan, catalog.SCENE_CATALOG_SCAN_SQL),
    "raster_scan": (catalog.raster_scan, catalog.RASTER_SCAN_SQL),
    "latest_band": (catalog.latest_band, catalog.LATEST_BAND_SQL),
    "band_completeness": (catalog.band_completeness, catalog.BAND_COMPLETENESS_SQL),
    "crs_consistency": (catalog.crs_consistency, catalog.CRS_CONSISTENCY_SQL),
    "nodata_fraction": (catalog.nodata_fraction, catalog.NODATA_FRACTION_SQL),
    "asset_manifest": (catalog.asset_manifest, catalog.ASSET_MANIFEST_SQL),
    "assets_pending": (catalog.assets_pending, catalog.ASSETS_PENDING_SQL),
    "scene_search": (catalog.scene_search, catalog.SCENE_SEARCH_SQL),
    "scene_limit": (catalog.scene_limit, catalog.SCENE_LIMIT_SQL),
    "band_stack": (raster.band_stack, raster.BAND_STACK_SQL),
    "ndvi": (raster.ndvi, raster.NDVI_SQL),
    "ndwi": (raster.ndwi, raster.NDWI_SQL),
    "evi": (raster.evi, raster.EVI_SQL),
    "savi": (raster.savi, raster.SAVI_SQL),
    "custom_index": (raster.custom_index, raster.CUSTOM_INDEX_SQL),
    "compute_indices": (raster.compute_indices, raster.COMPUTE_INDICES_SQL),
    "wetland_monitoring": (raster.wetland_monitoring, raster.WETLAND_MONITORING_SQL),
    "cloud_mask": (raster.cloud_mask, raster.CLOUD_MASK_SQL),
    "cloud_fraction": (raster.cloud_fraction, raster.CLOUD_FRACTION_SQL),
    "cloud_cover_check": (raster.cloud_cover_check, raster.CLOUD_COVER_CHECK_SQL),
    "point_to_raster": (raster.point_to_raster, raster.POINT_TO_RASTER_SQL),
    "reflectance_scale": (raster.reflectance_scale, raster.REFLECTANCE_SCALE_SQL),
    "raster_resample": (raster.raster_resample, raster.RASTER_RESAMPLE_SQL),
    "device_status": (lorawan.device_status, lorawan.DEVICE_STATUS_SQL),
    "uplink_validate": (lorawan.uplink_validate, lorawan.UPLINK_VALIDATE_SQL),
    "device_records": (lorawan.device_records, lorawan.DEVICE_RECORDS_SQL),
    "uplink_history": (lorawan.uplink_history, lorawan.UPLINK_HISTORY_SQL),
    "lorawan_ingest": (lorawan.lorawan_ingest, lorawan.LORAWAN_INGEST_SQL),
    "dublin_core": (provenance.dublin_core, provenance.DUBLIN_CORE_SQL),
    "topic_parse": (telemetry.topic_parse, telemetry.TOPIC_PARSE_SQL),
    "topic_filter": (telemetry.topic_filter, telemetry.TOPIC_FILTER_SQL),
    "telemetry_dedup": (telemetry.telemetry_dedup, telemetry.TELEMETRY_DEDUP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small), sql, small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
