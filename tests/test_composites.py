"""Imagery over time and areas against plain Python over every cell."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sedge.operators import raster as R
from sedge.plans import catalog, composites, fusion, raster, timeseries
from sedge.plans import telemetry as tp
from sedge.sources.tables import read_table
from tests.test_raster import FILE_SCHEMA, cells

BANDS = ("B02", "B03", "B04", "B08")


def plain_pixels(spark, folder):
    """(scene, iy, ix) -> (crs, x, y, {band: reflectance or None}, clear)"""
    files = {(r.scene_id, r.band): r for r in raster.readable_files(spark, folder).collect()}
    by_path = {r.path: r for r in files.values()}
    stored = defaultdict(dict)
    for c in read_table(spark, folder, "band_cells").collect():
        if c.path in by_path:
            f = by_path[c.path]
            stored[f.scene_id, f.band][c.iy, c.ix] = c.value
    out = {}
    for (scene, band), grid in stored.items():
        if band not in BANDS:
            continue
        f, scl = files[scene, band], stored.get((scene, "SCL"), {})
        for (iy, ix), value in grid.items():
            key = scene, iy, ix
            if key not in out:
                kind = scl.get((iy // 2, ix // 2))
                out[key] = [f.crs, f.x0 + (ix + .5) * f.dx, f.y0 + (iy + .5) * f.dy, dict.fromkeys(BANDS),
                            kind is not None and not math.isnan(kind) and int(kind) in (3, 8, 9, 10, 11)]
            if not math.isnan(value) and (f.nodata is None or value != f.nodata):
                out[key][3][band] = value / 10000
    return {k: (crs, x, y, b, not masked and None not in b.values()) for k, (crs, x, y, b, masked) in out.items()}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.mark.parametrize("name", ["small", "odd"])
def test_monthly_composite(spark, request, name):
    folder = request.getfixturevalue(name)
    acquired = {r.scene_id: r.acquired_at for r in catalog.scene_catalog_scan(spark, folder).collect() if r.acquired_at}
    groups = defaultdict(list)
    for (scene, _, _), (crs, x, y, bands, clear) in plain_pixels(spark, folder).items():
        if scene in acquired:
            groups[crs, x, y, acquired[scene].date().replace(day=1)].append(bands if clear else None)
    got = {(r.crs, r.x, r.y, r.month): r for r in composites.monthly_composite(spark, folder).collect()}
    assert got and set(got) == set(groups)
    for key, r in got.items():
        clear = [b for b in groups[key] if b]
        assert (r.n_scenes, r.n_clear) == (len(groups[key]), len(clear))
        assert all(close(r[b], statistics.median(c[b] for c in clear) if clear else None) for b in BANDS)


def test_composite_takes_the_median_of_odd_and_even_numbers_of_scenes(spark):
    from sedge.operators.observations import median_composite
    rows = [("c", float(x), 0.0, x < 3 and k < x, k / 8) for x in range(5) for k in (3, 0, 1, 2)] + [("c", 9.0, 0.0, True, v) for v in (.5, .1, .2)]
    df = spark.createDataFrame(rows, "crs string, x double, y double, clear boolean, B02 double").selectExpr("*", "B02 B03", "B02 B04", "B02 B08")
    got = {r.x: (r.n_scenes, r.n_clear, r.B08) for r in median_composite(df, F.lit(1), "month").collect()}
    assert got == {0: (4, 0, None), 1: (4, 1, 0), 2: (4, 2, 0.0625), 3: (4, 0, None), 4: (4, 0, None), 9: (3, 3, .2)}


def inside(x, y, ring):
    found = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            found = not found
    return found


@pytest.mark.parametrize("name", ["small", "odd"])
def test_site_index_series(spark, request, name):
    folder = request.getfixturevalue(name)
    acquired = {r.scene_id: r.acquired_at for r in catalog.scene_catalog_scan(spark, folder).collect()}
    pixels, want = plain_pixels(spark, folder), defaultdict(list)
    for site in read_table(spark, folder, "sites").collect():
        ring = [tuple(p) for p in site.boundary[0]]
        (west, *_, east), (south, *_, north) = (sorted(v) for v in zip(*ring))
        for (scene, _, _), (crs, x, y, bands, clear) in pixels.items():
            if crs == site.raster_crs and west <= x <= east and south <= y <= north and inside(x, y, ring):
                want[site.site_id, scene].append(bands if clear else None)
    got = {(r.site_id, r.scene_id): r for r in composites.site_index_series(spark, folder).collect()}
    assert got and set(got) == set(want)
    for (site, scene), r in got.items():
        clear = [b for b in want[site, scene] if b]
        mean = lambda f: statistics.fmean(f(*(b[k] for k in BANDS)) for b in clear) if clear else None
        assert (r.n_pixels, r.n_clear, r.acquired_at) == (len(want[site, scene]), len(clear), acquired.get(scene))
        assert close(r.ndvi, mean(lambda b, g, red, nir: (nir - red) / (nir + red + 1e-10)))
        assert close(r.ndwi, mean(lambda b, g, red, nir: (g - nir) / (g + nir + 1e-10)))
        assert close(r.evi, mean(lambda b, g, red, nir: 2.5 * (nir - red) / (nir + 6 * red - 7.5 * b + 1 + 1e-10)))


def test_areas_find_their_files_over_many_tiles_and_keep_edge_points(spark):
    grid = [[float(10 * iy + ix) for ix in range(4)] for iy in range(4)]
    f = spark.createDataFrame([("sentinel/S1/B04.tif", "S1", "B04", "EPSG:32631", 10_220.0, 10_260.0, 10.0, -10.0, 0.0, 4, 4)], FILE_SCHEMA)
    # The first touches centres with its edges and corners, the second spans many tiles, the third lies elsewhere.
    ring = lambda w, s, e, n: [[[w, s], [e, s], [e, n], [w, n], [w, s]]]
    areas = spark.createDataFrame([("edge", "EPSG:32631", ring(10_235., 10_235., 10_245., 10_245.)), ("wide", "EPSG:32631", ring(-90_000., -90_000., 90_000., 90_000.)),
                                   ("far", "EPSG:32631", ring(0., 0., 900., 900.)), ("zone", "EPSG:32632", ring(-90_000., -90_000., 90_000., 90_000.))],
                                  "site_id string, raster_crs string, boundary array<array<array<double>>>")
    rows = R.clip_to_polygons(cells(spark, {"B04": grid}), f, areas).collect()
    assert len(rows) == len(set(rows)) == 20
    assert {(r.iy, r.ix) for r in rows if r.site_id == "edge"} == {(1, 1), (1, 2), (2, 1), (2, 2)}


def test_site_feature_table(spark, small):
    stations = {r.sensor_id: r for r in read_table(spark, small, "stations").collect()}
    values = defaultdict(list)
    for r in timeseries.sensor_harmonise(spark, small).collect():
        if r.value is not None and r.sensor_id in stations:
            s = stations[r.sensor_id]
            for name, source in composites.FEATURES.items():
                if source == (s.sensor_type, r.parameter):
                    values[s.site_id, r.bin_start.date(), name].append(r.value)
    scenes = [r for r in composites.site_index_series(spark, small).collect() if r.ndvi is not None and r.acquired_at]
    got = composites.site_feature_table(spark, small).collect()
    assert {(r.site_id, r.day) for r in got} == {k[:2] for k in values} and len(got) == len({k[:2] for k in values})
    for r in got:
        for name in composites.FEATURES:
            found = values.get((r.site_id, r.day, name))
            assert close(r[name], statistics.fmean(found) if found else None)
        end = dt.datetime.combine(r.day, dt.time()) + dt.timedelta(days=1)
        before = [(s.acquired_at, s.scene_id, s.ndvi) for s in scenes if s.site_id == r.site_id and end - dt.timedelta(days=10) <= s.acquired_at < end]
        assert (r.scene_id, r.ndvi) == (max(before)[1:] if before else (None, None))


def test_bands_and_scenes_share_one_target_grid(spark):
    grid = lambda n, factor: [[float(iy * factor * 1000 + ix * factor) for ix in range(n)] for iy in range(n)]
    rows = [("sentinel/S1/B04.tif", "S1", "B04", "EPSG:32631", 600000.0, 4800000.0, 10.0, -10.0, 0.0, 20, 20),
            ("sentinel/S1/SCL.tif", "S1", "SCL", "EPSG:32631", 600000.0, 4800000.0, 20.0, -20.0, 0.0, 10, 10)]
    warped = R.reproject(cells(spark, {"B04": grid(20, 1), "SCL": grid(10, 2)}), spark.createDataFrame(rows, FILE_SCHEMA)).collect()
    bands = {b: {(r.iy, r.ix): r for r in warped if r.band == b} for b in ("B04", "SCL")}
    assert set(bands["B04"]) == set(bands["SCL"]) and min(bands["B04"])[0] > 0
    for place, r in bands["B04"].items():
        other = bands["SCL"][place]
        assert (r.x, r.y) == (other.x, other.y) and other.value == r.value // 2000 * 2000 + r.value % 1000 // 2 * 2


def test_align_stacks_warped_cells_and_series(spark, small):
    aligned = fusion.align(spark, small)
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("band_cells.parquet") == 1
    key = lambda df: sorted(map(repr, df.collect()))
    cell_columns, series_columns = ["scene_id", "band", "crs", "iy", "ix", "x", "y", "value"], ["sensor_id", "parameter", "bin_start", "value", "n_readings", "filled"]
    assert key(aligned.filter("kind = 'raster'").select(*cell_columns)) == key(raster.raster_reproject(spark, small).select(*cell_columns))
    assert key(aligned.filter("kind = 'series'").select(*series_columns)) == key(
        timeseries.harmonise(tp.telemetry_measurements(spark, small)).select(*series_columns))
    assert aligned.filter("crs <> 'EPSG:3035'").isEmpty()
