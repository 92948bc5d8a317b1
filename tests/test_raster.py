"""Band stacking, cloud masking, spectral indices and resampling on small grids built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sedge.operators import raster as R

FILE_SCHEMA = ("path string, scene_id string, band string, crs string, x0 double, y0 double, dx double, dy double, "
               "nodata double, width int, height int")


def files(spark, bands, scene="S1", dx=10.0):
    return spark.createDataFrame(
        [(f"sentinel/{scene}/{b}.tif", scene, b, "EPSG:32631", 0.0, 100.0, dx * (2 if b == "SCL" else 1),
          -dx * (2 if b == "SCL" else 1), 0.0, 4, 2) for b in bands], FILE_SCHEMA)


def cells(spark, values_by_band, scene="S1"):
    rows = []
    for band, grid in values_by_band.items():
        for iy, row in enumerate(grid):
            for ix, v in enumerate(row):
                rows.append((f"sentinel/{scene}/{band}.tif", iy, ix, float(v)))
    return spark.createDataFrame(rows, "path string, iy int, ix int, value double")


def test_ndvi_skips_nodata_and_keeps_the_rest(spark):
    # The first column is nodata (0) in one band, the second not a number.
    stack = R.band_stack(cells(spark, {"B04": [[0, 900, 1200]], "B08": [[3100, math.nan, 3600]]}), files(spark, ["B04", "B08"]))
    out = {r.ix: r.ndvi for r in R.compute_indices(stack, ["NDVI"]).collect()}
    assert abs(out[2] - 0.5) < 1e-9
    assert out[1] is None or math.isnan(out[1])


def test_available_indices_and_skipping(spark):
    assert R.available_indices() == ["NDVI", "NDWI", "EVI", "SAVI"]
    stack = R.band_stack(cells(spark, {"B04": [[1]], "B08": [[3]]}), files(spark, ["B04", "B08"]))
    out = R.compute_indices(stack, ["NDVI", "EVI", "nope"])
    assert "ndvi" in out.columns and "evi" in out.columns
    assert out.collect()[0].evi is None


def test_zero_denominator_is_null_and_all_zero_is_zero(spark):
    stack = R.band_stack(cells(spark, {"B04": [[0, -1e-10]], "B08": [[0, 0]]}), files(spark, ["B04", "B08"]))
    out = {r.ix: r.ndvi for r in R.compute_indices(stack, ["NDVI"]).collect()}
    assert out[0] == 0.0 and out[1] is None


def test_cloud_fraction_of_scenes_with_and_without_a_class_layer(spark):
    both = files(spark, ["SCL"], "clear").union(files(spark, ["B04"], "bare"))
    scenes = spark.createDataFrame([("clear",), ("bare",)], "scene_id string")
    grid = cells(spark, {"SCL": [[5, 6, 11, 5, 3, 7]]}, "clear")
    out = {r.scene_id: r for r in R.scene_cloud_fraction(grid, both, scenes).collect()}
    assert out["clear"].n_masked == 2 and abs(out["clear"].cloud_fraction - 2 / 6) < 1e-9
    assert out["bare"].n_cells == 0 and out["bare"].cloud_fraction == 0


def test_cloud_mask_blanks_masked_pixels_only(spark):
    bands = {"B02": [[1, 2, 3, 4], [5, 6, 7, 8]], "B04": [[1, 1, 1, 1], [1, 1, 1, 1]]}
    stack = R.band_stack(cells(spark, bands), files(spark, ["B02", "B04"]))
    scl = R.scene_class_cells(cells(spark, {"SCL": [[9, 4]]}), files(spark, ["SCL"]))
    out = {(r.iy, r.ix): r for r in R.cloud_mask(stack, scl).collect()}
    assert out[(0, 0)].masked and out[(0, 0)].B02 is None and out[(1, 1)].SCL == 9
    assert not out[(0, 2)].masked and out[(0, 2)].B02 == 3.0 and out[(0, 2)].SCL == 4


def test_resample_mean_and_mode(spark):
    f = files(spark, ["B05", "SCL"])
    c = cells(spark, {"B05": [[1, 3, 0, float("nan")], [5, 7, 0, 0]], "SCL": [[8, 4, 4, 8], [8, 4, 0, 0]]})
    located = R.located_cells(c, f)
    out = {(r.band, r.cix): (r.value, r.n_valid) for r in R.resample_coarse(located, 2).collect()}
    assert out[("B05", 0)] == (4.0, 4)
    assert out[("B05", 1)] == (None, 0)
    # ties between classes go to the smallest; nodata (0) cells are not valid
    assert out[("SCL", 0)] == (4.0, 4)
    assert out[("SCL", 1)] == (4.0, 2)


def test_custom_index_registered_again_replaces(spark):
    stack = R.band_stack(cells(spark, {"B03": [[1]], "B08": [[3]]}), files(spark, ["B03", "B08"]))
    registry = R.IndexRegistry().register("g", lambda b: b.B08 + b.B03).register("g", lambda b: b.B08 / b.B03)
    assert registry.apply(stack).collect()[0].g == 3.0


def test_reflectance_nodata_and_nan(spark):
    located = R.located_cells(cells(spark, {"B05": [[0, 5000, float("nan"), 65535]]}), files(spark, ["B05"]))
    out = {r.ix: r.reflectance for r in R.reflectance(located).collect()}
    assert out[0] is None and out[1] == 0.5 and out[2] is None and math.isclose(out[3], 6.5535)


def test_reproject_keeps_cells_and_maps_back_to_their_source(spark):
    from sedge.functions import projections as PJ
    n = 30
    f = spark.createDataFrame([("sentinel/S1/B04.tif", "S1", "B04", "EPSG:32631", 600000.0, 4800000.0, 10.0, -10.0,
                                0.0, n, n)], FILE_SCHEMA)
    c = cells(spark, {"B04": [[iy * 1000 + ix for ix in range(n)] for iy in range(n)]})
    out = R.reproject(c, f, "EPSG:3035")
    sx, sy = PJ.transform("EPSG:3035", "EPSG:32631", F.col("x"), F.col("y"))
    checked = out.select("value", F.floor((sx - 600000.0) / 10.0).alias("six"),
                         F.floor((sy - 4800000.0) / -10.0).alias("siy")).collect()
    assert all(r.value == r.siy * 1000 + r.six for r in checked)
    assert abs(len(checked) - n * n) <= 2 * n
    keys = out.select("iy", "ix").distinct().count()
    assert keys == len(checked)


def test_reproject_never_broadcasts_cells_that_are_small_on_disk_only(spark, tmp_path):
    cells = spark.range(10_000).selectExpr("'a.tif' AS path", "CAST(id DIV 100 AS int) AS iy", "CAST(id % 100 AS int) AS ix", "1D AS value")
    cells.write.parquet(f"{tmp_path}/cells")
    files = spark.createDataFrame([("a.tif", "S1", "B04", "EPSG:32631", 100, 100, 500000.0, 4500000.0, 10.0, -10.0, 0.0)],
                                  "path string, scene_id string, band string, crs string, width int, height int, x0 double, "
                                  "y0 double, dx double, dy double, nodata double")
    out = R.reproject(spark.read.parquet(f"{tmp_path}/cells"), files, "EPSG:3035")
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
