"""File sinks and sources: GeoTIFF and Zarr round trips, digests, sensor files and asset copies."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import zlib

import numpy as np

from sedge.sinks import files as sinks
from sedge.sources import files as sources


def test_geotiff_tiles_written_and_read_back(spark):
    rows = [("S1", iy, ix, "EPSG:32631", 0.0, 100.0, 10.0, -10.0, float(iy * 10 + ix)) for iy in range(5) for ix in range(3)]
    pixels = spark.createDataFrame(rows, "scene_id string, iy int, ix int, crs string, x0 double, y0 double, "
                                         "dx double, dy double, B04 double")
    out = tempfile.mkdtemp(prefix="tiles-")
    written = {(r.tile_y, r.tile_x): r for r in sinks.geotiff_tiles(pixels, out, ["B04"], tile=4).collect()}
    assert set(written) == {(0, 0), (1, 0)}
    headers = {os.path.basename(r.path): r for r in sources.raster_headers(spark, out).collect()}
    assert headers["1_0.tif"].y0 == 60.0 and headers["1_0.tif"].height == 1 and headers["1_0.tif"].error is None
    cells = {(r.path.split("/")[-1], r.iy, r.ix): r.value for r in sources.raster_cells(spark, out).collect()}
    assert cells[("1_0.tif", 0, 2)] == 42.0 and cells[("0_0.tif", 3, 1)] == 31.0
    digests = {r.path: r.sha256 for r in sources.file_checksums(spark, out).collect()}
    for r in written.values():
        with open(r.path.removeprefix("file://"), "rb") as fh:
            assert hashlib.sha256(fh.read()).hexdigest() == r.sha256
        assert digests[r.path.replace("file://", "file:")] == r.sha256


def test_geotiff_tiles_hand_each_pixel_over_once(spark, tmp_path):
    pixels = spark.createDataFrame([("S1", 0, ix, "EPSG:32631", 0.0, 100.0, 10.0, -10.0, float(ix), None) for ix in range(3)],
                                   "scene_id string, iy int, ix int, crs string, x0 double, y0 double, dx double, dy double, B04 double, ndvi double")
    written = sinks.geotiff_tiles(pixels, str(tmp_path), ["B04", "ndvi"], tile=2)
    assert "Generate" not in written._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.band, r.tile_x, r.width) for r in written.collect()) == [("B04", 0, 2), ("B04", 1, 1), ("ndvi", 0, 2), ("ndvi", 1, 1)]
    cells = {(r.path.split("/")[-2], r.path.split("/")[-1], r.ix): r.value for r in sources.raster_cells(spark, str(tmp_path)).collect()}
    assert cells["B04", "0_1.tif", 0] == 2.0 and cells["ndvi", "0_0.tif", 1] is None


def test_unreadable_raster_is_listed_with_error(spark):
    folder = tempfile.mkdtemp(prefix="bad-tif-")
    with open(os.path.join(folder, "B02.tif"), "wb") as fh:
        fh.write(b"not a tiff")
    row = sources.raster_headers(spark, folder).collect()[0]
    assert row.error and row.width is None


def test_zarr_chunks_and_metadata(spark):
    cells = spark.createDataFrame([("a/x", r, c, float(r * 3 + c)) for r in range(3) for c in range(3)],
                                  "array string, iy long, ix long, value double")
    shapes = spark.createDataFrame([("a/x", 3, 3)], "array string, n_rows long, n_cols long")
    store = tempfile.mkdtemp(prefix="zarr-")
    sinks.write_zarr_group(store)
    written = sinks.zarr_arrays(cells, store, "array", "iy", "ix", "value", shapes, chunk=2).collect()
    assert sorted(r.chunk for r in written) == [".zarray", "0.0", "0.1", "1.0", "1.1"]
    meta = json.load(open(os.path.join(store, "a/x/.zarray")))
    assert meta["shape"] == [3, 3] and meta["chunks"] == [2, 2]
    block = np.frombuffer(zlib.decompress(open(os.path.join(store, "a/x/1.1"), "rb").read()), "<f8").reshape(2, 2)
    assert block[0, 0] == 8.0 and np.isnan(block[1, 1])


def test_zarr_arrays_of_one_grid_travel_together(spark, tmp_path):
    cells = spark.createDataFrame([("s", 0, c, float(c), None) for c in range(3)], "array string, iy long, ix long, red double, nir double")
    shapes = spark.createDataFrame([("s/red", 1, 3), ("s/nir", 1, 3)], "array string, n_rows long, n_cols long")
    written = sinks.zarr_arrays(cells, str(tmp_path), "array", "iy", "ix", ["red", "nir"], shapes, (1, 2))
    assert sorted((r.array, r.chunk) for r in written.collect()) == [(f"s/{v}", c) for v in ("nir", "red") for c in (".zarray", "0.0", "0.1")]
    assert json.loads((tmp_path / "s/red/.zarray").read_text())["chunks"] == [1, 2]
    block = lambda name: np.frombuffer(zlib.decompress((tmp_path / "s" / name).read_bytes()), "<f8")
    np.testing.assert_array_equal(block("red/0.1"), [2.0, np.nan])
    assert np.isnan(block("nir/0.0")).all() and len(block("nir/0.0")) == 2


def test_a_store_switches_to_a_complete_version(spark, tmp_path):
    from sedge.plans import files as jobs

    def arrays(names, value):
        version = sinks.new_version(str(tmp_path))
        cells = spark.createDataFrame([(n, 0, 0, value) for n in names], "array string, iy long, ix long, value double")
        shapes = spark.createDataFrame([(n, 1, 1) for n in names], "array string, n_rows long, n_cols long")
        jobs._once(sinks.zarr_arrays(cells, version, "array", "iy", "ix", "value", shapes, 2), "test_status")
        return version

    sinks.publish(first := arrays(["a", "b"], 1.0))
    second = arrays(["b"], 2.0)
    assert sinks.current_version(str(tmp_path)) == first
    sinks.publish(second)
    folder = sinks.current_version(str(tmp_path)).removeprefix("file://")
    assert sorted(os.listdir(folder)) == [".zgroup", "b"]
    assert np.frombuffer(zlib.decompress(open(f"{folder}/b/0.0", "rb").read()))[0] == 2.0


def test_file_jobs_write_once(spark, small, tmp_path):
    from sedge.plans import files as jobs

    written = jobs.geotiff_sink(spark, small, str(tmp_path))
    paths = [r.path.removeprefix("file://") for r in written.collect()]
    times = [os.stat(p).st_mtime_ns for p in paths]
    assert paths and written.count() == len(paths) and [os.stat(p).st_mtime_ns for p in paths] == times


def test_text_behind_a_document_makes_a_sensor_file_unreadable(spark, tmp_path):
    # Made-up exports: whole, and with text behind the data.
    for name, text in (("a.json", '[{"vwc": 1}]'), ("b.json", '[{"vwc": 2}] trailing'), ("c.jsonl", '{"vwc": 3}\n'), ("d.jsonl", '{"vwc": 4} x\n')):
        (tmp_path / name).write_text(text)
    assert sorted(r.vwc for r in sources.sensor_files(spark, str(tmp_path)).collect()) == [1, 3]


def test_sensor_files_skip_corrupt_files_whole(spark):
    folder = tempfile.mkdtemp(prefix="sensor-files-")
    os.makedirs(os.path.join(folder, "a"))
    with open(os.path.join(folder, "a", "good.jsonl"), "w") as fh:
        fh.write('{"sensor_id": "s1", "bod": 1}\n{"sensor_id": "s1", "bod": 2}\n')
    with open(os.path.join(folder, "bad.jsonl"), "w") as fh:
        fh.write('{"sensor_id": "s2", "bod": 3}\n{"sensor_id": \n')
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('[{"sensor_id": "s3", "ph": 7},\n {"sensor_id": "s3", "ph": 8}]')
    with open(os.path.join(folder, "broken.json"), "w") as fh:
        fh.write('{"sensor_id": "s4"')
    rows = sources.sensor_files(spark, folder).collect()
    assert sorted(r.sensor_id for r in rows) == ["s1", "s1", "s3", "s3"]


def test_sensor_files_are_opened_once(spark, tmp_path):
    # Made-up exports, among them one with a record that isn't an object.
    for name, text in (("a.jsonl", '{"vwc": 1}\n\n[{"vwc": 2}, {"vwc": 3}]\n'), ("b.json", '{"ph": 7}'), ("c.json", '[{"ph": 8}, 5]'), ("d.json", "[]")):
        (tmp_path / name).write_text(text)
    rows = sources.sensor_files(spark, str(tmp_path))
    assert sorted((r.source_file[-7:].strip("/"), r.vwc, r.ph) for r in rows.collect() if r.vwc or r.ph) == [
        ("a.jsonl", 1, None), ("a.jsonl", 2, None), ("a.jsonl", 3, None), ("b.json", None, 7)]
    assert rows.count() == 5
    assert not [path for path in rows.inputFiles() if str(tmp_path) in path]


def test_fetch_assets_copies_local_files_and_reports_others(spark):
    src = tempfile.mkdtemp(prefix="mirror-")
    with open(os.path.join(src, "B02.tif"), "wb") as fh:
        fh.write(b"\x01" * 1000)
    pending = spark.createDataFrame([
        ("S1", "B02", f"file://{src}/B02.tif", "sentinel/S1/B02.tif"),
        ("S1", "B03", f"file://{src}/missing.tif", "sentinel/S1/B03.tif"),
        ("S1", "B04", "https://example.invalid/B04.tif", "sentinel/S1/B04.tif")],
        "scene_id string, band string, href string, target_path string")
    dest = tempfile.mkdtemp(prefix="download-")
    out = {r.band: r for r in sources.fetch_assets(pending, dest).collect()}
    assert out["B02"].status == "copied" and out["B02"].n_bytes == 1000
    assert out["B03"].status == "failed" and not os.path.exists(os.path.join(dest, "sentinel/S1/B03.tif"))
    assert out["B04"].status == "skipped"
