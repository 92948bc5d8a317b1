"""File sinks written from executors: GeoTIFF tiles and a Zarr (v2) array store.

Cells are grouped by tile (or chunk) with ``applyInPandas``, so every group
holds at most ``tile * tile`` cells whatever the raster size, and each task
writes its own files straight to the shared output folder.  The driver
writes only a store's few-byte root document.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.sources import geotiff
from sedge.sources.files import absolute_uri

WRITTEN_SCHEMA = ("path string, scene_id string, band string, tile_y int, tile_x int, width int, height int, "
                  "n_bytes bigint, sha256 string")


class _AtomicOutput:
    """Writes to a temporary name beside the target and renames it into place on success.

    A task that is retried, or runs twice speculatively, never leaves a torn
    file: readers see either the old file or a complete new one.
    """

    def __init__(self, uri: str) -> None:
        self.filesystem, self.path = pafs.FileSystem.from_uri(uri)
        self.tmp = f"{self.path}.{uuid.uuid4().hex}.tmp"

    def __enter__(self):
        self.filesystem.create_dir(self.path.rsplit("/", 1)[0], recursive=True)
        self.stream = self.filesystem.open_output_stream(self.tmp)
        return self.stream

    def __exit__(self, kind, value, traceback) -> None:
        self.stream.close()
        if kind is None:
            self.filesystem.move(self.tmp, self.path)
        else:
            self.filesystem.delete_file(self.tmp)


def _open_output(uri: str) -> _AtomicOutput:
    return _AtomicOutput(uri)


def _absolute(uri: str) -> str:
    return absolute_uri(uri)


def open_output(uri: str):
    """An output stream for ``uri`` (local, ``file:`` or any file system pyarrow supports), parents created."""
    return _open_output(_absolute(uri))


def geotiff_tiles(pixels: DataFrame, out: str, bands: Sequence[str], tile: int = 256,
                  compress: bool = True) -> DataFrame:
    """Writes each (scene, band, tile) of a wide pixel table as a GeoTIFF; returns one row per file.

    ``pixels`` has ``scene_id, iy, ix`` and the band columns, plus the grid
    header ``crs, x0, y0, dx, dy`` of the scene.  Tile ``(ty, tx)`` covers rows
    ``ty*tile .. ty*tile+tile-1`` and the same for columns; cells absent from
    the table are written as NaN, which is also the declared nodata value.
    """
    root = _absolute(out.rstrip("/"))
    # All bands of a tile travel together, so the ids and the header go with each pixel once, not once per band.
    wide = pixels.select("scene_id", "iy", "ix", "crs", "x0", "y0", "dx", "dy", *[F.col(b).cast("double").alias(b) for b in bands],
                         F.floor(F.col("iy") / tile).cast("int").alias("tile_y"),
                         F.floor(F.col("ix") / tile).cast("int").alias("tile_x"))

    def write(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        ty, tx = int(first.tile_y), int(first.tile_x)
        rows = group.iy.to_numpy() - ty * tile
        cols = group.ix.to_numpy() - tx * tile
        height, width = int(rows.max()) + 1, int(cols.max()) + 1
        x0 = float(first.x0) + tx * tile * float(first.dx)
        y0 = float(first.y0) + ty * tile * float(first.dy)
        written = []
        for band in bands:
            grid = np.full((height, width), np.nan)
            grid[rows, cols] = group[band].to_numpy(dtype="float64")
            blob = geotiff.encode(grid, x0, y0, float(first.dx), float(first.dy), first.crs, float("nan"), compress)
            path = f"{root}/{first.scene_id}/{band}/{ty}_{tx}.tif"
            with _open_output(path) as stream:
                stream.write(blob)
            written.append({"path": path, "scene_id": first.scene_id, "band": band, "tile_y": ty, "tile_x": tx, "width": width,
                            "height": height, "n_bytes": len(blob), "sha256": hashlib.sha256(blob).hexdigest()})
        return pd.DataFrame(written)

    return wide.groupBy("scene_id", "tile_y", "tile_x").applyInPandas(write, WRITTEN_SCHEMA)


ZARR_WRITTEN_SCHEMA = "array string, chunk string, n_bytes bigint"


def zarr_arrays(cells: DataFrame, store: str, array_col: str, row_col: str, col_col: str, value_col: str | Sequence[str],
                shapes: DataFrame, chunk: int | tuple[int, int] = 256) -> DataFrame:
    """Writes 2-D float64 arrays as a Zarr v2 store, one or more chunk files per task group; overwrites chunks.

    ``cells`` holds ``(array, row, col, value)``; ``shapes`` holds one row per
    array with ``array, n_rows, n_cols``.  With a list of value columns, each is
    an array ``<array>/<column>`` of its own, and ``shapes`` names those.
    Chunks of ``chunk`` rows and columns are zlib-compressed, C-ordered, and
    padded with NaN (the declared fill value).  Chunk files
    and the ``.zarray`` documents (from ``shapes``) are written by the
    executors; returns one row per file written.
    """
    root = _absolute(store.rstrip("/"))
    height, width = (chunk, chunk) if isinstance(chunk, int) else chunk
    columns = {"": value_col} if isinstance(value_col, str) else {f"/{c}": c for c in value_col}
    # All arrays of a chunk travel together, so the keys go with each cell once, not once per array.
    keyed = cells.select(F.col(array_col).alias("array"), F.col(row_col).cast("long").alias("r"),
                         F.col(col_col).cast("long").alias("c"), *[F.col(c).cast("double").alias(f"v{c}") for c in columns.values()])
    keyed = keyed.withColumns({"cr": F.floor(F.col("r") / height), "cc": F.floor(F.col("c") / width)})

    def write(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        cr, cc = int(first.cr), int(first.cc)
        rows, cols = group.r.to_numpy() - cr * height, group.c.to_numpy() - cc * width
        written = []
        for suffix, column in columns.items():
            block = np.full((height, width), np.nan)
            block[rows, cols] = group[f"v{column}"].to_numpy()
            blob = zlib.compress(block.astype("<f8").tobytes(), 5)
            array, name = first["array"] + suffix, f"{cr}.{cc}"
            with _open_output(f"{root}/{array}/{name}") as stream:
                stream.write(blob)
            written.append({"array": array, "chunk": name, "n_bytes": len(blob)})
        return pd.DataFrame(written)

    written = keyed.groupBy("array", "cr", "cc").applyInPandas(write, ZARR_WRITTEN_SCHEMA)
    return written.unionByName(zarr_metadata(shapes, root, (height, width)))


def zarr_metadata(shapes: DataFrame, root: str, chunk: tuple[int, int]) -> DataFrame:
    """The ``.zarray`` documents of every array, written by the executors; one row per document."""
    root = _absolute(root.rstrip("/"))

    def write(batches):
        for frame in batches:
            names = []
            for row in frame.itertuples(index=False):
                meta = {"zarr_format": 2, "shape": [int(row.n_rows), int(row.n_cols)],
                        "chunks": list(chunk), "dtype": "<f8", "compressor": {"id": "zlib", "level": 5},
                        "fill_value": "NaN", "order": "C", "filters": None}
                with _open_output(f"{root}/{row.array}/.zarray") as stream:
                    stream.write(json.dumps(meta).encode())
                names.append(row.array)
            yield pd.DataFrame({"array": names, "chunk": ".zarray", "n_bytes": 0})

    return shapes.select("array", "n_rows", "n_cols").mapInPandas(write, ZARR_WRITTEN_SCHEMA)


def write_zarr_group(store: str) -> None:
    """The root ``.zgroup`` document of a store (a few bytes, written once)."""
    with _open_output(f"{_absolute(store.rstrip('/'))}/.zgroup") as stream:
        stream.write(json.dumps({"zarr_format": 2}).encode())


# A store's folder holds one complete Zarr group per version and this document, which names the valid one.
CURRENT = "current.json"


def new_version(store: str) -> str:
    """The folder of a new, still invisible version of ``store``, with its root document."""
    version = f"{_absolute(store.rstrip('/'))}/{uuid.uuid4().hex}"
    write_zarr_group(version)
    return version


def publish(version: str) -> None:
    """Makes a completely written version the store's valid one; readers see the old or the new one, never a mix."""
    store, _, name = version.rpartition("/")
    with _open_output(f"{store}/{CURRENT}") as stream:
        stream.write(json.dumps({"version": name}).encode())


def current_version(store: str) -> str:
    """The Zarr group that readers of ``store`` should open."""
    filesystem, path = pafs.FileSystem.from_uri(_absolute(store.rstrip("/")))
    with filesystem.open_input_stream(f"{path}/{CURRENT}") as stream:
        return f"{_absolute(store.rstrip('/'))}/{json.loads(stream.read())['version']}"
