"""Folder sources: file digests, raster headers and cells from GeoTIFF files, sensor JSON files, asset copies.

Files are listed and read by Spark's ``binaryFile`` source, so listing and
reading spread over the cluster; decoding a raster happens inside the task
that read it, and only its header and cells leave the task.
"""

from __future__ import annotations

import json
import re
import shutil
import urllib.parse
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.utils import AnalysisException

from sedge.session import output_dir, settings
from sedge.sinks.tables import write_and_read
from sedge.sources import geotiff


def absolute_uri(uri: str) -> str:
    """A URI pyarrow understands: Hadoop-style ``file:/x`` and bare paths become ``file:///x``."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri if "://" in uri else "file://" + uri


def _binary_files(spark: SparkSession, folder: str, glob: str) -> DataFrame | None:
    try:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", glob).load(folder))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def file_checksums(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """SHA-256 hex digest and size of every file under ``folder`` (recursively); none when it is missing."""
    files = _binary_files(spark, folder, glob)
    if files is None:
        return spark.createDataFrame([], "path string, size_bytes bigint, sha256 string")
    return files.select("path", F.col("length").alias("size_bytes"), F.sha2(F.col("content"), 256).alias("sha256"))


HEADER_SCHEMA = ("path string, crs string, width int, height int, x0 double, y0 double, dx double, dy double, "
                 "nodata double, error string")
CELL_SCHEMA = "path string, iy int, ix int, value double"


def raster_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Grid header of every ``*.tif`` under ``folder``; unreadable files have ``error`` set and a null header."""
    files = _binary_files(spark, folder, "*.tif")
    if files is None:
        return spark.createDataFrame([], HEADER_SCHEMA)

    def read(batches):
        for frame in batches:
            rows = []
            for path, content in zip(frame.path, frame.content):
                try:
                    h = geotiff.decode(bytes(content))
                    rows.append({"path": path, "crs": h["crs"], "width": h["width"], "height": h["height"],
                                 "x0": h["x0"], "y0": h["y0"], "dx": h["dx"], "dy": h["dy"],
                                 "nodata": h["nodata"], "error": None})
                except Exception as err:
                    rows.append({"path": path, "error": f"{type(err).__name__}: {err}"})
            frame = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in HEADER_SCHEMA.split(", ")])
            # nullable dtypes, so an unreadable file's header is null rather than NaN
            yield frame.astype({"path": "string", "crs": "string", "error": "string", "width": "Int32", "height": "Int32", "x0": "Float64", "y0": "Float64",
                                "dx": "Float64", "dy": "Float64", "nodata": "Float64"})

    return files.select("path", "content").mapInPandas(read, HEADER_SCHEMA)


def raster_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell of every readable ``*.tif`` under ``folder``."""
    files = _binary_files(spark, folder, "*.tif")
    if files is None:
        return spark.createDataFrame([], CELL_SCHEMA)

    def read(batches):
        import numpy as np
        for frame in batches:
            for path, content in zip(frame.path, frame.content):
                try:
                    values = geotiff.decode(bytes(content))["values"]
                except Exception:
                    continue
                iy, ix = np.indices(values.shape)
                yield pd.DataFrame({"path": path, "iy": iy.ravel().astype("int32"), "ix": ix.ravel().astype("int32"),
                                    "value": values.ravel().astype("float64")})

    return files.select("path", "content").mapInPandas(read, CELL_SCHEMA)


SENSOR_TEXT_SCHEMA = "source_file string, by_line boolean, sound boolean, text string"
TEXTS_AT_ONCE = 1 << 14
# Opening a file counts as reading so many bytes when files are dealt out.  By default it is 4 MB, and a task gets a few files only.
MANY_SMALL_FILES = {"spark.sql.files.openCostInBytes": str(64 << 10)}


def _is_json(text: str) -> bool:
    def refuse(token: str) -> None:
        raise ValueError(token)

    try:
        json.loads(text, parse_int=float, parse_constant=refuse)
    except (ValueError, RecursionError):
        return False
    return True


def _sensor_texts(files: DataFrame) -> DataFrame:
    """The texts of ``files(source_file, content)``, each line of a ``.jsonl`` file or a whole document, and whether their file is sound."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for k in range(batch.num_rows):  # one file at a time
                name, text = batch.column(0)[k].as_py(), batch.column(1)[k].as_py().decode("utf-8", "replace")
                by_line = name.endswith(".jsonl")
                texts = [line for line in re.split("\r\n|\r|\n", text) if line.strip(" ")] if by_line else [text]
                sound = all(map(_is_json, texts))
                for line in texts:
                    held.append((name, by_line, sound, line))
                    if len(held) == TEXTS_AT_ONCE:
                        yield _text_batch(held)
                        held = []
        if held:
            yield _text_batch(held)

    return files.mapInArrow(read, SENSOR_TEXT_SCHEMA)


def _text_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.bool_(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                      names=["source_file", "by_line", "sound", "text"])


def sensor_files(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Records of the ``*.json`` (one document each) and ``*.jsonl`` files under ``folder``.

    A file with any text that is not valid JSON is skipped whole, so a parsed
    record never survives from a corrupt file.  The schema is inferred unless
    given; ``source_file`` names each record's file.

    Folders of sensor files hold very many small ones, and opening them takes
    most of the time.  So each is opened once: its texts go to one table, from
    which the schema and the records are read.
    """
    files = _binary_files(spark, folder, "*.{json,jsonl}")
    if files is None:
        return spark.createDataFrame([], "source_file string")
    contents = files.select(F.col("_metadata.file_path").alias("source_file"), "content")
    with settings(spark, MANY_SMALL_FILES):
        texts = write_and_read(_sensor_texts(contents), output_dir(spark, "sensor_texts"))
    parts = []
    for by_line in (True, False):
        part = texts.filter(F.col("by_line") == by_line)
        if part.isEmpty():
            continue
        fields = (spark.createDataFrame([], schema).schema if schema
                  else spark.read.json(part.select("text").rdd.map(lambda row: row.text)).schema)
        fields = StructType([f for f in fields if f.name != "_corrupt_record"])
        # An array is a record per element, any other object a single one.  A text that holds anything else is one empty record.
        parsed = part.filter("sound").select("source_file", F.from_json("text", ArrayType(fields)).alias("_all"))
        records = F.when(F.forall("_all", lambda r: r.isNotNull()), F.col("_all")).otherwise(F.array(F.lit(None).cast(fields)))
        parts.append(parsed.select("source_file", F.explode(records).alias("_r")).select("source_file", "_r.*"))
    if not parts:
        return spark.createDataFrame([], "source_file string")
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


FETCH_SCHEMA = "scene_id string, band string, href string, target_path string, status string, n_bytes bigint, error string"


def fetch_assets(pending: DataFrame, dest_root: str, schemes: Sequence[str] = ("file",),
                 partitions: int | None = None) -> DataFrame:
    """Copies each pending asset's ``href`` to ``dest_root/target_path``; one status row per asset.

    The copy goes to a temporary name and is renamed when complete, so a
    failed copy never looks done.  Only the given URL schemes are fetched;
    other assets are reported as ``skipped``.  Copies spread over
    ``partitions`` tasks (default: the session's parallelism).
    """
    root = dest_root.rstrip("/")
    allowed = set(schemes)
    n = partitions or pending.sparkSession.sparkContext.defaultParallelism

    def copy(batches):
        import urllib.request
        from pyarrow import fs as pafs
        for frame in batches:
            out = []
            for row in frame.itertuples(index=False):
                target = f"{root}/{row.target_path}"
                parsed = urllib.parse.urlparse(row.href)
                scheme = parsed.scheme or "file"
                status, size, error = "copied", None, None
                if scheme not in allowed:
                    status, error = "skipped", f"scheme {scheme} not enabled"
                else:
                    try:
                        dest_fs, dest = pafs.FileSystem.from_uri(absolute_uri(target))
                        tmp = dest + ".part"
                        dest_fs.create_dir(dest.rsplit("/", 1)[0], recursive=True)
                        if scheme == "file":
                            source = open(urllib.parse.unquote(parsed.path), "rb")
                        else:
                            source = urllib.request.urlopen(row.href, timeout=120)
                        with source as src, dest_fs.open_output_stream(tmp) as dst:
                            shutil.copyfileobj(src, dst, 1 << 20)
                        dest_fs.move(tmp, dest)
                        size = dest_fs.get_file_info(dest).size
                    except Exception as err:
                        status, error = "failed", f"{type(err).__name__}: {err}"
                out.append({"scene_id": row.scene_id, "band": row.band, "href": row.href,
                            "target_path": row.target_path, "status": status, "n_bytes": size, "error": error})
            yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in FETCH_SCHEMA.split(", ")]).astype(
                {"n_bytes": "Int64", "error": "string", "status": "string"})

    return pending.repartition(n).mapInPandas(copy, FETCH_SCHEMA)
