"""Field logger exports held as file bytes in a table: read into single values, unreadable files listed with a reason."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VALUE_SCHEMA = "path string, sensor_id string, time string, parameter string, value double, error string"
_FIELDS = pa.schema([("path", pa.string()), ("sensor_id", pa.string()), ("time", pa.string()), ("parameter", pa.string()),
                     ("value", pa.float64()), ("error", pa.string())])
VALUES_AT_ONCE = 1 << 16
# Keys of a record that say whose reading it is and when it was taken; every other key may hold a value.
RECORD_KEYS = ("sensor_id", "timestamp")


def records(path: str, content: bytes) -> list[dict]:
    """All records of one export.  A file that isn't sound from start to end raises ``ValueError``.

    A ``.jsonl`` file holds one object per line, blank lines aside; any other is a single array of objects.
    """
    text = content.decode("utf-8")
    if not text.strip():
        raise ValueError("no content")
    try:
        if path.endswith(".jsonl"):
            found = [json.loads(line, parse_int=float) for line in text.split("\n") if line.strip()]
        else:
            found = json.loads(text, parse_int=float)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    if not isinstance(found, list):
        raise ValueError("not an array of records")
    if not all(isinstance(record, dict) for record in found):
        raise ValueError("a record isn't an object")
    return found


def _plain(text: str) -> str:
    """The text with halves of surrogate pairs, which JSON can escape but UTF-8 can't hold, replaced."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _values(path: str, content: bytes | None) -> Iterator[tuple]:
    try:
        found = records(path, content or b"")
    except ValueError as err:
        yield path, None, None, None, None, str(err)
        return
    for record in found:
        sensor, time = (record.get(key) for key in RECORD_KEYS)
        if isinstance(sensor, str) and isinstance(time, str):
            for key, value in record.items():
                if type(value) is float and key not in RECORD_KEYS:
                    yield path, _plain(sensor), _plain(time), _plain(key), value, None


def logger_values(files: DataFrame) -> DataFrame:
    """One row per number in the records of ``files(path, content)``, with the sensor and the time as written.

    Records without text for both are left out, and so are values that aren't numbers.  A file that can't be read
    has a single row with ``error`` set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for k in range(batch.num_rows):  # one file at a time
                for row in _values(batch.column("path")[k].as_py(), batch.column("content")[k].as_py()):
                    held.append(row)
                    if len(held) == VALUES_AT_ONCE:
                        yield _batch(held)
                        held = []
        if held:
            yield _batch(held)

    return files.select("path", "content").mapInArrow(read, VALUE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _FIELDS)], schema=_FIELDS)
