"""Finding all pairs of signatures within a distance, by a multi-index Hamming join.

A signature is a row of 16-bit slots, cut into chunks.  By the pigeonhole principle two signatures
that differ in fewer than ``chunks * (errors + 1)`` slots have a chunk with at most ``errors``
different slots.  With one allowed error, a chunk gives one key per slot left out; with none, one
key for the whole chunk.  Signatures that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.llm.tables import kept
from sedge.llm.words import mix

PAIRS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Index:
    """How signatures are keyed and compared.

    ``limit`` is the largest distance reported, counted in slots.
    ``min_size_ratio`` skips pairs whose sizes alone rule them out.  Groups sharing a key are
    compared in blocks of about ``block`` rows, so no task holds a whole hot group.
    """

    slots: int
    chunks: int
    errors: int
    limit: int
    min_size_ratio: float = 0.0
    block: int = 512

    @property
    def width(self) -> int:
        return self.slots // self.chunks

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """The 64-bit keys of each signature, in a fixed order."""
        parts = signatures.reshape(len(signatures), self.chunks, self.width).astype(np.uint64)
        keys = []
        for chunk in range(self.chunks):
            for left_out in range(self.width if self.errors else 1):
                key = np.full(len(parts), chunk * self.width + left_out + 1, dtype=np.uint64)
                for slot in range(self.width):
                    if not (self.errors and slot == left_out):
                        key = mix(key * np.uint64(65537) + parts[:, chunk, slot] + np.uint64(slot))
                keys.append(key)
        return np.stack(keys, 1).view(np.int64)

    def first_shared(self, different: np.ndarray) -> np.ndarray:
        """The first key two signatures share, from their slot differences; -1 if none."""
        parts = different.reshape(len(different), self.chunks, self.width)
        wrong = parts.sum(2)
        near = wrong <= self.errors
        chunk = near.argmax(1)
        rows = np.arange(len(parts))
        if self.errors:
            number = chunk * self.width + np.where(wrong[rows, chunk] == 1, parts[rows, chunk].argmax(1), 0)
        else:
            number = chunk
        return np.where(near.any(1), number, -1)

    def near(self, xor: np.ndarray, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each pair that met under key ``number``, and whether to report it there."""
        distance = np.count_nonzero(xor, axis=1)
        # A pair that shares several keys is reported once, under the first of them.
        return distance, (distance <= self.limit) & (self.first_shared(xor != 0) == number)


@dataclass(frozen=True)
class EditIndex:
    """Compares word sets by signatures in which every word flips one bit.

    One edit flips two bits at most, so no pair within ``max_percent`` edits per word of the larger
    text is lost.  Keys come from the caller; a pair is reported under each one it shares.
    """

    slots: int
    max_percent: int
    block: int = 512

    @property
    def min_size_ratio(self) -> float:
        return (99.9 - self.max_percent) / 100  # a little less, so that rounding rules out no pair

    def signatures(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        width, rows = 16 * self.slots, len(offsets) - 1
        bit = (words >> np.uint64(32)).astype(np.int64) % width
        counts = np.bincount(np.repeat(np.arange(rows) * width, np.diff(offsets)) + bit, minlength=rows * width)
        return np.packbits((counts & 1).astype(bool).reshape(rows, width), axis=1)

    def near(self, xor: np.ndarray, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each pair in bits, and whether so few edits can explain it."""
        distance = np.bitwise_count(xor).sum(1)
        return distance, distance <= 2 * (self.max_percent * size // 100)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32 if pa.types.is_binary(column.type) else np.int64)
    start = offsets[column.offset]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[start:start + len(column) * width * 2].view(np.uint16).reshape(-1, width)


def _keyed(index: Index) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = index.keys(_matrix(batch.column("signature"), index.slots))
                n = keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.tile(np.arange(n, dtype=np.int32), len(keys))),
                     batch.column("id").take(pa.array(np.repeat(np.arange(len(keys)), n)))], ["key", "number", "id"])
    return run


def _spanning(a: np.ndarray, b: np.ndarray, parents: list[int], details: list, confirm: Callable) -> list[bool]:
    """Which pairs are confirmed and join two rows that no earlier confirmed pair connects."""
    def root(x: int) -> int:
        while parents[x] != x:
            parents[x] = x = parents[parents[x]]
        return x

    joins = []
    for x, y in zip(a.tolist(), b.tolist()):
        low, high = root(x), root(y)
        joins.append(low != high and confirm(details[x], details[y]))
        if joins[-1]:
            parents[high] = low
    return joins


def _near(index: Index | EditIndex, batch: pa.RecordBatch, groups: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs of rows of one group, in portions, nearest first: each row with the later rows of its group."""
    n = batch.num_rows
    later = np.append(groups[1:], n)[np.searchsorted(groups, np.arange(n), "right") - 1] - np.arange(n) - 1
    signatures = _matrix(batch.column("signature"), index.slots)
    size, half, number = (batch.column(c).to_numpy() for c in ("size", "half", "number"))
    split = batch.column("split").to_numpy(zero_copy_only=False)
    ends = np.cumsum(later)
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
        counts = later[start:stop]
        a = np.repeat(np.arange(start, stop), counts)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = stop
        larger = np.maximum(size[a], size[b])
        fits = np.minimum(size[a], size[b]) >= index.min_size_ratio * larger
        fits &= (~split[a] | (half[a] != half[b])) & (part[a] != part[b])
        a, b = a[fits], b[fits]
        distance, fits = index.near(signatures[a] ^ signatures[b], larger[fits], number[a])
        a, b = a[fits], b[fits]
        if len(a):
            nearest = np.argsort(distance[fits], kind="stable")
            yield a[nearest], b[nearest]


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    """The part of each row; without such a column every row is one of its own."""
    return batch.column("part").to_numpy() if "part" in batch.schema.names else np.arange(batch.num_rows)


def _compared(index: Index | EditIndex, confirm: Callable) -> Callable:
    def close(batch: pa.RecordBatch, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Pairs of rows of one group that connect what is alike."""
        details = batch.column("detail").to_pylist()
        part = _parts(batch)
        _, first, place = np.unique(part, return_index=True, return_inverse=True)
        parents = first[place].tolist()  # rows of one part are linked from the start
        ids = batch.column("id")
        for a, b in _near(index, batch, groups, part):
            joins = np.array(_spanning(a, b, parents, details, confirm))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[joins])), ids.take(pa.array(b[joins]))], ["a", "b"])
    return _by_group(close)


def _accompanied(index: Index | EditIndex) -> Callable:
    def close(batch: pa.RecordBatch, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The rows that are near another row of their group."""
        found = np.zeros(batch.num_rows, dtype=bool)
        for a, b in _near(index, batch, groups, _parts(batch)):
            found[a] = found[b] = True
        yield batch.select(["key", "number", "id"]).filter(pa.array(found))
    return _by_group(close)


def _by_group(close: Callable) -> Callable:
    """Hands ``close`` batches of whole groups, with the first row of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            key, cell = whole.column("key").to_numpy(), whole.column("cell").to_numpy()
            groups = np.append(0, np.flatnonzero((key[1:] != key[:-1]) | (cell[1:] != cell[:-1])) + 1)
            last = int(groups[-1])  # the next batch may continue this group
            if last:
                yield from close(whole.slice(0, last), groups[:-1])
            held = [whole.slice(last)]
        for rest in held:
            yield from close(rest, np.zeros(1, dtype=np.int64))
    return run


def shared_keys(rows: DataFrame, index: Index) -> DataFrame:
    """``key, number, id, count`` of every key that ``count`` rows share, two at least."""
    return shared(rows.select("id", "signature").mapInArrow(_keyed(index), "key long, number int, id long"))


def shared(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed(key, number, id)`` whose key others have too, with the ``count`` of its rows."""
    return kept(keyed.join(keyed.groupBy("key").count().where("count > 1"), "key"), "signature_members")


def _cells(rows: DataFrame, index: Index | EditIndex, members: DataFrame) -> DataFrame:
    """The rows under each of their keys, sorted by groups to compare.

    A key held by many is split into blocks, and each pair of blocks is a group of its own.
    """
    return (members.join(rows, "id")
            .withColumn("blocks", F.ceil(F.col("count") / index.block).cast("long"))
            .withColumn("half", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", "number", *rows.columns, "half", (F.col("half") != F.col("other")).alias("split"),
                    (F.least("half", "other") * F.col("blocks") + F.greatest("half", "other")).alias("cell"))
            .repartition("key", "cell").sortWithinPartitions("key", "cell"))


def near_members(rows: DataFrame, index: Index | EditIndex, members: DataFrame) -> DataFrame:
    """The ``members`` that are near a row of another part under their key, before any details are looked at.

    Of keys that the same rows share, one is left: the others would only repeat its comparisons.
    """
    near = kept(_cells(rows.drop("detail"), index, members)
                .mapInArrow(_accompanied(index), "key long, number int, id long").distinct(), "near_members")
    same = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"ids_{k}") for k in range(2)]
    sets = near.groupBy("key").agg(F.count("*").alias("count"), *same)
    return kept(near.join(sets.groupBy("count", "ids_0", "ids_1").agg(F.min("key").alias("key")).select("key", "count"), "key"),
                "near_members")


def _within(index: Index) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_matrix(batch.column(c), index.slots) for c in ("signature_a", "signature_b"))
                yield batch.select(["a", "b"]).filter(pa.array(np.count_nonzero(a != b, axis=1) <= index.limit))
    return run


def near_only(pairs: DataFrame, rows: DataFrame, index: Index) -> DataFrame:
    """The ``pairs(a, b)`` of ids whose signatures lie within ``index.limit``."""
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("id").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(_within(index), "a long, b long")


def near_pairs(rows: DataFrame, index: Index | EditIndex, members: DataFrame, confirm: Callable) -> DataFrame:
    """Pairs ``(a, b)`` of ids that connect all rows that are alike, with fewer pairs than rows in every group.

    Alike are rows that share a key, lie within ``index.limit`` and whose details ``confirm`` accepts.
    Pairs are tried nearest first; those of rows that are connected already are left out.

    ``rows`` has one row per id: ``id`` (long), ``size`` (long), ``signature`` (binary, 2 bytes a slot)
    and ``detail``.  Rows of equal ``part`` (long), if there is such a column, count as connected.
    ``members`` are the ``shared_keys`` to look at.
    """
    return _cells(rows, index, members).mapInArrow(_compared(index, confirm), "a long, b long")
