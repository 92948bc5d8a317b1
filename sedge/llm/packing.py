"""Packing tokenised documents into full training sequences.

Documents longer than a sequence are cut into full pieces, the first of which may be shorter.  What
remains is a histogram of piece lengths, which has at most one bar per token of a sequence however
many documents there are.  Patterns of two or three lengths that fill a sequence exactly are fitted
to the histogram by non-negative least squares, their repeat counts are rounded, and the lengths
left over are packed by best fit, longest first.  Both steps count lengths, not documents.

Each piece then takes the slot of its length that corresponds to its place among the pieces of
that length.

Null and empty texts are one end-of-document token.  Repeated rows are packed once each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.llm.tables import documents, kept
from sedge.llm.tokens import default_vocabulary, encode

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces are numbered within groups of about this many, so one common length never fills a task.
GROUP_PIECES = 20_000
_PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, token_ids``: ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.append(encode(vocabulary, text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
                    rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "token_ids"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def fit_patterns(histogram: np.ndarray, turns: int = 8, added: int = 256) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of up to three lengths that add up to the sequence size, with their repeat counts.

    ``histogram[n]`` counts the pieces of ``n`` tokens; the last entry is the sequence size.  The
    least-squares fit works on an active set: each turn adds the patterns that would lower the error
    most, no two of which share a length, refits, and drops those whose count turns negative.
    """
    size = len(histogram) - 1
    wanted = histogram.astype(float)
    wanted[[0, size]] = 0
    longest, second = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    third = size - longest - second
    chosen = (longest >= second) & (second >= third) & (third >= 0) & (second > 0)
    parts = np.stack([longest[chosen], second[chosen], third[chosen]], 1)
    parts = parts[((wanted[parts] > 0) | (parts == 0)).all(1)]
    if not len(parts):
        return []
    active: list[int] = []
    repeats = np.zeros(0)
    columns, squares = np.zeros((size + 1, 0)), np.zeros((0, 0))
    left = wanted.copy()
    for _ in range(turns):
        gain = left[parts].sum(1) / np.sqrt((parts > 0).sum(1))
        gain[active] = 0
        best = np.argsort(-gain)[:20 * added]
        used: set[int] = set()
        before = len(active)
        for i in best[gain[best] > 0.5].tolist():
            lengths = {x for x in parts[i].tolist() if x}
            if not lengths & used:
                used |= lengths
                active.append(i)
                if len(active) == before + added:
                    break
        if len(active) == before:
            break
        new = np.zeros((size + 1, len(active) - before))
        for k in range(3):
            np.add.at(new, (parts[active[before:], k], np.arange(new.shape[1])), 1)
        new[0] = 0
        shared = columns.T @ new
        squares = np.block([[squares, shared], [shared.T, new.T @ new + 1e-6 * np.eye(new.shape[1])]])
        columns = np.hstack([columns, new])
        while True:
            repeats = np.linalg.solve(squares, columns.T @ wanted)
            fine = repeats > 0
            if fine.all():
                break
            active = [i for i, ok in zip(active, fine) if ok]
            columns, squares = columns[:, fine], squares[np.ix_(fine, fine)]
        left = wanted - columns @ repeats
    available = histogram.astype(np.int64).copy()
    fitted = []
    for i, count in sorted(zip(active, repeats), key=lambda x: -x[1]):
        lengths, times = np.unique(parts[i][parts[i] > 0], return_counts=True)
        count = min(int(round(count)), int((available[lengths] // times).min()))
        if count > 0:
            available[lengths] -= count * times
            fitted.append((tuple(int(x) for x in parts[i] if x), count))
    return fitted


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest length first, over counts: alike sequences are filled together."""
    size = len(histogram) - 1
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    rooms = np.zeros(size + 1, dtype=bool)  # which amounts of room some sequence has
    rooms[size] = True
    for length in range(size, 0, -1):
        count = int(histogram[length])
        while count:
            room = length + int(rooms[length:].argmax())
            if room == size:
                here, number = (), -(-count // (size // length))
            else:
                here, number = open_[room].popitem()
            each = min(room // length, max(1, count // number))
            filled = min(number, count // each)
            if filled < number and here:
                open_[room][here] += number - filled
            open_[room - each * length][here + (length,) * each] += filled
            rooms[[room, room - each * length]] = room == size or bool(open_[room]), True
            count -= filled * each
    return [(lengths, number) for alike in open_.values() for lengths, number in alike.items()]


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Every kind of sequence as its lengths, with the number of such sequences; uses each piece once."""
    fitted = fit_patterns(histogram)
    rest = histogram.astype(np.int64).copy()
    for lengths, count in fitted:
        for length in lengths:
            rest[length] -= count
    return fitted + best_fit(rest)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and more) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # Only lengths that many pieces have are numbered in parts.
    parts = F.get(F.lit((histogram // GROUP_PIECES + 1).tolist()), F.col("length").cast("int"))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), parts))
    counts = kept(grouped.groupBy("length", "part").count(), "length_counts")
    slots, taken, sequences = [], np.zeros(size + 1, dtype=np.int64), 0
    for lengths, count in plan(histogram):
        offset = 0
        for length in lengths:
            slots.append((int(length), int(taken[length]), int(taken[length] + count), sequences, offset))
            taken[length] += count
            offset += length
        sequences += count
    # At most a few slots for each pattern, and patterns are bounded by the sequence size.
    table = F.broadcast(spark.createDataFrame(pa.table(
        [pa.array(c, pa.int64()) for c in np.array(slots, dtype=np.int64).reshape(-1, 5).T],
        ["length", "from_place", "to_place", "first", "offset"])))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    placed = grouped.withColumn("within", within).join(starts, ["length", "part"]).withColumn("place", F.col("before") + F.col("within"))
    return (placed.join(table, "length").where("place >= from_place AND place < to_place")
            .withColumn("sequence_id", F.col("first") + F.col("place") - F.col("from_place"))
            .select(*pieces.columns, "sequence_id", "offset"))


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, token_ids``: the packed sequences, from placed pieces that still carry their ids."""
    return (placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, CAST('' AS BINARY), (a, p) -> concat(a, p.token_ids))").alias("token_ids")))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = token_pieces(docs, vocabulary or default_vocabulary())
    return place_pieces(kept(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed into sequences of ``SEQUENCE_TOKENS``."""
    return pack_documents(documents(spark, folder))
