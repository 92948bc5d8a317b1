"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are integer inner products, found exactly with R-trees.  The vectors are dealt out by label and first
coordinate into trees of about ``TREE_ROWS`` rows, and each tree is packed by sort-tile-recursive into tiles
of one label, under nodes of ``FAN_OUT`` children.  A box around every node bounds each coordinate, and so the
part that each coordinate can add to an inner product: their sums bound the scores below the node.  A search
takes nodes from a queue, highest bound first, leaves out those outside the wanted scores, and ends once no
node left can reach the last of the k best, ties included.

Anchors are searched in blocks of ``ANCHOR_ROWS``, each against every tree: no task holds more than one tree,
and the best of all trees are merged afterwards.

Rows without an id, label or vector, or with a component that is null, not finite or beyond ``LARGEST`` (so
that scores stay exact) take no part.  Of rows that share an id the one with the smallest label, then vector,
counts.  Shorter vectors are read as if zeros followed.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.llm.tables import kept
from sedge.sources.tables import read_table

TREE_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 15
TILE_ROWS = 256
FAN_OUT = 8
LARGEST = 1 << 24
_TILE = "tree int, label int, ids binary, vectors binary"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, short ones filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def tiles(vectors: np.ndarray, size: int = TILE_ROWS) -> list[np.ndarray]:
    """Rows packed by sort-tile-recursive: sliced along the widest coordinate, each slice along its next, to ``size`` rows."""
    n_tiles = -(-len(vectors) // size)
    depth = max(1, round(np.log2(n_tiles) / 3)) if n_tiles > 1 else 0  # coordinates that are worth a cut

    def cut(rows: np.ndarray, left: int, used: tuple[int, ...]) -> list[np.ndarray]:
        n = -(-len(rows) // size)
        if n <= 1:
            return [rows]
        spread = np.ptp(vectors[rows], axis=0).astype(np.float64)
        spread[list(used)] = -1
        by = int(spread.argmax())
        rows = rows[np.argsort(vectors[rows, by], kind="stable")]
        slices = n if left <= 1 or len(used) + 1 >= vectors.shape[1] else round(n ** (1 / left)) or 1
        step = size * -(-n // slices)
        return [t for k in range(0, len(rows), step) for t in cut(rows[k:k + step], left - 1, (*used, by))]

    return cut(np.arange(len(vectors)), depth, ()) if len(vectors) else []


def _packed(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]  # one tree
        if not held:
            return
        ids, label, tree = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("vec_id", "label", "tree"))
        vectors = np.concatenate([_matrix(b.column("vector"), width) for b in held]).astype(np.int32)
        for value in np.unique(label):
            of = np.flatnonzero(label == value)
            for tile in tiles(vectors[of]):
                rows = of[tile]
                yield pa.RecordBatch.from_pylist([{"tree": int(tree[0]), "label": int(value), "ids": ids[rows].tobytes(), "vectors": vectors[rows].tobytes()}],
                                                 schema=pa.schema([("tree", pa.int32()), ("label", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))
    return run


class Tree:
    """Tiles of one label each under nodes of up to ``FAN_OUT`` children; boxes and labels of all nodes, tiles first."""

    def __init__(self, labels: list[int], ids: list[np.ndarray], vectors: list[np.ndarray], exact: type):
        self.ids, self.vectors = ids, [v.astype(exact) for v in vectors]
        low, high, labels = [v.min(0) for v in self.vectors], [v.max(0) for v in self.vectors], list(labels)
        self.children: list[range] = [range(0)] * len(labels)
        level = range(len(labels))
        self.roots = []
        while len(level):
            above = len(labels)
            start = level.start
            while start < level.stop:
                stop = start + 1
                while stop < min(level.stop, start + FAN_OUT) and labels[stop] == labels[start]:
                    stop += 1
                alone = stop - start == 1 and (start == level.start or labels[start - 1] != labels[start])
                if alone:
                    self.roots.append(start)
                else:
                    self.children.append(range(start, stop))
                    low.append(np.min(low[start:stop], 0))
                    high.append(np.max(high[start:stop], 0))
                    labels.append(labels[start])
                start = stop
            level = range(above, len(labels))
        self.low, self.high, self.labels = np.array(low), np.array(high), np.array(labels)

    def query(self, vector: np.ndarray) -> Query:
        return Query(self, vector)


class Query:
    """One anchor's bounds and scores in one tree, shared by its searches."""

    def __init__(self, tree: Tree, vector: np.ndarray):
        self.tree, self.vector, self.scores = tree, vector, {}
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        self.upper = (tree.high @ up + tree.low @ down).astype(np.int64).tolist()
        self.lower = (tree.low @ up + tree.high @ down).astype(np.int64).tolist()

    def best(self, k: int, wanted: Callable[[int], bool], least: int | None = None, most: int | None = None,
             left_out: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` rows ``(-score, id)`` with the highest scores from ``least`` to ``most``, smaller ids first."""
        tree, upper, lower = self.tree, self.upper, self.lower

        def bound(node: int) -> int:
            return -(upper[node] if most is None else min(upper[node], most))

        queue = [(bound(n), n) for n in tree.roots if wanted(tree.labels[n])]
        heapify(queue)
        found: list[tuple[int, int]] = []
        while queue:
            highest, node = heappop(queue)
            if len(found) == k and highest > found[-1][0]:
                break
            if (least is not None and upper[node] < least) or (most is not None and lower[node] > most):
                continue
            for child in tree.children[node]:
                heappush(queue, (bound(child), child))
            if node < len(tree.ids):
                if node not in self.scores:
                    self.scores[node] = (tree.vectors[node] @ self.vector).astype(np.int64)
                scores, ids = self.scores[node], tree.ids[node]
                fits = ids != left_out if left_out is not None else np.ones(len(ids), dtype=bool)
                if least is not None:
                    fits &= scores >= least
                if most is not None:
                    fits &= scores <= most
                if len(found) == k:
                    fits &= scores >= -found[-1][0]
                for row in zip((-scores[fits]).tolist(), ids[fits].tolist()):
                    if len(found) < k or row < found[-1]:
                        insort(found, row)
                        del found[k:]
        return found


def _searched(width: int, exact: type, find: Callable) -> Callable:
    """Runs ``find`` for every anchor on the tree whose tiles come before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, tree = None, [], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if (row["tree"], row["block"]) != group:
                    group, parts, tree = (row["tree"], row["block"]), [], None
                if row["ids"] is not None:
                    parts.append((row["label"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int32).reshape(-1, width)))
                elif parts:
                    tree = tree or Tree(*zip(*sorted(parts, key=lambda p: p[0])), exact)
                    vector = np.zeros(width, dtype=exact)
                    vector[:len(row["vector"])] = row["vector"]
                    out.extend((row["anchor_id"], *found) for found in find(tree.query(vector), row))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _top(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Negatives for the rows of ``vectors(vec_id, label, vector)`` that ``anchors`` chooses; vectors hold whole numbers.

    An anchor's positives are the ``n_positives`` other rows of its label with the highest scores.  For each, the
    ``n_negatives`` best rows of other labels within ``percent`` of the positive's score are returned.  Ties go to smaller ids.
    """
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("int").alias("label"), F.col("vector").cast("array<long>").alias("vector")).alias("row"), anchors.alias("anchor"))
            .where("vec_id IS NOT NULL AND row.label IS NOT NULL AND row.vector IS NOT NULL").withColumn("vector", F.col("row.vector")).where(sound)
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"))
    rows = kept(rows, "negative_vectors")
    facts = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    count, n_anchors, width, largest = (x or 0 for x in facts)
    # Floating-point products are faster, and exact up to 2**53.
    exact = np.float64 if width * largest ** 2 < 1 << 53 else np.int64
    trees, blocks = -(-count // TREE_ROWS) or 1, -(-n_anchors // ANCHOR_ROWS) or 1
    dealt = (rows.repartitionByRange(trees, "label", F.get("vector", F.lit(0)), "vec_id")
             .select(F.spark_partition_id().alias("tree"), "vec_id", "label", "vector"))
    packed = kept(dealt.mapInArrow(_packed(width), _TILE), "negative_tiles")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    places = packed.select("tree", "label").distinct()
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block")

    def search(queries: DataFrame, find: Callable) -> DataFrame:
        """``queries(tree, anchor_id, label, vector, positives)``, each on its tree."""
        both = packed.select("*", every_block).unionByName(queries.select("*", block), allowMissingColumns=True)
        return (both.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("ids").isNull())
                .select("tree", "block", "label", "ids", "vectors", "anchor_id", "vector", "positives")
                .mapInArrow(_searched(width, exact, find), "anchor_id long, positive_id long, positive_score long, vec_id long, score long"))

    def nearest(query: Query, row: dict) -> Iterator[tuple]:
        for score, vec_id in query.best(n_positives, lambda label: label == row["label"], left_out=row["anchor_id"]):
            yield None, None, vec_id, -score

    def below(query: Query, row: dict) -> Iterator[tuple]:
        known = {}
        for positive in row["positives"]:
            score = positive["score"]
            if score not in known:
                least, most = -(-percent[0] * score // 100), percent[1] * score // 100
                known[score] = query.best(n_negatives, lambda label: label != row["label"], least, most) if least <= most else []
            for other, vec_id in known[score]:
                yield positive["vec_id"], score, vec_id, -other

    chosen = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    no_positives = F.lit(None).cast("array<struct<vec_id: long, score: long>>").alias("positives")
    positives = _top(search(chosen.join(places, "label").select("tree", "anchor_id", "label", "vector", no_positives), nearest), n_positives, "anchor_id")
    asked = kept(chosen.join(positives.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "anchor_id"), "negative_anchors")
    last = packed.agg(F.max("tree")).first()[0] or 0
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("tree"), "*")
    return (_top(search(everywhere, below), n_negatives, "anchor_id", "positive_id")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives over the whole embeddings table, for every fiftieth id.

    Components are scaled by 256 and rounded down.  Every seventh id moves on to the next of the ten labels,
    which puts rows of another label right beside the anchors.
    """
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    # Clipped far beyond what takes part, so that every component fits a whole number.
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-1e12), F.least(x.cast("double"), F.lit(1e12))) * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), scaled.alias("vector")), F.col("vec_id") % 50 == 0)
