"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join and an exact check.

Each text becomes its set of distinct five-word shingles.  Forty MinHash values of 16 bits make its
signature.  Signatures are cut into eight chunks of five slots, and a chunk may hold one wrong slot,
so every pair that differs in at most 15 slots meets under some key; at a similarity of 0.75 a pair
that differs in more still meets with probability 0.9997.  Pairs that meet and differ in at most 20
slots are compared on their full shingle sets.  Equal sets are merged beforehand, so a text copied a
million times is compared once.  Texts are first compared with the most central text they share a key with,
which connects most groups.  Where a key's texts are still apart, their shingle sets are brought together in
blocks, and every pair that isn't connected yet is compared there; only links leave the block.  Neither texts
nor shingle sets travel before the signatures have been compared.

Nulls and texts without words have an empty set and are linked with nothing.  Rows that repeat a
doc_id and text are copies of one another.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge.llm.signatures import Index, near_members, near_only, near_pairs, shared_keys
from sedge.llm.tables import documents, kept
from sedge.llm.words import mix, sequence_hashes, shingle_hashes, text_bytes, text_slices, word_hashes
from sedge.operators.graph import components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
INDEX = Index(slots=40, chunks=8, errors=1, limit=20, min_size_ratio=SIMILARITY_PERCENT / 100)
# A block of shingle sets holds about INDEX.block times as many shingles, so long texts make smaller blocks.
BLOCK_SHINGLES = 500
_PERMUTATIONS = mix(np.arange(1, INDEX.slots + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(*text_bytes(texts)), SHINGLE_WORDS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, offsets = _shingles(batch.column("text"))
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        slots = np.zeros((len(sizes), INDEX.slots), dtype=np.uint16)
        if len(filled):
            for k, factor in enumerate(_PERMUTATIONS):
                slots[filled, k] = np.minimum.reduceat(hashes * factor, offsets[:-1][filled]) >> np.uint64(24) & np.uint64(0xFFFF)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(sequence_hashes(hashes, offsets).view(np.int64)),
             pa.array(sequence_hashes(mix(hashes), offsets).view(np.int64)),
             pa.array([row.tobytes() for row in slots], pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of distinct shingle hashes are similar enough."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def _similar_sets(a: bytes, b: bytes) -> bool:
    return similar(np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, offsets = _shingles(batch.column("text"))
        sets = [hashes[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "detail"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in text_slices(text_slices(batches, "text_a", 1 << 21), "text_b", 1 << 21):
        # Neighbouring pairs share texts; each is cut into shingles once.
        left, right = (batch.column(c).dictionary_encode() for c in ("text_a", "text_b"))
        (ha, oa), (hb, ob) = _shingles(left.dictionary), _shingles(right.dictionary)
        linked = [similar(ha[oa[i]:oa[i + 1]], hb[ob[j]:ob[j + 1]])
                  for i, j in zip(left.indices.to_pylist(), right.indices.to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents whose doc_id is among ``ids(doc_id)``, one row each."""
    # Written first, so that Spark knows their size: while the ids are few, the texts of others don't travel.
    ids = kept(ids.distinct(), "near_duplicate_ids")
    return docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The candidate pairs ``(a, b)`` of doc_ids that the full texts confirm."""
    texts = kept(texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "near_duplicate_texts")
    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"))


def central_pairs(classes: DataFrame, members: DataFrame) -> DataFrame:
    """Each text with the most central one under each of its keys: ``(a, b)``, about one pair a text.

    The central text is the one whose keys most others share, so a group of near copies has mostly the same one everywhere.
    """
    scored = members.join(members.groupBy("id").agg(F.sum("count").alias("score")).join(classes.select("id", "size"), "id"), "id")
    centres = scored.groupBy("key").agg(F.max(F.struct("score", "id", "size")).alias("centre"))
    alike = F.least("size", "centre.size") >= INDEX.min_size_ratio * F.greatest("size", "centre.size")
    return (scored.join(centres, "key").where((F.col("id") != F.col("centre.id")) & alike)
            .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct())


def linked_groups(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(node, component)`` of the ids in ``classes(id, size, signature)`` that are linked with others."""
    members = shared_keys(classes, INDEX)
    centres = near_only(central_pairs(classes, members), classes, INDEX)
    groups = components(links(docs, kept(centres, "near_duplicate_centres")))
    parted = kept(classes.join(groups, classes.id == groups.node, "left")
                  .select("id", "size", "signature", F.coalesce("component", "id").alias("part")), "near_duplicate_parts")
    # Under a key whose texts are all linked by now there is nothing left to find.
    open_keys = (members.join(parted.select("id", "part"), "id").groupBy("key")
                 .agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key"))
    # Most texts that share a key by chance differ in their signatures; only the others' shingle sets are needed.
    near = near_members(parted, INDEX, members.join(open_keys, "key", "left_semi"))
    counts = (near.join(parted.select("id", "size"), "id").groupBy("key")
              .agg(F.greatest(F.count("*"), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("long").alias("count")))
    apart = kept(near.drop("count").join(counts, "key"), "near_duplicate_apart")
    sets = kept(texts_of(docs, apart.select(F.col("id").alias("doc_id"))).mapInArrow(_sets, "id long, detail binary"), "near_duplicate_sets")
    others = near_pairs(parted.join(sets, "id"), INDEX, apart, _similar_sets)
    return components(groups.toDF("a", "b").union(others))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id reachable over links between similar documents, and
    ``kept`` marks the document that carries it.
    """
    signed = kept(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"),
                  "near_duplicate_signatures")
    classes = kept(signed.where("n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"),
                        F.first("signature").alias("signature"), F.count("*").alias("copies")),
                   "near_duplicate_classes")
    grouped = linked_groups(docs, classes.select("id", "size", "signature"))
    moved = (classes.join(grouped, classes.id == grouped.node, "left")
             .where("copies > 1 OR component IS NOT NULL")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    return (signed.drop("signature").join(moved, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")))
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat an earlier one: one stays of every group."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicate_groups(documents(spark, folder))
