"""A signed manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Every row is a leaf.  The leaves of a group, in key order, are hashed together eight at a time until one
digest is left, the group's own; the groups' digests, in name order, likewise give the root.  Whoever
knows the root can check a single row with the few digests beside its way up.

A leaf's rank, written in base eight, names its ancestors.  Blocks of 512 leaves are rolled up by grouping
away one digit after the other, which nests the children of each node in it.  The blocks' digests are the
leaves of the next layer, until one is left.  On the way down each block, not each leaf, meets the proof of
its own digest; unfolding the nested nodes then gives every leaf its proof.

Nulls are values of their own, null groups and keys come first, and rows that repeat are leaves side by side.
An empty table has no leaves and no root.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedge.llm.tables import documents, kept

FAN_OUT = 8
DIGITS = 3
BLOCK = FAN_OUT ** DIGITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: Column) -> Column:
    """SHA-256 of the values side by side, each with its length, so that no two lists of values look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def ranked_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves(group, key, digest, item)`` with the size ``n`` of their group and their ``rank`` in it, from 0.

    The rows are range-sorted and written with their place; the first place and the count of every group in
    every partition then give the ranks, so no group has to fit in one task.
    """
    sortable = leaves.withColumn("tie", F.monotonically_increasing_id())
    placed = kept(sortable.orderBy("group", F.asc_nulls_first("key"), "digest", "tie").drop("key", "tie")
                  .withColumn("place", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("place", 33).alias("part")
    runs = placed.groupBy("group", part).agg(F.min("place").alias("first"), F.count("*").alias("count"))
    group = Window.partitionBy("group")
    before = F.sum("count").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("group", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(group).alias("n"))
    return (placed.withColumn("part", part).join(runs, ["group", "part"])
            .select("group", "n", (F.col("place") - F.col("first") + F.col("before")).alias("rank"), "digest", "item"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes(group, n, rank, digest, item)`` rolled up: ``group, n, block, node``, the node holding its descendants."""
    digits = [f"digit_{k}" for k in range(DIGITS)]
    rows = nodes.select("group", "n", F.floor(F.col("rank") / BLOCK).alias("block"), F.struct("digest", "item").alias("node"),
                        *[(F.floor(F.col("rank") / FAN_OUT ** k) % FAN_OUT).alias(d) for k, d in enumerate(digits)])
    rows = rows.repartition("group", "block")  # serves every grouping below
    for k, digit in enumerate(digits):
        children = F.transform(F.array_sort(F.collect_list(F.struct(digit, "node"))), lambda x: x["node"])
        rows = rows.groupBy("group", "n", "block", *digits[k + 1:]).agg(children.alias("children"))
        # A group with a single node left is finished: its digest passes through.
        up = F.when(F.col("n") > FAN_OUT ** k, F.sha2(F.array_join("children.digest", ""), 256)).otherwise(F.col("children")[0]["digest"])
        rows = rows.select("group", "n", "block", *digits[k + 1:], F.struct(up.alias("digest"), "children").alias("node"))
    return rows


def _rolled_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The layers of blocks over ``nodes``, lowest first, and each group's last digest as ``group, block, digest``."""
    layers = []
    while True:
        layers.append(kept(_blocks(nodes), "manifest_blocks"))
        nodes = layers[-1].select("group", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("rank"), "node.digest",
                                  F.struct("group", "block").alias("item"))
        if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
            return layers, nodes.select("group", F.col("rank").alias("block"), "digest")


def _unfolded(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The items under ``tops(group, block, path, ...)``, each with its own ``digest`` and its whole ``path``."""
    for blocks in reversed(layers):
        carried = [c for c in tops.columns if c not in ("group", "block", "path", "digest")]
        rows = blocks.join(tops.drop("digest"), ["group", "block"]).select(*carried, "n", "path", "node")
        for k in reversed(range(DIGITS)):
            rows = rows.select(*carried, "n", "path", F.col("node.children.digest").alias("run"), F.posexplode("node.children").alias("at", "node"))
            step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("before"),
                            F.array_join(F.slice("run", F.col("at") + 2, F.lit(FAN_OUT)), "").alias("after"))
            path = F.when(F.col("n") > FAN_OUT ** k, F.concat(F.array(step), "path")).otherwise(F.col("path"))
            rows = rows.select(*carried, "n", path.alias("path"), "node")
        tops = rows.select(*carried, "path", "node.digest", "node.item.*")
    return tops


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves(group, key, digest, item)``; ``group`` is a string or null, ``item`` a struct to carry along.

    Returns the fields of ``item`` with ``digest``, ``subroot`` (the group's digest), ``root`` and ``path``: per
    level the digests ``before`` and ``after`` the leaf's ancestor, from the leaf up.
    """
    # Null comes before any name, the empty one included.
    name = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    layers, subroots = _rolled_up(ranked_leaves(leaves.withColumn("group", name)))
    groups = subroots.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest",
                             F.struct("group", "block", F.col("digest").alias("subroot")).alias("item"))
    upper, roots = _rolled_up(ranked_leaves(groups))
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    roots = roots.select("group", "block", F.col("digest").alias("root"), no_steps.alias("path"))
    return _unfolded(layers, _unfolded(upper, roots))


def proof_digest(path: Column) -> Column:
    """One digest of all the digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents table, grouped by language, checked against a copy in which a third may have changed.

    In the copy, documents whose ``crc32`` of the id is divisible by three have lost their capital letters.
    """
    docs = documents(spark, folder)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(changed, digest(*[lowered if f == "text" else F.col(f) for f in FIELDS]))
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), digest(*map(F.col, FIELDS)).alias("digest"),
                         F.struct("doc_id", copy.alias("copy")).alias("item"))
    proofs = with_proofs(leaves)
    return (proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                          folded(F.coalesce("copy", "digest"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
