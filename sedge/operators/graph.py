"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.session import output_dir
from sedge.sinks.tables import write_and_read


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Nodes may be of any type that can be ordered.  Two rewrites alternate until nothing changes: every node hands its
    larger neighbours to the smallest node it knows, then its smaller neighbours likewise.  No link table is larger than
    the one before, hubs are only ever reduced with ``min``, and the number of turns grows with the logarithm of the
    longest chain.  Tables are written between turns, which keeps plans short and survives lost executors.
    """
    keep = lambda df: write_and_read(df, output_dir(links.sparkSession, "components"))
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if not state[0] or state == before:
            roots = edges.select("b", "b").distinct()
            return edges.union(roots).toDF("node", "component")
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                            F.struct(F.col("a"), F.col("low").alias("b"))))))
        edges = keep(smaller.where("a <> b").distinct())
