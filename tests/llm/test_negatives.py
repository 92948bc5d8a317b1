"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sedge.llm import negatives


def expected(rows, is_anchor):
    """rows of (vec_id, label, vector of whole numbers)."""
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p_score, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 50 * -p_score <= 100 * -r[0] <= 95 * -p_score]
            out += [(anchor, p, k + 1, r[1], -p_score, -r[0]) for k, r in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("tree_rows, anchor_rows, tile_rows, largest", [(1 << 15, 1 << 15, 256, 5), (150, 7, 4, 5), (400, 100, 16, 1 << 24)])
def test_negatives_match_brute_force(spark, monkeypatch, tree_rows, anchor_rows, tile_rows, largest):
    monkeypatch.setattr(negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(negatives.tiles, "__defaults__", (tile_rows,))
    pick = np.random.default_rng(1)
    # A third of the rows share a label, many vectors repeat, and small numbers make many ties.
    rows = [(i, int(pick.choice([1, 1, 2, 3, 4])), pick.integers(-largest, largest, 6, endpoint=True).tolist()) for i in range(600)]
    rows += [(i + 600, label, vector) for i, label, vector in rows[:200]]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    got = negatives.hard_negatives(df, F.col("vec_id") % 9 == 0).collect()
    want = expected(rows, lambda i: i % 9 == 0)
    assert want and sorted(tuple(r) for r in got) == want


def test_odd_vectors(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [3, 4, 5]), (2, 2, [2, 3]), (2, 3, [9]), (3, 2, []), (4, None, [3, 3]), (5, 2, None), (6, 2, [None, 3]), (None, 2, [3, 3]),
            (7, 2, [1 << 40, 1]), (1, 1, [3, 4, 5]), (8, 5, [3, 3])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, vector array<long>, tree int, block string")
    sound = [(0, 1, [3, 4, 0]), (1, 1, [3, 4, 5]), (2, 2, [2, 3, 0]), (3, 2, [0, 0, 0]), (8, 5, [3, 3, 0])]
    got = negatives.hard_negatives(df, F.lit(True)).collect()
    assert sorted(tuple(r) for r in got) == expected(sound, lambda i: True)
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).collect() == []


def test_embeddings_table_matches_brute_force(spark, small, odd):
    for folder in (small, odd):
        rows = []
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
            if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
                rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
        assert sorted(tuple(r) for r in negatives.embedding_negatives(spark, folder).collect()) == expected(rows, lambda i: i % 50 == 0)
