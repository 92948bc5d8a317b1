"""Connected components of small link tables."""

from __future__ import annotations

from sedge.operators import graph


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 6), (6, 5), (3, 3), (2, 1)] + [(100, k) for k in range(101, 140)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5} | {k: 100 for k in range(100, 140)}


def test_components_of_structs_and_of_nothing(spark):
    links = spark.createDataFrame([((1, "b"), (1, "a")), ((1, "b"), (2, "a")), ((3, "a"), (3, "b"))], "a struct<n: int, t: string>, b struct<n: int, t: string>")
    found = {tuple(r.node): tuple(r.component) for r in graph.components(links).collect()}
    assert found == {(1, "a"): (1, "a"), (1, "b"): (1, "a"), (2, "a"): (1, "a"), (3, "a"): (3, "a"), (3, "b"): (3, "a")}
    assert graph.components(links.limit(0)).collect() == []
