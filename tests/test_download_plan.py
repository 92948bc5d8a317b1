"""Cover tests with exact fractions, and the download plan against plain Python."""

from __future__ import annotations

import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sedge.functions.geometry import ring_covers
from sedge.plans import catalog, downloads


def side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def edges(ring):
    return [(a, b) for a, b in zip(ring, ring[1:] + ring[:1]) if a != b]


def holds(ring, p):
    inside = False
    for a, b in edges(ring):
        if side(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
            return True
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            inside = not inside
    return inside


def covers(outer, inner):
    """Cuts every inner edge wherever it meets an outer one and looks at the middle of each piece."""
    outer, inner = ([tuple(map(Fraction, p)) for p in ring] for ring in (outer, inner))
    for a, b in edges(inner):
        cuts = {Fraction(0), Fraction(1)}
        for c, d in edges(outer):
            sa, sb = side(c, d, a), side(c, d, b)
            if sa != sb:
                cuts.add(sa / (sa - sb))
            else:
                long = max((0, 1), key=lambda k: abs(b[k] - a[k]))
                cuts |= {(p[long] - a[long]) / (b[long] - a[long]) for p in (c, d)}
        cuts = sorted(t for t in cuts if 0 <= t <= 1)
        for t in [*cuts, *[(s + u) / 2 for s, u in zip(cuts, cuts[1:])]]:
            if not holds(outer, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))):
                return False
    return True


def test_ring_covers_matches_exact_fractions(spark):
    outers = [[(0, 0), (6, 0), (6, 6), (0, 6), (0, 0)], [(0, 0), (6, 0), (6, 2), (2, 2), (2, 6), (0, 6)],
              [(0, 0), (6, 0), (6, 6), (3, 3), (0, 6)], [(0, 0), (3, 2), (6, 0), (4, 3), (6, 6), (3, 4), (0, 6), (2, 3)], [(1, 0), (5, 3), (1, 6)]]
    pick = random.Random(3)
    pairs = [(o, o) for o in outers] + [(a, b) for a in outers for b in outers]
    while len(pairs) < 1500:
        inner = [(pick.randint(0, 6), pick.randint(0, 6)) for _ in range(3)]
        if side(*inner) != 0:
            pairs.append((pick.choice(outers), inner + inner[:1] * pick.randint(0, 1)))
    rows = [(k, [[float(x), float(y)] for x, y in o], [[float(x), float(y)] for x, y in i]) for k, (o, i) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "k int, o array<array<double>>, i array<array<double>>")
    got = {r.k for r in df.filter(ring_covers(F.col("o"), F.col("i"))).collect()}
    want = {k for k, pair in enumerate(pairs) if covers(*pair)}
    assert 50 < len(want) < 1200 and got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_plan_matches_plain_python(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    scenes = catalog.catalogue(spark, folder).collect()
    pending = {}
    for r in catalog.assets_pending(spark, folder).collect():
        pending.setdefault(r.scene_id, []).append(r.band)
    want = {}
    for site in pq.read_table(f"{folder}/sites.parquet").to_pylist():
        for month in {s.acquired_at.date().replace(day=1) for s in scenes if s.acquired_at}:
            fit = [s for s in scenes if s.collection == "SENTINEL-2" and s.acquired_at and s.acquired_at.date().replace(day=1) == month
                   and s.cloud_cover is not None and s.cloud_cover <= 60 and s.footprint and s.footprint[0] and covers(s.footprint[0], site["aoi"][0])]
            best = min(sorted(fit, key=lambda s: (s.acquired_at, s.scene_id), reverse=True), key=lambda s: s.cloud_cover, default=None)
            want[site["site_id"], month] = (len(fit), best and best.scene_id, sorted(pending.get(best.scene_id, [])) if best else [])
    plan, files = downloads.download_plan_tables(spark, folder, str(tmp_path), max_cloud=60.0)
    rows = plan.collect()
    assert {(r.site_id, r.month): (r.n_candidates, r.scene_id, r.bands_pending) for r in rows} == want and len(rows) == len(want)
    assert any(w[0] for w in want.values()) and not all(w[0] for w in want.values())
    listed = [(r.scene_id, r.band) for r in files.collect()]
    assert sorted(listed) == sorted({(w[1], b) for w in want.values() for b in w[2]})
