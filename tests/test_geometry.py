"""Scene footprint / area matching and polygon clipping against plain-Python geometry."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from sedge.plans import catalog as cp
from sedge.plans import raster as rp


def _orient(p, q, r):
    v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    return (v > 0) - (v < 0)


def _on_segment(p, q, r):
    return min(p[0], r[0]) <= q[0] <= max(p[0], r[0]) and min(p[1], r[1]) <= q[1] <= max(p[1], r[1])


def _touch(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 != o2 and o3 != o4:
        return True
    return ((o1 == 0 and _on_segment(a, c, b)) or (o2 == 0 and _on_segment(a, d, b))
            or (o3 == 0 and _on_segment(c, a, d)) or (o4 == 0 and _on_segment(c, b, d)))


def _inside(pt, ring):
    x, y = pt
    n, crossings = len(ring), 0
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            crossings += 1
    return crossings % 2 == 1


def rings_intersect(r1, r2):
    e1 = [(r1[i], r1[(i + 1) % len(r1)]) for i in range(len(r1))]
    e2 = [(r2[i], r2[(i + 1) % len(r2)]) for i in range(len(r2))]
    if any(_touch(a, b, c, d) for a, b in e1 for c, d in e2):
        return True
    return _inside(r1[0], r2) or _inside(r2[0], r1)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_aoi_pairs_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    scenes = {r.scene_id: r.footprint for r in cp.catalogue(spark, data_dir).collect()}
    sites = {r["site_id"]: r["aoi"] for r in pq.read_table(f"{data_dir}/sites.parquet").to_pylist()}
    want = set()
    for sid, fp in scenes.items():
        if not fp or not fp[0]:
            continue
        for site, aoi in sites.items():
            if rings_intersect([tuple(p) for p in fp[0]], [tuple(p) for p in aoi[0]]):
                want.add((site, sid))
    got = [(r.site_id, r.scene_id) for r in cp.scene_aoi_filter(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_raster_clip_matches_brute_force(spark, small):
    files = {r.path: r for r in rp.readable_files(spark, small).collect()}
    sites = pq.read_table(f"{small}/sites.parquet").to_pylist()
    cells = pq.read_table(f"{small}/band_cells.parquet").to_pylist()
    want = set()
    for c in cells:
        f = files.get(c["path"])
        if f is None:
            continue
        x = f.x0 + (c["ix"] + 0.5) * f.dx
        y = f.y0 + (c["iy"] + 0.5) * f.dy
        for s in sites:
            ring = [tuple(p) for p in s["boundary"][0]]
            on_edge = any(_touch((x, y), (x, y), a, b) for a, b in zip(ring, ring[1:] + ring[:1]))
            if s["raster_crs"] == f.crs and (on_edge or _inside((x, y), ring)):
                want.add((s["site_id"], f.scene_id, f.band, c["iy"], c["ix"]))
    got = [(r.site_id, r.scene_id, r.band, r.iy, r.ix) for r in rp.raster_clip(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_unknown_site_is_an_error(spark, small):
    with pytest.raises(ValueError):
        cp.scene_aoi_filter(spark, small, ["no_such_site"])
