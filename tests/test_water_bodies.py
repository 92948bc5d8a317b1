"""Connected surfaces against a flood fill."""

from __future__ import annotations

import random

import pytest

from sedge.operators.surfaces import connected_surfaces
from sedge.plans import composites
from sedge.plans import raster as rp


def flood(pixels):
    """``{(scene, iy, ix): (chosen, masked, x, y)}`` to sorted surfaces."""
    out, seen = [], set()
    for start in sorted(k for k, v in pixels.items() if v[0] and not v[1]):
        if start in seen:
            continue
        seen.add(start)
        body, todo, cut_off = [], [start], False
        while todo:
            scene, iy, ix = todo.pop()
            body.append((scene, iy, ix))
            for near in [(scene, iy + dy, ix + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]:
                known = pixels.get(near)
                if known is None or known[1]:
                    cut_off = True
                elif known[0] and near not in seen:
                    seen.add(near)
                    todo.append(near)
        n = len(body)
        out.append((*start, n, round(sum(pixels[p][2] for p in body) / n, 5), round(sum(pixels[p][3] for p in body) / n, 5), cut_off))
    return sorted(out)


def found(df):
    return sorted((r.scene_id, r.iy, r.ix, r.n_pixels, round(r.x, 5), round(r.y, 5), r.cut_off) for r in df.collect())


def spiral(size):
    """A line of water winding inwards, with a dry line between its turns."""
    wet = {(0, 0)}
    at, step, free = (0, 0), (0, 1), lambda p: 0 <= p[0] < size and 0 <= p[1] < size
    for _ in range(size * size):
        ahead, beyond = ((at[0] + k * step[0], at[1] + k * step[1]) for k in (1, 2))
        if not free(ahead) or beyond in wet:
            step = (step[1], -step[0])
            ahead, beyond = ((at[0] + k * step[0], at[1] + k * step[1]) for k in (1, 2))
            if not free(ahead) or beyond in wet or ahead in wet:
                break
        wet.add(ahead)
        at = ahead
    return wet


@pytest.mark.parametrize("tile", [4, 7, 256])
def test_surfaces_match_a_flood_fill(spark, tile):
    pick = random.Random(tile)
    pixels = {}
    for scene, share in (("sparse", 0.2), ("half", 0.4), ("full", 1.0)):
        for iy in range(19):
            for ix in range(23):
                if scene == "full" or pick.random() < 0.97:
                    pixels[scene, iy, ix] = (pick.random() < share, scene != "full" and pick.random() < 0.05)
    winding = spiral(21)
    pixels.update({("spiral", iy, ix): ((iy, ix) in winding, False) for iy in range(21) for ix in range(21)})
    pixels["dry", 0, 0] = (False, False)
    pixels = {k: (*v, 10.0 * k[2] + 5, -10.0 * k[1]) for k, v in pixels.items()}
    df = spark.createDataFrame([(*k, *v) for k, v in pixels.items()], "scene_id string, iy int, ix int, chosen boolean, masked boolean, x double, y double")
    want = flood(pixels)
    assert [w[3] for w in want if w[0] == "spiral"] == [len(winding)]
    assert found(connected_surfaces(df, tile)) == want
    assert connected_surfaces(df.limit(0), tile).collect() == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_water_of_the_scenes(spark, request, which):
    folder = request.getfixturevalue(which)
    index = {(r.scene_id, r.iy, r.ix): r for r in rp.stacked(spark, folder).collect()}
    pixels = {}
    for r in rp.cloud_mask(spark, folder).collect():
        water = r.B03 is not None and r.B08 is not None and (r.B03 - r.B08) / (r.B03 + r.B08 + 1e-10) > 0
        key = (r.scene_id, r.iy, r.ix)
        pixels[key] = (water, r.masked, index[key].x, index[key].y)
    bodies = composites.water_bodies(spark, folder)
    want = flood(pixels)
    assert want and found(bodies) == want
    assert all(r.area_m2 == 100 * r.n_pixels for r in bodies.collect())
