"""Planar geometry on polygon rings stored as ``array<array<double>>`` of [x, y] points.

All tests are column expressions (higher-order functions over the ring's
edges), so they run inside the JVM.  They are meant for rows that already
passed a cheap bounding-box filter on flat columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_ring(polygon: Column) -> Column:
    """The outer ring of a polygon given as an array of rings."""
    return F.get(polygon, 0)


def ring_bbox(ring: Column) -> Column:
    """[west, south, east, north] of a ring's points."""
    xs = F.transform(ring, lambda p: F.get(p, 0))
    ys = F.transform(ring, lambda p: F.get(p, 1))
    return F.array(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``struct(ax, ay, bx, by)``, closing it if the last point differs from the first."""
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.get(F.get(ring, i), 0).alias("ax"), F.get(F.get(ring, i), 1).alias("ay"),
            F.get(F.get(ring, F.pmod(i + 1, n)), 0).alias("bx"),
            F.get(F.get(ring, F.pmod(i + 1, n)), 1).alias("by")))


def _orient(px, py, qx, qy, rx, ry) -> Column:
    return F.signum((qx - px) * (ry - py) - (qy - py) * (rx - px))


def _on_segment(px, py, qx, qy, rx, ry) -> Column:
    """Point q lies within the bounding box of segment p-r (used when the three are collinear)."""
    return ((qx >= F.least(px, rx)) & (qx <= F.greatest(px, rx))
            & (qy >= F.least(py, ry)) & (qy <= F.greatest(py, ry)))


def segments_touch(e: Column, f: Column) -> Column:
    """True when two closed segments share at least one point."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    return (((o1 != o2) & (o3 != o4))
            | ((o1 == 0) & _on_segment(e["ax"], e["ay"], f["ax"], f["ay"], e["bx"], e["by"]))
            | ((o2 == 0) & _on_segment(e["ax"], e["ay"], f["bx"], f["by"], e["bx"], e["by"]))
            | ((o3 == 0) & _on_segment(f["ax"], f["ay"], e["ax"], e["ay"], f["bx"], f["by"]))
            | ((o4 == 0) & _on_segment(f["ax"], f["ay"], e["bx"], e["by"], f["bx"], f["by"])))


def point_in_ring(x: Column, y: Column, edges: Column) -> Column:
    """Even-odd rule: the point is inside when a ray to +x crosses an odd number of edges."""
    crossings = F.aggregate(
        edges, F.lit(0),
        lambda acc, e: acc + F.when(
            ((e["ay"] > y) != (e["by"] > y))
            & (x < (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]), 1).otherwise(0))
    return (crossings % 2) == 1


def point_on_ring(x: Column, y: Column, edges: Column) -> Column:
    """True when the point lies exactly on an edge."""
    return F.exists(edges, lambda e: (_orient(e["ax"], e["ay"], x, y, e["bx"], e["by"]) == 0) & _on_segment(e["ax"], e["ay"], x, y, e["bx"], e["by"]))


def rings_intersect(a: Column, b: Column) -> Column:
    """True when two rings share a point: edges cross or touch, or one lies inside the other."""
    ea, eb = ring_edges(a), ring_edges(b)
    crossing = F.exists(ea, lambda e: F.exists(eb, lambda f: segments_touch(e, f)))
    a0, b0 = F.get(a, 0), F.get(b, 0)
    a_in_b = point_in_ring(F.get(a0, 0), F.get(a0, 1), eb)
    b_in_a = point_in_ring(F.get(b0, 0), F.get(b0, 1), ea)
    return crossing | a_in_b | b_in_a


def _crosses(e: Column, f: Column) -> Column:
    """True when two segments cut through one another; touching isn't enough."""
    parted = lambda s, t: (_orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"])
                           * _orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"])) < 0
    return parted(e, f) & parted(f, e)


def ring_covers(outer: Column, inner: Column) -> Column:
    """True when no point of the inner ring's area lies outside the outer ring.

    The corners must lie inside or on the outer ring, and no edges may cross.  An edge can still leave the outer ring
    where it touches a corner of it, so the stretch between any two such places must run inside or along an edge.
    """
    outer_edges, inner_edges = ring_edges(outer), ring_edges(inner)
    on = lambda x, y, f: (_orient(f["ax"], f["ay"], x, y, f["bx"], f["by"]) == 0) & _on_segment(f["ax"], f["ay"], x, y, f["bx"], f["by"])
    corners = F.forall(inner, lambda p: point_in_ring(F.get(p, 0), F.get(p, 1), outer_edges) | point_on_ring(F.get(p, 0), F.get(p, 1), outer_edges))
    crossing = F.exists(inner_edges, lambda e: F.exists(outer_edges, lambda f: _crosses(e, f)))

    def leaves(e: Column) -> Column:
        stop = lambda x, y: F.struct(((x - e["ax"]) * (e["bx"] - e["ax"]) + (y - e["ay"]) * (e["by"] - e["ay"])).alias("way"), x.alias("x"), y.alias("y"))
        touched = F.filter(outer_edges, lambda f: on(f["ax"], f["ay"], e))
        stops = F.array_sort(F.concat(F.array(stop(e["ax"], e["ay"]), stop(e["bx"], e["by"])), F.transform(touched, lambda f: stop(f["ax"], f["ay"]))))
        stretches = F.zip_with(F.slice(stops, F.lit(1), F.size(stops) - 1), F.slice(stops, F.lit(2), F.size(stops) - 1), lambda p, q: F.struct(p.alias("p"), q.alias("q")))
        return F.exists(stretches, lambda s: ~F.exists(outer_edges, lambda f: on(s["p"]["x"], s["p"]["y"], f) & on(s["q"]["x"], s["q"]["y"], f))
                        & ~point_in_ring((s["p"]["x"] + s["q"]["x"]) / 2, (s["p"]["y"] + s["q"]["y"]) / 2, outer_edges))

    return corners & ~crossing & ~F.exists(inner_edges, leaves)


def bboxes_overlap(a: Column, b: Column) -> Column:
    """Closed [west, south, east, north] boxes share a point."""
    return ((F.get(a, 0) <= F.get(b, 2)) & (F.get(b, 0) <= F.get(a, 2))
            & (F.get(a, 1) <= F.get(b, 3)) & (F.get(b, 1) <= F.get(a, 3)))


def bbox_tiles(bbox: Column, tile: float) -> Column:
    """Ids ``struct(tx, ty)`` of the square tiles of side ``tile`` that a box touches."""
    tx0 = F.floor(F.get(bbox, 0) / F.lit(tile))
    tx1 = F.floor(F.get(bbox, 2) / F.lit(tile))
    ty0 = F.floor(F.get(bbox, 1) / F.lit(tile))
    ty1 = F.floor(F.get(bbox, 3) / F.lit(tile))
    return F.flatten(F.transform(
        F.sequence(tx0, tx1),
        lambda tx: F.transform(F.sequence(ty0, ty1), lambda ty: F.struct(tx.alias("tx"), ty.alias("ty")))))
