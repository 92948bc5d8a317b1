"""Connected surfaces in rasters: chosen pixels that touch form one surface, however large or winding it is.

Scenes are cut into tiles.  Each task gets one tile with the pixels right around it, and finds the parts of surfaces
in it.  Parts of neighbouring tiles that have a pixel in common are then joined over the whole scene.  So no scene has
to fit in one task, and only the parts at the tiles' edges take part in the joining.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedge.operators.graph import components
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read

TILE = 256
_PART = ("scene_id string, ty int, tx int, part long, iy int, ix int, n_pixels long, sum_x double, sum_y double, cut_off boolean, "
         "shared array<long>")
# What is known of a place: nothing, dry or chosen.  Masked pixels count as unknown.
_UNKNOWN, _DRY, _CHOSEN = 0, 1, 2
_AROUND = [(0, 1), (1, -1), (1, 0), (1, 1)]  # half of a pixel's neighbours; the other half sees it from there


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items linked in pairs ``a, b``: the smallest item that each is connected with."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[a], group[b])
        if (group[a] == low).all() and (group[b] == low).all():
            return group
        # The heads of both groups go to the lower one, then everyone follows their head.
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group[group] != group).any():
            group = group[group]


def _shifted(grid: np.ndarray, dy: int, dx: int) -> tuple[np.ndarray, np.ndarray]:
    """The grid twice, cut so that each place of the first meets its neighbour at ``dy, dx`` in the second."""
    height, width = grid.shape
    return (grid[:height - dy, max(0, -dx):width - max(0, dx)], grid[dy:, max(0, dx):width - max(0, -dx)])


def _tile_parts(tile: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def parts(pixels: pd.DataFrame) -> pd.DataFrame:
        scene, ty, tx = (pixels[c].iloc[0] for c in ("scene_id", "ty", "tx"))
        # The tile with the line of pixels around it, and one more so that those have neighbours too.
        state = np.full((tile + 4, tile + 4), _UNKNOWN, dtype=np.int8)
        row, column = (pixels.iy - ty * tile + 2).to_numpy(), (pixels.ix - tx * tile + 2).to_numpy()
        state[row, column] = pixels.state
        known = state != _UNKNOWN
        open_ = np.zeros_like(known)
        number = np.full(state.shape, -1)
        chosen = pixels[pixels.state == _CHOSEN].sort_values(["iy", "ix"])
        row, column = (chosen.iy - ty * tile + 2).to_numpy(), (chosen.ix - tx * tile + 2).to_numpy()
        number[row, column] = np.arange(len(chosen))
        links = []
        for dy, dx in _AROUND:
            here, there = _shifted(number, dy, dx)
            both = (here >= 0) & (there >= 0)
            links.append((here[both], there[both]))
            (open_here, open_there), (known_here, known_there) = _shifted(open_, dy, dx), _shifted(known, dy, dx)
            open_here |= ~known_there
            open_there |= ~known_here
        group = joined(len(chosen), *(np.concatenate(side) for side in zip(*links)))
        place = (chosen.iy.to_numpy().astype(np.int64) << 32) | chosen.ix.to_numpy()
        own = (row >= 2) & (row < tile + 2) & (column >= 2) & (column < tile + 2)
        inner = (row >= 3) & (row < tile + 1) & (column >= 3) & (column < tile + 1)
        found = chosen.assign(part=place[group], place=place, cut_off=open_[row, column], own=own, inner=inner)
        mine = found[found.own].groupby("part")
        out = mine.agg(iy=("iy", "first"), ix=("ix", "first"), n_pixels=("ix", "size"), sum_x=("x", "sum"), sum_y=("y", "sum"), cut_off=("cut_off", "any"))
        # Parts that only lie around the tile belong to its neighbours.
        shared = {part: places.tolist() for part, places in found[~found.inner].groupby("part")["place"]}
        out["shared"] = pd.Series([shared.get(part, []) for part in out.index], index=out.index, dtype=object)
        return out.reset_index().assign(scene_id=scene, ty=ty, tx=tx)[[c.split()[0] for c in _PART.split(", ")]]
    return parts


def connected_surfaces(pixels: DataFrame, tile: int = TILE) -> DataFrame:
    """One row per scene and surface of ``pixels(scene_id, iy, ix, x, y, chosen, masked)``.

    Pixels that share an edge or a corner are connected.  ``iy, ix`` is the leftmost pixel of the topmost row, ``x, y`` the
    mean of all pixels' places, and ``cut_off`` tells whether the surface touches a masked pixel or the end of the
    known ones, behind which it may go on.
    """
    state = F.when(F.col("masked"), _UNKNOWN).when(F.col("chosen"), _CHOSEN).otherwise(_DRY).cast("int").alias("state")
    # Pixels at a tile's edge also go to the tiles beside it.
    tile_of = lambda at: F.floor(at / tile).cast("int")
    tiles = lambda at: F.explode(F.sequence(tile_of(F.greatest(F.col(at) - 1, F.lit(0))), tile_of(F.col(at) + 1)))
    dealt = pixels.select("scene_id", "iy", "ix", "x", "y", state).withColumn("ty", tiles("iy")).withColumn("tx", tiles("ix"))
    parts = write_and_read(dealt.groupBy("scene_id", "ty", "tx").applyInPandas(_tile_parts(tile), _PART), output_dir(pixels.sparkSession, "surface_parts"))
    node = F.struct("scene_id", "ty", "tx", "part")
    # A pixel is shared by four tiles at most.
    meeting = (parts.select("scene_id", node.alias("node"), F.explode("shared").alias("place"))
               .groupBy("scene_id", "place").agg(F.collect_set("node").alias("nodes")).filter(F.size("nodes") > 1))
    groups = components(meeting.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")))
    surface = parts.withColumn("node", node).join(groups, "node", "left").groupBy("scene_id", F.coalesce("component", "node").alias("surface"))
    n = F.sum("n_pixels")
    return (surface.agg(F.min(F.struct("iy", "ix")).alias("first"), n.alias("n_pixels"), (F.sum("sum_x") / n).alias("x"),
                        (F.sum("sum_y") / n).alias("y"), F.bool_or("cut_off").alias("cut_off"))
            .select("scene_id", "first.iy", "first.ix", "n_pixels", "x", "y", "cut_off"))
