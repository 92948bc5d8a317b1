"""Raster cell operators: band stacking, cloud masking, spectral indices, scaling, clipping, resampling.

Rasters are long tables of cells ``(path, iy, ix, value)`` beside a file table
with each file's header (scene, band, CRS, origin, cell size, nodata).  Grid
positions ``(iy, ix)`` are the only join keys between bands, so stacking and
masking are equi-joins and aggregations on ``(scene_id, iy, ix)`` that the
optimizer plans as ordinary shuffles, with no Python on the per-cell path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions import geometry as G
from sedge.functions import projections as PJ

CellExpr = Callable[[], Column]


def cell_centre(x0: Column, dx: Column, i: Column) -> Column:
    """Coordinate of the centre of cell ``i`` along one axis."""
    return x0 + (i + F.lit(0.5)) * dx


def located_cells(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Cells of the given files with scene, band, header and cell-centre coordinates.

    ``files`` has one row per path; adaptive execution broadcasts it when its
    measured size is small and shuffles both sides on path otherwise.
    """
    header = files.select("path", "scene_id", "band", "crs", "x0", "y0", "dx", "dy", "nodata")
    return (cells.join(header, "path")
            .withColumns({"x": cell_centre(F.col("x0"), F.col("dx"), F.col("ix")),
                          "y": cell_centre(F.col("y0"), F.col("dy"), F.col("iy"))}))


def band_stack(cells: DataFrame, files: DataFrame, bands: Sequence[str] = S.BANDS_10M) -> DataFrame:
    """One wide row per scene and grid cell with a column per band (null where the band has no cell).

    An n-way outer alignment of the bands in one aggregation on
    ``(scene_id, iy, ix)``, which combines map-side.
    """
    located = located_cells(cells, files.filter(F.col("band").isin(list(bands))))
    band_cols = [F.max(F.when(F.col("band") == b, F.col("value"))).alias(b) for b in bands]
    return (located.groupBy("scene_id", "iy", "ix")
            .agg(F.max("x").alias("x"), F.max("y").alias("y"), *band_cols)
            .select("scene_id", "iy", "ix", "x", "y", *bands))


def scene_class_cells(cells: DataFrame, scl_files: DataFrame) -> DataFrame:
    """Scene class value per scene and SCL cell, as an integer (null for NaN)."""
    v = F.col("value")
    return (cells.join(scl_files.select("path", "scene_id"), "path")
            .select("scene_id", F.col("iy").alias("_siy"), F.col("ix").alias("_six"),
                    F.when(F.isnan(v), F.lit(None)).otherwise(F.floor(v)).cast("int").alias("SCL")))


def cloud_mask(stack: DataFrame, scl: DataFrame, classes: Sequence[int] | None = None,
               bands: Sequence[str] = S.BANDS_10M, factor: int = 2) -> DataFrame:
    """Blank band values of stacked 10 m pixels whose scene class (at ``iy div factor, ix div factor``) is masked.

    The pixel and its SCL are kept; scenes without scene class cells pass with
    SCL null and ``masked`` false.  An empty or missing class list means the default.
    """
    classes = list(classes) if classes else list(S.MASKED_CLASSES)
    keyed = stack.withColumns({"_siy": F.floor(F.col("iy") / factor).cast("int"),
                               "_six": F.floor(F.col("ix") / factor).cast("int")})
    joined = keyed.join(scl, ["scene_id", "_siy", "_six"], "left")
    masked = F.coalesce(F.col("SCL").isin(classes), F.lit(False))
    out = joined.withColumn("masked", masked)
    out = out.withColumns({b: F.when(~F.col("masked"), F.col(b)) for b in bands if b in stack.columns})
    return out.drop("_siy", "_six")


def scene_cloud_fraction(cells: DataFrame, scl_files: DataFrame, scenes_with_files: DataFrame,
                         classes: Sequence[int] | None = None) -> DataFrame:
    """Per scene: SCL cells, those in a masked class, and their share (0.0 without a readable SCL)."""
    classes = list(classes) if classes else list(S.MASKED_CLASSES)
    counts = (cells.join(scl_files.select("path", "scene_id"), "path")
              .groupBy("scene_id")
              .agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("value").isin(classes)).alias("n_masked")))
    return (scenes_with_files.join(counts, "scene_id", "left")
            .select("scene_id",
                    F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
                    F.coalesce(F.col("n_masked"), F.lit(0)).cast("long").alias("n_masked"))
            .withColumn("cloud_fraction",
                        F.coalesce(F.try_divide(F.col("n_masked").cast("double"), F.col("n_cells")), F.lit(0.0))))


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is exactly zero (NaN propagates)."""
    return F.when(den != F.lit(0.0), num / den)


def _b(name: str) -> Column:
    return F.col(name).cast("double")


EPS = S.INDEX_EPS

# Spectral indices: name -> (bands used, expression builder).
INDICES: dict[str, tuple[tuple[str, ...], CellExpr]] = {
    "NDVI": (("B08", "B04"), lambda: _ratio(_b("B08") - _b("B04"), _b("B08") + _b("B04") + EPS)),
    "NDWI": (("B03", "B08"), lambda: _ratio(_b("B03") - _b("B08"), _b("B03") + _b("B08") + EPS)),
    "EVI": (("B08", "B04", "B02"), lambda: _ratio(
        F.lit(2.5) * (_b("B08") - _b("B04")),
        _b("B08") + F.lit(6.0) * _b("B04") - F.lit(7.5) * _b("B02") + F.lit(1.0) + EPS)),
    "SAVI": (("B08", "B04"), lambda: _ratio(
        F.lit(1.5) * (_b("B08") - _b("B04")), _b("B08") + _b("B04") + F.lit(0.5) + EPS)),
}


def available_indices() -> list[str]:
    return list(INDICES)


def compute_indices(pixels: DataFrame, indices: Sequence[str] | None = None,
                    custom: Mapping[str, tuple[Sequence[str], CellExpr]] | None = None) -> DataFrame:
    """Adds a lower-case column per requested index; all four when none are named.

    Unknown names, and indices needing a band column the input lacks, are
    skipped.  ``custom`` adds user indices as (bands, expression builder).
    """
    table = dict(INDICES)
    table.update(custom or {})
    names = list(indices) if indices else list(INDICES)
    new = {}
    for name in names:
        if name not in table:
            continue
        needed, build = table[name]
        if all(b in pixels.columns for b in needed):
            new[name.lower()] = build()
    return pixels.withColumns(new) if new else pixels


class Band:
    """A band column in an index formula; ``/`` is a division that is null for a zero divisor.

    Formulas are plain Python arithmetic over these, e.g.
    ``lambda b: (b.B08 - b.B03) / (b.B08 + b.B03 + 1e-10)``; they build one
    Spark column expression and run like the built-in indices.
    """

    def __init__(self, col: Column) -> None:
        self.col = col

    @staticmethod
    def _c(other) -> Column:
        return other.col if isinstance(other, Band) else F.lit(float(other))

    def __add__(self, o): return Band(self.col + Band._c(o))
    def __radd__(self, o): return Band(Band._c(o) + self.col)
    def __sub__(self, o): return Band(self.col - Band._c(o))
    def __rsub__(self, o): return Band(Band._c(o) - self.col)
    def __mul__(self, o): return Band(self.col * Band._c(o))
    def __rmul__(self, o): return Band(Band._c(o) * self.col)
    def __truediv__(self, o): return Band(_ratio(self.col, Band._c(o)))
    def __rtruediv__(self, o): return Band(_ratio(Band._c(o), self.col))
    def __neg__(self): return Band(-self.col)


class _Bands:
    def __init__(self, columns: Sequence[str]) -> None:
        self._columns = set(columns)
        self.used: set[str] = set()

    def __getattr__(self, name: str) -> Band:
        return self[name]

    def __getitem__(self, name: str) -> Band:
        self.used.add(name)
        return Band(_b(name))


Formula = Callable[[_Bands], Band]


class IndexRegistry:
    """User-defined indices: a name and a formula over band columns.

    Registering a name again replaces its formula.  An index whose formula
    uses a band the pixels lack is skipped, as with the built-in indices.
    """

    def __init__(self) -> None:
        self.formulas: dict[str, Formula] = {}

    def register(self, name: str, formula: Formula) -> "IndexRegistry":
        self.formulas[name] = formula
        return self

    def apply(self, pixels: DataFrame) -> DataFrame:
        cols = {}
        for name, formula in self.formulas.items():
            bands = _Bands(pixels.columns)
            result = formula(bands)
            if bands.used <= set(pixels.columns):
                cols[name] = Band._c(result)
        return pixels.withColumns(cols) if cols else pixels


def valid_value(value: Column, nodata: Column) -> Column:
    """Not NaN and not equal to a set, non-NaN nodata value."""
    return ~F.isnan(value) & ~F.coalesce((value == nodata) & ~F.isnan(nodata), F.lit(False))


def reflectance(located: DataFrame, offset: float = 0.0, scale: float = 10000.0) -> DataFrame:
    """Digital numbers to reflectance, ``(value + offset) / scale``; NaN and nodata become null."""
    ok = valid_value(F.col("value"), F.col("nodata"))
    return located.withColumn("reflectance", F.when(ok, (F.col("value") + F.lit(offset)) / F.lit(scale)))


AREA_TILE = 10_240.0  # side of the square tiles that pair files with areas, in units of the CRS


def files_over_areas(files: DataFrame, areas: DataFrame, area_key: str = "site_id", polygon: str = "boundary",
                     crs: str = "raster_crs") -> DataFrame:
    """Files paired with the areas they may cover, with the range of rows and columns that can hold inside cells.

    Both sides are laid out in tiles of their CRS and meet by an equi-join on the tile, so neither a whole zone nor a
    whole table is one key.  A pair that shares several tiles is kept in the first of them only.
    """
    ring = G.first_ring(F.col(polygon))
    tile = lambda box: F.explode(G.bbox_tiles(box, AREA_TILE)).alias("_tile")
    corner = lambda box: F.struct(F.floor(F.get(box, 0) / AREA_TILE).alias("tx"), F.floor(F.get(box, 1) / AREA_TILE).alias("ty"))
    a = (areas.select(area_key, F.col(crs).alias("crs"), ring.alias("_ring"))
         .filter(F.col("_ring").isNotNull() & (F.size("_ring") > 0))
         .withColumn("_box", G.ring_bbox(F.col("_ring"))).withColumn("_from", corner(F.col("_box"))).select("*", tile(F.col("_box"))))
    x1, y1 = F.col("x0") + F.col("width") * F.col("dx"), F.col("y0") + F.col("height") * F.col("dy")
    extent = F.array(F.least("x0", x1), F.least("y0", y1), F.greatest("x0", x1), F.greatest("y0", y1))
    f = (files.select("path", "scene_id", "band", "crs", "x0", "y0", "dx", "dy", "width", "height", "nodata", extent.alias("_extent"))
         .withColumn("_file_from", corner(F.col("_extent"))).select("*", tile(F.col("_extent"))))
    # column range: x0 + (ix + 0.5) dx within [west, east]; rows likewise with dy (usually negative)
    ix_a = (F.get("_box", 0) - F.col("x0")) / F.col("dx") - 0.5
    ix_b = (F.get("_box", 2) - F.col("x0")) / F.col("dx") - 0.5
    iy_a = (F.get("_box", 1) - F.col("y0")) / F.col("dy") - 0.5
    iy_b = (F.get("_box", 3) - F.col("y0")) / F.col("dy") - 0.5
    first = (F.col("_tile.tx") == F.greatest("_from.tx", "_file_from.tx")) & (F.col("_tile.ty") == F.greatest("_from.ty", "_file_from.ty"))
    return (f.join(a, ["crs", "_tile"]).filter(first)
            .select("path", "scene_id", "band", area_key, "_ring", "x0", "y0", "dx", "dy", "nodata",
                    F.greatest(F.floor(F.least(ix_a, ix_b)), F.lit(0)).alias("_ix0"),
                    F.least(F.ceil(F.greatest(ix_a, ix_b)), F.col("width") - 1).alias("_ix1"),
                    F.greatest(F.floor(F.least(iy_a, iy_b)), F.lit(0)).alias("_iy0"),
                    F.least(F.ceil(F.greatest(iy_a, iy_b)), F.col("height") - 1).alias("_iy1"))
            .filter((F.col("_ix0") <= F.col("_ix1")) & (F.col("_iy0") <= F.col("_iy1"))))


def clip_to_polygons(cells: DataFrame, files: DataFrame, areas: DataFrame, area_key: str = "site_id",
                     polygon: str = "boundary", crs: str = "raster_crs") -> DataFrame:
    """Cells whose centre lies inside an area's first ring (even-odd) or exactly on it, per area.

    Cells join the pairs of :func:`files_over_areas` on their path, the row and column range is checked on flat
    columns, and the ring test runs only on those candidates.
    """
    cand = (cells.join(files_over_areas(files, areas, area_key, polygon, crs), "path")
            .filter(F.col("ix").between(F.col("_ix0"), F.col("_ix1"))
                    & F.col("iy").between(F.col("_iy0"), F.col("_iy1")))
            .withColumns({"x": cell_centre(F.col("x0"), F.col("dx"), F.col("ix")),
                          "y": cell_centre(F.col("y0"), F.col("dy"), F.col("iy"))}))
    edges = G.ring_edges(F.col("_ring"))
    inside = G.point_in_ring(F.col("x"), F.col("y"), edges) | G.point_on_ring(F.col("x"), F.col("y"), edges)
    return cand.filter(inside).select(area_key, "scene_id", "band", "iy", "ix", "x", "y", "value", "nodata")


def resample_coarse(located: DataFrame, factor: int = 2, class_bands: Sequence[str] = (S.SCENE_CLASS_BAND,)) -> DataFrame:
    """Cells aggregated to a grid ``factor`` times coarser: mean of valid cells, or the mode for class bands.

    The mode is the most frequent valid value with ties to the smallest, from
    one count per (coarse cell, value) and a ``max_by`` over those counts,
    both map-side combinable.
    """
    if factor < 1:
        raise ValueError("factor must be a positive integer")
    keyed = located.withColumns({
        "ciy": F.floor(F.col("iy") / factor).cast("int"),
        "cix": F.floor(F.col("ix") / factor).cast("int"),
        "_ok": valid_value(F.col("value"), F.col("nodata")),
    })
    keys = ["scene_id", "band", "ciy", "cix"]
    is_class = F.col("band").isin(list(class_bands))
    means = (keyed.filter(~is_class).groupBy(*keys)
             .agg(F.avg(F.when(F.col("_ok"), F.col("value"))).alias("value"),
                  F.count_if("_ok").cast("int").alias("n_valid")))
    per_value = (keyed.filter(is_class).groupBy(*keys, F.when(F.col("_ok"), F.col("value")).alias("_v"))
                 .agg(F.count(F.lit(1)).alias("_c")))
    modes = (per_value.groupBy(*keys)
             .agg(F.max_by(F.col("_v"), F.struct(F.col("_v").isNotNull(), F.col("_c"), -F.col("_v"))).alias("value"),
                  F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).cast("int").alias("n_valid")))
    return means.unionByName(modes).withColumn("value", F.when(F.col("n_valid") > 0, F.col("value")))


def _grid_points(files: DataFrame) -> Column:
    """Corners and edge midpoints of each file's extent, as ``array<struct<x, y>>`` in its CRS."""
    xs = [F.col("x0"), F.col("x0") + F.col("width") * F.col("dx") / 2, F.col("x0") + F.col("width") * F.col("dx")]
    ys = [F.col("y0"), F.col("y0") + F.col("height") * F.col("dy") / 2, F.col("y0") + F.col("height") * F.col("dy")]
    return F.array(*[F.struct(x.alias("x"), y.alias("y")) for x in xs for y in ys])


# Every target grid is anchored at the same corner, whatever the files: (left, top, default cell size).
_METRE_GRID, _DEGREE_GRID = (0.0, 10_000_000.0, 10.0), (-180.0, 90.0, 0.0001)
WARPED_COLUMNS = ["scene_id", "band", "crs", "iy", "ix", "x", "y", "value"]


def _target_cells(files: DataFrame, source_crs: str, target_crs: str, left: float, top: float, res: float) -> DataFrame:
    """The cells of the target grid around each file's extent, with the file's cell that holds their centre."""
    grid = ["path", "scene_id", "band", "x0", "y0", "dx", "dy"]
    corners = files.select(*grid, F.explode(_grid_points(files)).alias("_p")).select(*grid, "_p.x", "_p.y")
    corners = PJ.with_transformed(corners, source_crs, target_crs, "x", "y", "_tx", "_ty")
    # One more cell on each side, as straight edges turn into curves.
    spans = corners.groupBy(*grid).agg(
        (F.floor((F.min("_tx") - left) / res) - 1).cast("int").alias("_left"), (F.floor((F.max("_tx") - left) / res) + 1).cast("int").alias("_right"),
        (F.floor((top - F.max("_ty")) / res) - 1).cast("int").alias("_top"), (F.floor((top - F.min("_ty")) / res) + 1).cast("int").alias("_bottom"))
    # Rows are spread over tasks before each becomes its cells, so a large raster never expands in one task.
    rows = spans.withColumn("iy", F.explode(F.sequence("_top", "_bottom"))).repartition("path", "iy")
    target = (rows.withColumn("ix", F.explode(F.sequence("_left", "_right")))
              .withColumns({"x": F.lit(left) + (F.col("ix") + 0.5) * res, "y": F.lit(top) - (F.col("iy") + 0.5) * res}))
    target = PJ.with_transformed(target, target_crs, source_crs, "x", "y", "_sx", "_sy")
    return target.select("path", "scene_id", "band", "iy", "ix", "x", "y", F.floor((F.col("_sx") - F.col("x0")) / F.col("dx")).cast("int").alias("_six"),
                         F.floor((F.col("_sy") - F.col("y0")) / F.col("dy")).cast("int").alias("_siy"))


def reproject(cells: DataFrame, files: DataFrame, target_crs: str = S.DEFAULT_TARGET_CRS,
              resolution: float | None = None) -> DataFrame:
    """Warps band files to one grid in ``target_crs`` by nearest neighbour; one row per target cell with a source value.

    All files share the grid: cells of ``resolution`` (by default 10 m, or 0.0001 degrees), columns counted from easting 0
    and rows downwards from northing 10,000 km (from 180 W and 90 N in degrees).  So bands of any cell size, and scenes
    of any source CRS, join on ``(iy, ix)``, and new files never move the cells of earlier ones.

    Target cell centres are mapped back into each file's CRS with column maths; one equi-join then finds the source
    cells, so no cell is written twice and no holes appear.  Files in unsupported CRSs are skipped (see
    :func:`sedge.functions.projections.supported`).
    """
    left, top, default = _DEGREE_GRID if target_crs == "EPSG:4326" else _METRE_GRID
    header = files.filter(F.col("crs").isNotNull() & F.col("width").isNotNull())
    # The formulas depend on the CRS; there is a handful of them at most, and the cells are read once for all.
    codes = sorted(r["crs"] for r in header.select("crs").distinct().collect() if PJ.supported(r["crs"]))
    if not codes:
        return cells.sparkSession.createDataFrame([], "scene_id string, band string, crs string, iy int, ix int, x double, y double, value double")
    target = reduce(DataFrame.unionByName, [_target_cells(header.filter(F.col("crs") == c), c, target_crs, left, top, float(resolution or default))
                                            for c in codes])
    # Cells compress to a small part of their size in memory, so neither side may be broadcast for its size on disk.
    source = cells.select("path", F.col("iy").alias("_siy"), F.col("ix").alias("_six"), "value").hint("merge")
    return target.join(source, ["path", "_siy", "_six"]).withColumn("crs", F.lit(target_crs)).select(*WARPED_COLUMNS)
