"""Raster jobs over decoded band cells: stacking, masking, indices, scaling, clipping and resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.operators import catalog as C
from sedge.operators import raster as R
from sedge.plans.catalog import CATALOGUE_SQL, LATEST_FILES_SQL, catalogue, latest_files, rasters
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import read_table

PIXEL_KEYS = ["scene_id", "iy", "ix"]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "band_cells")


def readable_files(spark: SparkSession, data_dir: str, bands: Sequence[str] | None = None) -> DataFrame:
    return C.readable(latest_files(spark, data_dir), bands)


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.band_stack(_cells(spark, data_dir), readable_files(spark, data_dir, S.BANDS_10M))


def scene_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.scene_class_cells(_cells(spark, data_dir), readable_files(spark, data_dir, [S.SCENE_CLASS_BAND]))


def band_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per scene and 10 m pixel with bands B02, B03, B04 and B08."""
    return stacked(spark, data_dir)


def masked_pixels(spark: SparkSession, data_dir: str, classes: Sequence[int] | None = None) -> DataFrame:
    return R.cloud_mask(stacked(spark, data_dir), scene_classes(spark, data_dir), classes)


def cloud_mask(spark: SparkSession, data_dir: str, classes: Sequence[int] | None = None) -> DataFrame:
    """10 m pixels with values blanked under shadow, cloud, cirrus or snow."""
    return masked_pixels(spark, data_dir, classes).select(*PIXEL_KEYS, *S.BANDS_10M, "SCL", "masked")


def scene_cloud_fraction(spark: SparkSession, data_dir: str, classes: Sequence[int] | None = None) -> DataFrame:
    files = rasters(spark, data_dir)
    with_files = files.filter(F.col("scene_id").isNotNull()).select("scene_id").distinct()
    return R.scene_cloud_fraction(_cells(spark, data_dir), readable_files(spark, data_dir, [S.SCENE_CLASS_BAND]),
                                  with_files, classes)


def cloud_fraction(spark: SparkSession, data_dir: str, classes: Sequence[int] | None = None) -> DataFrame:
    """Per scene with files, the share of scene class cells in a masked class."""
    return scene_cloud_fraction(spark, data_dir, classes)


def cloud_cover_check(spark: SparkSession, data_dir: str, tolerance: float = 10.0) -> DataFrame:
    """Catalogue cloud cover against the cloud share measured from the scene class layer."""
    measured = scene_cloud_fraction(spark, data_dir).filter(F.col("n_cells") > 0)
    listed = catalogue(spark, data_dir).filter(F.col("cloud_cover").isNotNull()).select("scene_id", "cloud_cover")
    return (measured.join(listed, "scene_id")
            .select("scene_id", F.col("cloud_cover").alias("catalogue_cloud_cover"),
                    (F.col("cloud_fraction") * 100.0).alias("measured_cloud_cover"))
            .withColumn("diff", F.col("measured_cloud_cover") - F.col("catalogue_cloud_cover"))
            .withColumn("agrees", F.abs("diff") <= F.lit(tolerance)))


def _index(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return R.compute_indices(stacked(spark, data_dir), [name]).select(*PIXEL_KEYS, name.lower())


def ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel NDVI of the stacked 10 m bands."""
    return _index(spark, data_dir, "NDVI")


def ndwi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel NDWI of the stacked 10 m bands."""
    return _index(spark, data_dir, "NDWI")


def evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel EVI of the stacked 10 m bands."""
    return _index(spark, data_dir, "EVI")


def savi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel SAVI of the stacked 10 m bands."""
    return _index(spark, data_dir, "SAVI")


def compute_indices(spark: SparkSession, data_dir: str, indices: Sequence[str] | None = None) -> DataFrame:
    """Stacked pixels with the requested spectral indices added (all four by default)."""
    out = R.compute_indices(stacked(spark, data_dir), indices)
    return out.drop("x", "y")


def custom_index(spark: SparkSession, data_dir: str, registry: R.IndexRegistry | None = None) -> DataFrame:
    """Stacked pixels with user-defined indices; by default a green NDVI from B08 and B03."""
    if registry is None:
        registry = R.IndexRegistry().register("gndvi", lambda b: (b.B08 - b.B03) / (b.B08 + b.B03 + 1e-10))
    out = registry.apply(stacked(spark, data_dir))
    return out.select(*PIXEL_KEYS, *registry.formulas)


def reflectance_scale(spark: SparkSession, data_dir: str, offset: float = 0.0, scale: float = 10000.0) -> DataFrame:
    """Band digital numbers as surface reflectance, nodata and NaN as null (scene class layer excluded)."""
    files = readable_files(spark, data_dir).filter(F.col("band") != S.SCENE_CLASS_BAND)
    located = R.located_cells(_cells(spark, data_dir), files)
    return R.reflectance(located, offset, scale).select("scene_id", "band", "iy", "ix", "reflectance")


def raster_clip(spark: SparkSession, data_dir: str, site_ids: Sequence[str] | None = None) -> DataFrame:
    """Band cells inside each site's boundary polygon (all sites unless named)."""
    sites = read_table(spark, data_dir, "sites")
    if site_ids is not None:
        sites = sites.filter(F.col("site_id").isin(list(site_ids)))
    return R.clip_to_polygons(_cells(spark, data_dir), readable_files(spark, data_dir), sites).drop("nodata")


def raster_resample(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Band cells aggregated to a grid ``factor`` times coarser."""
    located = R.located_cells(_cells(spark, data_dir), readable_files(spark, data_dir))
    return R.resample_coarse(located, factor).select("scene_id", "band", "ciy", "cix", "value", "n_valid")


def monitored_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked, cloud-masked 10 m pixels with NDVI, NDWI and EVI."""
    pixels = masked_pixels(spark, data_dir)
    return R.compute_indices(pixels, ["NDVI", "NDWI", "EVI"]).select(
        *PIXEL_KEYS, "x", "y", *S.BANDS_10M, "SCL", "masked", "ndvi", "ndwi", "evi")


def wetland_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack, cloud-mask and index every downloaded scene, written as a table partitioned by scene."""
    out = f"{output_dir(spark, 'wetland_monitoring')}/pixels"
    return write_and_read(monitored_pixels(spark, data_dir), out, partition_by=["scene_id"])


def point_to_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located station's pixel in every scene whose B04 grid is its site's chip, with values there."""
    stations = read_table(spark, data_dir, "stations").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    sites = read_table(spark, data_dir, "sites").select("site_id", "raster_crs", "chip_x0", "chip_y0")
    grids = readable_files(spark, data_dir, ["B04"]).select("scene_id", "crs", "x0", "y0", "width", "height")
    located = (stations.select("sensor_id", "site_id", "x", "y").join(sites, "site_id")
               .join(grids, (F.col("crs") == F.col("raster_crs")) & (F.col("x0") == F.col("chip_x0"))
                     & (F.col("y0") == F.col("chip_y0")))
               .select("sensor_id", "scene_id",
                       F.floor((F.col("y0") - F.col("y")) / 10.0).cast("int").alias("iy"),
                       F.floor((F.col("x") - F.col("x0")) / 10.0).cast("int").alias("ix"),
                       "width", "height")
               .filter(F.col("iy").between(0, F.col("height") - 1) & F.col("ix").between(0, F.col("width") - 1))
               .drop("width", "height"))
    stack = stacked(spark, data_dir)
    masked = R.cloud_mask(stack.select(*PIXEL_KEYS), scene_classes(spark, data_dir))
    values = (R.compute_indices(stack, ["NDVI"]).select(*PIXEL_KEYS, "B04", "B08", "ndvi")
              .join(masked.select(*PIXEL_KEYS, "masked"), PIXEL_KEYS, "left"))
    return (located.join(values, PIXEL_KEYS, "left")
            .select("sensor_id", "scene_id", "iy", "ix", "B04", "B08", "ndvi", "masked"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.


# Cells of the latest readable file of every scene and band, with the header.
_READABLE_CELLS_SQL = f"""
WITH lf AS ({LATEST_FILES_SQL})
SELECT lf.scene_id, lf.band, lf.crs, lf.x0, lf.y0, lf.dx, lf.dy, lf.nodata, c.iy, c.ix, c.value
FROM band_cells c JOIN lf USING (path) WHERE lf.error IS NULL
"""

BAND_STACK_SQL = f"""
WITH c AS ({_READABLE_CELLS_SQL})
SELECT scene_id, iy, ix, max(x0 + (ix + 0.5) * dx) AS x, max(y0 + (iy + 0.5) * dy) AS y,
       max(value) FILTER (WHERE band = 'B02') AS B02, max(value) FILTER (WHERE band = 'B03') AS B03,
       max(value) FILTER (WHERE band = 'B04') AS B04, max(value) FILTER (WHERE band = 'B08') AS B08
FROM c WHERE band IN ('B02', 'B03', 'B04', 'B08')
GROUP BY scene_id, iy, ix
"""

NDVI_SQL = f"""
WITH s AS ({BAND_STACK_SQL})
SELECT scene_id, iy, ix, CASE WHEN B08 + B04 + 1e-10 <> 0 THEN (B08 - B04) / (B08 + B04 + 1e-10) END AS ndvi FROM s
"""

NDWI_SQL = f"""
WITH s AS ({BAND_STACK_SQL})
SELECT scene_id, iy, ix, CASE WHEN B03 + B08 + 1e-10 <> 0 THEN (B03 - B08) / (B03 + B08 + 1e-10) END AS ndwi FROM s
"""

EVI_SQL = f"""
WITH s AS ({BAND_STACK_SQL})
SELECT scene_id, iy, ix,
       CASE WHEN B08 + 6 * B04 - 7.5 * B02 + 1 + 1e-10 <> 0
            THEN 2.5 * (B08 - B04) / (B08 + 6 * B04 - 7.5 * B02 + 1 + 1e-10) END AS evi FROM s
"""

SAVI_SQL = f"""
WITH s AS ({BAND_STACK_SQL})
SELECT scene_id, iy, ix,
       CASE WHEN B08 + B04 + 0.5 + 1e-10 <> 0 THEN 1.5 * (B08 - B04) / (B08 + B04 + 0.5 + 1e-10) END AS savi FROM s
"""

CUSTOM_INDEX_SQL = f"""
WITH s AS ({BAND_STACK_SQL})
SELECT scene_id, iy, ix, CASE WHEN B08 + B03 + 1e-10 <> 0 THEN (B08 - B03) / (B08 + B03 + 1e-10) END AS gndvi FROM s
"""

_SCL_SQL = f"""
WITH c AS ({_READABLE_CELLS_SQL})
SELECT scene_id, iy, ix, CASE WHEN (value::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE CAST(floor(value) AS INTEGER) END AS scl
FROM c WHERE band = 'SCL'
"""

CLOUD_MASK_SQL = f"""
WITH s AS ({BAND_STACK_SQL}),
     scl AS ({_SCL_SQL}),
     j AS (SELECT s.*, scl.scl AS SCL, coalesce(scl.scl IN (3, 8, 9, 10, 11), false) AS masked
           FROM s LEFT JOIN scl ON scl.scene_id = s.scene_id AND scl.iy = s.iy // 2 AND scl.ix = s.ix // 2)
SELECT scene_id, iy, ix,
       CASE WHEN masked THEN NULL ELSE B02 END AS B02, CASE WHEN masked THEN NULL ELSE B03 END AS B03,
       CASE WHEN masked THEN NULL ELSE B04 END AS B04, CASE WHEN masked THEN NULL ELSE B08 END AS B08,
       SCL, masked
FROM j
"""

CLOUD_FRACTION_SQL = f"""
WITH rs AS (SELECT DISTINCT scene_id FROM ({LATEST_FILES_SQL}) WHERE scene_id IS NOT NULL),
     c AS ({_READABLE_CELLS_SQL}),
     counts AS (SELECT scene_id, count(*) AS n_cells, count(*) FILTER (WHERE value IN (3, 8, 9, 10, 11)) AS n_masked
                FROM c WHERE band = 'SCL' GROUP BY scene_id)
SELECT rs.scene_id, coalesce(n_cells, 0)::BIGINT AS n_cells, coalesce(n_masked, 0)::BIGINT AS n_masked,
       CASE WHEN coalesce(n_cells, 0) = 0 THEN 0.0 ELSE n_masked / n_cells END AS cloud_fraction
FROM rs LEFT JOIN counts USING (scene_id)
"""

REFLECTANCE_SCALE_SQL = f"""
WITH c AS ({_READABLE_CELLS_SQL})
SELECT scene_id, band, iy, ix,
       CASE WHEN (value::VARCHAR IN ('nan', '-nan')) OR (nodata IS NOT NULL AND NOT (nodata::VARCHAR IN ('nan', '-nan')) AND value = nodata) THEN NULL
            ELSE (value + 0.0) / 10000.0 END AS reflectance
FROM c WHERE band <> 'SCL'
"""

RASTER_RESAMPLE_SQL = f"""
WITH c AS (SELECT *, iy // 2 AS ciy, ix // 2 AS cix,
                  NOT (value::VARCHAR IN ('nan', '-nan')) AND NOT coalesce(value = nodata AND NOT (nodata::VARCHAR IN ('nan', '-nan')), false) AS ok
           FROM ({_READABLE_CELLS_SQL})),
     means AS (SELECT scene_id, band, ciy, cix, avg(value) FILTER (WHERE ok) AS value,
                      (count(*) FILTER (WHERE ok))::INTEGER AS n_valid
               FROM c WHERE band <> 'SCL' GROUP BY ALL),
     counts AS (SELECT scene_id, band, ciy, cix, value, count(*) AS n FROM c WHERE band = 'SCL' AND ok GROUP BY ALL),
     modes AS (SELECT scene_id, band, ciy, cix, value, n FROM counts
               QUALIFY row_number() OVER (PARTITION BY scene_id, band, ciy, cix ORDER BY n DESC, value ASC) = 1),
     scl_cells AS (SELECT scene_id, band, ciy, cix, (count(*) FILTER (WHERE ok))::INTEGER AS n_valid
                   FROM c WHERE band = 'SCL' GROUP BY ALL)
SELECT * FROM means
UNION ALL
SELECT s.scene_id, s.band, s.ciy, s.cix, m.value, s.n_valid
FROM scl_cells s LEFT JOIN modes m USING (scene_id, band, ciy, cix)
"""


def raster_reproject(spark: SparkSession, data_dir: str, target_crs: str = S.DEFAULT_TARGET_CRS,
                     resolution: float | None = None) -> DataFrame:
    """Every readable band file warped to one grid in ``target_crs`` (default EPSG:3035) by nearest neighbour."""
    return R.reproject(_cells(spark, data_dir), readable_files(spark, data_dir), target_crs, resolution)


CLOUD_COVER_CHECK_SQL = f"""
WITH cf AS ({CLOUD_FRACTION_SQL}),
     cat AS ({CATALOGUE_SQL})
SELECT cf.scene_id, cat.cloud_cover AS catalogue_cloud_cover, 100 * cf.cloud_fraction AS measured_cloud_cover,
       100 * cf.cloud_fraction - cat.cloud_cover AS diff,
       abs(100 * cf.cloud_fraction - cat.cloud_cover) <= 10 AS agrees
FROM cf JOIN cat USING (scene_id)
WHERE cf.n_cells > 0 AND cat.cloud_cover IS NOT NULL
"""

POINT_TO_RASTER_SQL = f"""
WITH lf AS ({LATEST_FILES_SQL}),
     grids AS (SELECT scene_id, crs, x0, y0, width, height FROM lf WHERE band = 'B04' AND error IS NULL),
     located AS (SELECT st.sensor_id, g.scene_id, CAST(floor((g.y0 - st.y) / 10) AS INTEGER) AS iy,
                        CAST(floor((st.x - g.x0) / 10) AS INTEGER) AS ix, g.width, g.height
                 FROM stations st JOIN sites si USING (site_id)
                 JOIN grids g ON g.crs = si.raster_crs AND g.x0 = si.chip_x0 AND g.y0 = si.chip_y0
                 WHERE st.x IS NOT NULL AND st.y IS NOT NULL),
     stack AS ({BAND_STACK_SQL}),
     mask AS ({CLOUD_MASK_SQL})
SELECT l.sensor_id, l.scene_id, l.iy, l.ix, s.B04, s.B08,
       CASE WHEN s.B08 + s.B04 + 1e-10 <> 0 THEN (s.B08 - s.B04) / (s.B08 + s.B04 + 1e-10) END AS ndvi, m.masked
FROM located l
LEFT JOIN stack s ON s.scene_id = l.scene_id AND s.iy = l.iy AND s.ix = l.ix
LEFT JOIN mask m ON m.scene_id = l.scene_id AND m.iy = l.iy AND m.ix = l.ix
WHERE l.iy BETWEEN 0 AND l.height - 1 AND l.ix BETWEEN 0 AND l.width - 1
"""

COMPUTE_INDICES_SQL = f"""
WITH s AS ({BAND_STACK_SQL})
SELECT scene_id, iy, ix, B02, B03, B04, B08,
       CASE WHEN B08 + B04 + 1e-10 <> 0 THEN (B08 - B04) / (B08 + B04 + 1e-10) END AS ndvi,
       CASE WHEN B03 + B08 + 1e-10 <> 0 THEN (B03 - B08) / (B03 + B08 + 1e-10) END AS ndwi,
       CASE WHEN B08 + 6 * B04 - 7.5 * B02 + 1 + 1e-10 <> 0
            THEN 2.5 * (B08 - B04) / (B08 + 6 * B04 - 7.5 * B02 + 1 + 1e-10) END AS evi,
       CASE WHEN B08 + B04 + 0.5 + 1e-10 <> 0 THEN 1.5 * (B08 - B04) / (B08 + B04 + 0.5 + 1e-10) END AS savi
FROM s
"""

WETLAND_MONITORING_SQL = f"""
WITH s AS ({BAND_STACK_SQL}),
     m AS ({CLOUD_MASK_SQL})
SELECT m.scene_id, m.iy, m.ix, s.x, s.y, m.B02, m.B03, m.B04, m.B08, m.SCL, m.masked,
       CASE WHEN m.B08 + m.B04 + 1e-10 <> 0 THEN (m.B08 - m.B04) / (m.B08 + m.B04 + 1e-10) END AS ndvi,
       CASE WHEN m.B03 + m.B08 + 1e-10 <> 0 THEN (m.B03 - m.B08) / (m.B03 + m.B08 + 1e-10) END AS ndwi,
       CASE WHEN m.B08 + 6 * m.B04 - 7.5 * m.B02 + 1 + 1e-10 <> 0
            THEN 2.5 * (m.B08 - m.B04) / (m.B08 + 6 * m.B04 - 7.5 * m.B02 + 1 + 1e-10) END AS evi
FROM m JOIN s USING (scene_id, iy, ix)
"""
