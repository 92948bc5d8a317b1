"""Scene catalogue jobs: scene selection, downloads, file validation and scene ingest records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.operators import catalog as C
from sedge.session import ledger_path, output_dir
from sedge.sinks.ledger import append_to_ledger
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import read_table

DEFAULT_TIME_RANGE = ("2025-03-10", "2025-04-30")


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.scenes(read_table(spark, data_dir, "scene_items"))


def rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.raster_scan(read_table(spark, data_dir, "scene_files"))


def latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_band(rasters(spark, data_dir))


def scene_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_items").select(F.col("item_id").alias("scene_id")).distinct()


def scene_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per catalogue scene, from its latest republished copy."""
    return catalogue(spark, data_dir)


def scene_search(spark: SparkSession, data_dir: str, collections: Sequence[str] = S.DEFAULT_COLLECTIONS,
                 time_range: Sequence[str] | None = DEFAULT_TIME_RANGE, max_cloud: float = 20.0) -> DataFrame:
    """Scenes by collection, acquisition time range and maximum cloud cover."""
    return (C.scene_search(catalogue(spark, data_dir), collections, time_range, max_cloud)
            .select("scene_id", "collection", "acquired_at", "cloud_cover"))


def scene_aoi_filter(spark: SparkSession, data_dir: str, site_ids: Sequence[str] | None = None) -> DataFrame:
    """(site, scene) pairs whose footprint meets the site's area of interest; all sites unless named.

    Naming a site that is not registered raises ``ValueError``.
    """
    sites = read_table(spark, data_dir, "sites")
    if site_ids is not None:
        sites = sites.filter(F.col("site_id").isin(list(site_ids)))
        if not site_ids or sites.limit(1).count() == 0:
            raise ValueError(f"no area of interest for sites {list(site_ids)!r}")
    return C.aoi_pairs(catalogue(spark, data_dir), sites).select("site_id", "scene_id", "acquired_at")


def scene_limit(spark: SparkSession, data_dir: str, max_items: int = 100) -> DataFrame:
    """The newest ``max_items`` scenes of the default search, with their rank."""
    found = C.scene_search(catalogue(spark, data_dir), S.DEFAULT_COLLECTIONS, None, 20.0)
    return C.scene_limit(found, max_items).select("scene_id", "acquired_at", "rank")


def asset_manifest(spark: SparkSession, data_dir: str, bands: Sequence[str] | None = S.EXPECTED_BANDS) -> DataFrame:
    """Each wanted asset of each scene with its link and target path."""
    return C.asset_manifest(catalogue(spark, data_dir), bands).select("scene_id", "band", "href", "target_path")


def assets_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries whose target file is not yet in the download folder."""
    return C.assets_pending(C.asset_manifest(catalogue(spark, data_dir)), read_table(spark, data_dir, "scene_files"))


def raster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raster band files of the download folder with their grid headers."""
    return rasters(spark, data_dir)


def latest_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last file in path order for each scene and band."""
    return latest_files(spark, data_dir).select("scene_id", "band", "path", "n_copies")


def band_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected bands present and missing per catalogue scene."""
    return C.band_completeness(scene_ids(spark, data_dir), latest_files(spark, data_dir))


def crs_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes whose readable expected bands use more than one CRS."""
    return C.crs_consistency(latest_files(spark, data_dir))


def nodata_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of nodata cells in each readable expected band file."""
    return C.nodata_fraction(read_table(spark, data_dir, "band_cells"), latest_files(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    latest = latest_files(spark, data_dir)
    nodata = C.nodata_fraction(read_table(spark, data_dir, "band_cells"), latest)
    return C.scene_validate(ids if ids is not None else scene_ids(spark, data_dir), latest, nodata)


def scene_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scene validation report over the whole catalogue."""
    return validation_report(spark, data_dir)


def raster_checksums(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """Content digest per raster file, computed from its decoded cells."""
    return C.raster_digest(read_table(spark, data_dir, "band_cells"), files)


def scene_records(spark: SparkSession, data_dir: str, target_crs: str = S.DEFAULT_TARGET_CRS,
                  as_of: str = "2025-06-03T00:00:00Z") -> DataFrame:
    """One ingest ledger record per catalogue scene."""
    latest = latest_files(spark, data_dir)
    scenes_df = catalogue(spark, data_dir)
    report = validation_report(spark, data_dir, scenes_df.select("scene_id"))
    b02 = latest.filter(F.col("band") == "B02").select("path")
    records = C.scene_records(scenes_df, report, raster_checksums(spark, data_dir, b02), latest, target_crs, as_of)
    return records.select(*LEDGER_SCENE_COLUMNS)


LEDGER_SCENE_COLUMNS = ["source_id", "source_type", "title", "ts", "bbox", "crs", "local_path", "format",
                        "quality_flags", "metadata", "checksum"]


def scene_ingest(spark: SparkSession, data_dir: str, site_id: str = "cw_rushmere",
                 time_range: Sequence[str] = ("2025-03-01", "2025-06-03"),
                 collections: Sequence[str] = S.DEFAULT_COLLECTIONS, max_cloud: float = 20.0,
                 max_items: int = 100, target_crs: str = S.DEFAULT_TARGET_CRS) -> DataFrame:
    """Search, area-filter and cap the catalogue for one site, validate the chosen scenes and record them.

    The records are appended to the ingest ledger, partitioned by source type.
    """
    scenes_df = catalogue(spark, data_dir)
    found = C.scene_search(scenes_df, collections, time_range, max_cloud)
    sites = read_table(spark, data_dir, "sites").filter(F.col("site_id") == site_id)
    if sites.limit(1).count() == 0:
        raise ValueError(f"unknown site {site_id!r}")
    over_site = C.aoi_pairs(found, sites).drop("site_id")
    # The few chosen scenes are written first: only their files and cells are looked at from here on.
    chosen = write_and_read(C.scene_limit(over_site, max_items).drop("rank"), output_dir(spark, "chosen_scenes"))
    latest = latest_files(spark, data_dir).join(chosen.select("scene_id"), "scene_id", "left_semi")
    report = C.scene_validate(chosen.select("scene_id"), latest,
                              C.nodata_fraction(read_table(spark, data_dir, "band_cells"), latest))
    b02 = latest.filter(F.col("band") == "B02").select("path")
    records = C.scene_records(chosen, report, raster_checksums(spark, data_dir, b02), latest, target_crs)
    ledger = append_to_ledger(records.select(*LEDGER_SCENE_COLUMNS), ledger_path(spark))
    report_of = F.from_json("quality_flags", "valid boolean, bands_missing array<string>")
    return ledger.select("source_id", "source_type", "title", "ts", "bbox", "crs", "format",
                         report_of["valid"].alias("valid"), report_of["bands_missing"].alias("bands_missing"),
                         "checksum")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

# Raster band files of the listing: '.tif' paths with scene folder and band name.
RASTER_SCAN_SQL = """
SELECT path,
       nullif(regexp_extract(path, '(?:^|/)sentinel/([^/]+)/', 1), '') AS scene_id,
       regexp_extract(path, '([^/]+)\\.tif$', 1) AS band,
       crs, width, height, x0, y0, dx, dy, nodata, error
FROM scene_files
WHERE suffix(path, '.tif')
"""

# Per scene and band: the file last in path order and the number of files.
LATEST_BAND_SQL = f"""
WITH rs AS ({RASTER_SCAN_SQL})
SELECT scene_id, band, max(path) AS path, count(*)::INTEGER AS n_copies
FROM rs GROUP BY scene_id, band
"""

# Latest file of each scene and band with its header.
LATEST_FILES_SQL = f"""
WITH rs AS ({RASTER_SCAN_SQL}),
     lb AS (SELECT scene_id, band, max(path) AS path FROM rs GROUP BY scene_id, band)
SELECT rs.* FROM rs JOIN lb USING (path)
"""

# The expected bands of a complete scene, in report order.
_EXPECTED_BANDS_SQL = """
SELECT * FROM (VALUES ('B02', 1), ('B03', 2), ('B04', 3), ('B08', 4), ('B05', 5), ('B06', 6), ('B07', 7),
                      ('B8A', 8), ('B11', 9), ('B12', 10), ('SCL', 11)) AS e(band, pos)
"""

BAND_COMPLETENESS_SQL = f"""
WITH rs AS ({RASTER_SCAN_SQL}),
     ids AS (SELECT DISTINCT item_id AS scene_id FROM scene_items),
     present AS (SELECT DISTINCT scene_id, band FROM rs),
     exp AS ({_EXPECTED_BANDS_SQL}),
     grid AS (SELECT ids.scene_id, exp.band, exp.pos, present.band IS NOT NULL AS here
              FROM ids CROSS JOIN exp
              LEFT JOIN present ON present.scene_id = ids.scene_id AND present.band = exp.band)
SELECT scene_id,
       coalesce(list(band ORDER BY pos) FILTER (WHERE here), []::VARCHAR[]) AS bands_present,
       coalesce(list(band ORDER BY pos) FILTER (WHERE NOT here), []::VARCHAR[]) AS bands_missing,
       (count(*) FILTER (WHERE here))::INTEGER AS n_present
FROM grid GROUP BY scene_id
"""

CRS_CONSISTENCY_SQL = f"""
WITH lf AS ({LATEST_FILES_SQL}),
     crss AS (SELECT scene_id,
                     coalesce(list_sort(list(DISTINCT crs) FILTER (
                         WHERE error IS NULL AND crs IS NOT NULL
                           AND band IN ('B02','B03','B04','B08','B05','B06','B07','B8A','B11','B12','SCL'))),
                              []::VARCHAR[]) AS crss
              FROM lf GROUP BY scene_id)
SELECT scene_id, crss, len(crss) <= 1 AS crs_consistent FROM crss
"""

NODATA_FRACTION_SQL = f"""
WITH lf AS ({LATEST_FILES_SQL}),
     files AS (SELECT * FROM lf WHERE error IS NULL
               AND band IN ('B02','B03','B04','B08','B05','B06','B07','B8A','B11','B12','SCL')),
     counts AS (SELECT c.path, count(*) AS n_cells,
                       count(*) FILTER (WHERE f.nodata IS NOT NULL AND NOT (f.nodata::VARCHAR IN ('nan', '-nan'))
                                        AND NOT (c.value::VARCHAR IN ('nan', '-nan')) AND c.value = f.nodata) AS n_nodata
                FROM band_cells c JOIN files f USING (path) GROUP BY c.path)
SELECT f.scene_id, f.band, coalesce(n_cells, 0)::BIGINT AS n_cells,
       coalesce(round_even(n_nodata / n_cells, 4), 0.0) AS nodata_fraction
FROM files f LEFT JOIN counts USING (path)
"""

# One row per scene from its latest republished catalogue copy.
CATALOGUE_SQL = """
SELECT item_id AS scene_id, collection,
       try_cast(CASE WHEN properties.datetime SIMILAR TO '\\d{4}-\\d{2}-\\d{2}' THEN properties.datetime || 'T00:00:00Z'
                     WHEN regexp_matches(properties.datetime, '(Z|z|[+-]\\d{2}(:?\\d{2})?)$') THEN properties.datetime
                     ELSE properties.datetime || 'Z' END AS TIMESTAMPTZ) AS acquired_at,
       properties."eo:cloud_cover" AS cloud_cover, assets
FROM (SELECT *, row_number() OVER (
          PARTITION BY item_id
          ORDER BY try_cast(CASE WHEN regexp_matches(properties.updated, '(Z|z|[+-]\\d{2}(:?\\d{2})?)$')
                                 THEN properties.updated ELSE properties.updated || 'Z' END AS TIMESTAMPTZ)
                   DESC NULLS LAST) AS rn
      FROM scene_items)
WHERE rn = 1
"""

ASSET_MANIFEST_SQL = f"""
WITH cat AS ({CATALOGUE_SQL}),
     a AS (SELECT scene_id, unnest(assets) AS asset FROM cat)
SELECT scene_id, asset.key AS band, asset.href AS href,
       'sentinel/' || scene_id || '/' || asset.key || '.tif' AS target_path
FROM a
WHERE asset.key IN ('B02','B03','B04','B08','B05','B06','B07','B8A','B11','B12','SCL')
  AND asset.href IS NOT NULL AND asset.href <> ''
"""

ASSETS_PENDING_SQL = f"""
WITH m AS ({ASSET_MANIFEST_SQL})
SELECT * FROM m WHERE target_path NOT IN (SELECT path FROM scene_files)
"""

SCENE_SEARCH_SQL = f"""
WITH cat AS ({CATALOGUE_SQL})
SELECT scene_id, collection, acquired_at, cloud_cover FROM cat
WHERE collection IN ('SENTINEL-2', 'SENTINEL-1')
  AND acquired_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  AND acquired_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
  AND cloud_cover <= 20
"""

SCENE_LIMIT_SQL = f"""
WITH cat AS ({CATALOGUE_SQL}),
     found AS (SELECT * FROM cat WHERE collection IN ('SENTINEL-2', 'SENTINEL-1') AND cloud_cover <= 20)
SELECT scene_id, acquired_at,
       (row_number() OVER (ORDER BY acquired_at DESC NULLS LAST, scene_id ASC))::INTEGER AS rank
FROM found
QUALIFY rank <= 100
"""

SCENE_CATALOG_SCAN_SQL = """
WITH latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY try_cast(CASE WHEN regexp_matches(properties.updated, '(Z|z|[+-]\\d{2}(:?\\d{2})?)$')
                               THEN properties.updated ELSE properties.updated || 'Z' END AS TIMESTAMPTZ)
                 DESC NULLS LAST) AS rn
    FROM scene_items)
SELECT item_id AS scene_id, collection,
       try_cast(CASE WHEN properties.datetime SIMILAR TO '\\d{4}-\\d{2}-\\d{2}' THEN properties.datetime || 'T00:00:00Z'
                     WHEN regexp_matches(properties.datetime, '(Z|z|[+-]\\d{2}(:?\\d{2})?)$') THEN properties.datetime
                     ELSE properties.datetime || 'Z' END AS TIMESTAMPTZ) AS acquired_at,
       bbox, footprint, properties."eo:cloud_cover" AS cloud_cover,
       properties."processing:level" AS processing_level, properties.platform AS platform,
       properties.instruments AS instruments,
       map_from_entries(list_transform(
           list_filter(list_transform(assets, lambda a, i: {'k': a.key, 'v': a.href, 'i': i}),
                       lambda e: e.k IS NOT NULL
                                 AND list_position(list_transform(assets, lambda b: b.key), e.k) = e.i),
           lambda e: {'key': e.k, 'value': e.v})) AS assets
FROM latest WHERE rn = 1
"""
