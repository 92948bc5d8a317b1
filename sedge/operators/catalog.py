"""Scene catalogue operators: flatten, search, area filter, downloads and file validation.

A catalogue table holds exported STAC items (possibly repeated across export
pages and republished); a file listing holds the download folder with each
raster's header.  Every operator here is a projection, filter, join or
aggregation keyed by scene, so work spreads over scenes and files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions import geometry as G
from sedge.functions.times import day_end, parse_iso_utc

# Side in degrees of the tiles used to pair scene footprints with areas of interest.
AOI_TILE_DEG = 0.5


def _first_per_key(entries: Column) -> Column:
    """Entries whose key occurs for the first time (a map cannot hold a key twice)."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)


def scenes(items: DataFrame) -> DataFrame:
    """One clean row per scene from exported catalogue items.

    Repeated items collapse to the copy with the latest ``properties.updated``.
    The pick is an aggregation with map-side combining, so a scene exported on
    many pages never gathers its copies in one task.
    """
    props = F.col("properties")
    updated = parse_iso_utc(props["updated"])
    pick = F.struct("collection", "bbox", "footprint", "properties", "assets")
    latest = (items.groupBy("item_id")
              .agg(F.max_by(pick, F.struct(updated.isNotNull(), updated)).alias("_s"))
              .select(F.col("item_id").alias("scene_id"), "_s.*"))
    entries = F.filter(
        F.transform(F.col("assets"), lambda a: F.struct(a["key"].alias("key"), a["href"].alias("href"))),
        lambda e: e["key"].isNotNull())
    return latest.select(
        "scene_id", "collection",
        parse_iso_utc(props["datetime"]).alias("acquired_at"),
        "bbox", "footprint",
        props.getField("eo:cloud_cover").alias("cloud_cover"),
        props.getField("processing:level").alias("processing_level"),
        props["platform"].alias("platform"),
        props["instruments"].alias("instruments"),
        F.when(F.col("assets").isNotNull(), F.map_from_entries(_first_per_key(entries))).alias("assets"),
    )


def scene_search(scenes_df: DataFrame, collections: Sequence[str] = S.DEFAULT_COLLECTIONS,
                 time_range: Sequence[str] | None = None, max_cloud: float = 20.0) -> DataFrame:
    """Scenes of the given collections, within a two-ended time range, and under a cloud cover cap.

    The time filter applies only when the range has exactly two ends; a date
    alone as an end covers that whole UTC day.  The cloud cap applies when
    Sentinel-2 is requested, and a scene without cloud cover then fails it.
    """
    cond = F.col("collection").isin(list(collections)) if collections else F.lit(False)
    if time_range is not None and len(time_range) == 2:
        start = parse_iso_utc(F.lit(time_range[0]))
        end = day_end(F.lit(time_range[1]))
        cond = cond & (F.col("acquired_at") >= start) & (F.col("acquired_at") <= end)
    if S.SENTINEL2 in collections:
        cond = cond & F.coalesce(F.col("cloud_cover") <= F.lit(max_cloud), F.lit(False))
    return scenes_df.filter(cond)


def aoi_pairs(scenes_df: DataFrame, areas: DataFrame, area_key: str = "site_id", area_col: str = "aoi",
              meets: Callable[[Column, Column], Column] = G.rings_intersect) -> DataFrame:
    """(area, scene) pairs whose footprint's first ring and the area's first ring share a point.

    ``meets`` can ask for more than a shared point, such as :func:`sedge.functions.geometry.ring_covers`.

    A spatial equi-join: both sides are exploded to the grid tiles their
    bounding boxes touch and joined on the tile; a pair is kept only in the
    tile holding the lower-left corner of its box intersection, so it appears
    once without a distinct.  The exact ring test runs on the candidates only.
    """
    fp = G.first_ring(F.col("footprint"))
    s = (scenes_df.filter(F.col("footprint").isNotNull() & (F.size(fp) > 0))
         .withColumn("_ring", fp).withColumn("_sbox", G.ring_bbox(F.col("_ring")))
         .withColumn("_tile", F.explode(G.bbox_tiles(F.col("_sbox"), AOI_TILE_DEG))))
    a = (areas.select(area_key, G.first_ring(F.col(area_col)).alias("_aring"))
         .filter(F.col("_aring").isNotNull() & (F.size("_aring") > 0))
         .withColumn("_abox", G.ring_bbox(F.col("_aring")))
         .withColumn("_tile", F.explode(G.bbox_tiles(F.col("_abox"), AOI_TILE_DEG))))
    joined = s.join(a, "_tile")
    west = F.greatest(F.get("_sbox", 0), F.get("_abox", 0))
    south = F.greatest(F.get("_sbox", 1), F.get("_abox", 1))
    owner = ((F.floor(west / F.lit(AOI_TILE_DEG)) == F.col("_tile.tx"))
             & (F.floor(south / F.lit(AOI_TILE_DEG)) == F.col("_tile.ty")))
    return (joined.filter(G.bboxes_overlap(F.col("_sbox"), F.col("_abox")) & owner)
            .filter(meets(F.col("_ring"), F.col("_aring")))
            .drop("_tile", "_ring", "_sbox", "_aring", "_abox"))


def scene_limit(scenes_df: DataFrame, max_items: int = 100) -> DataFrame:
    """The ``max_items`` newest scenes (then by id), with their 1-based rank.

    Sorting with a limit plans as a top-k: each partition keeps its own best
    ``max_items`` and only those reach the final merge.
    """
    top = scenes_df.orderBy(F.col("acquired_at").desc_nulls_last(), F.col("scene_id").asc()).limit(max_items)
    order = Window.orderBy(F.col("acquired_at").desc_nulls_last(), F.col("scene_id").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def asset_manifest(scenes_df: DataFrame, bands: Sequence[str] | None = S.EXPECTED_BANDS) -> DataFrame:
    """One row per scene and wanted asset with a non-empty link, with its target file path.

    ``bands=None`` keeps the expected bands; an empty list keeps every asset.
    """
    rows = scenes_df.select("scene_id", F.explode("assets").alias("band", "href"))
    if bands is None:
        bands = S.EXPECTED_BANDS
    if len(bands) > 0:
        rows = rows.filter(F.col("band").isin(list(bands)))
    return (rows.filter(F.col("href").isNotNull() & (F.col("href") != ""))
            .withColumn("target_path", F.concat(F.lit("sentinel/"), F.col("scene_id"), F.lit("/"),
                                                F.col("band"), F.lit(".tif"))))


def assets_pending(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest entries whose target file is not in the listing (any existing file counts as done)."""
    return manifest.join(files.select(F.col("path").alias("target_path")), "target_path", "left_anti").select(
        "scene_id", "band", "href", "target_path")


def raster_scan(files: DataFrame) -> DataFrame:
    """Raster band files of a download listing with their grid headers.

    Keeps paths ending in ``.tif``; the scene is the folder after
    ``sentinel/`` and the band the file name without ``.tif``.
    """
    scene = F.regexp_extract("path", r"(?:^|/)sentinel/([^/]+)/", 1)
    band = F.regexp_extract("path", r"([^/]+)\.tif$", 1)
    return (files.filter(F.col("path").endswith(".tif"))
            .select("path", F.when(scene != "", scene).alias("scene_id"), band.alias("band"),
                    "crs", "width", "height", "x0", "y0", "dx", "dy", "nodata", "error"))


def latest_band(rasters: DataFrame) -> DataFrame:
    """Per scene and band, the file last in path order, with the number of competing files."""
    pick = F.struct("path", "crs", "width", "height", "x0", "y0", "dx", "dy", "nodata", "error")
    return (rasters.groupBy("scene_id", "band")
            .agg(F.max_by(pick, F.col("path")).alias("_f"), F.count(F.lit(1)).cast("int").alias("n_copies"))
            .select("scene_id", "band", "_f.*", "n_copies"))


def readable(latest: DataFrame, bands: Sequence[str] | None = None) -> DataFrame:
    """Latest files that were read without error, optionally of some bands only."""
    out = latest.filter(F.col("error").isNull())
    return out.filter(F.col("band").isin(list(bands))) if bands else out


def _expected_pos(band: Column) -> Column:
    return F.array_position(F.lit(list(S.EXPECTED_BANDS)).cast("array<string>"), band)


def band_summary(latest: DataFrame, nodata: DataFrame | None = None) -> DataFrame:
    """Per scene: present expected bands in order, distinct readable CRSs, unreadable bands and nodata shares."""
    rows = latest.withColumn("_pos", _expected_pos(F.col("band"))).filter(F.col("_pos") > 0)
    if nodata is not None:
        rows = rows.join(nodata.select("scene_id", "band", "nodata_fraction"), ["scene_id", "band"], "left")
    else:
        rows = rows.withColumn("nodata_fraction", F.lit(None).cast("double"))
    ok = F.col("error").isNull()
    agg = rows.groupBy("scene_id").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "band"))).alias("_present"),
        F.sort_array(F.collect_set(F.when(ok, F.col("crs")))).alias("crss"),
        F.sort_array(F.collect_list(F.when(~ok, F.struct("_pos", "band", "error")))).alias("_bad"),
        F.map_from_entries(F.sort_array(F.collect_list(
            F.when(ok & F.col("nodata_fraction").isNotNull(), F.struct("band", "nodata_fraction"))))).alias("nodata_map"),
    )
    return agg.select(
        "scene_id",
        F.transform("_present", lambda p: p["band"]).alias("bands_present"),
        "crss",
        F.transform("_bad", lambda b: F.concat(F.lit("unreadable band "), b["band"], F.lit(": "),
                                               F.coalesce(b["error"], F.lit("")))).alias("read_errors"),
        "nodata_map",
    )


def band_completeness(scene_ids: DataFrame, latest: DataFrame) -> DataFrame:
    """Per scene id: expected bands present and missing, in expected order."""
    summary = band_summary(latest)
    expected = F.lit(list(S.EXPECTED_BANDS)).cast("array<string>")
    present = F.coalesce(F.col("bands_present"), F.array().cast("array<string>"))
    return (scene_ids.join(summary, "scene_id", "left")
            .select("scene_id", present.alias("bands_present"),
                    F.array_except(expected, present).alias("bands_missing"),
                    F.size(present).cast("int").alias("n_present")))


def crs_consistency(latest: DataFrame) -> DataFrame:
    """Per scene with raster files: distinct CRSs of its readable expected bands, consistent when at most one."""
    summary = band_summary(latest)
    scenes_with_files = latest.select("scene_id").distinct()
    crss = F.coalesce(F.col("crss"), F.array().cast("array<string>"))
    return (scenes_with_files.join(summary, "scene_id", "left")
            .select("scene_id", crss.alias("crss"), (F.size(crss) <= 1).alias("crs_consistent")))


def nodata_fraction(cells: DataFrame, latest: DataFrame) -> DataFrame:
    """Per scene and expected band with a readable latest file: cell count and nodata share to 4 places."""
    files = readable(latest, S.EXPECTED_BANDS).select("path", "scene_id", "band", "nodata")
    nd = F.col("nodata")
    is_nodata = nd.isNotNull() & ~F.isnan(nd) & (F.col("value") == nd) & ~F.isnan("value")
    counts = (cells.select("path", "value").join(files.select("path", "nodata"), "path")
              .groupBy("path").agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(is_nodata).alias("_nd")))
    out = files.join(counts, "path", "left").select(
        "scene_id", "band", F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.bround(F.try_divide(F.col("_nd").cast("double"), F.col("n_cells")), 4),
                   F.lit(0.0)).alias("nodata_fraction"))
    return out


def scene_validate(scene_ids: DataFrame, latest: DataFrame, nodata: DataFrame) -> DataFrame:
    """Per scene id: present and missing bands, CRS consistency, nodata shares, errors and validity.

    Missing bands never invalidate a scene; an unreadable expected band or
    mixed CRSs do.
    """
    summary = band_summary(latest, nodata)
    expected = F.lit(list(S.EXPECTED_BANDS)).cast("array<string>")
    empty = F.array().cast("array<string>")
    present = F.coalesce(F.col("bands_present"), empty)
    consistent = F.size(F.coalesce(F.col("crss"), empty)) <= 1
    errors = F.concat(F.coalesce(F.col("read_errors"), empty),
                      F.when(consistent, empty).otherwise(
                          F.array(F.concat(F.lit("inconsistent CRS: "), F.array_join("crss", ", ")))))
    return (scene_ids.join(summary, "scene_id", "left")
            .select("scene_id", present.alias("bands_present"),
                    F.array_except(expected, present).alias("bands_missing"),
                    consistent.alias("crs_consistent"),
                    F.coalesce(F.col("nodata_map"), F.create_map().cast("map<string,double>")).alias("nodata_fraction"),
                    errors.alias("errors"))
            .withColumn("n_errors", F.size("errors").cast("int"))
            .withColumn("valid", F.col("n_errors") == 0)
            .select("scene_id", "valid", "bands_present", "bands_missing", "crs_consistent",
                    "nodata_fraction", "errors", "n_errors"))


def source_type(collection: Column) -> Column:
    """``sentinel-2`` when the collection text contains ``SENTINEL-2``, else ``sentinel-1``."""
    return F.when(F.coalesce(collection.contains(S.SENTINEL2), F.lit(False)), F.lit("sentinel-2")).otherwise(
        F.lit("sentinel-1"))


def raster_digest(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: a SHA-256 hex digest of its decoded cells, independent of row order.

    Each cell's (iy, ix, value) is hashed to 64 bits and the hashes are summed
    per file, which combines map-side like any sum; the digest is SHA-256 of
    that sum and the cell count.  It identifies raster content when the file
    bytes are not at hand; :func:`sedge.sources.files.file_checksums` gives
    the digest of the bytes.
    """
    h = F.xxhash64(F.col("iy"), F.col("ix"), F.col("value")).cast("decimal(20,0)")
    sums = (cells.join(files.select("path"), "path").groupBy("path")
            .agg(F.sum(h).alias("_h"), F.count(F.lit(1)).alias("_n")))
    return sums.select("path", F.sha2(F.concat_ws(":", F.col("_h").cast("string"), F.col("_n").cast("string")),
                                      256).alias("checksum"))


def scene_records(scenes_df: DataFrame, report: DataFrame, checksums: DataFrame, latest: DataFrame,
                  target_crs: str = S.DEFAULT_TARGET_CRS, as_of: str | None = None) -> DataFrame:
    """One ingest ledger record per scene: properties, validation report and the B02 checksum.

    ``checksums`` maps ``path`` to ``checksum``; a scene without a B02 file
    gets empty text.
    """
    b02 = (latest.filter(F.col("band") == "B02").select("scene_id", "path")
           .join(checksums, "path", "left")
           .select("scene_id", F.coalesce(F.col("checksum"), F.lit("")).alias("checksum")))
    dc = F.struct(*[F.lit(v).alias(k) for k, v in S.SCENE_DUBLIN_CORE.items()])
    metadata = F.to_json(F.struct(
        F.col("cloud_cover"), F.col("processing_level"), F.col("platform"), F.col("instruments"),
        dc.alias("dublin_core")), {"ignoreNullFields": "false"})
    report_json = F.to_json(F.struct(*[F.col(f"_r.{c}").alias(c) for c in
                                       ("valid", "bands_present", "bands_missing", "crs_consistent",
                                        "nodata_fraction", "errors", "n_errors")]), {"ignoreNullFields": "false"})
    ts = F.col("acquired_at")
    if as_of is not None:
        ts = F.coalesce(ts, F.to_timestamp(F.lit(as_of)))
    return (scenes_df
            .join(report.select("scene_id", F.struct(*report.columns).alias("_r")), "scene_id", "left")
            .join(b02, "scene_id", "left")
            .select(F.col("scene_id").alias("source_id"),
                    source_type(F.col("collection")).alias("source_type"),
                    F.concat(F.lit("Sentinel scene "), F.col("scene_id")).alias("title"),
                    ts.alias("ts"), "bbox",
                    F.lit(target_crs).alias("crs"),
                    F.concat(F.lit("sentinel/"), F.col("scene_id")).alias("local_path"),
                    F.lit("GeoTIFF").alias("format"),
                    report_json.alias("quality_flags"),
                    metadata.alias("metadata"),
                    F.coalesce(F.col("checksum"), F.lit("")).alias("checksum"),
                    F.col("_r.valid").alias("valid"),
                    F.col("_r.bands_missing").alias("bands_missing")))
