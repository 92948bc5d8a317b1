"""Planning which scenes to download: the clearest view of every site in every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions.geometry import ring_covers
from sedge.functions.times import utc_date
from sedge.operators import catalog as C
from sedge.plans.catalog import catalogue
from sedge.session import output_dir
from sedge.sinks.tables import write_and_read
from sedge.sources.tables import read_table


def download_plan_tables(spark: SparkSession, data_dir: str, out: str, max_cloud: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """``(plan, downloads)``: the chosen scene of every site and month, and the files to fetch for them, each once.

    Both are written under ``out``.
    """
    scenes = write_and_read(catalogue(spark, data_dir).withColumn("month", F.trunc(utc_date(F.col("acquired_at")), "month")), f"{out}/scenes")
    sites = read_table(spark, data_dir, "sites")
    clear = scenes.filter((F.col("collection") == S.SENTINEL2) & F.col("acquired_at").isNotNull() & (F.col("cloud_cover") <= max_cloud))
    best = F.max_by(F.struct("scene_id", "acquired_at", "cloud_cover"), F.struct(-F.col("cloud_cover"), "acquired_at", "scene_id"))
    chosen = C.aoi_pairs(clear, sites, meets=ring_covers).groupBy("site_id", "month").agg(F.count("*").alias("n_candidates"), best.alias("best"))
    # Every site gets a row for every month, so the two lists are multiplied on purpose.
    months = scenes.filter(F.col("month").isNotNull()).select("month").distinct()
    plan = (sites.select("site_id").crossJoin(months).join(chosen, ["site_id", "month"], "left")
            .select("site_id", "month", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"), "best.*"))
    plan = write_and_read(plan, f"{out}/chosen")
    wanted = scenes.join(plan.select("scene_id").distinct(), "scene_id", "left_semi")
    downloads = write_and_read(C.assets_pending(C.asset_manifest(wanted), read_table(spark, data_dir, "scene_files")), f"{out}/downloads")
    bands = downloads.groupBy("scene_id").agg(F.array_sort(F.collect_list("band")).alias("bands_pending"))
    return (plan.join(bands, "scene_id", "left")
            .select("site_id", "month", "n_candidates", "scene_id", "acquired_at", "cloud_cover",
                    F.coalesce("bands_pending", F.array().cast("array<string>")).alias("bands_pending"))), downloads


def download_plan(spark: SparkSession, data_dir: str, max_cloud: float = 20.0) -> DataFrame:
    """For every site and month the clearest scene that covers the whole site, with the bands still to download."""
    return download_plan_tables(spark, data_dir, output_dir(spark, "download_plan"), max_cloud)[0]
