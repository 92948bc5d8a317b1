"""Clear reflectance observations of pixels, and what they add up to over time and over areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.operators import raster as R


def observations(located: DataFrame, scl: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` and 10 m pixel with reflectance per band, and whether the pixel is ``clear``.

    ``located`` holds cells of the 10 m bands with ``x``, ``y`` and ``nodata``, ``scl`` the scene classes.  Clear is a pixel
    that isn't masked and has a reflectance in every band.
    """
    band = lambda b: F.max(F.when(F.col("band") == b, F.col("reflectance"))).alias(b)
    wide = (R.reflectance(located).groupBy(*keys, "iy", "ix")
            .agg(F.max("x").alias("x"), F.max("y").alias("y"), *[band(b) for b in S.BANDS_10M]))
    clear = ~F.col("masked")
    for b in S.BANDS_10M:
        clear = clear & F.col(b).isNotNull()
    return R.cloud_mask(wide, scl).withColumn("clear", clear)


def median_composite(pixels: DataFrame, period: Column, name: str) -> DataFrame:
    """Per place and ``period``: how many scenes have the pixel, how many clearly, and each band's exact median of those.

    ``pixels`` are :func:`observations` with ``crs``.  Scenes meet by the pixels' place, not by their row and column.
    """
    medians = [F.median(F.when(F.col("clear"), F.col(b))).alias(b) for b in S.BANDS_10M]
    return (pixels.groupBy("crs", "x", "y", period.alias(name))
            .agg(F.count("*").alias("n_scenes"), F.count_if("clear").alias("n_clear"), *medians))


def area_indices(pixels: DataFrame, area_key: str = "site_id", indices: Sequence[str] = ("NDVI", "NDWI", "EVI")) -> DataFrame:
    """Per area and scene: pixels, clear pixels and the mean of each index over the clear ones."""
    means = [F.avg(F.when(F.col("clear"), F.col(i.lower()))).alias(i.lower()) for i in indices]
    return (R.compute_indices(pixels, indices).groupBy(area_key, "scene_id")
            .agg(F.count("*").alias("n_pixels"), F.count_if("clear").alias("n_clear"), *means))
