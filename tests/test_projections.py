"""Projection formulas: control points and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sedge.functions import projections as PJ


def one(spark, *cols):
    return spark.range(1).select(*cols).collect()[0]


def test_laea_origin_maps_to_false_origin(spark):
    x, y = PJ.laea_forward(F.lit(52.0), F.lit(10.0))
    r = one(spark, x, y)
    assert math.isclose(r[0], 4321000.0, abs_tol=1e-6) and math.isclose(r[1], 3210000.0, abs_tol=1e-6)


def test_utm_central_meridian_on_equator(spark):
    e, n = PJ.utm_forward(F.lit(0.0), F.lit(3.0), 31, False)
    r = one(spark, e, n)
    assert math.isclose(r[0], 500000.0, abs_tol=1e-6) and math.isclose(r[1], 0.0, abs_tol=1e-6)


def test_utm_known_point(spark):
    # 1 degree east of zone 31's central meridian on 45 N (published tables: 578815.0 E, 4983436.8 N, to 0.1 m)
    e, n = PJ.utm_forward(F.lit(45.0), F.lit(4.0), 31, False)
    r = one(spark, e, n)
    assert abs(r[0] - 578815.0) < 1.0 and abs(r[1] - 4983436.8) < 1.0


@pytest.mark.parametrize("crs,x,y", [("EPSG:32631", 450000.0, 4600000.0), ("EPSG:3035", 3700000.0, 2300000.0),
                                     ("EPSG:32733", 300000.0, 7000000.0)])
def test_round_trip_within_a_millimetre(spark, crs, x, y):
    lat, lon = PJ.to_geographic(crs, F.lit(x), F.lit(y))
    bx, by = PJ.from_geographic(crs, lat, lon)
    r = one(spark, bx, by)
    assert abs(r[0] - x) < 1e-3 and abs(r[1] - y) < 1e-3


def test_unsupported_crs_raises():
    assert not PJ.supported("EPSG:2154")
    with pytest.raises(ValueError):
        PJ.to_geographic("EPSG:2154", F.lit(0.0), F.lit(0.0))
