"""Pollutant loads against plain Python, and how well BOD is estimated."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from sedge.operators import estimates as E
from sedge.plans import timeseries as tsp
from sedge.plans import treatment


@pytest.mark.parametrize("which", ["small", "odd"])
def test_loads_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    stations = {r.sensor_id: r.site_id for r in spark.read.parquet(f"{folder}/stations.parquet").collect() if r.sensor_type == "water_quality"}
    flows = {}
    for r in tsp.site_flow_series(spark, folder).collect():
        if r.flow_mean is not None:
            flows.setdefault((r.site_id, r.bin_start), []).append(r.flow_mean)
    want = {}
    for r in tsp.sensor_harmonise(spark, folder).collect():
        if r.value is not None and r.sensor_id in stations and r.parameter in ("bod", "cod", "tss", "nh4_n", "no3_n", "po4_p"):
            site = stations[r.sensor_id]
            hours = want.setdefault((r.sensor_id, site, r.parameter, r.bin_start.date()), [])
            if (site, r.bin_start) in flows:
                flow = statistics.fmean(flows[site, r.bin_start])
                hours.append((flow * 3600, r.value * flow * 3.6))
    rows = treatment.pollutant_loads(spark, folder).collect()
    assert want and len(rows) == len(want)
    for r in rows:
        hours = want[r.sensor_id, r.site_id, r.parameter, r.day]
        assert r.n_hours == len(hours)
        if hours:
            assert (r.volume_m3, r.load_kg) == pytest.approx(tuple(map(sum, zip(*hours))))
        else:
            assert (r.volume_m3, r.load_kg) == (None, None)


def test_bod_estimates_are_close_on_later_hours(spark, data_root):
    rows = treatment.bod_estimate(spark, f"{data_root}/sf0.01").collect()
    split = dt.datetime(2025, 5, 1)
    usual = statistics.median(r.bod for r in rows if r.bin_start < split and r.bod is not None)
    later = [r for r in rows if r.bin_start >= split and r.bod is not None]
    off = statistics.fmean(abs(r.bod_est - r.bod) for r in later)
    assert len(later) >= 50 and off <= 0.4 * statistics.fmean(abs(r.bod - usual) for r in later)
    assert all(r.bod_est is not None and r.bod_est >= 0 for r in rows)


def test_estimates_with_few_or_no_other_values(spark):
    hour = lambda k: dt.datetime(2025, 3, 1) + dt.timedelta(hours=k)
    rows = [("a", p, hour(k), v) for k in range(30) for p, v in (("bod", 2.0 * k + 1), ("cod", float(k)), ("flat", 7.0))]
    rows += [("b", "cod", hour(40), 50.0), ("b", "new", hour(41), 1.0), (None, "cod", hour(40), 10.0), ("b", "bod", hour(42), 3.0)]
    hours = E.hourly_parameters(spark.createDataFrame(rows, "sensor_id string, parameter string, bin_start timestamp, mean double"), "bod")

    def estimated(known):
        return {(r.sensor_id, r.bin_start): r.e for r in hours.crossJoin(E.fitted_lines(known)).withColumn("e", E.estimate()).collect()}

    got = estimated(hours.filter("target IS NOT NULL"))
    assert got["b", hour(40)] == pytest.approx(101.0) and got[None, hour(40)] == pytest.approx(21.0)
    assert got["b", hour(41)] == pytest.approx(30.0)  # nothing is known of the other parameter, so the mean stands in
    assert ("b", hour(42)) not in got
    assert set(estimated(hours.filter(F.lit(False))).values()) == {None}
