"""Dublin Core records and ingest ledger appends."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from sedge.operators import provenance as PV
from sedge.sinks.ledger import append_to_ledger, read_ledger

DATASET_SCHEMA = ("dataset_id string, title string, creators array<string>, description string, "
                  "subjects array<string>, publisher string, issued string, resource_type string, format string, "
                  "identifier string, rights string, coverage_spatial string, coverage_temporal string, "
                  "relation string, site_id string")


def test_dublin_core_defaults(spark):
    df = spark.createDataFrame([("d1", "Title ", None, None, ["a", "A"], None, None, None, None, None, None,
                                 "", None, "", "s")], DATASET_SCHEMA)
    r = PV.dublin_core(df, "Publisher", F.lit(dt.datetime(2025, 6, 3))).collect()[0]
    assert r.title == "Title " and r.creator == [] and r.description == "" and r.subject == ["a", "A"]
    assert (r.publisher, r.date, r.type, r.format, r.rights, r.language) == (
        "Publisher", "2025-06-03", "Dataset", "application/x-zarr", "CC-BY 4.0", "en")
    assert r.coverage_spatial is None and r.coverage_start is None and r.relation is None


def test_dublin_core_creator_list_and_coverage(spark):
    df = spark.createDataFrame([("d1", "T", ["Ann", "Bo"], "x", [], "P", "2024-01-01", "Collection", "text/csv",
                                 "doi:1", "ODbL", '{"type": "Point"}', "2025-01-01/2025-02-01", "rel", "s")],
                               DATASET_SCHEMA)
    r = PV.dublin_core(df, "unused", F.lit(dt.datetime(2025, 6, 3))).collect()[0]
    assert r.creator == ["Ann", "Bo"] and r.publisher == "P" and r.date == "2024-01-01"
    assert (r.coverage_start, r.coverage_end, r.relation) == ("2025-01-01", "2025-02-01", ["rel"])
    assert json.loads(r.coverage_spatial)["type"] == "Point"


def test_ledger_appends_keep_earlier_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    first = spark.createDataFrame([("a", "mqtt", "t")], "source_id string, source_type string, title string")
    second = spark.createDataFrame([("b", "lorawan", "u"), ("a", "mqtt", "t")],
                                   "source_id string, source_type string, title string")
    assert append_to_ledger(first, path).count() == 1
    assert append_to_ledger(second, path).count() == 2
    rows = sorted((r.source_id, r.source_type) for r in read_ledger(spark, path).collect())
    assert rows == [("a", "mqtt"), ("a", "mqtt"), ("b", "lorawan")]
