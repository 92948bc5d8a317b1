"""Payload text, numbers and times as a decoder meets them.  All payloads are made up for the test."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import functions as F

from sedge.functions.payloads import is_object, parse_payload, python_float_text
from sedge.operators.telemetry import decode_readings, explode_measurements
from sedge.functions.times import parse_iso_utc
from sedge.session import prepare


def test_payload_is_one_json_document(spark):
    prepare(spark)
    payloads = [b'{"bod":5}', b'{"bod":5} xyz', b'{"bod":5}{"bod":6}', b'{"bod":5}}', b'{"bod":5,"note":"\xff"}', b'{"bod":4,"bod":5}', b"", b"[1]", b'{"bod":5},1']
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i int, payload binary").withColumn("doc", parse_payload(F.col("payload")))
    out = {r.i: r.bod for r in df.select("i", F.when(is_object(F.col("doc")), F.try_variant_get("doc", "$.bod", "int")).alias("bod")).collect()}
    assert out == {0: 5, 1: None, 2: None, 3: None, 4: 5, 5: 5, 6: None, 7: None, 8: None}


def test_iso_times(spark):
    at = datetime(2025, 3, 15, 10, 15, tzinfo=UTC)
    texts = {"2025-03-15T10:15:00Z": at, "2025-03-15T10:15:00": at, "2025-03-15 11:15:00+01:00": at,
             "2025-03-15": at.replace(hour=0, minute=0), "12:00:00": None, "2025-03": None, "soon": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(parse_iso_utc(F.col("t"))).alias("us")).collect()
    assert {r.t: r.us for r in rows} == {t: v and int(v.timestamp() * 1e6) for t, v in texts.items()}


def test_signed_nan(spark):
    out = spark.createDataFrame([("+nan",), ("-NaN",)], "t string").select(python_float_text(F.col("t")).alias("v")).collect()
    assert all(math.isnan(r.v) for r in out)


def test_decoding_compiles_the_parse(spark):
    messages = spark.createDataFrame([], "message_id bigint, topic string, payload binary, received_at timestamp")
    plan = decode_readings(messages)._jdf.queryExecution().analyzed().toString()
    # Spark interprets a parse inside a higher-order function, and looks its method up anew for every row.
    assert "try_parse_json" in plan.lower() or "parseJson" in plan
    assert "filter(array(" not in plan and "transform(transform(" not in plan


def test_decoding_reads_all_keys_of_a_payload_in_one_pass(spark):
    messages = spark.createDataFrame([], "message_id bigint, topic string, payload binary, received_at timestamp")
    rows = explode_measurements(decode_readings(messages)).filter("parameter = 'bod' and value > 1 and ts is not null and sensor_id = 'a'")
    plan = rows._jdf.queryExecution().optimizedPlan().toString().lower()
    # A look-up of its own for each key searches the payload again every time, and so does a parse repeated in a predicate.
    assert plan.count("parsejson") == 1 and plan.count("$[0]") == 1
    assert "$['bod']" not in plan and "lambda" not in plan
