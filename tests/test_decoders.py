"""Message decoding: values, units, flags, sensor ids, times and rejections on hand-made messages.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions import payloads as P
from sedge.functions.times import parse_iso_utc
from sedge.operators import telemetry as tm
from sedge.session import prepare

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def messages(spark, rows):
    data = [(i + 1, topic, payload if isinstance(payload, bytes) else payload.encode(), T0)
            for i, (topic, payload) in enumerate(rows)]
    return spark.createDataFrame(data, "message_id bigint, topic string, payload binary, received_at timestamp")


def decoded(spark, sensor_type, rows):
    out = tm.decode_sensor_type(messages(spark, rows), sensor_type).collect()
    return sorted(out, key=lambda r: (r.message_id, r.parameter or ""))


def by_param(rows):
    return {r.parameter: r for r in rows}


def expected_flag(spec, value):
    if not spec.min <= value <= spec.max:
        return "out_of_range"
    return "exceeds_regulatory_limit" if spec.limit is not None and value > spec.limit else None


@pytest.mark.parametrize("sensor_type", sorted(S.SENSOR_SPECS))
def test_every_parameter_at_the_edges_of_its_range_and_limit(spark, sensor_type):
    specs = S.SENSOR_SPECS[sensor_type]
    sent = []
    for spec in specs:
        edges = [spec.min, spec.max] + ([spec.limit] if spec.limit is not None else [])
        sent += [(spec, v) for edge in edges for v in (math.nextafter(edge, -math.inf), edge, math.nextafter(edge, math.inf))]
    rows = decoded(spark, sensor_type, [(f"nbs/pond/{sensor_type}/probe-{i % 7}/any", f'{{"{spec.parameter}": {value!r}}}')
                                        for i, (spec, value) in enumerate(sent)])
    rows = [r for r in rows if r.parameter in {s.parameter for s in specs}]
    assert [(r.parameter, r.value, r.unit, r.flag, r.sensor_id) for r in rows] == [
        (spec.parameter, value, spec.unit, expected_flag(spec, value), f"probe-{i % 7}") for i, (spec, value) in enumerate(sent)]


def test_one_row_per_known_parameter_of_a_message(spark):
    rows = by_param(decoded(spark, "water_quality", [
        ("nbs/pond/water_quality/other/any", '{"turbidity": 0.25, "seq": 7, "conductivity": 1e3, "sensor_id": "Tb-9", "timestamp": "2025-02-28T23:30:00-01:00"}')]))
    assert {p: (r.value, r.sensor_id, r.ts) for p, r in rows.items()} == {
        p: (v, "Tb-9", dt.datetime(2025, 3, 1, 0, 30)) for p, v in (("turbidity", 0.25), ("conductivity", 1000.0))}


@pytest.mark.parametrize("text, micros", [
    ("20250315T101500Z", 0), ("20250315T1015+0100", -3600 * 10**6), ("2025-03-15T10", -900 * 10**6), ("2025-03-15 10Z", -900 * 10**6),
    ("2025-03-15T10:15:00,25Z", 250000), ("2025-03-15T10:15:00.000001", 1), ("2025-03-15T10:15-01:00", 3600 * 10**6), ("20250315", -36900 * 10**6),
    ("2025-03", None), ("202503151015", None), ("T10:15", None), ("soon", None), ("", None)])
def test_iso_times_in_long_and_short_forms(spark, text, micros):
    found = spark.createDataFrame([(text,)], "t string").select(parse_iso_utc(F.col("t"))).first()[0]
    assert found == (None if micros is None else dt.datetime(2025, 3, 15, 10, 15) + dt.timedelta(microseconds=micros))


def test_text_behind_the_payload_makes_it_invalid(spark):
    tails = [',"\\u0001end"', ',"\\u0001end"]', ',1', ']', ' x', '{}', ',null']
    rows = decoded(spark, "soil", [("nbs/s/soil/p/any", '{"vwc": 5}' + tail) for tail in ["", " \n", *tails]])
    assert [r.parameter for r in rows] == ["vwc", "vwc"] + [None] * len(tails)


def test_explicit_null_sensor_id_stays_null(spark):
    rows = decoded(spark, "water_quality", [("nbs/s/water_quality/wq_t/multi", '{"sensor_id": null, "bod": 3}')])
    assert rows[0].sensor_id is None


def test_invalid_json_gives_one_empty_row(spark):
    wq = decoded(spark, "water_quality", [("nbs/s/water_quality/wq_t/multi", '{"bod": 3')])
    assert len(wq) == 1 and wq[0].parameter is None and wq[0].sensor_id == "unknown"
    soil = decoded(spark, "soil", [("nbs/s/soil/sm_t/multi", b"\xff\xfe")])
    assert len(soil) == 1 and soil[0].parameter is None and soil[0].sensor_id == "sm_t"
    assert soil[0].ts == T0


def test_non_object_and_non_numeric_values_reject_the_message(spark):
    rows = [("nbs/s/water_quality/a/multi", "[1, 2]"),
            ("nbs/s/water_quality/b/multi", '{"bod": "n/a"}'),
            ("nbs/s/water_quality/c/multi", '{"bod": null}'),
            ("nbs/s/water_quality/d/multi", '{"bod": [1]}')]
    readings = tm.decode_readings(messages(spark, rows)).collect()
    assert {r.outcome for r in readings} == {"decode_error"}
    assert decoded(spark, "water_quality", rows) == []


def test_python_float_coercions(spark):
    rows = by_param(decoded(spark, "water_quality", [
        ("nbs/s/water_quality/a/multi",
         '{"bod": " 12 ", "cod": true, "tss": false, "ph": NaN, "turbidity": "inf", "temperature": "1e1"}')]))
    assert rows["bod"].value == 12.0
    assert rows["cod"].value == 1.0 and rows["tss"].value == 0.0
    assert math.isnan(rows["ph"].value) and rows["ph"].flag == "out_of_range"
    assert math.isinf(rows["turbidity"].value) and rows["turbidity"].flag == "out_of_range"
    assert rows["temperature"].value == 10.0


def test_times_with_offsets_zoneless_and_unparseable(spark):
    rows = decoded(spark, "soil", [
        ("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T11:30:00+01:00", "vwc": 20}'),
        ("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T10:30:00.123", "vwc": 20}'),
        ("nbs/s/soil/a/multi", '{"timestamp": "yesterday", "vwc": 20}')])
    assert rows[0].ts == dt.datetime(2025, 3, 1, 10, 30)
    assert rows[1].ts == dt.datetime(2025, 3, 1, 10, 30, 0, 123000)
    assert rows[2].ts is None


def test_soil_value_and_range(spark):
    rows = by_param(decoded(spark, "soil", [("nbs/s/soil/sm_1/multi", '{"vwc": 150, "temperature": 12}')]))
    assert rows["vwc"].flag == "out_of_range" and rows["vwc"].unit == "%"
    assert rows["temperature"].flag is None and rows["temperature"].unit == "°C"


def test_microclimate_four_measurements(spark):
    rows = decoded(spark, "microclimate", [
        ("nbs/s/microclimate/mc_1/multi",
         '{"temperature": 18.5, "humidity": 65, "pressure": 1013.2, "wind_speed": 3.4, "noise": 1}')])
    assert sorted(r.parameter for r in rows) == ["humidity", "pressure", "temperature", "wind_speed"]
    assert all(r.flag is None for r in rows)


def test_route_covers_every_message_once(spark):
    rows = [("nbs/s/water_quality/a/multi", '{"bod": 1}'), ("nbs/s/noise/n/multi", '{"level_db": 1}'),
            ("nbs/s", "{}"), ("NBS/s/soil/x/multi", '{"vwc": 1}'), ("nbs/s/soil/x/multi", '"text"')]
    readings = tm.decode_readings(messages(spark, rows))
    outcomes = {r.message_id: r.outcome for r in readings.collect()}
    assert outcomes == {1: "decoded", 2: "no_decoder", 3: "no_decoder", 4: "decoded", 5: "decode_error"}
    assert tm.rejected(readings).count() == 3


def test_registering_a_type_again_replaces_it(spark):
    registry = tm.DecoderRegistry()
    registry.register("noise", [("level_db", 0.0, 140.0, "dB")])
    registry.register("noise", [("level_db", 0.0, 120.0, "dB")])
    out = tm.decode_sensor_type(messages(spark, [("nbs/s/noise/n1/multi", '{"level_db": 130}'),
                                                 ("nbs/s/noise/n1/multi", "not json")]), "noise", registry)
    rows = sorted(out.collect(), key=lambda r: r.message_id)
    assert rows[0].flag == "out_of_range" and rows[0].unit == "dB"
    assert rows[1].parameter is None and rows[1].sensor_id == "n1"


@pytest.mark.parametrize("patterns,topic,expected", [
    (["nbs/+/soil/#"], "nbs/s1/soil/x/vwc", True),
    (["nbs/+/soil/#"], "nbs/s1/soil", True),
    (["nbs/+/soil/#"], "nbs//soil/x", True),
    (["nbs/+/soil/#"], "NBS/s1/soil/x", False),
    (["nbs/+/soil/+/vwc"], "nbs/s1/soil/x/vwc/extra", False),
    ([], "nbs/s1/soil/x", False),
    (["#"], "anything/at/all", True),
])
def test_topic_filter(spark, patterns, topic, expected):
    df = messages(spark, [(topic, "{}")])
    assert (tm.topic_filter(df, patterns).count() == 1) == expected


def test_timestamp_sources(spark):
    rows = [("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T10:00:00.5+02:00", "vwc": 1}'),
            ("nbs/s/soil/a/multi", '{"vwc": 1}'),
            ("nbs/s/soil/a/multi", '{"timestamp": "soon", "vwc": 1}'),
            ("nbs/s/soil/a/multi", '{"timestamp": 1740823200, "vwc": 1}')]
    out = {r.message_id: r for r in tm.timestamp_sources(messages(spark, rows)).collect()}
    assert (out[1].ts_source, out[1].ts) == ("payload", dt.datetime(2025, 3, 1, 8, 0, 0, 500000))
    assert (out[2].ts_source, out[2].ts, out[2].ts_text) == ("received_at", T0, None)
    assert (out[3].ts_source, out[3].ts, out[3].ts_text) == ("unparseable", None, "soon")
    assert (out[4].ts_source, out[4].ts_text) == ("unparseable", "1740823200")


def test_binary_hook_decodes_fixed_layout(spark):
    from pyspark.sql import functions as F

    # made-up device layout: two bytes big-endian sound level in tenths of a decibel
    def level_hook(payload):
        tenths = F.conv(F.hex(F.substring(payload, 1, 2)), 16, 10).cast("double") / 10.0
        return F.array(F.struct(F.lit("level_db").alias("parameter"), tenths.alias("value")))

    registry = tm.DecoderRegistry().register("noise", [("level_db", 0.0, 120.0, "dB")], binary_hook=level_hook)
    out = tm.decode_sensor_type(messages(spark, [("nbs/s/noise/n1/raw", bytes([0x02, 0x9A])),
                                                 ("nbs/s/noise/n1/raw", bytes([0x05, 0xDC])),
                                                 ("nbs/s/noise/n1/multi", '{"level_db": 50}')]),
                                "noise", registry)
    rows = sorted(out.collect(), key=lambda r: r.message_id)
    assert [(r.parameter, r.value, r.flag) for r in rows] == [
        ("level_db", 66.6, None), ("level_db", 150.0, "out_of_range"), ("level_db", 50.0, None)]
    assert rows[0].sensor_id == "n1" and rows[0].ts == T0


def test_battery_report(spark):
    rows = [("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T01:00:00Z", "vwc": 1, "battery_v": 3.9}'),
            ("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T05:00:00Z", "vwc": 1, "battery_v": "3.2"}'),
            ("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T09:00:00Z", "vwc": 1, "battery_v": 3.5}'),
            ("nbs/s/soil/a/multi", '{"timestamp": "2025-03-01T10:00:00Z", "vwc": 1, "battery_v": "n/a"}'),
            ("nbs/s/soil/a/multi", '{"timestamp": "2025-03-02T10:00:00Z", "vwc": 1}')]
    readings = tm.decode_readings(messages(spark, rows), extra_fields=["battery_v"])
    out = {str(r.day): r for r in tm.battery_report(readings).collect()}
    first = out["2025-03-01"]
    assert (first.n_readings, first.n_battery, first.min_battery_v, first.last_battery_v, first.low) == (
        4, 3, 3.2, 3.5, True)
    second = out["2025-03-02"]
    assert (second.n_battery, second.min_battery_v, second.low) == (0, None, False)


# Payloads made up for the test: each is one flat object, to which a null can be added.
FLAT = ['{"bod": 12.5, "sensor_id": "w2", "timestamp": "2025-03-01T00:00:00Z"}', '{"bod": -0.0, "ph": 7}', '{"bod": 1e3, "bod": 2}',
        '{"bod": "12.5"}', '{"bod": "1_0"}', '{"bod": "1.5d"}', '{"bod": "abc"}', '{"bod": true}', '{"bod": ""}', '{"bod": NaN}', '{"bod": "NaN"}',
        '{"bod": -Infinity}', '{"bod": INF}', "{'bod': 1}", '{"bod": 01}', '{"bod": 1', '{"bod": 1} 2', '{"bod": 1,}', '{"sensor_id": 5, "bod": 1}',
        '{"sensor_id": 5.50, "bod": 1}', '{"timestamp": 12, "bod": 1}', '{"timestamp": "", "bod": 1}', '{"other": "x", "bod": 123456789012345678901234567890}',
        '{"BOD": 1}', '{"_malformed": "x", "bod": 1}', '{"sensor_id" : true, "bod": 1}', '{"notes": "\\u0062od", "bod": 0.1}', '{"bod": 1e999}']


def test_plain_messages_read_like_any_other(spark):
    """A null under an unknown key changes nothing, though it keeps a message from being read straight into typed columns."""
    rows = [(2 * i + k, "nbs/a/water_quality/w1/x", bytearray(text.replace("{", '{"unknown": null, ', 1) if k else text, "utf-8"))
            for i, text in enumerate(FLAT) for k in (0, 1)]
    messages = prepare(spark).createDataFrame(rows, "message_id long, topic string, payload binary").withColumn("received_at", F.lit("2025-03-02").cast("timestamp"))
    found = {r["message_id"]: str(r[1:]) for r in tm.decode_readings(messages, extra_fields=["battery_v"]).select(
        "message_id", "outcome", "reading_sensor_id", "reading_ts", "measurements", "ts_present", "ts_text").collect()}
    assert [found[2 * i] for i in range(len(FLAT))] == [found[2 * i + 1] for i in range(len(FLAT))]
    plain = spark.createDataFrame([(t,) for t in FLAT[:4]], "t string").select(P.is_plain(P.plain_fields(F.col("t"), ["bod"], ["sensor_id", "timestamp"])))
    assert [r[0] for r in plain.collect()] == [True, True, True, False]
