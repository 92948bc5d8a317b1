"""Sensor message decoding: topic routing, payload decoding, range and limit flags.

A message table has ``message_id, topic, payload, received_at``.  Decoding is
one projection over it: the payload is parsed once, each known parameter of
the message's sensor type is read and checked against its specification, and
the readings are exploded into long-form measurement rows.  No Python runs per
row; sensor types are specifications turned into column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedge import specs as S
from sedge.functions import payloads as P
from sedge.functions import topics as T
from sedge.functions.times import extended_time, parse_extended, utc_date

OUT_OF_RANGE = "out_of_range"
EXCEEDS_LIMIT = "exceeds_regulatory_limit"
NO_DECODER = "no_decoder"
DECODE_ERROR = "decode_error"
DECODED = "decoded"

MEASUREMENT_TYPE = "struct<parameter:string,value:double,unit:string,flag:string>"
BINARY_READING_TYPE = "array<struct<parameter:string,value:double>>"

BinaryHook = Callable[[Column], Column]


def no_binary_readings(payload: Column) -> Column:
    """Default hook for payloads that are not JSON: a reading without parameters."""
    return F.array().cast(BINARY_READING_TYPE)


@dataclass
class SensorDecoder:
    """How one sensor type is decoded.

    ``invalid_json_sensor_id`` is ``"topic"`` (take the id from topic level 3)
    or a fixed text such as ``"unknown"``.  ``binary_hook`` maps the raw payload
    column of a non-JSON message to ``array<struct<parameter, value>>``; its
    values are flagged with the same specification.
    """

    sensor_type: str
    spec: tuple[S.ParameterSpec, ...]
    invalid_json_sensor_id: str = "topic"
    binary_hook: BinaryHook = no_binary_readings


@dataclass
class DecoderRegistry:
    """Sensor type -> decoder.  Registering a type again replaces its decoder."""

    decoders: dict[str, SensorDecoder] = dc_field(default_factory=dict)

    def register(self, sensor_type: str, spec: Iterable, invalid_json_sensor_id: str = "topic",
                 binary_hook: BinaryHook = no_binary_readings) -> "DecoderRegistry":
        rows = tuple(r if isinstance(r, S.ParameterSpec) else S.ParameterSpec(*r) for r in spec)
        self.decoders[sensor_type] = SensorDecoder(sensor_type, rows, invalid_json_sensor_id, binary_hook)
        return self

    def subset(self, sensor_types: Iterable[str]) -> "DecoderRegistry":
        return DecoderRegistry({t: self.decoders[t] for t in sensor_types})

    def __contains__(self, sensor_type: str) -> bool:
        return sensor_type in self.decoders


def builtin_registry(sensor_types: Iterable[str] = S.DEFAULT_DECODERS) -> DecoderRegistry:
    """Decoders for the built-in sensor types (by default the three a router registers)."""
    registry = DecoderRegistry()
    for sensor_type in sensor_types:
        registry.register(sensor_type, S.SENSOR_SPECS[sensor_type],
                          invalid_json_sensor_id="unknown" if sensor_type == "water_quality" else "topic")
    return registry


def parse_topics(messages: DataFrame) -> DataFrame:
    """Adds ``site_id``, ``sensor_type``, ``topic_sensor`` and ``measurement`` from the topic."""
    return messages.withColumns(_topic_exprs())


def topic_filter(messages: DataFrame, patterns: Iterable[str] = S.DEFAULT_SUBSCRIPTIONS) -> DataFrame:
    """Messages whose topic matches any subscription pattern; an empty list keeps nothing."""
    return messages.filter(T.matches_any(F.col("topic"), patterns))


def flag_expr(value: Column, spec: S.ParameterSpec) -> Column:
    """``out_of_range`` unless min <= value <= max (NaN is out of range); else the limit flag."""
    in_range = (value >= F.lit(spec.min)) & (value <= F.lit(spec.max)) & ~F.isnan(value)
    flag = F.when(~in_range, F.lit(OUT_OF_RANGE))
    if spec.limit is not None:
        flag = flag.when(value > F.lit(spec.limit), F.lit(EXCEEDS_LIMIT))
    return flag


def _raw_name(parameter: str) -> str:
    return f"_raw_{parameter}"


def _val_name(parameter: str) -> str:
    return f"_val_{parameter}"


def _reading_columns(registry: DecoderRegistry) -> tuple[Column, Column, Column, Column]:
    """Per-row expressions: measurements array, rejection, sensor id and reading time.

    They read the helper columns defined by the earlier steps of :func:`_decode_steps`.
    """
    measurements = None
    rejected = None
    sensor_id = None
    binary = None
    sensor_type = F.col("sensor_type")
    is_json = F.col("_is_json")
    no_items = F.array().cast(f"array<{MEASUREMENT_TYPE}>")
    for sensor_type_name, decoder in registry.decoders.items():
        is_type = sensor_type == F.lit(sensor_type_name)
        items = []
        bad = F.lit(False)
        for spec in decoder.spec:
            raw = F.col(_raw_name(spec.parameter))
            value = F.col(_val_name(spec.parameter))
            items.append(F.when(raw.isNotNull() | value.isNotNull(), F.array(F.struct(
                F.lit(spec.parameter).alias("parameter"), value.alias("value"),
                F.lit(spec.unit).alias("unit"), flag_expr(value, spec).alias("flag")).cast(MEASUREMENT_TYPE))).otherwise(no_items))
            bad = bad | (raw.isNotNull() & value.isNull())
        # Spark compiles the concatenation; dropping nulls from an array of all parameters would be interpreted row by row.
        json_items = F.concat(*items) if items else no_items
        spec_by_name = {s.parameter: s for s in decoder.spec}
        if decoder.binary_hook is no_binary_readings:
            # the default hook yields no parameters; skip building its per-parameter expressions
            hook_items = no_items
        else:
            hook = decoder.binary_hook(F.col("payload"))
            hook_items = F.transform(
                F.filter(hook, lambda r: r["parameter"].isin(list(spec_by_name)) if spec_by_name else F.lit(False)),
                lambda r: F.struct(r["parameter"].alias("parameter"), r["value"].alias("value"),
                                   _unit_of(r["parameter"], decoder.spec).alias("unit"),
                                   _flag_of(r["parameter"], r["value"], decoder.spec).alias("flag")))
        type_items = F.when(is_json, json_items).otherwise(hook_items)
        invalid_id = (F.col("topic_sensor") if decoder.invalid_json_sensor_id == "topic"
                      else F.lit(decoder.invalid_json_sensor_id))
        measurements = (F.when(is_type, type_items) if measurements is None
                        else measurements.when(is_type, type_items))
        rejected = (F.when(is_type, bad) if rejected is None else rejected.when(is_type, bad))
        sensor_id = (F.when(is_type, invalid_id) if sensor_id is None else sensor_id.when(is_type, invalid_id))
        binary = True
    if binary is None:
        empty = F.lit(None).cast(f"array<{MEASUREMENT_TYPE}>")
        return empty, F.lit(False), F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    has_id = F.col("_raw_sensor_id").isNotNull() | F.col("_id_text").isNotNull()
    json_id = F.when(has_id, F.col("_id_text")).otherwise(F.col("topic_sensor"))
    reading_id = F.when(is_json, json_id).otherwise(sensor_id)

    reading_ts = (F.when(~_has_time(), F.col("received_at"))
                  .otherwise(parse_extended(F.col("_time"))))
    reject = is_json & (~F.col("_is_object") | rejected)
    return measurements, reject, reading_id, reading_ts


def _has_time() -> Column:
    return F.col("_raw_timestamp").isNotNull() | F.col("_time_text").isNotNull()


def _unit_of(parameter: Column, spec: tuple[S.ParameterSpec, ...]) -> Column:
    expr = None
    for s in spec:
        expr = F.when(parameter == s.parameter, F.lit(s.unit)) if expr is None else expr.when(parameter == s.parameter, F.lit(s.unit))
    return expr if expr is not None else F.lit(None).cast("string")


def _flag_of(parameter: Column, value: Column, spec: tuple[S.ParameterSpec, ...]) -> Column:
    expr = None
    for s in spec:
        f = flag_expr(value, s)
        expr = F.when(parameter == s.parameter, f) if expr is None else expr.when(parameter == s.parameter, f)
    return expr if expr is not None else F.lit(None).cast("string")


def _topic_exprs() -> dict[str, Column]:
    levels = T.topic_levels(F.col("topic"))
    return {
        "site_id": T.topic_level(levels, 1),
        "sensor_type": T.topic_level(levels, 2, "unknown"),
        "topic_sensor": T.topic_level(levels, 3, "unknown"),
        "measurement": T.topic_level(levels, 4),
    }


def _registry_key(registry: DecoderRegistry) -> tuple:
    return tuple((t, d.spec, d.invalid_json_sensor_id, d.binary_hook) for t, d in registry.decoders.items())


# Decode expressions per (Spark application, registry, extra fields).  They are unresolved column
# expressions, independent of any DataFrame; building them takes hundreds of calls into the JVM, so
# each combination is built once per application.
_DECODE_EXPRESSIONS: dict[tuple, list[dict[str, Column]]] = {}
_STEP_COLUMNS = ("_text", "_plain", "_is_plain", "_marked", "_is_json", "_is_object", "_fields", "_id_text", "_time_text", "_time")


def _decode_steps(app_id: str, registry: DecoderRegistry, extra_fields: Sequence[str]) -> list[dict[str, Column]]:
    """The column definitions that decode a message table, as successive projection steps."""
    key = (app_id, _registry_key(registry), tuple(extra_fields))
    if key in _DECODE_EXPRESSIONS:
        return _DECODE_EXPRESSIONS[key]
    names = sorted({s.parameter for d in registry.decoders.values() for s in d.spec})
    keys = sorted({*names, *extra_fields, "sensor_id", "timestamp"})
    # A plain message has its values in _plain and none in _fields; any other message the other way round.
    texts, wanted, is_plain = {"sensor_id", "timestamp"}, {*names, *extra_fields}, F.col("_is_plain")
    # A parameter may share its name with the id or the time; then no message is plain, as one key would need two types.
    plain_text = F.lit(None).cast("string") if texts & wanted else F.col("_text")
    field = lambda k: F.col("_plain").getField(k)
    # Adding zero turns -0.0 into 0.0, which is what a VARIANT holds for it.
    number = lambda k: F.when(is_plain, field(k).cast("double") + F.lit(0.0)).otherwise(P.python_float(F.col(_raw_name(k))))
    # Each text and parsed value that is read more than once is a column of a step of its own.  Naming them inside one
    # expression takes higher-order functions, which Spark interprets row by row instead of compiling them.
    steps: list[dict[str, Column]] = [dict(_topic_exprs(), _text=P.payload_text(F.col("payload"))),
                                      {"_plain": P.plain_fields(plain_text, sorted(wanted - texts), sorted(texts))},
                                      {"_is_plain": P.is_plain(F.col("_plain"))},
                                      {"_marked": F.when(~is_plain, P.parse_marked(P.finite_text(F.col("_text"))))},
                                      {"_is_json": is_plain | P.is_whole(F.col("_marked")),
                                       "_is_object": is_plain | P.is_object_text(F.col("_text"))},
                                      {"_fields": F.when(F.col("_is_json"), P.marked_fields(F.col("_marked"), keys))}]
    steps.append({_raw_name(k): F.col("_fields").getField(k) for k in keys})
    values = {_val_name(n): number(n) for n in names}
    values.update({f: number(f) for f in extra_fields})
    raw_ts = F.col("_raw_timestamp")
    values["_id_text"] = F.when(is_plain, field("sensor_id")).otherwise(P.json_string(F.col("_raw_sensor_id")))
    values["_time_text"] = F.when(is_plain, field("timestamp")).when(F.schema_of_variant(raw_ts) == "STRING", P.json_string(raw_ts))
    steps.append(values)
    measurements, reject, reading_id, reading_ts = _reading_columns(registry)
    known = F.col("sensor_type").isin(list(registry.decoders)) if registry.decoders else F.lit(False)
    steps.append({"outcome": F.when(~known, F.lit(NO_DECODER)).when(reject, F.lit(DECODE_ERROR))
                  .otherwise(F.lit(DECODED)), "_time": extended_time(F.col("_time_text"))})
    decoded = F.col("outcome") == DECODED
    steps.append({
        "reading_sensor_id": F.when(decoded, reading_id),
        "reading_ts": F.when(decoded, reading_ts),
        "measurements": F.when(decoded, measurements),
        "ts_present": _has_time(),
        "ts_text": F.when(F.col("_time_text").isNotNull(), F.col("_time_text"))
                   .when(raw_ts.isNotNull() & ~F.is_variant_null(raw_ts), F.to_json(raw_ts)),
    })
    _DECODE_EXPRESSIONS[key] = steps
    return steps


def decode_readings(messages: DataFrame, registry: DecoderRegistry | None = None,
                    extra_fields: Sequence[str] = ()) -> DataFrame:
    """One row per message with its routing outcome and decoded reading.

    Adds ``outcome`` (``decoded``, ``no_decoder`` or ``decode_error``),
    ``reading_sensor_id``, ``reading_ts`` and ``measurements``
    (array of parameter, value, unit, flag; null unless decoded), beside the
    message columns and the topic levels, plus one double per name in
    ``extra_fields`` (top-level payload numbers that never reject a message,
    such as ``battery_v``; null when absent or not numeric).  A payload that is not JSON is
    decoded by the type's binary hook; JSON that is not an object, or a known
    parameter that Python's ``float()`` would reject, rejects the message.
    """
    registry = registry or builtin_registry()
    df = messages
    for step in _decode_steps(df.sparkSession.sparkContext.applicationId, registry, extra_fields):
        df = df.withColumns(step)
    kept = [c for c in df.columns if not (c.startswith(("_raw_", "_val_")) or c in _STEP_COLUMNS)]
    # Emit the row through a one-element generator: predicates that callers put on these columns
    # then stay above it instead of being rewritten into (and repeating) the payload parse.
    return df.select(F.inline(F.array(F.struct(*kept))))


def explode_measurements(readings: DataFrame) -> DataFrame:
    """Long-form rows of decoded readings: one per parameter, or one null row for a reading without any.

    Rows that were not decoded produce nothing.  Predicates on the result stay above the generator that ends
    :func:`decode_readings`, so they never repeat the payload parse.
    """
    return (readings.filter(F.col("outcome") == DECODED)
            .select("message_id", "received_at", "topic", "site_id", "sensor_type", F.col("reading_sensor_id").alias("sensor_id"),
                    F.col("reading_ts").alias("ts"), F.inline_outer("measurements")))


MEASUREMENT_KIND = "measurement"
DEAD_LETTER_KIND = "dead_letter"


def ingest_rows(readings: DataFrame) -> DataFrame:
    """Measurement rows and dead letters of decoded readings in one pass, told apart by ``kind``.

    A decoded reading gives its measurement rows (or one empty row); any other
    message gives one dead-letter row with its payload and reason.  Writing
    this once, partitioned by ``kind``, produces both tables from a single
    decode.
    """
    decoded = F.col("outcome") == DECODED
    return (readings.select("message_id", "topic", "received_at", "site_id", "sensor_type",
                            F.when(decoded, F.lit(MEASUREMENT_KIND)).otherwise(F.lit(DEAD_LETTER_KIND)).alias("kind"),
                            F.col("reading_sensor_id").alias("sensor_id"), F.col("reading_ts").alias("ts"),
                            F.when(~decoded, F.col("payload")).alias("payload"), F.when(~decoded, F.col("outcome")).alias("reason"),
                            F.inline_outer("measurements"))
            .select("message_id", "topic", "received_at", "site_id", "sensor_type", "kind", "sensor_id", "ts",
                    "parameter", "value", "unit", "flag", "payload", "reason"))


MEASUREMENT_COLUMNS = ["message_id", "received_at", "sensor_id", "ts", "parameter", "value", "unit", "flag"]
INGEST_COLUMNS = ["message_id", "received_at", "site_id", "sensor_type", "sensor_id", "ts",
                  "parameter", "value", "unit", "flag"]


def decode_sensor_type(messages: DataFrame, sensor_type: str, registry: DecoderRegistry | None = None) -> DataFrame:
    """Measurements of the messages whose topic names ``sensor_type``, decoded by its decoder."""
    registry = (registry or builtin_registry(S.SENSOR_SPECS)).subset([sensor_type])
    levels = T.topic_levels(F.col("topic"))
    of_type = messages.filter(T.topic_level(levels, 2, "unknown") == F.lit(sensor_type))
    return explode_measurements(decode_readings(of_type, registry)).select(*MEASUREMENT_COLUMNS)


def rejected(readings: DataFrame) -> DataFrame:
    """Dead letters: messages no decoder takes or whose decoder rejects them, with the reason."""
    return (readings.filter(F.col("outcome") != DECODED)
            .select("message_id", "topic", "payload", "received_at", F.col("outcome").alias("reason")))


def route_summary(readings: DataFrame) -> DataFrame:
    """One row per message: outcome, and for decoded ones sensor id, time and parameter count."""
    decoded = F.col("outcome") == DECODED
    return readings.select(
        "message_id", "topic", "received_at", "sensor_type", "outcome",
        F.col("reading_sensor_id").alias("sensor_id"),
        F.col("reading_ts").alias("ts"),
        F.when(decoded, F.size("measurements")).cast("int").alias("n_params"),
    )


def range_flags(measurements: DataFrame) -> DataFrame:
    """Measurement rows with a parameter and a boolean ``out_of_range``; values kept unchanged."""
    return (measurements.filter(F.col("parameter").isNotNull())
            .withColumn("out_of_range", F.coalesce(F.col("flag") == OUT_OF_RANGE, F.lit(False))))


def regulatory_flags(measurements: DataFrame, limits: Mapping[str, float] | None = None) -> DataFrame:
    """Rows of limited parameters with ``exceeds``: in range and strictly above the limit."""
    limits = dict(limits or {s.parameter: s.limit for s in S.WATER_QUALITY if s.limit is not None})
    return (measurements.filter(F.col("parameter").isin(list(limits)))
            .withColumn("exceeds", F.coalesce(F.col("flag") == EXCEEDS_LIMIT, F.lit(False))))


def dedup_deliveries(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``: its earliest delivery, with the number of deliveries.

    A single aggregation with partial (map-side) combining, so a message id
    delivered many times never gathers its copies in one task.
    """
    return (messages.groupBy("message_id")
            .agg(F.min_by(F.struct("topic", "payload", "received_at"),
                          F.struct("received_at", "topic", "payload")).alias("_first"),
                 F.count(F.lit(1)).cast("int").alias("n_deliveries"))
            .select("message_id", "_first.topic", "_first.payload", "_first.received_at", "n_deliveries"))


def reading_counts(route: DataFrame) -> DataFrame:
    """Decoded readings per sensor type and sensor: rows, distinct message ids, always valid."""
    return (route.filter(F.col("outcome") == DECODED)
            .groupBy("sensor_type", "sensor_id")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("message_id").alias("n_messages"))
            .withColumn("valid", F.lit(True)))


def timestamp_sources(messages: DataFrame, registry: DecoderRegistry | None = None) -> DataFrame:
    """For decoded readings: the payload's time text, the UTC time and where it came from.

    ``ts_source`` is ``payload`` when the text parsed, ``received_at`` when the
    payload has no time (the reading then takes its arrival time), and
    ``unparseable`` when the text failed (time null).
    """
    decoded = decode_readings(messages, registry).filter(F.col("outcome") == DECODED)
    return decoded.select(
        "message_id", "received_at",
        F.when(F.col("ts_present"), F.col("ts_text")).alias("ts_text"),
        F.col("reading_ts").alias("ts"),
        F.when(~F.col("ts_present"), F.lit("received_at"))
        .when(F.col("reading_ts").isNull(), F.lit("unparseable"))
        .otherwise(F.lit("payload")).alias("ts_source"))


def battery_report(readings: DataFrame, low_volts: float = 3.3) -> DataFrame:
    """Per sensor and UTC day of its readings: battery voltage reported in payloads.

    Over decoded readings with a time: ``n_readings``, ``n_battery`` (readings
    carrying a finite ``battery_v``), the lowest and the latest voltage, and
    ``low`` when the lowest is under ``low_volts``.  Aggregates combine
    map-side, so a chatty sensor never gathers in one task.
    """
    volts = F.col("battery_v")
    finite = volts.isNotNull() & ~F.isnan(volts) & (F.abs(volts) != F.lit(float("inf")))
    rows = (readings.filter((F.col("outcome") == DECODED) & F.col("reading_ts").isNotNull())
            .select(F.col("reading_sensor_id").alias("sensor_id"),
                    utc_date(F.col("reading_ts")).alias("day"), F.col("reading_ts").alias("ts"),
                    F.when(finite, volts).alias("volts")))
    return (rows.groupBy("sensor_id", "day")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count("volts").alias("n_battery"),
                 F.min("volts").alias("min_battery_v"),
                 F.max_by("volts", F.when(F.col("volts").isNotNull(), F.col("ts"))).alias("last_battery_v"))
            .withColumn("low", F.coalesce(F.col("min_battery_v") < F.lit(low_volts), F.lit(False))))
