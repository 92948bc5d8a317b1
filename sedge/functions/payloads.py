"""Column expressions that read JSON message payloads with Python ``json`` semantics.

Payloads are parsed once into a VARIANT.  Three outcomes are kept apart, as a
message decoder needs them: text that is not JSON, JSON that is
not an object, and an object.  Bare ``NaN``/``Infinity`` tokens, which the
Variant parser rejects but Python's ``json`` accepts, are rewritten outside
string literals into marked strings before parsing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker prepended to bare non-finite number tokens; it cannot occur in a
# parsed JSON string unless the text itself escaped a U+0001 character.
_MARK = "\u0001"

# Stands behind a text while it is parsed; no text can hold it, as it is drawn anew in every process.
_END = uuid.uuid4().hex

# What lies before the next bare non-finite number (string literals and other text), and that number.  Possessive
# quantifiers keep the Java matcher from recursing once per character.
_NON_FINITE = r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"NI-]++|(?!-?Infinity|NaN)[^"])*+)(-?Infinity|NaN)"""

# Python float() syntax: decimal with optional exponent, or inf/infinity/nan.
_PY_FLOAT = (r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])\s*$")
_DIGIT_UNDERSCORE = r"(?<=\d)_(?=\d)"


def payload_text(payload: Column) -> Column:
    """UTF-8 text of a binary payload, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def _quote_non_finite(text: Column) -> Column:
    return F.regexp_replace(text, _NON_FINITE, '$1"\\\\u0001$2"')


def parse_marked(text: Column) -> Column:
    """VARIANT of an array of the text's JSON value and an end mark, see :func:`is_whole` and :func:`marked_fields`."""
    # The parser stops after the first value.  With an end mark behind the text, anything else there shows.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def is_whole(marked: Column) -> Column:
    """True when the text read by :func:`parse_marked` was one JSON value and nothing else, never null."""
    return F.coalesce(F.try_variant_get(marked, "$[1]", "string") == _END, F.lit(False))


def marked_fields(marked: Column, keys: Sequence[str]) -> Column:
    """The given top-level keys of an object read by :func:`parse_marked`, as a struct of VARIANTs.

    A key that is absent gives SQL null, JSON null a variant null; a value that is no object gives a null struct.  All
    keys are taken in one pass, as a look-up of its own for each would search the object's keys anew.
    """
    fields = ", ".join(f"`{key.replace('`', '``')}`: variant" for key in keys)
    return F.try_variant_get(marked, "$[0]", f"struct<{fields}>")


# One object without nested values or escapes, so its braces enclose the whole text and each quote opens or ends a string.
_FLAT_OBJECT = r"^[ \t\r\n]*+\{[^{}\[\]\\]*+\}[ \t\r\n]*+$"
# The column that gets the text when Spark's JSON reader rejects it or one of its values.
_MALFORMED = "_malformed"
_STRICT = {"columnNameOfCorruptRecord": _MALFORMED, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def plain_fields(text: Column, numbers: Sequence[str], texts: Sequence[str]) -> Column:
    """The given keys of a plain message as a struct of doubles and strings; see :func:`is_plain` for the others.

    Most messages are one flat object of numbers and strings.  Spark reads those straight into typed columns, for a
    fraction of the time that a VARIANT and a cast for each value take.  JSON null, which differs from an absent key
    here, and ``texts`` that are no strings leave a message to :func:`parse_marked`.
    """
    schema = T.StructType([*[T.StructField(k, T.DoubleType()) for k in numbers], *[T.StructField(k, T.StringType()) for k in texts],
                           T.StructField(_MALFORMED, T.StringType())])
    not_text = rf'"(?:{"|".join(map(re.escape, texts))})"[ \t\r\n]*+:[ \t\r\n]*+[^" \t\r\n]'
    plain = text.rlike(_FLAT_OBJECT) & ~text.contains("null") & ~text.rlike(not_text)
    return F.when(plain, F.from_json(text, schema, _STRICT))


def is_plain(fields: Column) -> Column:
    """True when :func:`plain_fields` read the message, never null."""
    return fields.isNotNull() & fields.getField(_MALFORMED).isNull()


def parse_whole(text: Column) -> Column:
    """VARIANT of a text that is one JSON value and nothing else, null otherwise."""
    marked = parse_marked(text)
    # Filtering an array of one keeps the parse from running once for the test and once for the value.
    whole = F.filter(F.array(marked), lambda doc: F.try_variant_get(doc, "$[1]", "string") == _END)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def finite_text(text: Column) -> Column:
    """JSON text with bare ``NaN`` and ``Infinity`` turned into marked strings.  Reads ``text`` several times."""
    return F.when(text.rlike("NaN|Infinity"), _quote_non_finite(text)).otherwise(text)


def parse_payload(payload: Column) -> Column:
    """VARIANT of a payload, or null when it is not valid JSON; bad UTF-8 bytes read as U+FFFD."""
    return parse_whole(finite_text(payload_text(payload)))


def is_object(doc: Column) -> Column:
    """True when a parsed payload is a JSON object."""
    return F.schema_of_variant(doc).startswith("OBJECT")


def is_object_text(text: Column) -> Column:
    """True when a text that is valid JSON holds an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def python_float_text(text: Column) -> Column:
    """Text to double as Python's ``float()`` does: surrounding blanks, inf and nan allowed."""
    cleaned = F.regexp_replace(text, _DIGIT_UNDERSCORE, "")
    return (F.when(text == F.lit(_MARK + "NaN"), F.lit(float("nan")))
            .when(text == F.lit(_MARK + "Infinity"), F.lit(float("inf")))
            .when(text == F.lit(_MARK + "-Infinity"), F.lit(float("-inf")))
            .when(cleaned.rlike(r"^\s*[+-]?[nN][aA][nN]\s*$"), F.lit(float("nan")))
            .when(cleaned.rlike(_PY_FLOAT), F.trim(cleaned).try_cast("double")))


def python_float(value: Column) -> Column:
    """A JSON value to double as Python's ``float()`` does; null when it would raise.

    Numbers convert, booleans give 1.0 or 0.0, numeric text is parsed, and
    null, other text, arrays and objects give null.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(kind == "STRING", python_float_text(F.try_variant_get(value, "$", "string")))
            .otherwise(F.try_variant_get(value, "$", "double")))


def json_string(value: Column) -> Column:
    """A JSON value as text: strings unquoted, null for JSON null."""
    return F.try_variant_get(value, "$", "string")
