"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {
    "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND, "seconds": MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND, "minutes": 60 * MICROS_PER_SECOND,
    "h": MICROS_PER_HOUR, "hour": MICROS_PER_HOUR, "hours": MICROS_PER_HOUR,
    "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "days": MICROS_PER_DAY,
}


def step_micros(step: str | int) -> int:
    """A fixed step such as ``"1 hour"``, ``"30 minutes"`` or ``"1h"`` in microseconds."""
    if isinstance(step, int):
        return step
    text = step.strip().lower()
    number = ""
    for ch in text:
        if ch.isdigit() or ch == ".":
            number += ch
        else:
            break
    unit = text[len(number):].strip()
    if not number or unit not in _UNITS:
        raise ValueError(f"unsupported step {step!r}")
    micros = int(float(number) * _UNITS[unit])
    if micros <= 0:
        raise ValueError(f"step must be positive: {step!r}")
    return micros


def floor_time(ts: Column, step_us: int) -> Column:
    """Start of the fixed-width bin holding ``ts``; bins are anchored at the Unix epoch (UTC midnight)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_us)))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def plus_micros(ts: Column, micros: Column | int) -> Column:
    """``ts`` shifted by a number of microseconds."""
    m = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_micros(F.unix_micros(ts) + m)


_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)$"
_DATED = r"^\d{4}-\d{2}-\d{2}[T ]\d"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


_EXTENDED = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}[^,]*)?$"
# Short forms, one step at a time: dates and times without separators, whole hours and minutes, decimal commas.
_LENGTHENED = [(r"^(\d{4})(\d{2})(\d{2})(?=$|[T ])", "$1-$2-$3"), (r"^(.{10}[T ]\d{2})(\d{2})", "$1:$2"),
               (r"^(.{13}:\d{2})(\d{2})", "$1:$2"), (r"^(.{10}[T ]\d{2})(?=$|[Zz+-])", "$1:00"),
               (r"^(.{13}:\d{2})(?=$|[Zz+-])", "$1:00"), (r"^(.{19}),", "$1.")]


def extended_time(text: Column) -> Column:
    """ISO 8601 text with the separators, minutes and seconds that a short form leaves out."""
    longer = text
    for pattern, replacement in _LENGTHENED:
        longer = F.regexp_replace(longer, pattern, replacement)
    return F.when(text.rlike(_EXTENDED), text).otherwise(longer)


def parse_extended(text: Column) -> Column:
    """Text of :func:`extended_time` to a timestamp.  Reads ``text`` several times."""
    full = (F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
            .when(~text.rlike(_DATED), F.lit(None))
            .when(text.rlike(_ZONE), text)
            .otherwise(F.concat(text, F.lit("Z"))))
    return F.try_to_timestamp(full)


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text to a timestamp: offsets honoured, text without a zone read as UTC.

    Dates and times may leave out separators, minutes and seconds.  A date alone is midnight UTC.  Text without a
    whole date, or otherwise unparseable, gives null.
    """
    # Transforming an array of one names each intermediate text, which would otherwise be repeated at every use.
    return F.get(F.transform(F.transform(F.array(text), extended_time), parse_extended), F.lit(0))


def day_end(text: Column) -> Column:
    """For a range end: a date alone covers that whole UTC day, so it ends just before the next midnight."""
    ts = parse_iso_utc(text)
    return F.when(text.rlike(r"^\d{4}-?\d{2}-?\d{2}$"), plus_micros(ts, MICROS_PER_DAY - 1)).otherwise(ts)
