"""Event-time parsing and timestamp arithmetic.

Times are ``timestamp_ntz`` values on a common clock. Nothing here depends on the session or system
time zone, so a cluster that observes daylight saving produces the same ticks as one on UTC.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

# The producers' format, yyyy-MM-dd HH:mm:ss.SSS, with each component range-checked.
_EVENT_TIME_PATTERN = (
    r"\A[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
    r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"
)
# Year 0000 matches the format but is not a valid calendar year.
_NONZERO_YEAR_TIME_PATTERN = rf"\A(?!0000){_EVENT_TIME_PATTERN}"


def datetime_to_micros(dt: datetime) -> int:
    """Convert a naive ``datetime`` to microseconds since the epoch."""
    if dt.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {dt!r}")
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return from_micros(F.lit(datetime_to_micros(dt)))


def epoch() -> Column:
    """Return the Unix epoch, 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def _microsecond_interval() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def to_micros(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch."""
    return F.call_function("div", ts - epoch(), _microsecond_interval())


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``."""
    return epoch() + _microsecond_interval() * micros


def to_instant(ts: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to the ``timestamp`` type that watermarks require."""
    return F.timestamp_micros(to_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_micros(F.unix_micros(instant))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(
        F.call_function("div", end - start, _microsecond_interval()), 1_000
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(
        F.call_function("div", end - start, _microsecond_interval()), MICROS_PER_SECOND
    )


def get_slot_index(ts: Column, slot_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``slot_seconds`` that contains ``ts``."""
    return floor_div(to_micros(ts), slot_seconds * MICROS_PER_SECOND)


def ceil_to_interval(ts: Column, tick_seconds: int) -> Column:
    """Round ``ts`` up to the nearest epoch-aligned multiple of ``tick_seconds``."""
    return ts + _microsecond_interval() * F.pmod(
        -to_micros(ts), tick_seconds * MICROS_PER_SECOND
    )


def get_week_start(ts: Column) -> Column:
    """Return the date of the Monday that starts the week containing ``ts``."""
    return F.trunc(ts.cast("date"), "week")


def matches_event_time_format(text: Column) -> Column:
    """Check whether ``text`` exactly matches the producers' format, allowing days 1 to 31 in any month."""
    return text.rlike(_EVENT_TIME_PATTERN)


def strict_time(text: Column) -> Column:
    """Parse ``text`` in the producers' exact format, returning NULL if it is not a valid timestamp."""
    return F.when(
        text.rlike(_NONZERO_YEAR_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def clamped_time(text: Column) -> Column:
    """Parse like ``strict_time``, but clamp days 29 to 31 to the last day of a shorter month."""
    month_end = F.last_day(F.substring(text, 1, 7).try_cast("date")).cast("string")
    clamped_text = F.concat(
        F.least(F.substring(text, 1, 10), month_end), F.substring(text, 11, 13)
    )
    normalized_text = F.when(F.substring(text, 9, 2) <= "28", text).otherwise(
        clamped_text
    )
    return F.when(
        text.rlike(_NONZERO_YEAR_TIME_PATTERN),
        normalized_text.try_cast("timestamp_ntz"),
    )


def event_time(text: Column, zone: str | None = None) -> Column:
    """Parse the event time used for exit detection. Only NULL input returns NULL.

    Unparseable input defaults to the epoch, so the user exits at the next tick. If ``zone`` is given,
    ``text`` is converted from that zone to UTC: a time in a daylight saving gap is shifted forward by
    the length of the gap, and an ambiguous time resolves to the earlier instant.
    """
    ts = clamped_time(text)
    if zone is not None:
        ts = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    return F.when(text.isNotNull(), F.coalesce(ts, epoch()))


def format_time(ts: Column, zone: str | None = None) -> Column:
    """Render ``ts`` in the producers' format, truncated to milliseconds, converting from UTC to ``zone`` if given."""
    if zone is not None:
        ts = F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
    text = ts.cast("string")
    padded = F.concat(text, F.when(text.contains("."), "00").otherwise(".000"))
    return F.regexp_extract(padded, r"^.*\.[0-9]{3}", 0)
