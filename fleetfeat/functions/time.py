"""Event-time parsing and UTC calendar arithmetic.

Every function here is independent of ``spark.sql.session.timeZone``: naive text
is read as UTC by appending ``Z`` before the cast, and days and weeks are cut on
epoch seconds rather than with the session-zone ``date_trunc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, time, optional 1-6 digit
# fraction, optional 'Z' or +HH:MM / -HH:MM offset.  Nothing around it.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-01 was a Thursday; the first Monday is four days later.
MONDAY_EPOCH_OFFSET = 4 * SECONDS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Timestamp text to a UTC instant; null when null, malformed or impossible."""
    s = _col(text)
    with_zone = F.when(s.rlike(HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(EVENT_TIME_SHAPE), with_zone.try_cast("timestamp"))


def event_time_or_broker(text, broker) -> Column:
    """Payload event time, falling back to the broker arrival time."""
    return F.coalesce(parse_event_time(text), _col(broker))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def epoch_millis(ts) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000)).cast("bigint")


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def day_start(ts) -> Column:
    """Instant of 00:00 UTC of the instant's day."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY) * SECONDS_PER_DAY)


def week_start(ts) -> Column:
    """Instant of Monday 00:00 UTC of the instant's week."""
    shifted = epoch_seconds(ts) - MONDAY_EPOCH_OFFSET
    return F.timestamp_seconds(
        F.floor(shifted / SECONDS_PER_WEEK) * SECONDS_PER_WEEK + MONDAY_EPOCH_OFFSET)


def seconds_between(later, earlier) -> Column:
    """Difference of two instants in seconds, as double, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


# Duration units accepted in feature configuration, singular and plural.
DURATION_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(text: str) -> int:
    """'10 minutes' -> 600.  The form is '<integer> <unit>' with unit second,
    minute, hour or day (plural allowed); anything else is an error."""
    parts = str(text).strip().split()
    if len(parts) != 2 or not parts[0].isdigit():
        raise ValueError(f"duration must look like '10 minutes', got {text!r}")
    unit = parts[1].lower()
    unit = unit[:-1] if unit.endswith("s") else unit
    if unit not in DURATION_UNITS:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(parts[0]) * DURATION_UNITS[unit]
