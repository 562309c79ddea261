"""Timestamp arithmetic in UTC.

`date_trunc`, `to_date`, day intervals and casts all depend on the session time zone. These
functions work on microseconds since the epoch instead, so results are the same in any session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The accepted ISO-8601 format. Spark's cast alone would also accept dates, spaces and zone names.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    normalized = when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return normalized.try_cast("timestamp_ltz")


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned `period`."""
    return timestamp_micros(_floor_micros(timestamp, period))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the `period` containing `timestamp`, counted from the epoch."""
    return call_function("div", _floor_micros(timestamp, period), lit(micros(period)))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp for an `index` produced by `period_number`."""
    return timestamp_micros(index.cast("long") * micros(period))


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add exactly `duration` to `timestamp`, regardless of DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of `timestamp`."""
    return pmod(period_number(timestamp, HOUR), lit(DAY // HOUR)).cast("int")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH_NTZ) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH_NTZ)).cast("decimal(20, 6)"))


def _floor_micros(timestamp: Column | str, period: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(micros(period)))
