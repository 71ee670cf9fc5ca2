"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length time bucket."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add a fixed number of microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)
