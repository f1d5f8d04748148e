"""Time arithmetic on microseconds, kept as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a DOUBLE, exact to the microsecond."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def from_micros(col: Column | str) -> Column:
    """TIMESTAMP from microseconds since the epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(c)


MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_micros(col: Column | str, unit_us: int) -> Column:
    """Microseconds of the start of the UTC ``unit_us``-long period holding the time."""
    us = micros(col)
    return us - F.pmod(us, F.lit(unit_us))


def utc_hour(col: Column | str) -> Column:
    """Start of the UTC hour, whatever the session time zone."""
    return F.timestamp_micros(floor_micros(col, MICROS_PER_HOUR))


def utc_minute(col: Column | str) -> Column:
    """Start of the UTC minute, whatever the session time zone."""
    return F.timestamp_micros(floor_micros(col, MICROS_PER_MINUTE))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
