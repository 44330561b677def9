"""Time arithmetic on wall-clock (timestamp_ntz) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default business time zone of the marketplace's local times.
BUSINESS_ZONE = "America/Sao_Paulo"


def hours(n) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def minutes(n) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def days(n) -> Column:
    return F.make_dt_interval(days=F.lit(n))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds of wall-clock time from ``start`` to ``end`` (timestamp_ntz).

    Computed from the day-time interval ``end - start``, which involves no
    time zone; ``timestamp_diff`` would pass through the session zone and be
    an hour off across a daylight-saving gap of that zone.
    """
    interval = end - start
    part = lambda unit: F.extract(F.lit(unit), interval).cast("bigint")
    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), interval) * 1_000_000).cast("bigint")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(3_600_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)


def lag_within(start: Column, end: Column, low: Column, high: Column) -> Column:
    """``end`` lies from ``start + low`` to ``start + high``, bounds inclusive.

    NULL when either time is NULL, so callers decide how a missing time counts.
    """
    return (end >= start + low) & (end <= start + high)


def local_to_utc(column: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Read a wall-clock time in ``zone`` and return the UTC wall-clock time.

    A repeated local hour takes the earlier instant and a skipped hour takes
    the offset in force before the change (the java.time rules).
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), column)
