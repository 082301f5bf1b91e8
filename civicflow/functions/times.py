"""Time parsing and calendar windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export time format: M/D/YYYY h:mm:ss AM|PM, one or two digits for month, day and hour.
EXPORT_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
EXPORT_TIME_PATTERN = "M/d/yyyy h:mm:ss a"


def parse_export_time(c: Column) -> Column:
    """Parse export time text to a zoneless timestamp; anything not in the exact form, or impossible, is NULL.

    The shape is checked first (upper-case AM/PM, single spaces, nothing around it); the strict parser then
    rejects impossible calendar dates such as 02/30 and hours outside 1-12.  Jobs run with the session time zone
    at UTC (see ``civicflow.session``), where the parsed instant and the wall-clock value coincide.
    """
    parsed = F.try_to_timestamp(F.when(c.rlike(EXPORT_TIME_SHAPE), c), F.lit(EXPORT_TIME_PATTERN))
    return parsed.cast("timestamp_ntz")


def first_year_in_name(name: Column) -> Column:
    """The first run of four consecutive ASCII digits in a file name, as INT; NULL when there is none."""
    y = F.regexp_extract(name, r"([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))


def year_start(year: Column) -> Column:
    """Y-01-01 00:00:00 as a zoneless timestamp."""
    return F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_year(ts: Column, year: int | Column) -> Column:
    """Half-open calendar-year window on a zoneless timestamp: Y-01-01 <= ts < (Y+1)-01-01."""
    y = year if isinstance(year, Column) else F.lit(year)
    return (ts >= year_start(y)) & (ts < year_start(y + 1))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as DOUBLE, microsecond exact."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def floor_minute_micros(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(60_000_000))


def ceil_minute_micros(micros: Column) -> Column:
    return floor_minute_micros(micros + F.lit(59_999_999))
