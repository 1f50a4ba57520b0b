"""Conversions between local wall-clock time and UTC instants.

Both sides are ``timestamp_ntz`` so results never depend on the session time
zone: ``local_ts`` is what a clock in the zone shows and ``ts_utc`` is the
instant written as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltspan import ZONE

_EPOCH = "1970-01-01 00:00:00"


def wall_to_utc(local_ts: Column, zone: str = ZONE) -> Column:
    """UTC instant of a wall-clock time.

    A repeated wall time maps to its earlier instant; a skipped one is moved
    forward, so callers detect it with :func:`utc_to_wall`.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)


def utc_to_wall(ts_utc: Column, zone: str = ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc)


def local_day_start_utc(day: Column, zone: str = ZONE) -> Column:
    """Instant of local 00:00 on a date."""
    return wall_to_utc(day.cast("timestamp_ntz"), zone)


def local_hour_utc(day: Column, hour: int, zone: str = ZONE) -> Column:
    """Instant of the local wall-clock hour ``hour`` on a date."""
    wall = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.lit(hour), F.lit(0), F.lit(0))
    return wall_to_utc(wall, zone)


def epoch_micros_ntz(ts: Column) -> Column:
    """Microseconds since the epoch of a UTC ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def plus_hours(ts: Column, hours) -> Column:
    """``ts`` moved by a number of elapsed hours (a literal or a column)."""
    amount = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", amount, ts)


def hour_number(ts: Column, up: bool = False) -> Column:
    """Whole hours from the epoch to a UTC ``timestamp_ntz``, rounded down, or up on request."""
    number = F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)
    return number + F.when(on_whole_hour(ts), 0).otherwise(1) if up else number


def on_whole_hour(ts: Column) -> Column:
    """Whether a ``timestamp_ntz`` lies on a whole hour."""
    return (F.minute(ts) == 0) & (F.second(ts) == 0)


def hour_instant(number: Column) -> Column:
    """The UTC instant of a number of hours since the epoch."""
    return plus_hours(F.lit(_EPOCH).cast("timestamp_ntz"), number)


# Local dates covered by the zone calendar; readings outside fall back to
# converting every row.
CALENDAR_FIRST_YEAR = 1900
CALENDAR_LAST_YEAR = 2100


def zone_calendar(spark, zone: str = ZONE, first_year: int = CALENDAR_FIRST_YEAR,
                  last_year: int = CALENDAR_LAST_YEAR):
    """One row per local date: the zone's UTC offset that day and whether it stays fixed.

    ``steady`` is true when local 00:00 exists, the next local midnight is
    24 elapsed hours later and the offset is the same at both, so no clock
    change falls on that date.  The table has a fixed size (about 73,000
    rows for 1900-2100), small enough to broadcast whatever the data size.
    """
    import datetime as dt

    first = dt.date(first_year, 1, 1)
    n_days = (dt.date(last_year, 12, 31) - first).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("cal_date"))
    midnight = F.col("cal_date").cast("timestamp_ntz")
    next_midnight = F.date_add(F.col("cal_date"), 1).cast("timestamp_ntz")
    start = wall_to_utc(midnight, zone)
    end = wall_to_utc(next_midnight, zone)
    offset_start = F.timestamp_diff("SECOND", start, midnight)
    offset_end = F.timestamp_diff("SECOND", end, next_midnight)
    steady = ((utc_to_wall(start, zone) == midnight)
              & (F.timestamp_diff("HOUR", start, end) == 24)
              & (offset_start == offset_end))
    return days.select("cal_date", offset_start.alias("cal_offset_s"), steady.alias("cal_steady"))
