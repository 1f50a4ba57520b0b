"""Tariff band calendar and local calendar fields, from ``local_ts``.

Night is 21:00-06:59 every day.  Outside night, Saturday and Sunday are the
weekend band; on weekdays 07-08 and 17-20 are peak and 09-16 off-peak.
Holidays are ordinary days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local hours of the peak band on weekdays.
PEAK_HOURS = [7, 8, 17, 18, 19, 20]


def band_flags(local_ts: Column) -> dict[str, Column]:
    """The four overlapping flags: night, weekend, peak and off_peak."""
    hour = F.hour(local_ts)
    weekday = F.weekday(local_ts.cast("date"))
    return {
        "night": (hour < 7) | (hour >= 21),
        "weekend": weekday >= 5,
        "peak": hour.isin(PEAK_HOURS),
        "off_peak": hour.between(9, 16),
    }


def band(local_ts: Column) -> Column:
    """The one band an hour is billed in: night, weekend, peak or off_peak."""
    flags = band_flags(local_ts)
    return (F.when(flags["night"], F.lit("night"))
            .when(flags["weekend"], F.lit("weekend"))
            .when(flags["peak"], F.lit("peak"))
            .otherwise(F.lit("off_peak")))


def calendar_parts(local_ts: Column) -> dict[str, Column]:
    """Local date, year, month, day, day of year, weekday (Monday 0) and hour."""
    local_date = local_ts.cast("date")
    return {
        "local_date": local_date,
        "year": F.year(local_date),
        "month": F.month(local_date),
        "day": F.dayofmonth(local_date),
        "day_of_year": F.dayofyear(local_date),
        "weekday": F.weekday(local_date),
        "hour": F.hour(local_ts),
    }
