"""Small hand-built inputs: export rows, meters, tariffs and periods for one or more meters.

The readings are made up for the tests. Most tariffs are published rates, which the
expected totals need.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from voltspan.schemas import EXPORT_SCHEMA

LANDED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)

TARIFF_SCHEMA = T.StructType([
    T.StructField("plan_id", T.StringType()),
    T.StructField("retailer", T.StringType()),
    *[T.StructField(c, T.DecimalType(9, 4)) for c in
      ["daily_cents", "night_cents", "peak_cents", "off_peak_cents", "weekend_cents"]],
    T.StructField("tax_rate", T.DecimalType(5, 4)),
    T.StructField("discount", T.DecimalType(5, 4)),
])

# Published rates, but for one made-up plan: cents before tax for daily, night, peak, off-peak, weekend; discount.
PLANS = {
    "plan_a": ("271.00", "23.94", "26.59", "23.94", "23.94", "0"),
    "plan_b": ("239.90", "15.60", "31.70", "31.70", "31.70", "0"),
    "plan_c": ("170.25", "19.46", "31.39", "31.39", "19.46", "0"),
    "plan_d": ("170.25", "19.66", "27.71", "27.71", "27.71", "0"),
    "plan_e": ("184.94", "14.44", "28.91", "28.91", "28.91", "0"),
    "plan_f": ("169.30", "20.51", "26.95", "26.95", "20.51", "0"),
    "plan_g": ("169.30", "16.31", "26.95", "26.95", "26.95", "0"),
    "default": ("116.29", "11.12", "23.32", "23.32", "11.12", "0.08"),
    "distinct": ("100.00", "10.00", "40.00", "20.00", "30.00", "0.10"),
}


def ordinal(day: int) -> str:
    if 11 <= day % 100 <= 13:
        return f"{day}th"
    return f"{day}{ {1: 'st', 2: 'nd', 3: 'rd'}.get(day % 10, 'th') }"


def export_text(wall: dt.datetime) -> str:
    """Time text as the portal exports it, e.g. ``01:00PM 6th May 2024``."""
    return f"{wall.strftime('%I:%M%p')} {ordinal(wall.day)} {wall.strftime('%B %Y')}"


def file_name(day: dt.date) -> str:
    d = f"{ordinal(day.day)} {day.strftime('%B %Y')}"
    return f"hourly_usage 12_00AM {d} to 11_59PM {d}.csv"


def hourly(day: dt.date, hours=range(24)) -> list[dt.datetime]:
    return [dt.datetime(day.year, day.month, day.day, h) for h in hours]


def days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(n) for n in range((last - first).days + 1)]


def export_rows(spark: SparkSession, readings, meter_id: int = 1, account_id: int = 10,
                landed_at: dt.datetime = LANDED):
    """Raw export rows, one file per local day, rows in the given order.

    ``readings`` is a list of ``(wall_clock, kwh)``; kWh may be a number or raw text.
    """
    rows, counters = [], {}
    for wall, kwh in readings:
        name = file_name(wall.date())
        counters[name] = counters.get(name, 0) + 1
        usage = kwh if isinstance(kwh, str) or kwh is None else f"{kwh} kWh"
        rows.append((account_id, meter_id, name, counters[name], export_text(wall), usage,
                     landed_at))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def tariffs(spark: SparkSession, plans=None):
    rows = []
    for plan_id in plans or PLANS:
        daily, night, peak, off_peak, weekend, discount = PLANS[plan_id]
        rows.append((plan_id, "made-up retailer", Decimal(daily), Decimal(night), Decimal(peak),
                     Decimal(off_peak), Decimal(weekend), Decimal("0.15"), Decimal(discount)))
    return spark.createDataFrame(rows, TARIFF_SCHEMA)


def meters(spark: SparkSession, plan_by_meter: dict[int, str | None], account_id: int = 10):
    schema = "meter_id bigint, account_id bigint, plan_id string"
    return spark.createDataFrame([(m, account_id, p) for m, p in plan_by_meter.items()], schema)


def periods(spark: SparkSession, rows):
    schema = "meter_id bigint, period_id string, first_day date, last_day date"
    return spark.createDataFrame(rows, schema)
