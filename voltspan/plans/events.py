"""Hourly readings and monthly bills derived from a generic events table.

Each user is read as a meter and the hourly sum of ``value`` as kWh, which
lets the billing chain run on any ``(user_id, ts, value)`` event stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.functions.bands import band as band_of
from voltspan.schemas import BANDS, KWH, RATE

# The default tariff: cents before tax per day and per kWh in each band,
# the tax added to every charge and the discount taken off the bill.
DEFAULT_TARIFF = {
    "daily_cents": "116.29",
    "night_cents": "11.12",
    "peak_cents": "23.32",
    "off_peak_cents": "23.32",
    "weekend_cents": "11.12",
    "tax_rate": "0.15",
    "discount": "0.08",
}


def _rate(cents_key: str) -> F.Column:
    cents = F.lit(DEFAULT_TARIFF[cents_key]).cast("decimal(9,4)")
    tax = F.lit(DEFAULT_TARIFF["tax_rate"]).cast("decimal(5,4)")
    return (cents / F.lit(100) * (F.lit(1) + tax)).cast(RATE)


def events_hourly_readings(events: DataFrame) -> DataFrame:
    """One reading per user and wall-clock hour: the sum of ``value`` as decimal kWh."""
    ts = F.col("ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
    return (events.where(F.col("user_id").isNotNull() & ts.isNotNull())
            .groupBy(F.col("user_id").alias("meter_id"), hour.alias("local_ts"))
            .agg(F.sum(F.col("value").cast(KWH)).cast(KWH).alias("usage_kwh")))


def events_monthly_bill(readings: DataFrame) -> DataFrame:
    """What each meter owes per local month on the default tariff, before discount.

    Readings are summed per meter-day and band first, then priced, so the
    rate multiplication runs once per meter-day.
    """
    kwh = F.coalesce(F.col("usage_kwh"), F.lit(0).cast(KWH))
    band = band_of(F.col("local_ts"))
    zero = F.lit(0).cast(KWH)
    per_day = (readings.groupBy("meter_id", F.col("local_ts").cast("date").alias("local_date"))
               .agg(F.sum(kwh).cast(KWH).alias("usage_kwh"),
                    *[F.sum(F.when(band == F.lit(b), kwh).otherwise(zero)).cast(KWH).alias(f"{b}_kwh")
                      for b in BANDS]))
    charge = None
    for b in BANDS:
        term = _rate(f"{b}_cents") * F.col(f"{b}_kwh")
        charge = term if charge is None else charge + term
    daily_rate = _rate("daily_cents")
    monthly = (per_day.withColumn("_usage_charge", charge)
               .groupBy("meter_id", F.year("local_date").alias("year"),
                        F.month("local_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("days"),
                    F.sum("usage_kwh").cast(KWH).alias("usage_kwh"),
                    F.sum("_usage_charge").alias("_usage_charge")))
    daily_charge = F.col("days") * daily_rate
    return monthly.select("meter_id", "year", "month", "days", "usage_kwh",
                          F.col("_usage_charge").cast("double").alias("usage_charge"),
                          daily_charge.cast("double").alias("daily_charge"),
                          (F.col("_usage_charge") + daily_charge).cast("double")
                          .alias("total_charge"))
