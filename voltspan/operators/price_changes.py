"""Bills that span price changes: each local day at the charges in force that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.operators.billing import period_days, spans_from_daily
from voltspan.operators.joins import PLAN_BROADCAST_ROWS, broadcast_if_small
from voltspan.operators.rollups import usage_charge_of
from voltspan.schemas import BANDS, KWH, PERIOD_KEY

CHARGES = [*(f"{band}_rate" for band in BANDS), "daily_rate", "discount"]


def dated_charges(versions: DataFrame) -> DataFrame:
    """``versions`` with ``valid_to``, the day before the plan's next version; null for the last one."""
    following = F.lead("valid_from").over(Window.partitionBy("plan_id").orderBy(F.col("valid_from").asc_nulls_first()))
    return versions.withColumn("valid_to", F.date_sub(following, 1))


def price_change_bills(daily: DataFrame, periods: DataFrame, meters: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per billing period and price version with usage on its days, for usage so far.

    ``daily`` is the meter-day table.  ``versions`` has ``plan_id, version, valid_from`` and the charges in
    dollars after tax, any number of versions a plan; a missing ``valid_from`` is from the beginning.
    Each meter-day meets the versions of its own plan only, and days are summed before they are priced.
    """
    charges = broadcast_if_small(dated_charges(versions), PLAN_BROADCAST_ROWS)
    day, key = F.col("local_date"), [*PERIOD_KEY, "plan_id", "version"]
    in_force = (F.col("valid_from").isNull() | (day >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    usage = daily.join(meters.select("meter_id", "plan_id"), "meter_id").join(charges, "plan_id").where(in_force)
    sums = period_days(periods, spans_from_daily(daily)).join(usage, ["meter_id", "local_date"]).groupBy(*key, *CHARGES).agg(
        F.count(F.lit(1)).alias("days"), F.sum("usage_kwh").cast(KWH).alias("usage_kwh"),
        *(F.sum(f"{band}_kwh").cast(KWH).alias(f"{band}_kwh") for band in BANDS))
    usage_charge, daily_charge = usage_charge_of(), F.col("days") * F.col("daily_rate")
    return sums.select(
        *PERIOD_KEY, "version", "plan_id", "days", "usage_kwh", usage_charge.cast("double").alias("usage_charge"),
        daily_charge.cast("double").alias("daily_charge"),
        ((usage_charge + daily_charge).cast("double") * (1 - F.col("discount").cast("double"))).alias("bill"))
