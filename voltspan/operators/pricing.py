"""Tariffs, bands and prices.

Rates are dollars after tax: ``cents / 100 * (1 + tax_rate)``, kept as exact
decimals.  A plan is used only when all seven charges billing needs are
present.  Prices are applied at the coarsest grain a result allows: per
reading for the priced hourly table, per meter-day for every roll-up, since
``sum(rate * kWh) = rate * sum(kWh)`` holds exactly for decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.functions.bands import band as band_of
from voltspan.functions.bands import band_flags
from voltspan.operators.joins import DAY_BROADCAST_ROWS, METER_BROADCAST_ROWS, broadcast_if_small
from voltspan.schemas import BANDS, KWH, RATE, TARIFF_CHARGES

def validate_tariffs(tariffs: DataFrame) -> DataFrame:
    """One row per plan: ``valid`` and the comma-joined list of ``missing`` charges."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in TARIFF_CHARGES])
    valid = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in TARIFF_CHARGES],
                       F.lit(True))
    return tariffs.select("plan_id", valid.alias("valid"),
                          F.when(~valid, missing).alias("missing"))


def valid_tariffs(tariffs: DataFrame) -> DataFrame:
    """Plans with every charge billing needs; the others are never used for pricing."""
    cond = F.lit(True)
    for c in TARIFF_CHARGES:
        cond = cond & F.col(c).isNotNull()
    return tariffs.where(cond & F.col("plan_id").isNotNull())


def _after_tax(cents: str) -> F.Column:
    return (F.col(cents) / F.lit(100) * (F.lit(1) + F.col("tax_rate"))).cast(RATE)


def unpriced_meters(meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Registered meters without a valid plan, and why: no plan, unknown plan or missing charges."""
    checks = validate_tariffs(tariffs)
    return (meters.select("meter_id", "plan_id")
            .join(checks, "plan_id", "left")
            .where(F.col("valid").isNull() | ~F.col("valid"))
            .select("meter_id", "plan_id",
                    F.when(F.col("plan_id").isNull(), F.lit("no plan"))
                    .when(F.col("valid").isNull(), F.lit("unknown plan"))
                    .otherwise(F.concat(F.lit("missing "), F.col("missing")))
                    .alias("problem")))


def plan_rates(tariffs: DataFrame) -> DataFrame:
    """Valid plans, one row each, with the four band rates, the daily rate and the discount."""
    return valid_tariffs(tariffs).select(
        "plan_id",
        *[_after_tax(f"{b}_cents").alias(f"{b}_rate") for b in BANDS],
        _after_tax("daily_cents").alias("daily_rate"),
        "discount")


def tariff_rates(tariffs: DataFrame) -> DataFrame:
    """One row per valid plan and band: ``rate``, ``daily_rate`` and ``discount``."""
    wide = plan_rates(tariffs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"{b}_rate").alias("rate")) for b in BANDS]))
    return (wide.select("plan_id", stacked.alias("_b"), "daily_rate", "discount")
            .select("plan_id", "_b.band", "_b.rate", "daily_rate", "discount"))


def meter_plan_rates(meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Meters whose plan is a valid plan, matched exactly, with that plan's rates.

    The tariff sheet is tiny; Spark's own size estimate broadcasts it.
    """
    return (meters.select("meter_id", "plan_id").where(F.col("plan_id").isNotNull())
            .join(plan_rates(tariffs), "plan_id"))


def meter_plans_for_join(meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """:func:`meter_plan_rates`, broadcast when the registry is small enough."""
    return broadcast_if_small(meter_plan_rates(meters, tariffs), METER_BROADCAST_ROWS)


def classify_bands(readings: DataFrame) -> DataFrame:
    """Add the flags ``night``, ``weekend``, ``peak``, ``off_peak`` and the resolved ``band``."""
    local_ts = F.col("local_ts")
    return readings.withColumns({**band_flags(local_ts), "band": band_of(local_ts)})


def band_kwh_columns(band: F.Column, usage: F.Column) -> dict[str, F.Column]:
    """Usage in its band's column and zero in the others, plus weekday = peak + off-peak."""
    cols = {f"{b}_kwh": F.when(band == F.lit(b), usage).otherwise(F.lit(0).cast(KWH)).cast(KWH)
            for b in BANDS}
    cols["weekday_kwh"] = (cols["peak_kwh"] + cols["off_peak_kwh"]).cast(KWH)
    return cols


def split_usage(readings: DataFrame) -> DataFrame:
    """Add the five band kWh columns; the four bands sum to ``usage_kwh``."""
    band = F.coalesce(F.col("band"), band_of(F.col("local_ts"))) if "band" in readings.columns \
        else band_of(F.col("local_ts"))
    return readings.withColumns(band_kwh_columns(band, F.col("usage_kwh")))


def _rate_for_band() -> F.Column:
    out = F.lit(None).cast(RATE)
    for b in reversed(BANDS):
        out = F.when(F.col("band") == F.lit(b), F.col(f"{b}_rate")).otherwise(out)
    return out


def assign_rates(readings: DataFrame, meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Readings of meters with a valid plan, with ``plan_id``, ``band`` and the band's ``rate``.

    Readings of unregistered meters, or meters without a valid plan, drop out
    of pricing here (they remain in every unpriced result).
    """
    plans = meter_plans_for_join(meters, tariffs)
    banded = readings.withColumn("band", band_of(F.col("local_ts")))
    return banded.join(plans, "meter_id").withColumn("rate", _rate_for_band())


def allocate_daily_charge(rated: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Add ``daily_charge``: the plan's daily rate split evenly over the meter-day's readings.

    Repeated readings count in the divisor, so a day with any reading pays
    the daily rate in full and 23- or 25-hour days cost the same as others.
    The window is keyed by meter and local date, never by meter alone.  ``days``
    may pass the written ``n_readings`` of each meter-day of ``rated``: the readings then
    stay where they are, and only the days without the usual 24 are sent to them.
    """
    dated = rated.withColumn("local_date", F.col("local_ts").cast("date"))
    if days is None:
        count = F.count(F.lit(1)).over(Window.partitionBy("meter_id", "local_date"))
    else:
        unusual = (days.groupBy("meter_id", "local_date").agg(F.sum("n_readings").alias("_n"))
                   .where(F.col("_n") != 24))
        dated = dated.join(broadcast_if_small(unusual, DAY_BROADCAST_ROWS), ["meter_id", "local_date"], "left")
        count = F.coalesce("_n", F.lit(24))
    return dated.withColumn("daily_charge", F.col("daily_rate").cast("double") / count.cast("double")).drop("_n")


def price_readings(readings: DataFrame, meters: DataFrame, tariffs: DataFrame,
                   days: DataFrame | None = None) -> DataFrame:
    """Every reading priced on its meter's plan, before discount.

    ``usage_charge = rate * usage_kwh`` (exact, then as double),
    ``daily_charge`` from :func:`allocate_daily_charge` (which describes ``days``) and
    ``total_charge`` their sum.  Repeated readings are each priced.
    """
    rated = allocate_daily_charge(assign_rates(readings, meters, tariffs), days)
    priced = rated.withColumns(band_kwh_columns(F.col("band"), F.col("usage_kwh")))
    usage_charge = (F.col("rate") * F.col("usage_kwh")).cast("double")
    return (priced.withColumn("usage_charge", usage_charge)
            .withColumn("total_charge", F.col("usage_charge") + F.col("daily_charge")))
