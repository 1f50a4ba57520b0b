"""Comparing tariffs: the same usage priced under every valid plan.

A period's usage is reduced to four band sums and its days with data before
any plan is applied, so the work per plan is four multiplications per
period.  Plans meet periods through an equi-join on ``band`` with the
size-checked rate table, never through a cross product of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.operators.billing import (_progress, period_bounds, period_usage, projections,
                                        spans_from_daily)
from voltspan.operators.joins import PLAN_BROADCAST_ROWS, broadcast_if_small
from voltspan.operators.pricing import meter_plans_for_join, tariff_rates, valid_tariffs
from voltspan.schemas import BANDS, KWH, PERIOD_KEY


def price_under_every_plan(usage: DataFrame, key: list[str], tariffs: DataFrame) -> DataFrame:
    """Each row of ``usage`` once per valid plan, with the exact ``_usage_charge`` it would give.

    ``usage`` has one row per ``key`` with ``days_with_data``, ``usage_kwh``
    and the kWh of each band; the plan's daily rate and discount are added.
    """
    per_band = usage.select(
        *key, "days_with_data", "usage_kwh",
        F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"{b}_kwh").alias("kwh"))
                            for b in BANDS])).alias("_b")
    ).select(*key, "days_with_data", "usage_kwh", "_b.band", "_b.kwh")
    rates = broadcast_if_small(tariff_rates(tariffs), PLAN_BROADCAST_ROWS)
    return (per_band.join(rates, "band")
            .groupBy(*key, "plan_id")
            .agg(F.sum(F.col("rate") * F.col("kwh")).alias("_usage_charge"),
                 F.first("days_with_data").alias("days_with_data"),
                 F.first("usage_kwh").alias("usage_kwh"),
                 F.first("daily_rate").alias("daily_rate"),
                 F.first("discount").alias("discount")))


def compare_tariffs(daily: DataFrame, periods: DataFrame, tariffs: DataFrame,
                    zone: str = ZONE) -> DataFrame:
    """One row per valid period and valid plan with the charges and bill that plan would give.

    ``estimated_bill = (total + total / days_with_data * days_remaining) * (1 - discount)``,
    null when the period has no readings.
    """
    spans = spans_from_daily(daily)
    usage = period_usage(daily, spans, periods)
    prog = _progress(period_bounds(periods, zone), spans, zone, calendar=False) \
        .select(*PERIOD_KEY, "days_remaining")
    priced = price_under_every_plan(usage, PERIOD_KEY, tariffs)
    daily_charge = F.col("days_with_data") * F.col("daily_rate")
    total = F.col("_usage_charge") + daily_charge
    with_prog = priced.join(prog, PERIOD_KEY)
    proj = projections(total, F.col("usage_kwh"), F.col("days_with_data"),
                       F.col("days_remaining"), F.col("discount"))
    return with_prog.select(*PERIOD_KEY, "plan_id",
                            F.col("_usage_charge").cast("double").alias("usage_charge"),
                            daily_charge.cast("double").alias("daily_charge"),
                            total.cast("double").alias("total_charge"),
                            proj["estimated_bill"].alias("estimated_bill"))


def cheapest_plan(compared: DataFrame) -> DataFrame:
    """Per period, the plan with the lowest estimated bill; ties go to the smallest plan_id."""
    best = F.min(F.struct(F.col("estimated_bill"), F.col("plan_id")))
    return (compared.where(F.col("estimated_bill").isNotNull())
            .groupBy(*PERIOD_KEY)
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_plans"))
            .select(*PERIOD_KEY, F.col("_best.plan_id").alias("plan_id"),
                    F.col("_best.estimated_bill").alias("estimated_bill"), "n_plans"))


def plan_switch_savings(compared: DataFrame, cheapest: DataFrame, meters: DataFrame,
                        tariffs: DataFrame) -> DataFrame:
    """What switching from the meter's current valid plan to the cheapest one would save."""
    valid_ids = valid_tariffs(tariffs).select("plan_id")
    current = (meters.select("meter_id", F.col("plan_id").alias("current_plan"))
               .join(broadcast_if_small(valid_ids, PLAN_BROADCAST_ROWS),
                     F.col("current_plan") == F.col("plan_id"), "left_semi"))
    current_bill = compared.select(*PERIOD_KEY, F.col("plan_id").alias("current_plan"),
                                   F.col("estimated_bill").alias("current_bill"))
    best = cheapest.select(*PERIOD_KEY, F.col("plan_id").alias("best_plan"),
                           F.col("estimated_bill").alias("best_bill"))
    out = (best.join(current, "meter_id")
           .join(current_bill, PERIOD_KEY + ["current_plan"], "left"))
    saving = F.greatest(F.col("current_bill") - F.col("best_bill"), F.lit(0.0))
    return out.select(*PERIOD_KEY, "current_plan", "current_bill", "best_plan", "best_bill",
                      saving.alias("saving"))


def rank_plans(compared: DataFrame, period_prefix: str = "YR") -> DataFrame:
    """Plans ranked by estimated bill within each period whose id starts with ``period_prefix``.

    Ties share a rank; rows without an estimate have no rank.  The window
    holds one period's plans, a handful of rows.
    """
    period_w = Window.partitionBy(*PERIOD_KEY).orderBy(F.col("estimated_bill").asc_nulls_last())
    annual = compared.where(F.col("period_id").startswith(period_prefix))
    return annual.select(*PERIOD_KEY, "plan_id", "estimated_bill",
                         F.when(F.col("estimated_bill").isNotNull(), F.rank().over(period_w))
                         .cast("int").alias("plan_rank"))


def tariff_change_savings(daily: DataFrame, meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each month's bill on the meter's plan against every valid plan, with sums over a rolling year.

    The rolling year is the 12 calendar months that end with the row's month;
    months without readings add nothing.  The windows hold one meter's months.
    """
    current = meter_plans_for_join(meters, tariffs).select(
        "meter_id", F.col("plan_id").alias("current_plan"))
    key = ["meter_id", "year", "month"]
    months = (daily.groupBy("meter_id", F.year("local_date").alias("year"),
                            F.month("local_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("days_with_data"),
                   *[F.sum(c).cast(KWH).alias(c) for c in ["usage_kwh"] + [f"{b}_kwh" for b in BANDS]]))
    charge = F.col("_usage_charge") + F.col("days_with_data") * F.col("daily_rate")
    bills = (price_under_every_plan(months, key, tariffs).join(current, "meter_id")
             .withColumn("plan_bill", charge.cast("double") * (1 - F.col("discount").cast("double"))))
    is_current = F.col("plan_id") == F.col("current_plan")
    bills = bills.withColumn("current_bill", F.max(F.when(is_current, F.col("plan_bill")))
                             .over(Window.partitionBy(*key)))
    year_w = (Window.partitionBy("meter_id", "plan_id")
              .orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-11, 0))
    rolling = bills.withColumns({
        "rolling_months": F.count(F.lit(1)).over(year_w).cast("int"),
        "rolling_current_bill": F.sum("current_bill").over(year_w),
        "rolling_plan_bill": F.sum("plan_bill").over(year_w)})
    return rolling.select(
        *key, "plan_id", "current_plan", "current_bill", "plan_bill", "rolling_months",
        "rolling_current_bill", "rolling_plan_bill",
        (F.col("rolling_current_bill") - F.col("rolling_plan_bill")).alias("rolling_saving"))
