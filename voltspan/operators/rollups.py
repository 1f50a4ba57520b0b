"""Roll-ups by meter-day, month and account, and usage profiles.

Everything is aggregated from the meter-day grain: valid readings are summed
once per ``(meter_id, local_date)`` with kWh per band, and prices are applied
to those sums.  Charges stay exact decimals until the final projection and
the daily rate is charged once per day with data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.functions.bands import band as band_of
from voltspan.operators.pricing import meter_plans_for_join
from voltspan.schemas import BANDS, KWH, MEASURES, SHARE_SOURCES, SHARES

MONTH_METRICS = MEASURES + ["days"] + SHARES


def _band_sums(usage: F.Column, band: F.Column) -> list[F.Column]:
    # Sums skip nulls, so each reading is added to its own band only.
    zero = F.lit(0).cast(KWH)
    sums = [F.coalesce(F.sum(F.when(band == F.lit(b), usage)).cast(KWH), zero).alias(f"{b}_kwh")
            for b in BANDS]
    counts = [F.count_if(band == F.lit(b)).alias(f"n_{b}") for b in BANDS]
    return sums + counts


def daily_usage(valid: DataFrame) -> DataFrame:
    """Per meter and local date with valid readings: counts and kWh in total and per band.

    Also the day's first and last instant, so series bounds can be taken
    from this table without another pass over the readings.

    The aggregation combines map-side, so only one partial row per meter-day
    and task crosses the shuffle.
    """
    banded = valid.select("meter_id", F.col("local_ts").cast("date").alias("local_date"),
                          band_of(F.col("local_ts")).alias("band"), "usage_kwh", "ts_utc")
    return (banded.groupBy("meter_id", "local_date")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.sum("usage_kwh").cast(KWH).alias("usage_kwh"),
                 *_band_sums(F.col("usage_kwh"), F.col("band")),
                 F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts")))


def usage_charge_of(prefix: str = "") -> F.Column:
    """Exact usage charge of band sums: the sum over bands of rate times kWh."""
    terms = [F.col(f"{b}_rate") * F.col(f"{prefix}{b}_kwh") for b in BANDS]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def priced_days(daily: DataFrame, meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Meter-days of meters with a valid plan, with exact ``_usage_charge`` and ``_daily_charge``.

    Joining the registry at the meter-day grain moves a 24th of the rows a
    per-reading join would.
    """
    plans = meter_plans_for_join(meters, tariffs)
    return (daily.join(plans, "meter_id")
            .withColumn("_usage_charge", usage_charge_of())
            .withColumn("_daily_charge", F.col("daily_rate")))


def _kwh_out(prefix: str = "") -> list[F.Column]:
    cols = [F.col(f"{prefix}{m}").cast(KWH).alias(m) for m in ["usage_kwh"] + [f"{b}_kwh" for b in BANDS]]
    weekday = (F.col(f"{prefix}peak_kwh") + F.col(f"{prefix}off_peak_kwh")).cast(KWH).alias("weekday_kwh")
    return cols + [weekday]


def _charges_out() -> list[F.Column]:
    return [F.col("_usage_charge").cast("double").alias("usage_charge"),
            F.col("_daily_charge").cast("double").alias("daily_charge"),
            (F.col("_usage_charge") + F.col("_daily_charge")).cast("double").alias("total_charge")]


def daily_totals(priced: DataFrame) -> DataFrame:
    """One row per meter and local date with priced readings; the daily rate charged once."""
    return priced.select(
        "meter_id", "local_date",
        F.year("local_date").alias("year"), F.month("local_date").alias("month"),
        F.dayofmonth("local_date").alias("day"), "plan_id", "n_readings",
        *_kwh_out(), *_charges_out())


def monthly_sums(priced: DataFrame) -> DataFrame:
    """Exact sums of the priced meter-days per meter and local month, with ``days``."""
    return (priced.groupBy("meter_id", F.year("local_date").alias("year"),
                           F.month("local_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 *[F.sum(m).cast(KWH).alias(m) for m in ["usage_kwh"] + [f"{b}_kwh" for b in BANDS]],
                 F.sum("_usage_charge").alias("_usage_charge"),
                 F.sum("_daily_charge").alias("_daily_charge")))


def monthly_totals(priced: DataFrame) -> DataFrame:
    """The nine measures per meter and month, and ``days`` with data."""
    sums = monthly_sums(priced)
    return sums.select("meter_id", "year", "month", "days", *_kwh_out(), *_charges_out())


def share_columns() -> dict[str, F.Column]:
    """Band shares in percent of usage; null when usage is zero."""
    usage = F.col("usage_kwh").cast("double")
    return {share: F.when(usage != 0, F.lit(100.0) * F.col(src).cast("double") / usage)
            for share, src in SHARE_SOURCES.items()}


def band_shares(monthly: DataFrame) -> DataFrame:
    """Share of each month's usage in night, weekend, weekday, off-peak and peak hours."""
    return monthly.select("meter_id", "year", "month",
                          *[col.alias(name) for name, col in share_columns().items()])


def _monthly_long(monthly: DataFrame) -> DataFrame:
    """``(meter_id, year, month, metric, value)`` for the 15 monthly metrics."""
    wide = monthly.withColumns(share_columns())
    values = wide.select("meter_id", "year", "month",
                         *[F.col(m).cast("double").alias(m) for m in MONTH_METRICS])
    return values.unpivot(["meter_id", "year", "month"], MONTH_METRICS, "metric", "value")


def monthly_average(monthly: DataFrame) -> DataFrame:
    """Unweighted mean over a meter's months of each metric; nulls skipped."""
    return (_monthly_long(monthly).groupBy("meter_id", "metric")
            .agg(F.avg("value").alias("avg")))


def monthly_report(monthly: DataFrame) -> DataFrame:
    """The monthly report in long form: ``(meter_id, metric, label, value)``.

    Labels are ``yyyy-MM`` for each month the meter has and ``avg`` for the
    unweighted mean.  Pivot ``label`` to get the printed table.
    """
    long = _monthly_long(monthly)
    label = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    months = long.select("meter_id", "metric", label.alias("label"), "value")
    avgs = (long.groupBy("meter_id", "metric").agg(F.avg("value").alias("value"))
            .select("meter_id", "metric", F.lit("avg").alias("label"), "value"))
    return months.unionByName(avgs)


def pivot_monthly_report(report: DataFrame) -> DataFrame:
    """One row per meter and metric, one column per month label plus ``avg``."""
    return report.groupBy("meter_id", "metric").pivot("label").agg(F.first("value"))


def account_monthly_totals(valid: DataFrame, meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Monthly usage and charges per account, from each reading's own account.

    Readings are first summed per account, meter and day, so a large account
    reaches the final aggregation as one partial row per task, not as its
    readings.  A meter-day's daily rate is shared among accounts in
    proportion to their readings that day (normally one account holds all).
    """
    banded = valid.select("account_id", "meter_id",
                          F.col("local_ts").cast("date").alias("local_date"),
                          band_of(F.col("local_ts")).alias("band"), "usage_kwh")
    per_day = (banded.groupBy("account_id", "meter_id", "local_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("usage_kwh").cast(KWH).alias("usage_kwh"),
                    *_band_sums(F.col("usage_kwh"), F.col("band"))))
    plans = meter_plans_for_join(meters, tariffs)
    day_w = Window.partitionBy("meter_id", "local_date")
    priced = (per_day.join(plans, "meter_id")
              .withColumn("_usage_charge", usage_charge_of())
              .withColumn("_daily_charge",
                          F.col("daily_rate") * F.col("n") / F.sum("n").over(day_w)))
    per_meter = (priced.groupBy("account_id", "meter_id", F.year("local_date").alias("year"),
                                F.month("local_date").alias("month"))
                 .agg(F.sum("usage_kwh").alias("usage_kwh"),
                      F.sum("_usage_charge").alias("_usage_charge"),
                      F.sum(F.col("_daily_charge").cast("double")).alias("_daily_charge")))
    return (per_meter.groupBy("account_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("meters"),
                 F.sum("usage_kwh").cast(KWH).alias("usage_kwh"),
                 F.sum("_usage_charge").cast("double").alias("usage_charge"),
                 F.sum("_daily_charge").alias("daily_charge"))
            .withColumn("total_charge", F.col("usage_charge") + F.col("daily_charge")))


def hourly_load_profile(valid: DataFrame) -> DataFrame:
    """Mean kWh by local hour of day, weekdays and weekends apart, per meter."""
    local_ts = F.col("local_ts")
    kind = F.when(F.weekday(local_ts.cast("date")) >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))
    return (valid.groupBy("meter_id", kind.alias("day_kind"), F.hour(local_ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("usage_kwh").alias("_kwh"))
            .select("meter_id", "day_kind", "hour", "n_readings",
                    (F.col("_kwh").cast("double") / F.col("n_readings")).alias("mean_kwh")))


# Accuracy of the percentile sketch: rank error at most 1/10000 of the group.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_usage_percentiles(valid: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of hourly kWh per meter and month.

    Each task builds mergeable quantile sketches, so a meter with any number
    of readings never lands in one task whole.
    """
    local_date = F.col("local_ts").cast("date")
    q = F.percentile_approx("usage_kwh", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (valid.groupBy("meter_id", F.year(local_date).alias("year"),
                          F.month(local_date).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
            .select("meter_id", "year", "month", "n_readings",
                    F.col("_q")[0].cast("double").alias("p50_kwh"),
                    F.col("_q")[1].cast("double").alias("p95_kwh")))


def approx_active_meters(valid: DataFrame) -> DataFrame:
    """Approximate count of distinct meters with valid readings per local date (HyperLogLog++)."""
    return (valid.groupBy(F.col("local_ts").cast("date").alias("local_date"))
            .agg(F.approx_count_distinct("meter_id", DISTINCT_RSD).alias("meters_est")))


def band_hour_counts(daily: DataFrame) -> DataFrame:
    """Readings per band for each meter-day, to check the band calendar."""
    return daily.select("meter_id", "local_date", "n_readings",
                        *[F.col(f"n_{b}").cast("bigint").alias(f"n_{b}") for b in BANDS])
