"""Billing periods: bounds, readings in period, totals, day counts, projections.

A period runs from local 00:00 on its first day to local 23:00 on its last,
both hours included, so a reading lies in a period exactly when its local
date does.  Periods are therefore joined to readings on
``(meter_id, local_date)`` after expanding each period into its days, clipped
to the meter's data: an equi-join without a per-meter range scan, and the
expansion never exceeds the days that have data.

Totals are built from band sums per period, priced once per period:
``usage_charge = sum over bands of rate * kWh`` and ``daily_charge = days
with data * daily_rate`` are exact decimals, equal to summing the priced
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.functions.localtime import local_day_start_utc, local_hour_utc, utc_to_wall
from voltspan.operators.pricing import meter_plans_for_join
from voltspan.operators.rollups import share_columns, usage_charge_of
from voltspan.schemas import BANDS, KWH, PERIOD_KEY, SHARES

_DAY_HOURS = 24


def valid_periods(periods: DataFrame) -> DataFrame:
    """Distinct period rows with ``first_day`` not after ``last_day``."""
    return (periods.select(*PERIOD_KEY).where(F.col("first_day") <= F.col("last_day"))
            .dropDuplicates(PERIOD_KEY))


def period_bounds(periods: DataFrame, zone: str = ZONE) -> DataFrame:
    """Valid periods with inclusive UTC bounds: local 00:00 first day, local 23:00 last day."""
    return valid_periods(periods).select(
        *PERIOD_KEY,
        local_day_start_utc(F.col("first_day"), zone).alias("start_utc"),
        local_hour_utc(F.col("last_day"), 23, zone).alias("end_utc"))


def series_spans(valid: DataFrame) -> DataFrame:
    """Per meter: first and last instant and first and last local date of its valid readings."""
    return valid.groupBy("meter_id").agg(
        F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"),
        F.min(F.col("local_ts").cast("date")).alias("first_date"),
        F.max(F.col("local_ts").cast("date")).alias("last_date"))


def spans_from_daily(daily: DataFrame) -> DataFrame:
    """:func:`series_spans` from the meter-day table (it carries each day's first and last instant)."""
    return daily.groupBy("meter_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.min("local_date").alias("first_date"), F.max("local_date").alias("last_date"))


def period_days(periods: DataFrame, spans: DataFrame) -> DataFrame:
    """``(period key, local_date)`` for each day of a valid period on which its meter may have data."""
    lo = F.greatest(F.col("first_day"), F.col("first_date"))
    hi = F.least(F.col("last_day"), F.col("last_date"))
    return (valid_periods(periods).join(spans.select("meter_id", "first_date", "last_date"),
                                        "meter_id")
            .where(lo <= hi)
            .select(*PERIOD_KEY, F.explode(F.sequence(lo, hi)).alias("local_date")))


def period_readings(valid: DataFrame, periods: DataFrame) -> DataFrame:
    """Each valid reading once per valid period of its meter that contains it."""
    days = period_days(periods, series_spans(valid))
    dated = valid.withColumn("local_date", F.col("local_ts").cast("date"))
    return (dated.join(days, ["meter_id", "local_date"])
            .select(*PERIOD_KEY, "source_file", "row_no", "ts_utc", "usage_kwh"))


def period_usage(daily: DataFrame, spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Per valid period: readings, days with data and kWh in total and per band.

    Periods without readings get zeros.  The meter-day table is already
    hashed on ``(meter_id, local_date)``, so only the period days move.
    """
    days = period_days(periods, spans)
    sums = (days.join(daily, ["meter_id", "local_date"])
            .groupBy(*PERIOD_KEY)
            .agg(F.sum("n_readings").alias("n_readings"),
                 F.count(F.lit(1)).alias("days_with_data"),
                 F.sum("usage_kwh").cast(KWH).alias("usage_kwh"),
                 *[F.sum(f"{b}_kwh").cast(KWH).alias(f"{b}_kwh") for b in BANDS]))
    zero = F.lit(0).cast(KWH)
    return (valid_periods(periods).join(sums, PERIOD_KEY, "left")
            .select(*PERIOD_KEY,
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    F.coalesce("days_with_data", F.lit(0)).cast("bigint").alias("days_with_data"),
                    *[F.coalesce(c, zero).alias(c)
                      for c in ["usage_kwh"] + [f"{b}_kwh" for b in BANDS]]))


def _progress(bounds: DataFrame, spans: DataFrame, zone: str, calendar: bool) -> DataFrame:
    s, e = F.col("start_utc"), F.col("end_utc")
    first = F.greatest(s, F.col("first_ts"))
    last = F.least(e, F.col("last_ts"))
    has_data = F.col("first_ts").isNotNull() & (last >= first)
    if calendar:
        days_in = F.datediff(F.col("last_day"), F.col("first_day")) + 1
        d_lo = utc_to_wall(first, zone).cast("date")
        last_wall = utc_to_wall(last, zone)
        d_hi = F.when(F.hour(last_wall) >= 23, last_wall.cast("date")) \
            .otherwise(F.date_sub(last_wall.cast("date"), 1))
        complete = F.greatest(F.datediff(d_hi, d_lo) + 1, F.lit(0))
    else:
        days_in = F.floor((F.timestamp_diff("HOUR", s, e) + 1) / _DAY_HOURS)
        complete = F.floor((F.timestamp_diff("HOUR", first, last) + 1) / _DAY_HOURS)
    complete = F.when(has_data, complete).otherwise(F.lit(0))
    out = bounds.join(spans.select("meter_id", "first_ts", "last_ts"), "meter_id", "left")
    out = out.withColumns({"days_in_period": days_in.cast("int"),
                           "days_complete": complete.cast("int")})
    return out.withColumn(
        "days_remaining",
        F.greatest(F.col("days_in_period") - F.col("days_complete"), F.lit(0)).cast("int"))


def period_progress(daily: DataFrame, periods: DataFrame, zone: str = ZONE,
                    calendar: bool = False) -> DataFrame:
    """Days in, complete and remaining per valid period.

    By default days are elapsed 24-hour blocks between the period bounds and
    the meter's whole series; ``calendar=True`` counts local dates instead.
    ``daily`` is the meter-day table of :func:`voltspan.operators.rollups.daily_usage`.
    """
    prog = _progress(period_bounds(periods, zone), spans_from_daily(daily), zone, calendar)
    return prog.select(*PERIOD_KEY, "days_in_period", "days_complete", "days_remaining")


def projections(total: F.Column, usage: F.Column, days: F.Column, remaining: F.Column,
                discount: F.Column) -> dict[str, F.Column]:
    """Daily means and the bill projected over the remaining days, discount applied once.

    All are null when the period has no days with data.
    """
    has = days > 0
    total_d, usage_d, days_d = total.cast("double"), usage.cast("double"), days.cast("double")
    avg_charge = F.when(has, total_d / days_d)
    avg_kwh = F.when(has, usage_d / days_d)
    projected = total_d + avg_charge * remaining
    return {
        "avg_daily_charge": avg_charge,
        "avg_daily_kwh": avg_kwh,
        "projected_charge": projected,
        "estimated_bill": projected * (F.lit(1.0) - discount.cast("double")),
        "projected_kwh": usage_d + avg_kwh * remaining,
    }


STATEMENT_COLUMNS = (
    PERIOD_KEY + ["plan_id", "start_utc", "end_utc", "days_in_period", "days_complete",
                  "days_remaining"] + SHARES +
    ["usage_kwh", "night_kwh", "weekend_kwh", "peak_kwh", "off_peak_kwh", "weekday_kwh",
     "usage_charge", "daily_charge", "total_charge", "avg_daily_charge", "avg_daily_kwh",
     "projected_charge", "estimated_bill", "projected_kwh"])


def period_statement(daily: DataFrame, periods: DataFrame, meters: DataFrame,
                     tariffs: DataFrame, zone: str = ZONE, calendar: bool = False) -> DataFrame:
    """Everything the billing statement shows, per valid period of a meter with a valid plan.

    ``calendar`` selects how days are counted, as in :func:`period_progress`.
    Adds ``n_readings``, ``days_with_data`` and ``discount`` to
    :data:`STATEMENT_COLUMNS`.
    """
    spans = spans_from_daily(daily)
    usage = period_usage(daily, spans, periods)
    plans = meter_plans_for_join(meters, tariffs)
    prog = _progress(period_bounds(periods, zone), spans, zone, calendar)
    priced = usage.join(plans, "meter_id").withColumns({
        "_usage_charge": usage_charge_of(),
        "_daily_charge": F.col("days_with_data") * F.col("daily_rate")})
    total = F.col("_usage_charge") + F.col("_daily_charge")
    joined = priced.join(prog.select(*PERIOD_KEY, "start_utc", "end_utc", "days_in_period",
                                     "days_complete", "days_remaining"), PERIOD_KEY)
    shaped = joined.withColumns({
        **{c: F.col(c).cast(KWH) for c in ["usage_kwh"] + [f"{b}_kwh" for b in BANDS]},
        "weekday_kwh": (F.col("peak_kwh") + F.col("off_peak_kwh")).cast(KWH),
        "usage_charge": F.col("_usage_charge").cast("double"),
        "daily_charge": F.col("_daily_charge").cast("double"),
        "total_charge": total.cast("double"),
        **projections(total, F.col("usage_kwh"), F.col("days_with_data"),
                      F.col("days_remaining"), F.col("discount")),
    })
    shaped = shaped.withColumns(share_columns())
    return shaped.select(*STATEMENT_COLUMNS, "n_readings", "days_with_data", "discount")


def period_totals(statement: DataFrame) -> DataFrame:
    """Sums of the nine measures and ``n_readings`` per period, zeros when it has no readings."""
    return statement.select(*PERIOD_KEY, "plan_id", "n_readings", "usage_kwh", "night_kwh",
                            "weekend_kwh", "peak_kwh", "off_peak_kwh", "weekday_kwh",
                            "usage_charge", "daily_charge", "total_charge")


def period_daily_average(statement: DataFrame) -> DataFrame:
    """Mean daily charge and usage over the period's dates with data (null without data)."""
    return statement.select(*PERIOD_KEY, "days_with_data", "avg_daily_charge", "avg_daily_kwh")


def project_bill(statement: DataFrame) -> DataFrame:
    """Charges and usage projected over the remaining days; the plan discount applied once."""
    return statement.select(*PERIOD_KEY, "plan_id", "days_remaining", "projected_charge",
                            "estimated_bill", "projected_kwh")


def period_band_shares(statement: DataFrame) -> DataFrame:
    """Share of each period's usage per band, null when usage is zero."""
    return statement.select(*PERIOD_KEY, *SHARES)


def bill_statement(statement: DataFrame) -> DataFrame:
    """The printed billing-period statement as a table, nothing rounded."""
    return statement.select(*STATEMENT_COLUMNS)


def account_period_bills(statement: DataFrame, meters: DataFrame) -> DataFrame:
    """Estimated bills of each account's meters summed per period id.

    Each meter's rows are first reduced to one per period id, so a very large
    account reaches the final aggregation as partial sums.
    """
    bills = statement.select("meter_id", "period_id", "estimated_bill", "projected_kwh")
    owners = meters.select("meter_id", "account_id")
    per_meter = (bills.join(owners, "meter_id")
                 .groupBy("account_id", "period_id", "meter_id")
                 .agg(F.count("estimated_bill").alias("_billed"),
                      F.sum("estimated_bill").alias("_bill"),
                      F.sum("projected_kwh").alias("_kwh")))
    return (per_meter.groupBy("account_id", "period_id")
            .agg(F.count(F.lit(1)).alias("meters"),
                 F.count_if(F.col("_billed") > 0).alias("billed_meters"),
                 F.sum("_bill").alias("estimated_bill"),
                 F.sum("_kwh").alias("projected_kwh")))
