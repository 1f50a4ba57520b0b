"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``usage_exports``, ``meters``, ``tariff_plans``, ``billing_periods``,
``download_listing``, ``portal_days``, ``events``, one Parquet table each)
and returns the job's result over the whole input.  Jobs that need an
intermediate table more than once write it under the shared work folder when
they are called, so the exports are parsed once; the rest is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltspan import ZONE
from voltspan.operators import bill_checks as bc
from voltspan.operators import billing as bl
from voltspan.operators import downloads as dl
from voltspan.operators import gap_estimates as ge
from voltspan.operators import high_usage as hu
from voltspan.operators import landing_status as lst
from voltspan.operators import load_shapes as lsh
from voltspan.operators import pricing as pr
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.operators import tariff_choice as tc
from voltspan.operators import usage_percentiles as up
from voltspan.plans import events as ev
from voltspan.session import materialize
from voltspan.sources import exports as ex
from voltspan.sources import listing as ls
from voltspan.sources import portal as po
from voltspan.sources.tables import read_table

# Parameters of the download planning jobs.
AS_OF = "2025-07-01"
LOOKBACK_DAYS = 365
SINCE = "2024-06-01"


# -- shared inputs ---------------------------------------------------------

def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.current_export_rows(read_table(spark, data_dir, "usage_exports"))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.classified_rows(current_rows(spark, data_dir), ZONE)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.valid_readings(classified(spark, data_dir))


def valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings, written once for jobs that read them several times."""
    readings = valid(spark, data_dir).select("meter_id", "source_file", "row_no", "ts_utc",
                                             "local_ts", "usage_kwh")
    return materialize(spark, readings, "readings")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.daily_usage(valid(spark, data_dir))


def meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meters")


def tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff_plans")


def periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_periods")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.export_manifest(read_table(spark, data_dir, "download_listing"))


def available(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.available_days(read_table(spark, data_dir, "portal_days"))


def priced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.priced_days(daily(spark, data_dir), meters(spark, data_dir),
                          tariffs(spark, data_dir))


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meter-day table, written once for jobs that read it several times."""
    return materialize(spark, daily(spark, data_dir), "meter-days")


def statement(spark: SparkSession, data_dir: str, calendar: bool = False) -> DataFrame:
    return bl.period_statement(daily_table(spark, data_dir), periods(spark, data_dir),
                               meters(spark, data_dir), tariffs(spark, data_dir), ZONE, calendar)


def compared(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.compare_tariffs(daily_table(spark, data_dir), periods(spark, data_dir),
                              tariffs(spark, data_dir), ZONE)


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.monthly_totals(priced_days(spark, data_dir))


# -- exports and readings --------------------------------------------------

def scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(spark, data_dir).select(
        "account_id", "meter_id", "source_file", "row_no", "date", "usage", "landed_at")


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.normalize_times(current_rows(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "date", "local_ts")


def normalize_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.normalize_usage(current_rows(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "usage", "usage_kwh")


def localize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.localize_readings(current_rows(spark, data_dir), ZONE)


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.parse_readings(current_rows(spark, data_dir), ZONE)


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, rd.reject_bad_rows(current_rows(spark, data_dir), ZONE), "quarantine")


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest(spark, data_dir)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.calendar_parts(valid(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "local_ts", "local_date", "year", "month", "day",
        "day_of_year", "weekday", "hour")


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.order_readings(valid_table(spark, data_dir)).select(
        "meter_id", "ts_utc", "local_ts", "source_file", "row_no", "usage_kwh")


# -- bands and prices ------------------------------------------------------

def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.classify_bands(valid(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "local_ts", "night", "weekend", "peak",
        "off_peak", "band")


def tariff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.tariff_rates(tariffs(spark, data_dir))


def validate_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.validate_tariffs(tariffs(spark, data_dir))


def unpriced_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.unpriced_meters(meters(spark, data_dir), tariffs(spark, data_dir))


def split_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.split_usage(valid(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "usage_kwh", "night_kwh", "weekend_kwh",
        "peak_kwh", "off_peak_kwh", "weekday_kwh")


def assign_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.assign_rates(valid(spark, data_dir), meters(spark, data_dir),
                           tariffs(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "plan_id", "band", "rate")


def allocate_daily_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = pr.assign_rates(valid(spark, data_dir), meters(spark, data_dir),
                            tariffs(spark, data_dir))
    return pr.allocate_daily_charge(rated).select(
        "meter_id", "source_file", "row_no", "local_date", "daily_charge")


def price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_readings(valid(spark, data_dir), meters(spark, data_dir),
                             tariffs(spark, data_dir)).select(
        "meter_id", "source_file", "row_no", "ts_utc", "local_ts", "plan_id", "band", "rate",
        "usage_kwh", "night_kwh", "weekend_kwh", "peak_kwh", "off_peak_kwh", "weekday_kwh",
        "usage_charge", "daily_charge", "total_charge")


# -- quality ---------------------------------------------------------------

def hour_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.hour_spine(valid(spark, data_dir), ZONE)


def align_to_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.align_to_spine(valid_table(spark, data_dir), ZONE)


def gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ge.gap_estimates(valid_table(spark, data_dir), ZONE)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.missing_hours(valid(spark, data_dir), ZONE)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.duplicate_readings(valid(spark, data_dir))


def irregular_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.irregular_days(daily(spark, data_dir))


def reexported_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.reexported_days(valid(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_landings(valid(spark, data_dir), ZONE)


def orphan_meter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Registered meters are left out first, so that only orphans are sorted by file.
    registry = meters(spark, data_dir)
    orphans = qa.unregistered(read_table(spark, data_dir, "usage_exports"), registry)
    return qa.orphan_meter_rows(ex.current_export_rows(orphans), registry)


def meter_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.meter_quality_summary(classified(spark, data_dir))


def period_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    days = materialize(spark, qa.day_quality(valid(spark, data_dir)), "day-quality")
    return qa.period_quality(days, periods(spark, data_dir), ZONE)


def band_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.band_hour_counts(daily(spark, data_dir))


# -- roll-ups --------------------------------------------------------------

def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.daily_totals(priced_days(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly(spark, data_dir)


def band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.band_shares(monthly(spark, data_dir))


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.monthly_average(monthly(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.monthly_report(monthly(spark, data_dir))


def account_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.account_monthly_totals(valid(spark, data_dir), meters(spark, data_dir),
                                     tariffs(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.hourly_load_profile(valid(spark, data_dir))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.approx_usage_percentiles(valid(spark, data_dir))


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.approx_active_meters(valid(spark, data_dir))


def load_shape_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    shapes = materialize(spark, lsh.load_shapes(ru.hourly_load_profile(valid(spark, data_dir))), "load-shapes")
    groups, centres = lsh.load_shape_groups(shapes)
    materialize(spark, centres, "load-shape-centres")
    return groups


def high_usage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = materialize(spark, hu.hourly_peaks(valid(spark, data_dir)), "hourly-peaks")
    return hu.high_usage_runs(hours)


def account_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = up.monthly_usage_summaries(valid(spark, data_dir))
    return up.yearly_usage_percentiles(materialize(spark, summaries, "monthly-usage-summaries"))


# -- billing periods -------------------------------------------------------

def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_bounds(periods(spark, data_dir), ZONE)


def period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_readings(valid_table(spark, data_dir), periods(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_totals(statement(spark, data_dir))


def period_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_progress(daily(spark, data_dir), periods(spark, data_dir), ZONE)


def period_progress_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_progress(daily(spark, data_dir), periods(spark, data_dir), ZONE,
                              calendar=True)


def period_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_daily_average(statement(spark, data_dir))


def project_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.project_bill(statement(spark, data_dir))


def period_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.period_band_shares(statement(spark, data_dir))


def bill_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.bill_statement(statement(spark, data_dir))


def account_period_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.account_period_bills(statement(spark, data_dir), meters(spark, data_dir))


def bill_statement_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.bill_statement(statement(spark, data_dir, calendar=True))


def bill_projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    days = daily_table(spark, data_dir)
    m, t = meters(spark, data_dir), tariffs(spark, data_dir)
    bills = bl.period_statement(days, periods(spark, data_dir), m, t, ZONE)
    return bc.bill_projection_accuracy(bills, days, m, t)


def duplicate_billing_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    repeated = materialize(spark, bc.repeated_usage_days(valid(spark, data_dir)), "repeated-usage")
    return bc.duplicate_billing_refunds(repeated, periods(spark, data_dir), meters(spark, data_dir),
                                        tariffs(spark, data_dir))


def free_power_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = materialize(spark, bc.usage_by_hour_of_day(valid(spark, data_dir)), "usage-by-hour")
    return bc.free_power_offer(hourly, periods(spark, data_dir), meters(spark, data_dir),
                               tariffs(spark, data_dir))


# -- tariff comparison -----------------------------------------------------

def compare_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return compared(spark, data_dir)


def cheapest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.cheapest_plan(compared(spark, data_dir))


def plan_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = materialize(spark, compared(spark, data_dir), "compared-tariffs")
    return tc.plan_switch_savings(comp, tc.cheapest_plan(comp), meters(spark, data_dir),
                                  tariffs(spark, data_dir))


def annual_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.rank_plans(compared(spark, data_dir), "YR")


def tariff_change_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.tariff_change_savings(daily(spark, data_dir), meters(spark, data_dir),
                                    tariffs(spark, data_dir))


# -- download planning -----------------------------------------------------

def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.high_water_mark(meters(spark, data_dir), manifest(spark, data_dir), AS_OF,
                              LOOKBACK_DAYS)


def available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return available(spark, data_dir)


def new_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.new_export_days(available(spark, data_dir), manifest(spark, data_dir))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = high_water_mark(spark, data_dir)
    return dl.fetch_plan(marks, available(spark, data_dir), manifest(spark, data_dir), AS_OF)


def fetch_plan_since(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = dl.since_marks(meters(spark, data_dir), SINCE)
    return dl.fetch_plan(marks, available(spark, data_dir), manifest(spark, data_dir), AS_OF)


def portal_status_at_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return lst.portal_status_at_landing(lst.landed_files(classified(spark, data_dir)),
                                        read_table(spark, data_dir, "portal_days"))


# -- events ----------------------------------------------------------------

def events_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.events_hourly_readings(read_table(spark, data_dir, "events"))


def events_monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = ev.events_hourly_readings(read_table(spark, data_dir, "events"))
    return ev.events_monthly_bill(readings)


# -- end-to-end jobs -------------------------------------------------------

def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltspan.plans import reports
    from voltspan.session import scratch_path
    v = valid_table(spark, data_dir)
    m, t = meters(spark, data_dir), tariffs(spark, data_dir)
    priced = materialize(spark, ru.priced_days(ru.daily_usage(v), m, t), "priced-meter-days")
    hourly = reports.priced_hourly_spine(v, m, t, ZONE, priced)
    return reports.write_reports(spark, hourly, ru.daily_totals(priced),
                                 ru.monthly_report(ru.monthly_totals(priced)),
                                 scratch_path(spark, "reports"))


def exports_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltspan.plans import batch
    return batch.exports_to_reports(spark, data_dir)


def billing_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltspan.plans import batch
    return batch.billing_period_report(spark, data_dir)


def download_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltspan.plans import batch
    return batch.download_planning(spark, data_dir, AS_OF, LOOKBACK_DAYS)


def meter_lifecycle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from voltspan.plans import batch
    return batch.meter_lifecycle_coverage(spark, data_dir)
