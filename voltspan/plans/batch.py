"""The engine's end-to-end batch jobs.

Each job reads the raw tables, materializes the classified export rows once
as a Parquet table (which cuts lineage, so later outputs re-read those rows
instead of re-parsing the exports) and writes its outputs under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.operators import billing as bl
from voltspan.operators import downloads as dl
from voltspan.operators import pricing as pr
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.plans import reports
from voltspan.session import materialize, scratch_path
from voltspan.sources import exports as ex
from voltspan.sources import listing as ls
from voltspan.sources import portal as po
from voltspan.sources.tables import read_table


def _parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def land_classified_rows(spark: SparkSession, raw: DataFrame, out_dir: str,
                         zone: str = ZONE) -> tuple[DataFrame, DataFrame]:
    """Parse the current export rows once and write them, split into readings and quarantine.

    Returns the valid readings and the rejected rows, both read back from
    the written table (partitions ``status=valid`` and ``status=rejected``).
    """
    classified = rd.classified_rows(ex.current_export_rows(raw), zone)
    path = f"{out_dir}/export_rows"
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    (classified.withColumn("status", status)
     .write.mode("overwrite").partitionBy("status").parquet(path))
    landed = spark.read.parquet(path)
    readings = landed.where(F.col("status") == "valid").drop("status")
    quarantine = (landed.where(F.col("status") == "rejected")
                  .select("meter_id", "source_file", "row_no", "date", "usage", "reason"))
    return readings, quarantine


def report_on_exports(spark: SparkSession, raw: DataFrame, meters: DataFrame, tariffs: DataFrame,
                      out: str, zone: str = ZONE) -> None:
    """Parse export rows, quarantine, price, check gaps and duplicates, roll up and write.

    Writes under ``out``: ``export_rows`` (classified rows), ``quarantine``,
    ``tariff_checks``, ``unpriced_meters``, ``missing_hours``,
    ``duplicate_readings``, ``daily_totals`` and ``monthly_report`` as
    Parquet, plus the CSV reports ``hourly``, ``daily`` and ``monthly``.
    Earlier output there is replaced.
    """
    valid, quarantine = land_classified_rows(spark, raw, out, zone)
    _parquet(quarantine, f"{out}/quarantine")
    _parquet(pr.validate_tariffs(tariffs), f"{out}/tariff_checks")
    _parquet(pr.unpriced_meters(meters, tariffs), f"{out}/unpriced_meters")
    _parquet(qa.missing_hours(valid, zone), f"{out}/missing_hours")
    repeated = materialize(spark, qa.repeated_days(valid), "repeated-days")
    _parquet(qa.duplicate_readings(valid, repeated), f"{out}/duplicate_readings")
    priced = materialize(spark, ru.priced_days(ru.daily_usage(valid), meters, tariffs),
                         "priced-meter-days")
    _parquet(ru.daily_totals(priced), f"{out}/daily_totals")
    _parquet(ru.monthly_report(ru.monthly_totals(priced)), f"{out}/monthly_report")
    hourly = reports.priced_hourly_spine(valid, meters, tariffs, zone, priced)
    reports.write_reports(spark, hourly, spark.read.parquet(f"{out}/daily_totals"),
                          spark.read.parquet(f"{out}/monthly_report"), f"{out}/reports")


def exports_to_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       zone: str = ZONE) -> DataFrame:
    """:func:`report_on_exports` over the ``usage_exports`` table; returns the written daily totals."""
    out = (out_dir or scratch_path(spark, "exports-to-reports")).rstrip("/")
    report_on_exports(spark, read_table(spark, data_dir, "usage_exports"),
                      read_table(spark, data_dir, "meters"),
                      read_table(spark, data_dir, "tariff_plans"), out, zone)
    return spark.read.parquet(f"{out}/daily_totals")


def csv_folder_to_reports(spark: SparkSession, export_root: str, meters: DataFrame,
                          tariffs: DataFrame, out_dir: str | None = None, names: str = "*.csv",
                          zone: str = ZONE) -> DataFrame:
    """:func:`report_on_exports` over a folder of downloaded CSV files; returns the monthly report."""
    out = (out_dir or scratch_path(spark, "folder-to-reports")).rstrip("/")
    report_on_exports(spark, ex.read_export_folder(spark, export_root, names), meters, tariffs, out, zone)
    return spark.read.parquet(f"{out}/monthly_report")


def meter_lifecycle_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             zone: str = ZONE) -> DataFrame:
    """How many of each meter's days in service have data.

    Writes the days without any to ``missing_days`` under ``out_dir``, as date
    ranges to fetch.
    """
    out = (out_dir or scratch_path(spark, "lifecycle-coverage")).rstrip("/")
    manifest = ls.export_manifest(read_table(spark, data_dir, "download_listing"))
    current = ex.current_export_rows(read_table(spark, data_dir, "usage_exports"))
    valid = rd.valid_readings(rd.classified_rows(current, zone))
    held = materialize(spark, dl.held_days(manifest, valid), "held-days")
    spans = dl.service_spans(read_table(spark, data_dir, "meters"), held)
    _parquet(dl.missing_day_ranges(spans, held), f"{out}/missing_days")
    return dl.lifecycle_coverage(spans, held)


BILLING_REPORT_COLUMNS = ["meter_id", "period_id", "first_day", "last_day", "plan_id",
                          "days_in_period", "days_complete", "days_remaining", "usage_kwh",
                          "total_charge", "avg_daily_charge", "projected_charge",
                          "estimated_bill", "projected_kwh"]


def billing_period_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          zone: str = ZONE) -> DataFrame:
    """The billing job: every period's usage so far, day counts, projection and estimated bill.

    Writes ``export_rows``, ``quarantine``, ``tariff_checks`` and the full
    ``statement`` under ``out_dir``; returns the report columns of the
    written statement.
    """
    out = (out_dir or scratch_path(spark, "billing-period-report")).rstrip("/")
    meters = read_table(spark, data_dir, "meters")
    tariffs = read_table(spark, data_dir, "tariff_plans")
    periods = read_table(spark, data_dir, "billing_periods")
    valid, quarantine = land_classified_rows(
        spark, read_table(spark, data_dir, "usage_exports"), out, zone)
    _parquet(quarantine, f"{out}/quarantine")
    _parquet(pr.validate_tariffs(tariffs), f"{out}/tariff_checks")
    daily = materialize(spark, ru.daily_usage(valid), "meter-days")
    statement = bl.period_statement(daily, periods, meters, tariffs, zone)
    _parquet(bl.bill_statement(statement), f"{out}/statement")
    return spark.read.parquet(f"{out}/statement").select(*BILLING_REPORT_COLUMNS)


def download_planning(spark: SparkSession, data_dir: str, as_of, lookback_days: int = 365,
                      out_dir: str | None = None) -> DataFrame:
    """The download planner: manifest, high-water marks, available days and the fetch plan.

    Odd file names are skipped.  Writes ``fetch_plan`` (with each meter's
    mark) under ``out_dir`` and returns it read back.
    """
    out = (out_dir or scratch_path(spark, "download-planning")).rstrip("/")
    meters = read_table(spark, data_dir, "meters")
    manifest = ls.export_manifest(read_table(spark, data_dir, "download_listing"))
    available = po.available_days(read_table(spark, data_dir, "portal_days"))
    marks = dl.high_water_mark(meters, manifest, as_of, lookback_days)
    plan = dl.fetch_plan(marks, available, manifest, as_of)
    _parquet(plan.join(marks.select("meter_id", "mark"), "meter_id"), f"{out}/fetch_plan")
    return spark.read.parquet(f"{out}/fetch_plan").select("meter_id", "day", "mark")
