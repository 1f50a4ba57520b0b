"""Refunds, offers, replayed estimates, lifecycle coverage and odd years on small made-up series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import billing as bl
from voltspan.operators import downloads as dl
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.sources.exports import current_export_rows, read_export_folder

PERIOD = "meter_id bigint, period_id string, first_day date, last_day date"


def _valid(spark, readings):
    return rd.valid_readings(rd.classified_rows(current_export_rows(fx.export_rows(spark, readings))))


@pytest.mark.parametrize("calendar,days", [(False, (2, 2, 0)), (True, (3, 3, 0))])
def test_statement_counts_blocks_or_dates_over_spring_clock_change(spark, calendar, days):
    hours = [(w, 1) for d in fx.days(dt.date(2024, 9, 28), dt.date(2024, 9, 30)) for w in fx.hourly(d)
             if (w.month, w.day, w.hour) != (9, 29, 2)]
    periods = spark.createDataFrame([(1, "a", dt.date(2024, 9, 28), dt.date(2024, 9, 30))], PERIOD)
    row = bl.period_statement(ru.daily_usage(_valid(spark, hours)), periods,
                              fx.meters(spark, {1: "default"}), fx.tariffs(spark, ["default"]),
                              calendar=calendar).first()
    assert (row.days_in_period, row.days_complete, row.days_remaining) == days


def test_coverage_and_missing_ranges(spark):
    day = lambda n: dt.date(2024, 1, n)
    meters = spark.createDataFrame([(1, day(1), day(11)), (2, None, None), (3, day(9), day(2))],
                                   "meter_id bigint, installed_on date, removed_on date")
    held = spark.createDataFrame([(1, day(3)), (1, day(4)), (1, day(8)), (1, day(20))], "meter_id bigint, day date")
    spans = dl.service_spans(meters, held)
    rows = {r.meter_id: tuple(r)[3:] for r in dl.lifecycle_coverage(spans, held).collect()}
    assert rows == {1: (10, 3, 7, day(3), day(8)), 2: (0, 0, 0, None, None), 3: (0, 0, 0, None, None)}
    ranges = sorted(tuple(r) for r in dl.missing_day_ranges(spans, held).collect())
    assert ranges == [(1, day(1), day(2)), (1, day(5), day(7)), (1, day(9), day(10))]


def test_mistyped_years_leave_gaps_and_late_files_right(spark):
    times = spark.sql("SELECT 1L AS meter_id, ts_utc FROM VALUES (TIMESTAMP_NTZ'0204-01-01 05:00:00'), "
                      "(TIMESTAMP_NTZ'2024-01-01 05:00:00') AS t(ts_utc)")
    hours = times.agg(F.timestamp_diff("HOUR", F.min("ts_utc"), F.max("ts_utc"))).first()[0]
    assert qa.missing_hours(times).count() == hours - 1
    files = [("far", dt.date(9999, 12, 31), 1), ("new", dt.date(2024, 1, 9), 2), ("old", dt.date(2024, 1, 8), 3)]
    table = spark.createDataFrame([(1, name, day, dt.datetime(2024, 2, n)) for name, day, n in files],
                                  "meter_id bigint, source_file string, day date, landed_at timestamp")
    late = {r.source_file: r.overtaken_by for r in qa.overtaken_files(table).collect()}
    assert late == {"new": 1, "old": 2}


def test_export_folder_keeps_quotes_line_breaks_and_spaces(spark, tmp_path):
    folder = tmp_path / "account_id=10" / "meter_id=1"
    folder.mkdir(parents=True)
    # Deliberately odd text, made up for the test.
    (folder / "a.csv").write_bytes('date,usage\r\n" a ""b""\nc","1,5 kWh"\r\n,\n"é ", x\n'.encode())
    rows = read_export_folder(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [(r.row_no, r.date, r.usage) for r in rows] == [
        (1, ' a "b"\nc', "1,5 kWh"), (2, None, None), (3, "é ", " x")]
