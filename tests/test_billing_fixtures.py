"""Prices, roll-ups, billing periods and tariff comparison on small hand-built series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import billing as bl
from voltspan.operators import pricing as pr
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.operators import tariff_choice as tc
from voltspan.sources.exports import current_export_rows


def _valid(spark, readings, meter_id=1):
    return rd.valid_readings(rd.classified_rows(current_export_rows(
        fx.export_rows(spark, readings, meter_id=meter_id))))


def _daily_totals(spark, readings, plan="default"):
    valid = _valid(spark, readings)
    priced = ru.priced_days(ru.daily_usage(valid), fx.meters(spark, {1: plan}),
                            fx.tariffs(spark, [plan]))
    return ru.daily_totals(priced)


def close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)


def test_weekday_and_weekend_day(spark):
    monday = [(w, 1) for w in fx.hourly(dt.date(2024, 1, 8))]
    saturday = [(w, 1) for w in fx.hourly(dt.date(2024, 1, 6))]
    rows = {r.local_date: r for r in _daily_totals(spark, monday + saturday).collect()}
    mon, sat = rows[dt.date(2024, 1, 8)], rows[dt.date(2024, 1, 6)]
    assert (mon.night_kwh, mon.peak_kwh, mon.off_peak_kwh, mon.weekend_kwh) == (10, 6, 8, 0)
    assert close(mon.usage_charge, 5.033320) and close(mon.total_charge, 6.370655)
    assert close(sat.usage_charge, 3.069120) and close(sat.total_charge, 4.406455)


@pytest.mark.parametrize("plan,usage,total", [("default", 31.304840, 40.666185),
                                              ("distinct", 40.71, 48.76)])
def test_week_on_two_plans(spark, plan, usage, total):
    week = [(w, 1) for d in fx.days(dt.date(2024, 1, 8), dt.date(2024, 1, 14))
            for w in fx.hourly(d)]
    month = ru.monthly_totals(ru.priced_days(
        ru.daily_usage(_valid(spark, week)), fx.meters(spark, {1: plan}),
        fx.tariffs(spark, [plan]))).first()
    assert (month.night_kwh, month.peak_kwh, month.off_peak_kwh, month.weekend_kwh) == (70, 30, 40, 28)
    assert close(month.usage_charge, usage) and close(month.total_charge, total)


def test_clock_change_days_cost_the_same(spark):
    autumn = fx.hourly(dt.date(2024, 4, 7), [0, 1, 2]) + [dt.datetime(2024, 4, 7, 2)] + \
        fx.hourly(dt.date(2024, 4, 7), range(3, 24))
    spring = [w for w in fx.hourly(dt.date(2024, 9, 29)) if w.hour != 2]
    rows = {r.local_date: r for r in
            _daily_totals(spark, [(w, 1) for w in autumn + spring]).collect()}
    a, s = rows[dt.date(2024, 4, 7)], rows[dt.date(2024, 9, 29)]
    assert (a.n_readings, a.night_kwh, a.weekend_kwh) == (25, 11, 14)
    assert (s.n_readings, s.night_kwh, s.weekend_kwh) == (23, 9, 14)
    assert close(a.daily_charge, 1.337335) and close(a.total_charge, 4.534335)
    assert close(s.daily_charge, 1.337335) and close(s.total_charge, 4.278575)


def test_gaps_and_duplicates(spark):
    day = [w for w in fx.hourly(dt.date(2024, 1, 8)) if w.hour not in (5, 6)]
    day.insert(9, dt.datetime(2024, 1, 8, 10))
    valid = _valid(spark, [(w, 1) for w in day])
    assert valid.count() == 23
    assert qa.missing_hours(valid).count() == 2
    assert qa.duplicate_readings(valid).count() == 2
    assert qa.align_to_spine(valid).count() == 25
    priced = pr.price_readings(valid, fx.meters(spark, {1: "default"}), fx.tariffs(spark, ["default"]))
    charges = {round(r.daily_charge, 6) for r in priced.collect()}
    assert charges == {0.058145}
    total = _daily_totals(spark, [(w, 1) for w in day]).first()
    assert (total.usage_kwh, total.night_kwh, total.peak_kwh, total.off_peak_kwh) == (23, 8, 6, 9)
    assert close(total.total_charge, 6.383075)
    summary = qa.meter_quality_summary(rd.classified_rows(current_export_rows(
        fx.export_rows(spark, [(w, 1) for w in day])))).first()
    assert (summary.spine_hours, summary.missing_hours, summary.duplicate_rows,
            summary.irregular_days) == (24, 2, 2, 1)


def test_monthly_report_and_unweighted_average(spark):
    walls = [w for d in [dt.date(2024, 1, 31), dt.date(2024, 2, 3), dt.date(2024, 2, 4)]
             for w in fx.hourly(d)]
    zero_march = [(w, 0) for w in fx.hourly(dt.date(2024, 3, 5))]
    valid = _valid(spark, [(w, 1) for w in walls] + zero_march)
    monthly = ru.monthly_totals(ru.priced_days(ru.daily_usage(valid), fx.meters(spark, {1: "default"}),
                                               fx.tariffs(spark, ["default"])))
    report = {(r.metric, r.label): r.value for r in ru.monthly_report(monthly).collect()}
    assert report[("usage_kwh", "2024-01")] == 24 and report[("usage_kwh", "2024-02")] == 48
    assert report[("days", "2024-02")] == 2
    assert close(report[("weekday_perc", "2024-01")], 58.333333, 1e-5)
    assert report[("weekday_perc", "2024-02")] == 0
    assert report[("weekday_perc", "2024-03")] is None
    assert close(report[("weekday_perc", "avg")], 29.166667, 1e-5)
    assert close(report[("usage_kwh", "avg")], 24.0)


def _period_statement(spark, readings, period, plan="default"):
    valid = _valid(spark, readings)
    return bl.period_statement(ru.daily_usage(valid), fx.periods(spark, [period]),
                               fx.meters(spark, {1: plan}), fx.tariffs(spark, [plan])).first()


@pytest.mark.parametrize("last,charge,bill,kwh", [
    (dt.datetime(2024, 1, 14, 23), 174.283650, 160.340958, 720),
    (dt.datetime(2024, 1, 15, 11), 171.4283725, 157.7141027, 697.5)])
def test_project_open_period(spark, last, charge, bill, kwh):
    start = dt.datetime(2024, 1, 8)
    hours = int((last - start).total_seconds() // 3600) + 1
    readings = [(start + dt.timedelta(hours=h), 1) for h in range(hours)]
    st = _period_statement(spark, readings, (1, "BP20240108", dt.date(2024, 1, 8), dt.date(2024, 2, 6)))
    assert (st.days_in_period, st.days_complete, st.days_remaining) == (30, 7, 23)
    assert close(st.projected_charge, charge) and close(st.estimated_bill, bill)
    assert close(st.projected_kwh, kwh)


@pytest.mark.parametrize("first,last,reading_end,default,calendar", [
    ("2024-09-15", "2024-10-14", dt.datetime(2024, 9, 21, 23), (29, 7, 22), (30, 7, 23)),
    ("2024-09-15", "2024-10-14", dt.datetime(2024, 10, 14, 23), (29, 29, 0), (30, 30, 0)),
    ("2024-04-01", "2024-04-30", dt.datetime(2024, 4, 30, 23), (30, 30, 0), (30, 30, 0))])
def test_day_counts_across_clock_changes(spark, first, last, reading_end, default, calendar):
    first_day, last_day = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    walls = [w for d in fx.days(first_day, reading_end.date()) for w in fx.hourly(d)]
    if first_day <= dt.date(2024, 9, 29) <= reading_end.date():
        walls = [w for w in walls if w != dt.datetime(2024, 9, 29, 2)]
    valid = _valid(spark, [(w, 1) for w in walls])
    periods = fx.periods(spark, [(1, "P", first_day, last_day)])
    got = bl.period_progress(ru.daily_usage(valid), periods).first()
    cal = bl.period_progress(ru.daily_usage(valid), periods, calendar=True).first()
    assert (got.days_in_period, got.days_complete, got.days_remaining) == default
    assert (cal.days_in_period, cal.days_complete, cal.days_remaining) == calendar


def test_period_without_readings_has_zero_sums_and_null_projection(spark):
    readings = [(w, 1) for w in fx.hourly(dt.date(2024, 1, 8))]
    st = _period_statement(spark, readings, (1, "BP20240301", dt.date(2024, 3, 1), dt.date(2024, 3, 30)))
    assert st.n_readings == 0 and st.usage_charge == 0 and st.total_charge == 0
    assert st.avg_daily_charge is None and st.estimated_bill is None and st.night_perc is None


# Annual band sums whose bills on the eight plans are the quoted totals below.
ANNUAL_BANDS = {"night": 5996.82, "peak": 1996.16, "off_peak": 1781.47, "weekend": 1865.80}
QUOTED = {"plan_a": 4406.15, "plan_b": 4142.88, "plan_c": 3839.83, "plan_d": 3870.77,
          "plan_e": 3650.49, "plan_f": 3737.88, "plan_g": 3586.42, "default": 2307.38}


def test_annual_comparison_matches_quoted_totals(spark):
    first, last = dt.date(2025, 7, 1), dt.date(2026, 7, 1)
    walls = []
    for d in fx.days(first, last):
        walls.extend(fx.hourly(d))
    # Whole band sums sit in one hour of each band; every other hour reads 0.
    put = {dt.datetime(2025, 7, 1, 0): ANNUAL_BANDS["night"],
           dt.datetime(2025, 7, 1, 7): ANNUAL_BANDS["peak"],
           dt.datetime(2025, 7, 1, 10): ANNUAL_BANDS["off_peak"],
           dt.datetime(2025, 7, 5, 12): ANNUAL_BANDS["weekend"]}
    # The repeated and skipped clock-change hours are rejected; they read 0 anyway.
    valid = _valid(spark, [(w, put.get(w, 0)) for w in walls])
    compared = tc.compare_tariffs(ru.daily_usage(valid),
                                  fx.periods(spark, [(1, "YR20250701", first, last)]),
                                  fx.tariffs(spark, list(QUOTED)))
    got = {r.plan_id: round(r.estimated_bill, 2) for r in compared.collect()}
    assert got == QUOTED
    ranked = {r.plan_id: r.plan_rank for r in tc.rank_plans(compared).collect()}
    assert ranked["default"] == 1 and ranked["plan_a"] == 8
