"""Runs of high usage and percentiles from monthly summaries, against plain computations."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import readings as rd
from voltspan.operators.high_usage import high_usage_runs, hourly_peaks
from voltspan.operators.usage_percentiles import monthly_usage_summaries, yearly_usage_percentiles
from voltspan.plans import jobs
from voltspan.sources.exports import current_export_rows


def test_runs_cross_midnight_and_clock_changes_but_not_gaps(spark):
    days = fx.days(dt.date(2024, 4, 1), dt.date(2024, 4, 12))
    high = {dt.datetime(2024, 4, 6, 23), dt.datetime(2024, 4, 7, 0), dt.datetime(2024, 4, 7, 1), dt.datetime(2024, 4, 7, 2),
            dt.datetime(2024, 4, 7, 3), dt.datetime(2024, 4, 9, 5), dt.datetime(2024, 4, 9, 7)}
    walls = [w for day in days for w in fx.hourly(day) if w != dt.datetime(2024, 4, 9, 6)]
    walls.insert(walls.index(dt.datetime(2024, 4, 7, 2)), dt.datetime(2024, 4, 7, 2))
    rows = fx.export_rows(spark, [(w, 3 if w in high else 1) for w in walls])
    runs = high_usage_runs(hourly_peaks(rd.valid_readings(rd.classified_rows(current_export_rows(rows))))).orderBy("start_utc")
    assert [(r.start_utc, r.end_utc, r.hours, float(r.usage_kwh), float(r.limit_kwh)) for r in runs.collect()] == [
        (dt.datetime(2024, 4, 6, 10), dt.datetime(2024, 4, 6, 16), 6, 18, 1),
        (dt.datetime(2024, 4, 8, 17), dt.datetime(2024, 4, 8, 18), 1, 3, 1),
        (dt.datetime(2024, 4, 8, 19), dt.datetime(2024, 4, 8, 20), 1, 3, 1)]


def test_yearly_percentiles_from_months_have_the_right_ranks(spark, sf001):
    valid = jobs.valid(spark, sf001).select("account_id", "local_ts", F.col("usage_kwh").cast("double").alias("usage_kwh")).cache()
    summaries = monthly_usage_summaries(valid).cache()
    assert summaries.count() == summaries.select("account_id", "year", "month").distinct().count()
    years = yearly_usage_percentiles(summaries)
    found = valid.withColumn("year", F.year("local_ts")).join(years, ["account_id", "year"]).groupBy(
        "account_id", "year", "n_readings", "p50_kwh", "p95_kwh").agg(F.count("*").alias("n"), *(
            F.count_if(test).alias(name) for name, test in {
                "below50": F.col("usage_kwh") < F.col("p50_kwh"), "upto50": F.col("usage_kwh") <= F.col("p50_kwh"),
                "below95": F.col("usage_kwh") < F.col("p95_kwh"), "upto95": F.col("usage_kwh") <= F.col("p95_kwh")}.items())).collect()
    assert len(found) == years.count() > 10
    for r in found:
        assert r.n_readings == r.n
        for rank, below, upto in ((0.5, r.below50, r.upto50), (0.95, r.below95, r.upto95)):
            wanted, slack = math.ceil(rank * r.n), max(1, 0.01 * r.n)
            assert below < upto and below + 1 - slack <= wanted <= upto + slack
