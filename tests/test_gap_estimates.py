"""Estimates for missing hours: same rows as the aligned series, better than mean profiles, robust."""

import datetime as dt
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.operators.gap_estimates import estimate_hours, gap_estimates
from voltspan.plans import jobs
from voltspan.sources.exports import current_export_rows


def test_estimates_are_middle_means_of_the_hour_nearby(spark):
    walls = [w for i, day in enumerate(fx.days(dt.date(2024, 1, 1), dt.date(2024, 2, 25)))
             if not 20 <= i < 23 for w in fx.hourly(day, range(24) if i % 2 else range(23))]
    kwh = {w: (i * 37) % 101 / 10 for i, w in enumerate(walls)}
    valid = rd.valid_readings(rd.classified_rows(current_export_rows(fx.export_rows(spark, list(kwh.items()))))).cache()
    result = gap_estimates(valid)
    columns = result.columns[:-1]
    assert sorted(map(str, result.select(columns).collect())) == sorted(map(str, qa.align_to_spine(valid).select(columns).collect()))
    gaps = result.where("usage_kwh is null").collect()
    assert result.where("usage_kwh is not null and estimated_kwh is not null").count() == 0 and len(gaps) > 72
    block = lambda wall: (wall.date() - dt.date(1970, 1, 1)).days // 28
    for gap in gaps[::9]:
        same = sorted(x for w, x in kwh.items() if w.hour == gap.local_ts.hour and (w.weekday() > 4) == (gap.local_ts.weekday() > 4)
                      and abs(block(w) - block(gap.local_ts)) < 2)
        outer = len(same) // 4
        assert gap.estimated_kwh == pytest.approx(statistics.mean(same[outer:len(same) - outer]))


def test_a_century_without_readings_is_filled(spark):
    walls = [dt.datetime(2024, 1, 1, 5), dt.datetime(2031, 1, 1, 6)]
    rows = fx.export_rows(spark, [(w, 2) for w in walls])
    result = gap_estimates(rd.valid_readings(rd.classified_rows(current_export_rows(rows))))
    assert result.where("usage_kwh is null").agg(F.min("estimated_kwh"), F.max("estimated_kwh"), F.count("estimated_kwh")
                                                 ).first()[:] == (2.0, 2.0, result.count() - 2)


@pytest.mark.parametrize("unit", ["ts_utc", "date(local_ts)"])
def test_taken_readings_are_estimated_better_than_by_mean_profiles(spark, sf001, unit):
    valid = jobs.valid_table(spark, sf001)
    taken = F.expr(f"pmod(xxhash64(meter_id, {unit}), 50) = 0")
    kept, hidden = valid.where(~taken), valid.where(taken).dropDuplicates(["meter_id", "ts_utc"])
    absurd = F.when(F.expr("pmod(xxhash64(meter_id, ts_utc, 1), 1000) = 0"), F.col("usage_kwh") * 1000)
    noisy = kept.withColumn("usage_kwh", F.coalesce(absurd, "usage_kwh").cast("decimal(18,4)"))

    def error(estimates, on):
        found = hidden.join(estimates, on).select(F.avg(F.abs(F.col("usage_kwh") - F.col("estimate")))).first()[0]
        return float(found)

    hours = hidden.select("meter_id", "ts_utc", "local_ts")
    estimated = [error(estimate_hours(hours, rows).select("meter_id", "ts_utc", F.col("estimated_kwh").alias("estimate")),
                       ["meter_id", "ts_utc"]) for rows in (kept, noisy)]
    kind = F.when(F.weekday("local_ts") >= 5, "weekend").otherwise("weekday")
    hidden = hidden.withColumns({"hour": F.hour("local_ts"), "day_kind": kind})
    plain = error(ru.hourly_load_profile(kept).withColumnRenamed("mean_kwh", "estimate"), ["meter_id", "hour", "day_kind"])
    assert estimated[0] < 0.9 * plain and estimated[1] < 1.05 * estimated[0]


def test_medians_over_whole_series_are_limited_to_open_gaps(spark):
    hours = [dt.datetime(2024, 5, day, hour) for day in range(6, 11) for hour in range(24)]
    held = [(1, hour, hour, "a.csv", n, Decimal(1)) for n, hour in enumerate(hours) if n != 50]
    valid = spark.createDataFrame(held, "meter_id long, ts_utc timestamp_ntz, local_ts timestamp_ntz, "
                                        "source_file string, row_no long, usage_kwh decimal(18,4)")
    found = gap_estimates(valid, "UTC")
    assert [r.estimated_kwh for r in found.where("usage_kwh is null").collect()] == [1.0]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
