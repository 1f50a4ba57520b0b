"""Published hourly demand against a computation from the exports as they stood when each hour closed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import _all_rows, _landing, _write_arrivals
from voltspan.operators import readings as rd
from voltspan.sources.exports import current_export_rows
from voltspan.streaming import demand

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 8)
# A file landing again with less before and after its hours close, one long late, one with next year's
# dates, and a landing of another meter that lets the last hours close.
ARRIVALS = [
    _landing(DAY, 1, (2024, 1, 9, 3)),
    _landing(DAY, 2, (2024, 1, 9, 4), meter_id=2),
    _landing(dt.date(2025, 1, 2), 9, (2024, 1, 9, 5)),
    _landing(DAY, 5, (2024, 1, 11, 3), hours=range(20)),
    _landing(dt.date(2024, 1, 9), 3, (2024, 1, 12, 3)),
    _landing(DAY, 7, (2024, 2, 1, 3), meter_id=2, hours=range(5)),
    _landing(dt.date(2024, 1, 7), 7, (2024, 2, 1, 3), meter_id=3),
]


def _expected(rows):
    latest = rows.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    every = rd.valid_readings(rd.classified_rows(current_export_rows(rows))).select("ts_utc")
    hours = {r.ts_utc for r in every.collect()} | {
        r.ts_utc for day in rows.select("landed_at").distinct().collect() for r in rd.valid_readings(rd.classified_rows(
            current_export_rows(rows.where(F.col("landed_at") == day.landed_at)))).select("ts_utc").distinct().collect()}
    micros = lambda t: int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6
    closed = {}
    for t in hours:
        close = micros(t) + 73 * 3_600_000_000
        if close < latest:
            closed.setdefault(close, t)
    found = set()
    stands = sorted(r[0] for r in rows.select(F.unix_micros("landed_at")).distinct().collect())
    for i, landed in enumerate(stands):
        until = stands[i + 1] if i + 1 < len(stands) else latest
        mine = [t for close, t in closed.items() if landed <= close < until]
        if mine:
            known = rd.valid_readings(rd.classified_rows(current_export_rows(
                rows.where(F.unix_micros("landed_at") <= landed)))).where(F.col("ts_utc").isin(mine))
            found |= {tuple(r) for r in known.groupBy("ts_utc").agg(
                F.count_distinct("meter_id"), F.count("*"), F.sum("usage_kwh")).collect()}
    return found


@pytest.fixture(scope="module")
def expected(spark):
    return _expected(_all_rows(spark, ARRIVALS).coalesce(1).cache())


@pytest.mark.parametrize("steps", [[7], [2, 5, 7]])
def test_hours_are_published_once_as_they_stood(spark, tmp_path, expected, steps):
    folder, out = str(tmp_path / "arrivals"), str(tmp_path / "demand")
    published = []
    for end in steps:
        _write_arrivals(spark, folder, ARRIVALS[:end])
        demand.publish_hourly_demand(spark, folder, out, str(tmp_path / "checkpoint"),
                                     max_files_per_trigger=2 if len(steps) > 1 else None)
        now = [tuple(r) for r in demand.hourly_demand_view(spark, out).collect()]
        assert len(now) == len({r[0] for r in now}) and set(published) <= set(now)
        published = now
    assert set(published) == expected and len(expected) > 24
    # Meter 1: 15 hours of each day had closed when its file landed again, or at last.
    late = demand.late_readings_view(spark, out)
    assert {(r.meter_id, r.n) for r in late.groupBy("meter_id").agg(F.count("*").alias("n")).collect()} == {
        (1, 30), (2, 5), (3, 24)}


def test_readings_are_kept_by_file_and_day(spark, tmp_path):
    folder, out = str(tmp_path / "arrivals"), str(tmp_path / "demand")
    _write_arrivals(spark, folder, ARRIVALS[:2])
    demand.publish_hourly_demand(spark, folder, out, str(tmp_path / "checkpoint"))
    kept = spark.read.schema(demand.DAYS).parquet(f"{out}/readings").collect()
    # A local day here lies on two UTC days.
    assert len(kept) == 4 and sum(len(r.usage) for r in kept) == 48
