"""The hourly spine when a mistyped year puts a reading off the whole hour."""

import datetime as dt

from tests import fixtures as fx
from voltspan.operators import pricing as pr
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.sources.exports import current_export_rows

DAY = dt.date(2024, 5, 6)


def _valid(spark, walls):
    rows = current_export_rows(fx.export_rows(spark, [(w, 1) for w in walls]))
    return rd.valid_readings(rd.classified_rows(rows)).cache()


def test_only_off_hour_readings_give_no_spine(spark):
    valid = _valid(spark, [dt.datetime(1924, 5, 6, 1)])
    assert qa.hour_spine(valid).count() == qa.missing_hours(valid).count() == 0


def test_missing_hours_are_the_spine_without_the_readings(spark):
    walls = [w for n, d in enumerate(fx.days(dt.date(2024, 9, 27), dt.date(2024, 10, 9))) if n not in (4, 5, 6)
             for w in fx.hourly(d, [h for h in range(n, 24) if h != 2 and h % 7 != n % 7])]
    valid = _valid(spark, walls)
    spine = {tuple(r) for r in qa.hour_spine(valid).collect()}
    held = {r.ts_utc for r in valid.collect()}
    missing = [tuple(r) for r in qa.missing_hours(valid).collect()]
    assert len(missing) == len(set(missing)) and set(missing) == {r for r in spine if r[1] not in held}


def test_readings_are_not_joined_to_a_spine(spark):
    """Only sums per meter and day cross the network, and a join would move every reading."""
    parsed = _valid(spark, fx.hourly(DAY, [0, 1, 5]))
    valid = spark.createDataFrame(parsed.collect(), parsed.schema)
    aligned = qa.align_to_spine(valid)
    assert aligned.count() == 6 and "Join" not in aligned._jdf.queryExecution().optimizedPlan().toString()


def test_readings_are_not_moved_for_prices_or_repeats(spark):
    """Only the days without 24 readings, or with repeats, are sent to the readings."""
    repeated = [*fx.hourly(DAY + dt.timedelta(2)), dt.datetime(2024, 5, 8, 9)]
    parsed = _valid(spark, [*fx.hourly(DAY), *fx.hourly(DAY + dt.timedelta(1), range(5)), *repeated])
    valid = spark.createDataFrame(parsed.collect(), parsed.schema)
    meters, tariffs = fx.meters(spark, {1: "default"}), fx.tariffs(spark)
    days = ru.priced_days(ru.daily_usage(valid), meters, tariffs)
    columns = ["ts_utc", "row_no", "daily_charge", "total_charge"]
    priced = pr.price_readings(valid, meters, tariffs, days).select(*columns)
    assert sorted(priced.collect()) == sorted(pr.price_readings(valid, meters, tariffs).select(*columns).collect())
    assert "Window" not in priced._jdf.queryExecution().optimizedPlan().toString()
    some = qa.repeated_days(valid)
    assert some.count() == 1
    assert sorted(qa.duplicate_readings(valid, some).collect()) == sorted(qa.duplicate_readings(valid).collect())
    assert qa.duplicate_readings(valid, some).count() == 2
