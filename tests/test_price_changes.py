"""Bills over three price versions, summed by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.operators.price_changes import price_change_bills
from voltspan.operators.pricing import plan_rates
from voltspan.sources.exports import current_export_rows


def test_each_day_has_the_charges_in_force(spark):
    days = fx.days(dt.date(2024, 1, 1), dt.date(2024, 1, 10))
    rows = fx.export_rows(spark, [(w, 2) for day in days for w in fx.hourly(day, [3])])
    daily = ru.daily_usage(rd.valid_readings(rd.classified_rows(current_export_rows(rows))))
    rates = plan_rates(fx.tariffs(spark, ["distinct"]))
    versions = None
    for version, (start, factor) in enumerate([(None, 1), ("2024-01-04", 2), ("2024-01-09", 3)], 1):
        more = rates.select("plan_id", F.lit(version).alias("version"), F.lit(start).cast("date").alias("valid_from"), "discount", *(
            (F.col(c) * factor).cast("decimal(14,9)").alias(c) for c in rates.columns if c.endswith("_rate")))
        versions = more if versions is None else versions.unionByName(more)
    periods = fx.periods(spark, [(1, "a", dt.date(2024, 1, 2), dt.date(2024, 1, 9)), (1, "b", dt.date(2025, 1, 2), dt.date(2025, 1, 9))])
    bills = price_change_bills(daily, periods, fx.meters(spark, {1: "distinct"}), versions).orderBy("version").collect()
    assert [(r.period_id, r.version, r.days, float(r.usage_kwh)) for r in bills] == [("a", 1, 2, 4), ("a", 2, 5, 10), ("a", 3, 1, 2)]
    for r, factor in zip(bills, (1, 2, 3)):
        assert r.usage_charge == pytest.approx(float(r.usage_kwh) * 0.1 * 1.15 * factor)
        assert r.daily_charge == pytest.approx(r.days * 1.15 * factor)
        assert r.bill == pytest.approx((r.usage_charge + r.daily_charge) * 0.9)
