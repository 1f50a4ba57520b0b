"""Export rows of meters that the registry doesn't have."""

import datetime as dt

from tests import fixtures as fx
from voltspan.plans import jobs


def test_only_files_of_unregistered_meters_are_sorted(spark, tmp_path):
    day = [(w, 1) for w in fx.hourly(dt.date(2024, 5, 6))]
    landings = [fx.export_rows(spark, day, meter_id=1), fx.export_rows(spark, day, meter_id=2, account_id=20),
                fx.export_rows(spark, day[:5], meter_id=2, account_id=20, landed_at=fx.LANDED + dt.timedelta(1))]
    landings[0].unionByName(landings[1]).unionByName(landings[2]).write.parquet(f"{tmp_path}/usage_exports.parquet")
    fx.meters(spark, {1: "default"}).write.parquet(f"{tmp_path}/meters.parquet")
    found = jobs.orphan_meter_rows(spark, str(tmp_path))
    assert [r.asDict() for r in found.collect()] == [{"meter_id": 2, "account_id": 20, "n_rows": 5, "n_files": 1}]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("LeftAnti") > plan.rindex("Window")  # inputs are printed below what reads them
