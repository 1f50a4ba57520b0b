"""Export folder reading, union by name, and laws that hold on the odd tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import quality as qa
from voltspan.operators import readings as rd
from voltspan.operators import rollups as ru
from voltspan.plans import jobs
from voltspan.sources.exports import append_exports, current_export_rows, read_export_folder


def _write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_export_folder_keeps_file_and_row_order(spark, tmp_path):
    root = tmp_path / "exports"
    meter = root / "account_id=10" / "meter_id=1"
    day = dt.date(2024, 5, 6)
    walls = fx.hourly(day, range(3))
    _write_csv(str(meter), fx.file_name(day),
               ["date,usage"] + [f"{fx.export_text(w)},{i}.5 kWh" for i, w in enumerate(walls)])
    _write_csv(str(meter), "notes.txt", ["not an export"])
    rows = read_export_folder(spark, str(root)).orderBy("row_no").collect()
    assert [(r.account_id, r.meter_id, r.source_file, r.row_no) for r in rows] == \
        [(10, 1, fx.file_name(day), n) for n in (1, 2, 3)]
    assert [r.usage for r in rows] == ["0.5 kWh", "1.5 kWh", "2.5 kWh"]
    assert rows[0].date == "12:00AM 6th May 2024"


def test_read_export_folder_fails_on_other_header(spark, tmp_path):
    meter = tmp_path / "exports" / "account_id=10" / "meter_id=1"
    _write_csv(str(meter), fx.file_name(dt.date(2024, 5, 6)), ["usage,date", "0.5 kWh,x"])
    with pytest.raises(Exception, match="unexpected export header"):
        read_export_folder(spark, str(tmp_path / "exports")).collect()


def test_append_exports_by_name(spark):
    a = fx.export_rows(spark, [(w, 1) for w in fx.hourly(dt.date(2024, 1, 8), range(2))])
    b = a.drop("account_id").select(*reversed([c for c in a.columns if c != "account_id"]))
    out = append_exports(a, b, a)
    assert out.columns == a.columns and out.count() == 6
    assert out.where(F.col("account_id").isNull()).count() == 2


def test_latest_landing_replaces_file(spark):
    day = dt.date(2024, 1, 8)
    first = fx.export_rows(spark, [(w, 1) for w in fx.hourly(day)],
                           landed_at=dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc))
    again = fx.export_rows(spark, [(w, 2) for w in fx.hourly(day, range(20))],
                           landed_at=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    current = current_export_rows(first.unionByName(again).unionByName(again))
    assert current.count() == 20
    assert {r.usage for r in current.collect()} == {"2 kWh"}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_valid_and_rejected_partition_current_rows(spark, odd):
    current = jobs.current_rows(spark, odd)
    valid = jobs.parse_readings(spark, odd)
    rejected = jobs.reject_bad_rows(spark, odd)
    keys = ["meter_id", "source_file", "row_no"]
    assert valid.count() + rejected.count() == current.count()
    assert valid.select(*keys).intersect(rejected.select(*keys)).count() == 0
    assert current.select(*keys).distinct().count() == current.count()


def test_quality_laws(spark, odd):
    valid = jobs.valid(spark, odd)
    spine = qa.hour_spine(valid).count()
    instants = valid.select("meter_id", "ts_utc").distinct().count()
    assert spine == qa.missing_hours(valid).count() + instants
    assert qa.align_to_spine(valid).count() == spine + valid.count() - instants
    summary = jobs.meter_quality_summary(spark, odd)
    bad = summary.where((F.col("valid_readings") + F.col("rejected_rows") != F.col("export_rows"))
                        | (F.col("spine_hours") < F.col("missing_hours")))
    assert bad.count() == 0


def test_band_and_month_laws(spark, odd):
    split = jobs.split_usage(spark, odd)
    assert split.where(F.col("night_kwh") + F.col("weekend_kwh") + F.col("peak_kwh")
                       + F.col("off_peak_kwh") != F.col("usage_kwh")).count() == 0
    daily = jobs.daily_totals(spark, odd).agg(F.sum("usage_kwh"), F.sum("daily_charge")).first()
    monthly = jobs.monthly_totals(spark, odd).agg(F.sum("usage_kwh"), F.sum("daily_charge")).first()
    assert daily[0] == monthly[0]
    assert abs(daily[1] - monthly[1]) < 1e-6


def test_compare_equals_statement_on_own_plan(spark, odd):
    compared = jobs.compare_tariffs(spark, odd).select(
        "meter_id", "period_id", "first_day", "last_day", "plan_id",
        F.col("estimated_bill").alias("compared"))
    statement = jobs.bill_statement(spark, odd).select(
        "meter_id", "period_id", "first_day", "last_day", "plan_id", "estimated_bill")
    joined = statement.join(compared, ["meter_id", "period_id", "first_day", "last_day", "plan_id"])
    assert joined.count() == statement.count()
    off = joined.where(F.abs(F.coalesce("estimated_bill", F.lit(0.0))
                             - F.coalesce("compared", F.lit(0.0))) > 1e-6)
    assert off.count() == 0


def test_period_totals_equal_priced_readings_in_period(spark, odd):
    totals = jobs.period_totals(spark, odd)
    priced = jobs.price_readings(spark, odd).select("meter_id", "source_file", "row_no",
                                                    "usage_charge", "usage_kwh")
    inside = jobs.period_readings(spark, odd).join(priced, ["meter_id", "source_file", "row_no"])
    by_period = inside.groupBy("meter_id", "period_id", "first_day", "last_day").agg(
        F.sum(priced.usage_kwh).alias("kwh"), F.count("*").alias("n"))
    joined = totals.join(by_period, ["meter_id", "period_id", "first_day", "last_day"], "left")
    bad = joined.where((F.coalesce("n", F.lit(0)) != F.col("n_readings"))
                       | (F.coalesce("kwh", F.lit(0)) != F.col("usage_kwh")))
    assert bad.count() == 0


def test_approximations_within_bounds(spark, odd):
    valid = jobs.valid(spark, odd)
    exact = valid.groupBy(F.col("local_ts").cast("date").alias("local_date")).agg(
        F.countDistinct("meter_id").alias("exact"))
    est = ru.approx_active_meters(valid).join(exact, "local_date")
    assert est.where(F.abs(F.col("meters_est") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert est.count() == exact.count()


def test_percentiles_within_rank_bound(spark, odd):
    valid = jobs.valid(spark, odd).select(
        "meter_id", F.year(F.col("local_ts").cast("date")).alias("year"),
        F.month(F.col("local_ts").cast("date")).alias("month"),
        F.col("usage_kwh").cast("double").alias("kwh"))
    est = ru.approx_usage_percentiles(jobs.valid(spark, odd))
    keys = ["meter_id", "year", "month"]
    joined = valid.join(est, keys)
    ranks = joined.groupBy(*keys, "n_readings", "p50_kwh", "p95_kwh").agg(
        F.count_if(F.col("kwh") < F.col("p50_kwh")).alias("lt50"),
        F.count_if(F.col("kwh") <= F.col("p50_kwh")).alias("le50"),
        F.count_if(F.col("kwh") < F.col("p95_kwh")).alias("lt95"),
        F.count_if(F.col("kwh") <= F.col("p95_kwh")).alias("le95"),
        F.count("*").alias("n"))
    assert ranks.where(F.col("n") != F.col("n_readings")).count() == 0
    for q, lt, le in [(0.5, "lt50", "le50"), (0.95, "lt95", "le95")]:
        target = F.ceil(F.lit(q) * F.col("n"))
        slack = F.lit(0.01) * F.col("n")
        # Some reading equal to the estimate must have a rank within the bound.
        bad = ranks.where((F.col(le) < F.col(lt) + 1) | (F.col(lt) + 1 > target + slack)
                          | (F.col(le) < target - slack))
        assert bad.count() == 0


def test_orphan_meter_rows(spark):
    day = dt.date(2024, 1, 8)
    known = fx.export_rows(spark, [(w, 1) for w in fx.hourly(day)], meter_id=1)
    unknown = fx.export_rows(spark, [(w, 1) for w in fx.hourly(day) + fx.hourly(day + dt.timedelta(1))],
                             meter_id=2, account_id=20)
    current = current_export_rows(known.unionByName(unknown))
    got = [tuple(r) for r in qa.orphan_meter_rows(current, fx.meters(spark, {1: "default"})).collect()]
    assert got == [(2, 20, 48, 2)]


def test_many_small_csv_files_share_tasks(spark, tmp_path):
    from voltspan.sources.exports import read_export_folder
    folder = tmp_path / "account_id=1" / "meter_id=2"
    folder.mkdir(parents=True)
    for n in range(300):
        (folder / f"{n}.csv").write_text('date,usage\n"01:00AM 6th May 2024","0.5 kWh"\n')
    rows = read_export_folder(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.select("source_file").distinct().count() == 300 and rows.where("landed_at is null").count() == 0
