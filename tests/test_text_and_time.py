"""Export text parsing, local time placement and the band calendar."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.functions.text import file_name_date, parse_local_time, parse_usage_kwh, with_local_time
from voltspan.operators import readings as rd
from voltspan.operators.pricing import classify_bands
from voltspan.sources.exports import current_export_rows


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {typ}")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_time_text(spark):
    got = _one_col(spark, ["12:00AM 6th May 2023", "12:00PM 1st August 2023",
                           "01:00AM 22nd March 2024", "1:00pm 3rd June 2024",
                           "1:00AM 30th February 2024", "13:00PM 1st May 2024",
                           "01:00AM 6th May 2024\n", " 01:00AM 6th May 2024", "01:30AM 6 MAY 2024",
                           None, "junk", "01:00AM 6th Mayo 2024"], parse_local_time)
    assert got == [dt.datetime(2023, 5, 6, 0), dt.datetime(2023, 8, 1, 12),
                   dt.datetime(2024, 3, 22, 1), dt.datetime(2024, 6, 3, 13),
                   None, None, None, None, dt.datetime(2024, 5, 6, 1, 30), None, None, None]


def test_usage_text(spark):
    got = _one_col(spark, ["0.52 kWh", "-0.3 kWh", "1500 Wh", "1.25kWh", "n/a", "0.5 kWh\t",
                           "+1 kWh", "1.23456 kWh", "2 kWh", "0.52 KWH", None], parse_usage_kwh)
    assert got == [Decimal("0.5200"), Decimal("-0.3000"), None, None, None, None, None, None,
                   Decimal("2.0000"), None, None]


def test_file_name_date(spark):
    names = [fx.file_name(dt.date(2024, 1, 8)),
             "hourly_usage 12_00AM 8th January 2024 to 11 59PM 8th january 2024.csv",
             "hourly_usage 12_00AM 8th January 2024 to 11_59PM 8th January 2024 (1).csv",
             "notes.csv", "x to 11_59PM 30th February 2024.csv"]
    got = _one_col(spark, names, file_name_date)
    assert got == [dt.date(2024, 1, 8), dt.date(2024, 1, 8), None, None, None]


def test_repeated_and_skipped_hours(spark):
    autumn = fx.hourly(dt.date(2024, 4, 7), [0, 1, 2]) + [dt.datetime(2024, 4, 7, 2)] + \
        fx.hourly(dt.date(2024, 4, 7), range(3, 24))
    spring = fx.hourly(dt.date(2024, 9, 29), range(24))
    raw = fx.export_rows(spark, [(w, 1) for w in autumn] + [(w, 2) for w in spring])
    placed = rd.classified_rows(current_export_rows(raw))
    autumn_two = (placed.where("local_ts = timestamp_ntz'2024-04-07 02:00:00'")
                  .orderBy("row_no").select("ts_utc", "reason").collect())
    assert [r.ts_utc for r in autumn_two] == [dt.datetime(2024, 4, 6, 13), dt.datetime(2024, 4, 6, 14)]
    skipped = placed.where("local_ts = timestamp_ntz'2024-09-29 02:00:00'").collect()
    assert [(r.ts_utc, r.reason) for r in skipped] == [(None, "skipped_hour")]
    assert placed.where("reason is null").count() == 25 + 23


def test_lone_repeated_hour_is_rejected(spark):
    walls = fx.hourly(dt.date(2025, 4, 6), range(24))
    raw = fx.export_rows(spark, [(w, 1) for w in walls])
    rejects = rd.reject_bad_rows(current_export_rows(raw)).collect()
    assert [(r.row_no, r.reason) for r in rejects] == [(3, "ambiguous")]


def test_placement_ignores_session_time_zone(spark):
    walls = fx.hourly(dt.date(2024, 4, 7), [1, 2]) + [dt.datetime(2024, 4, 7, 2)]
    raw = fx.export_rows(spark, [(w, 1) for w in walls])
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in rd.parse_readings(current_export_rows(raw))
                                  .select("row_no", "local_ts", "ts_utc").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]


def test_band_calendar(spark):
    walls = fx.hourly(dt.date(2024, 1, 8)) + fx.hourly(dt.date(2024, 1, 6))
    raw = fx.export_rows(spark, [(w, 1) for w in walls])
    banded = classify_bands(rd.parse_readings(current_export_rows(raw)))
    counts = {(r.d, r.band): r.n for r in banded.groupBy(
        F.col("local_ts").cast("date").alias("d"), "band").agg(F.count("*").alias("n")).collect()}
    monday, saturday = dt.date(2024, 1, 8), dt.date(2024, 1, 6)
    assert counts == {(monday, "night"): 10, (monday, "peak"): 6, (monday, "off_peak"): 8,
                      (saturday, "night"): 10, (saturday, "weekend"): 14}
    sat_8 = banded.where("local_ts = timestamp_ntz'2024-01-06 08:00:00'").first()
    assert sat_8.weekend and sat_8.peak and sat_8.band == "weekend"


def test_zone_calendar_marks_clock_change_days(spark):
    from voltspan.functions.localtime import zone_calendar
    cal = zone_calendar(spark, first_year=2024, last_year=2025)
    changes = sorted(r.cal_date for r in cal.where(~F.col("cal_steady")).collect())
    assert changes == [dt.date(2024, 4, 7), dt.date(2024, 9, 29), dt.date(2025, 4, 6),
                       dt.date(2025, 9, 28)]
    offsets = {r.cal_date: r.cal_offset_s for r in cal.where(
        F.col("cal_date").isin(dt.date(2024, 1, 8), dt.date(2024, 6, 1))).collect()}
    assert offsets == {dt.date(2024, 1, 8): 13 * 3600, dt.date(2024, 6, 1): 12 * 3600}
    assert cal.count() == 731


def test_strict_parsing_fails_on_a_bad_row(spark):
    import pytest
    walls = fx.hourly(dt.date(2024, 9, 29), range(24))
    raw = fx.export_rows(spark, [(w, 1) for w in walls])
    assert rd.parse_readings(current_export_rows(raw)).count() == 23
    with pytest.raises(Exception, match="skipped_hour"):
        rd.parse_readings(current_export_rows(raw), on_error="raise").collect()
    good = fx.export_rows(spark, [(w, 1) for w in fx.hourly(dt.date(2024, 1, 8))])
    assert rd.parse_readings(current_export_rows(good), on_error="raise").count() == 24


def test_usual_hours_are_looked_up_and_others_parsed(spark):
    walls = [dt.datetime(2024, 2, day, hour) for day in (1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 29) for hour in range(24)]
    forms = [(fx.export_text(w), w) for w in walls]
    forms += [(text.lower(), w) for text, w in forms] + [(text.removeprefix("0"), w) for text, w in forms]
    bad = ["13:00AM 1st May 2024", "2:00AM  1st May 2024", "12:00AM 30th February 2024", "12:00AM 1st Ma 2024",
           "AM 01:00 1st May 2024", "12:00AM", "", None]
    rows = spark.createDataFrame([*forms, *((text, None) for text in bad)], "date string, expected timestamp_ntz")
    parsed = with_local_time(rows, "date", "local_ts")
    assert parsed.where("not local_ts <=> expected").collect() == []
    # Unicode lower-casing cost more than the rest of the parser together.
    assert "lower(" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_instants_of_usual_hours_are_looked_up(spark):
    """Neither hours nor offsets are added for each row, and days with a clock change have no instants."""
    times = {dt.datetime(2024, 5, 6, 13): dt.datetime(2024, 5, 6, 1), dt.datetime(2024, 1, 8, 0): dt.datetime(2024, 1, 7, 11),
             dt.datetime(2024, 4, 7, 13): None, dt.datetime(1924, 5, 6, 1): None}
    rows = spark.createDataFrame([(fx.export_text(w), w, i) for w, i in times.items()],
                                 "date string, wall timestamp_ntz, expected timestamp_ntz")
    found = with_local_time(rows, "date", "local_ts", instant="at")
    assert found.where("local_ts <=> wall and at <=> expected").count() == len(times)
