"""Portal status at landing: which check counts, on rows made up for the test."""

import datetime as dt

from voltspan.operators.landing_status import portal_status_at_landing


def _at(hour):
    return dt.datetime(2024, 1, 10, hour)


def test_only_checks_made_before_the_landing_count(spark):
    day = lambda n: dt.date(2024, 1, n)
    files = spark.createDataFrame(
        [(1, "a", day(8), _at(5)), (1, "b", day(9), _at(6)), (1, "c", None, _at(9)), (2, "d", day(8), _at(9))],
        "meter_id long, source_file string, day date, landed_at timestamp")
    checks = spark.createDataFrame(
        [(1, day(8), False, _at(5)), (1, day(7), True, _at(5)), (1, day(8), True, _at(6)), (1, day(8), True, _at(6)),
         (1, day(9), True, _at(7)), (3, day(8), True, _at(1))],
        "meter_id long, day date, has_data boolean, checked_at timestamp")
    found = {r.source_file: tuple(r)[4:] for r in portal_status_at_landing(files, checks).collect()}
    assert found == {
        "a": (_at(5), day(8), False, _at(5), False),
        "b": (_at(6), day(8), True, None, None),
        "c": (_at(7), day(9), True, None, None),
        "d": (None,) * 5}
