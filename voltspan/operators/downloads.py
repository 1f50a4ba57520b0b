"""Incremental download planning: what the folder holds and which days to fetch next.

The high-water mark of a meter is the later of its newest day held and
``as_of`` minus the look-back.  The fetch plan walks the portal's available
days from the newest back to the last one on or before the mark (the floor)
and keeps those not yet held.  Holes older than the floor are only planned
when a ``since`` date replaces the mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_DAYS = 365


def _date(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def high_water_mark(meters: DataFrame, manifest: DataFrame, as_of,
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per registered meter: newest day held and the mark back to which to fetch."""
    newest = manifest.groupBy("meter_id").agg(F.max("file_date").alias("newest_held"))
    floor_date = F.date_sub(_date(as_of), lookback_days)
    return (meters.select("meter_id").join(newest, "meter_id", "left")
            .select("meter_id", "newest_held",
                    F.greatest(F.col("newest_held"), floor_date).alias("mark")))


def new_export_days(available: DataFrame, manifest: DataFrame) -> DataFrame:
    """Available ``(meter_id, day)`` with no export file held for that day."""
    held = manifest.select("meter_id", F.col("file_date").alias("day"))
    return available.join(held, ["meter_id", "day"], "left_anti")


def fetch_plan(marks: DataFrame, available: DataFrame, manifest: DataFrame, as_of) -> DataFrame:
    """Days to download per meter, given a ``(meter_id, mark)`` table.

    Candidates are the available days up to ``as_of`` from the floor (the
    latest available day on or before the mark) onwards, or all of them when
    there is no floor; days already held are removed.
    """
    avail = (available.join(marks.select("meter_id", "mark"), "meter_id")
             .where(F.col("day") <= _date(as_of)))
    floors = (avail.groupBy("meter_id")
              .agg(F.max(F.when(F.col("day") <= F.col("mark"), F.col("day"))).alias("_floor")))
    candidates = (avail.join(floors, "meter_id")
                  .where(F.col("_floor").isNull() | (F.col("day") >= F.col("_floor")))
                  .select("meter_id", "day"))
    return new_export_days(candidates, manifest)


def since_marks(meters: DataFrame, since) -> DataFrame:
    """The same explicit ``since`` date as every registered meter's mark."""
    return meters.select("meter_id", _date(since).alias("mark"))


def held_days(manifest: DataFrame, valid: DataFrame) -> DataFrame:
    """Days held per meter: those of its export files and those its valid readings fall on."""
    from_files = manifest.select("meter_id", F.col("file_date").alias("day"))
    from_readings = valid.select("meter_id", F.col("local_ts").cast("date").alias("day"))
    return from_files.unionByName(from_readings).where("day IS NOT NULL").distinct()


def service_spans(meters: DataFrame, held: DataFrame) -> DataFrame:
    """Each meter's first and last day in service.

    A missing installation date is replaced by the first day held, a missing
    removal by the last; the day of removal no longer belongs to the service.
    """
    known = held.groupBy("meter_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    return meters.join(known, "meter_id", "left").select(
        "meter_id", F.coalesce("installed_on", "_first").alias("service_from"),
        F.coalesce(F.date_sub("removed_on", 1), "_last").alias("service_to"))


def _held_in_service(spans: DataFrame, held: DataFrame) -> DataFrame:
    return held.join(spans, "meter_id").where(F.col("day").between(F.col("service_from"),
                                                                   F.col("service_to")))


def lifecycle_coverage(spans: DataFrame, held: DataFrame) -> DataFrame:
    """Days in service, held and missing per meter; zeros when the service has no days."""
    counts = (_held_in_service(spans, held).groupBy("meter_id")
              .agg(F.count(F.lit(1)).alias("_held"), F.min("day").alias("first_held"),
                   F.max("day").alias("last_held")))
    length = F.greatest(F.coalesce(F.datediff("service_to", "service_from") + 1, F.lit(0)),
                        F.lit(0)).cast("bigint")
    held_count = F.coalesce("_held", F.lit(0)).cast("bigint")
    return spans.join(counts, "meter_id", "left").select(
        "meter_id", "service_from", "service_to", length.alias("service_days"),
        held_count.alias("held_days"), (length - held_count).alias("missing_days"),
        "first_held", "last_held")


def missing_day_ranges(spans: DataFrame, held: DataFrame) -> DataFrame:
    """The days in service without data, as ranges ``(meter_id, first_missing, last_missing)``.

    Each held day closes the range before it; the day after the service closes the last.
    """
    ends = (spans.where(F.col("service_from") <= F.col("service_to"))
            .select("meter_id", F.date_add("service_to", 1).alias("day"), "service_from"))
    marks = _held_in_service(spans, held).select("meter_id", "day", "service_from").unionByName(ends)
    previous = F.lag("day").over(Window.partitionBy("meter_id").orderBy("day"))
    first = F.coalesce(F.date_add(previous, 1), F.col("service_from"))
    return (marks.select("meter_id", first.alias("first_missing"),
                         F.date_sub("day", 1).alias("last_missing"))
            .where(F.col("first_missing") <= F.col("last_missing")))
