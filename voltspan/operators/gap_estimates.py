"""Estimated usage for the hours missing from a meter's series.

A missing hour gets the mean of the middle half of the meter's readings at the same
hour of day, on the same kind of day (weekday or weekend), in its own four weeks and
the four weeks on both sides.  That follows the seasons, and a few absurd readings
don't move it.  Where these weeks hold no such reading, the median over the meter's whole series
stands in, and then the median of all its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.functions.localtime import on_whole_hour
from voltspan.operators.joins import METER_BROADCAST_ROWS, broadcast_if_small
from voltspan.operators.quality import missing_hours
from voltspan.session import materialize

BLOCK_DAYS = 28
HOUR_OF_DAY = ["meter_id", "weekend", "hour"]


def _with_hour_of_day(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "weekend": F.weekday("local_ts") >= 5, "hour": F.hour("local_ts"),
        "block": F.floor(F.unix_date(F.col("local_ts").cast("date")) / BLOCK_DAYS)})


def estimate_hours(gaps: DataFrame, valid: DataFrame) -> DataFrame:
    """``gaps`` (``meter_id, ts_utc, local_ts``) with ``estimated_kwh``.

    Readings are gathered per hour of day and four weeks, some 20 values each, and only those
    near a gap are looked at again.
    """
    gaps = _with_hour_of_day(gaps)
    readings = _with_hour_of_day(valid.select("meter_id", "local_ts", F.col("usage_kwh").cast("double").alias("kwh")))
    values = readings.groupBy(*HOUR_OF_DAY, "block").agg(F.collect_list("kwh").alias("values"))
    near = gaps.select(*HOUR_OF_DAY, F.col("block").alias("gap_block")).distinct().withColumn(
        "block", F.explode(F.array(*(F.col("gap_block") + i for i in (-1, 0, 1)))))
    ordered = F.array_sort(F.flatten(F.collect_list("values")))
    outer = F.floor(F.size("ordered") / 4).cast("int")
    middle = F.slice("ordered", outer + 1, F.size("ordered") - 2 * outer)
    recent = near.join(values, [*HOUR_OF_DAY, "block"]).groupBy(*HOUR_OF_DAY, "gap_block").agg(
        ordered.alias("ordered")).select(
        *HOUR_OF_DAY, F.col("gap_block").alias("block"),
        (F.aggregate(middle, F.lit(0.0), lambda total, kwh: total + kwh) / F.size(middle)).alias("recent"))
    gaps = materialize(valid.sparkSession, gaps.join(recent, [*HOUR_OF_DAY, "block"], "left"), "gap-hours")
    # Medians over whole series are only taken where a gap needs them.
    open_hours = gaps.where("recent is null").select(*HOUR_OF_DAY).distinct()
    usual = _only(readings, open_hours).groupBy(*HOUR_OF_DAY).agg(F.median("kwh").alias("usual"))
    gaps = materialize(valid.sparkSession, gaps.join(usual, HOUR_OF_DAY, "left"), "gap-hours")
    open_meters = gaps.where("recent is null and usual is null").select("meter_id").distinct()
    overall = _only(readings, open_meters).groupBy("meter_id").agg(F.median("kwh").alias("overall"))
    return (gaps.join(overall, "meter_id", "left")
            .select("meter_id", "ts_utc", "local_ts", F.coalesce("recent", "usual", "overall").alias("estimated_kwh")))


def _only(readings: DataFrame, keys: DataFrame) -> DataFrame:
    return readings.join(broadcast_if_small(keys, METER_BROADCAST_ROWS), keys.columns, "left_semi")


def gap_estimates(valid: DataFrame, zone: str = ZONE) -> DataFrame:
    """The rows of the aligned series with ``estimated_kwh``, which is null where there is a reading.

    Readings and missing hours together are the aligned series, so no spine is built.
    """
    columns = ["meter_id", "ts_utc", "local_ts", "source_file", "row_no", "usage_kwh"]
    measured = valid.where(on_whole_hour(F.col("ts_utc"))).select(*columns, F.lit(None).cast("double").alias("estimated_kwh"))
    return measured.unionByName(estimate_hours(missing_hours(valid, zone), valid), allowMissingColumns=True)
