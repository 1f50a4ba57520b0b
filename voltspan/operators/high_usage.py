"""Runs of unusually high hourly usage, the loads worth moving to cheaper hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.functions.localtime import epoch_micros_ntz, plus_hours
from voltspan.schemas import KWH

HIGH_PERCENT = 95


def hourly_peaks(valid: DataFrame) -> DataFrame:
    """``meter_id, ts_utc, kwh``: each instant once, with its largest reading."""
    return valid.groupBy("meter_id", "ts_utc").agg(F.max("usage_kwh").alias("kwh"))


def usage_limits(hours: DataFrame, percent: int = HIGH_PERCENT) -> DataFrame:
    """``meter_id, limit_kwh``: the usage at rank ``ceil(percent * n / 100)`` of a meter's n hours.

    Equal values are counted first, so a meter's ranks are found over its distinct values.
    """
    counts = hours.groupBy("meter_id", "kwh").agg(F.count(F.lit(1)).alias("n"))
    of_meter = Window.partitionBy("meter_id")
    up_to = F.sum("n").over(of_meter.orderBy("kwh"))
    ranked = counts.withColumns({"up_to": up_to, "total": F.sum("n").over(of_meter)})
    return ranked.where(F.col("up_to") * 100 >= F.col("total") * percent).groupBy("meter_id").agg(
        F.min("kwh").alias("limit_kwh"))


def high_usage_runs(hours: DataFrame, percent: int = HIGH_PERCENT) -> DataFrame:
    """Unbroken runs of hours above the meter's limit: start, end, hours, total and largest usage.

    ``hours`` is :func:`hourly_peaks`.  Elapsed hours count, so midnight and clock changes don't end a
    run; a missing hour does.  Only the few high hours are put in order.
    """
    high = hours.join(usage_limits(hours, percent), "meter_id").where("kwh > limit_kwh")
    seconds = F.floor(epoch_micros_ntz(F.col("ts_utc")) / 1_000_000)
    high = high.withColumns({"hour": F.floor(seconds / 3600), "past": F.pmod(seconds, F.lit(3600))})
    nth = F.row_number().over(Window.partitionBy("meter_id", "past").orderBy("hour"))
    return high.withColumn("run", F.col("hour") - nth).groupBy("meter_id", "limit_kwh", "past", "run").agg(
        F.min("ts_utc").alias("start_utc"), plus_hours(F.max("ts_utc"), 1).alias("end_utc"),
        F.count(F.lit(1)).alias("hours"), F.sum("kwh").cast(KWH).alias("usage_kwh"), F.max("kwh").alias("max_kwh")).select(
        "meter_id", "start_utc", "end_utc", "hours", "usage_kwh", "max_kwh", "limit_kwh")
