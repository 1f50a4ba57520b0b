"""Days on which a meter's usage moves to another level and stays there.

Every day with data is compared on two sides: the fortnight before it and the
fortnight from it on, in days with data.  A shift needs medians that differ by half
at least.  Near a shift many days qualify, and the day is taken that explains most
of the variation: the distances from the two medians are small against those from
one median for all four weeks.  Days on which both sides are fully apart go first.
All of it works on one row per meter and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDE = 14
LEAST_RATIO = 1.5
CLEAR_RATIO = 2.0
#: Shifts of one meter are at least so many days with data apart.
APART = 7


def daily_levels(valid: DataFrame) -> DataFrame:
    """``meter_id, local_date, level``: the mean reading of each local day."""
    return valid.groupBy("meter_id", F.col("local_ts").cast("date").alias("local_date")).agg(
        (F.sum("usage_kwh").cast("double") / F.count(F.lit(1))).alias("level"))


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    middle = lambda size: F.get(ordered, F.floor(size / 2).cast("int"))
    return (middle(F.size(values)) + middle(F.size(values) - 1)) / 2


def _distance(values: Column, centre: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + F.abs(x - centre))


def usage_shifts(levels: DataFrame) -> DataFrame:
    """``meter_id, day, level_before, level_after`` of every shift; the levels are the sides' medians."""
    by_day = Window.partitionBy("meter_id").orderBy("local_date")
    sides = levels.withColumns({
        "n": F.row_number().over(by_day),
        "before": F.collect_list("level").over(by_day.rowsBetween(-SIDE, -1)),
        "after": F.collect_list("level").over(by_day.rowsBetween(0, SIDE - 1))})
    sides = sides.where((F.size("before") == SIDE) & (F.size("after") == SIDE)).withColumns({
        "level_before": _median(F.col("before")), "level_after": _median(F.col("after")),
        "middle": _median(F.concat("before", "after"))})
    low, high = F.least("level_before", "level_after"), F.greatest("level_before", "level_after")
    apart = F.when(F.col("level_after") > F.col("level_before"), F.array_min("after") > F.array_max("before")).otherwise(
        F.array_min("before") > F.array_max("after"))
    rest = _distance(F.col("before"), F.col("level_before")) + _distance(F.col("after"), F.col("level_after"))
    found = sides.where((high > 0) & (high > LEAST_RATIO * low)).withColumn("score", F.struct(
        ((high > CLEAR_RATIO * low) & apart).alias("clear"),
        (-rest / _distance(F.concat("before", "after"), F.col("middle"))).alias("explained"), (-F.col("n")).alias("n")))
    near = Window.partitionBy("meter_id").orderBy("n").rangeBetween(1 - APART, APART - 1)
    return found.withColumn("best", F.max("score").over(near)).where("score = best").select(
        "meter_id", F.col("local_date").alias("day"), "level_before", "level_after")
