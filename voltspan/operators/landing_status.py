"""What the portal had last reported when an export file landed.

An as-of join: each file meets the latest availability check of its meter at or
before its landing.  Files and checks are put in one time order per meter and the
latest check is carried forward, so no file is paired with all checks.  A meter has
a few rows per day at most, and only files and checks, never readings, are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def landed_files(classified: DataFrame) -> DataFrame:
    """``meter_id, source_file, day, landed_at`` of every file; ``day`` is null without valid readings."""
    day = F.when(F.col("reason").isNull(), F.col("local_ts").cast("date"))
    return classified.groupBy("meter_id", "source_file").agg(
        F.min(day).alias("day"), F.max("landed_at").alias("landed_at"))


def portal_status_at_landing(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Each file with the latest check of its meter, and of its own day, made before it landed.

    ``checks`` has ``meter_id, day, has_data, checked_at``.  Of checks made at one instant the latest
    day counts.  Columns without such a check are null.
    """
    check = F.struct("checked_at", "day", "has_data")
    rows = files.select("meter_id", "day", F.col("landed_at").alias("at"), "source_file",
                        F.lit(None).cast("struct<checked_at:timestamp,day:date,has_data:boolean>").alias("check"))
    rows = rows.unionByName(checks.select(
        "meter_id", "day", F.col("checked_at").alias("at"), F.lit(None).cast("string").alias("source_file"),
        check.alias("check")))
    # Checks come before files of the same instant, and the latest day comes last among them.
    order = ["at", F.col("check").isNull(), "day", "check.has_data"]
    of_meter = Window.partitionBy("meter_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    of_day = Window.partitionBy("meter_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = rows.withColumns({"latest": F.last("check", ignorenulls=True).over(of_meter),
                              "own": F.last("check", ignorenulls=True).over(of_day)})
    own = lambda field: F.when(F.col("day").isNotNull(), F.col(f"own.{field}"))
    return known.where("source_file is not null").select(
        "meter_id", "source_file", "day", F.col("at").alias("landed_at"),
        F.col("latest.checked_at").alias("checked_at"), F.col("latest.day").alias("checked_day"),
        F.col("latest.has_data").alias("had_data"), own("checked_at").alias("day_checked_at"),
        own("has_data").alias("day_had_data"))
