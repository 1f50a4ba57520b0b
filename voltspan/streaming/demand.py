"""Hourly demand that never changes once published.

An hour closes a fixed time after it ends.  Its demand is the valid readings of
all meters as the exports stood at that instant, and it is published once, with the
first batch that holds a later landing.  Readings that land after their hour closed
go to a table of their own.

Each micro-batch parses the landings it touches and writes, under its own batch id,
their readings as one row for each file and day, a list of the landings and the latest landing time
seen.  The hours to publish follow from the latest times of this batch and the one
before, so a replayed batch writes the same rows again over its own.  A file's later
landing replaces an earlier one only in hours that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltspan import ZONE
from voltspan.functions.localtime import epoch_micros_ntz
from voltspan.operators import readings as rd
from voltspan.schemas import KWH
from voltspan.sources.exports import current_export_rows
from voltspan.streaming.exports import (DAY_MICROS, LANDING, export_stream, instant_after, seconds_from,
                                        touched_landings, with_arrived_file)

#: Hours from the start of an hour to its closing: the hour itself and three days.
CLOSING_HOURS = 73
HOUR_MICROS = 3_600_000_000

DAYS = ("meter_id long, source_file string, landed_at timestamp, day date, "
        "seconds array<int>, usage array<decimal(18,4)>, month date, batch_id long")
LATEST = "latest long, batch_id long"
LANDED = "meter_id long, source_file string, landed_at timestamp, landed_in date, batch_id long"


def closing_time(hours: int = CLOSING_HOURS):
    """When the hour of ``ts_utc`` closes, in microseconds since the epoch."""
    return epoch_micros_ntz(F.col("ts_utc")) + hours * HOUR_MICROS


def readings_by_landing(rows: DataFrame, zone: str = ZONE) -> DataFrame:
    """Parsed rows of every landing of a file, as if no other landing existed."""
    named = F.concat_ws("/", F.unix_micros("landed_at").cast("string"), "source_file")
    parsed = rd.classified_rows(current_export_rows(rows.withColumn("source_file", named)), zone)
    return parsed.withColumn("source_file", F.substring_index("source_file", "/", -1))


def closed_hours(days: DataFrame, landed: DataFrame, after: int, before: int,
                 closing_hours: int = CLOSING_HOURS) -> DataFrame:
    """``ts_utc, meters, n_readings, usage_kwh`` of the hours that closed from ``after`` until ``before``.

    Each hour takes a file's latest landing before it closed.  Rows of whole days are dealt out, by file and
    then by meter and day, and taken apart into hours only after that.
    """
    newest = F.max("batch_id").over(Window.partitionBy(*LANDING))
    last = days.withColumn("_newest", newest).where("batch_id = _newest")
    landings = landed.groupBy("meter_id", "source_file").agg(F.collect_set("landed_at").alias("_landings"))
    replaced = F.array_min(F.filter("_landings", lambda t: t > F.col("landed_at")))
    last = last.join(landings, ["meter_id", "source_file"], "left").select(
        "meter_id", "day", F.unix_micros("landed_at").alias("landed"), F.unix_micros(replaced).alias("replaced"), "seconds", "usage")
    hours = last.repartition("meter_id", "day").select(
        "meter_id", "day", "landed", "replaced", F.inline(F.arrays_zip("seconds", "usage")).alias("second", "usage_kwh")).select(
            "*", instant_after(F.col("day"), F.col("second")).alias("ts_utc"))
    closes = F.col("closes")
    in_time = hours.withColumn("closes", closing_time(closing_hours)).where(
        (closes >= after) & (closes < before) & (F.col("landed") <= closes)
        & (F.col("replaced").isNull() | (F.col("replaced") > closes)))
    by_meter = in_time.groupBy("meter_id", "day", "ts_utc").agg(F.count(F.lit(1)).alias("n"), F.sum("usage_kwh").alias("usage_kwh"))
    return by_meter.groupBy("ts_utc").agg(
        F.count("meter_id").alias("meters"), F.sum("n").alias("n_readings"), F.sum("usage_kwh").cast(KWH).alias("usage_kwh"))


def publish_hourly_demand(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          zone: str = ZONE, closing_hours: int = CLOSING_HOURS,
                          max_files_per_trigger: int | None = None, run_to_end: bool = True) -> StreamingQuery:
    """Publish each hour's demand under ``out_dir/hours`` and late readings under ``out_dir/late``.

    Export files must arrive in the order of ``landed_at``.  A row that arrives after its hour was
    published counts as late, whenever it landed.
    """
    def save(df: DataFrame, table: str, *parts: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch_id").parquet(
            f"{out_dir}/{table}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        read, this = batch.sparkSession.read, F.lit(batch_id).cast("long").alias("batch_id")
        rows = readings_by_landing(touched_landings(batch, source_dir), zone).select(
            *LANDING, "row_no", "ts_utc", "usage_kwh", "reason").persist()
        valid, closes = rd.valid_readings(rows), closing_time(closing_hours)
        before = read.schema(LATEST).parquet(f"{out_dir}/latest").where(F.col("batch_id") == batch_id - 1).first()
        before = before.latest if before else -(1 << 62)
        latest = max(before, batch.agg(F.max(F.unix_micros("landed_at"))).first()[0] or before)
        save(batch.sparkSession.range(1).select(F.lit(latest).cast("long").alias("latest"), this), "latest")

        save(rows.select(*LANDING, F.trunc("landed_at", "month").alias("landed_in"), this).distinct(), "landings", "landed_in")
        day = F.to_date("ts_utc")
        save(valid.groupBy(*LANDING, day.alias("day")).agg(
            F.collect_list(seconds_from(day, F.col("ts_utc"))).alias("seconds"), F.collect_list("usage_kwh").alias("usage")).select(
                "*", F.trunc("day", "month").alias("month"), this), "readings", "month")
        save(valid.where((F.unix_micros("landed_at") > closes) | (closes < before)).select(
            *LANDING, "row_no", "ts_utc", "usage_kwh", this), "late")

        # Hours that closed since the batch before; the months in question limit what is read.
        day_of = lambda micros: F.date_from_unix_date(F.lit((micros - closing_hours * HOUR_MICROS) // DAY_MICROS).cast("int"))
        month_of = lambda micros: F.trunc(day_of(micros), "month")
        days = read.schema(DAYS).parquet(f"{out_dir}/readings").where(
            (F.col("batch_id") <= batch_id) & (F.col("month") <= month_of(latest)) & (F.col("day") <= day_of(latest)))
        if before > 0:
            days = days.where((F.col("month") >= month_of(before)) & (F.col("day") >= day_of(before)))
        first = F.lit(days.agg(F.min(F.trunc("landed_at", "month"))).first()[0]).cast("date")
        landed = read.schema(LANDED).parquet(f"{out_dir}/landings").where(
            (F.col("landed_in") >= first) & (F.col("batch_id") <= batch_id))
        save(closed_hours(days, landed, before, latest, closing_hours).select("*", this), "hours")
        rows.unpersist()

    empty = {"latest": LATEST, "readings": DAYS, "landings": LANDED}
    for table, schema in empty.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{out_dir}/{table}")
    writer = (with_arrived_file(export_stream(spark, source_dir, max_files_per_trigger)).writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    query = writer.trigger(availableNow=True).start() if run_to_end else writer.start()
    if run_to_end:
        query.awaitTermination()
    return query


def hourly_demand_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """All hours published so far."""
    return spark.read.schema("ts_utc timestamp_ntz, meters long, n_readings long, usage_kwh decimal(18,4)").parquet(
        f"{out_dir}/hours").drop("batch_id")


def late_readings_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid readings that came too late for their hour, each landing as last parsed."""
    late = spark.read.schema("meter_id long, source_file string, landed_at timestamp, row_no long, "
                             "ts_utc timestamp_ntz, usage_kwh decimal(18,4), batch_id long").parquet(f"{out_dir}/late")
    newest = F.max("batch_id").over(Window.partitionBy(*LANDING))
    return late.withColumn("_newest", newest).where("batch_id = _newest").drop("_newest", "batch_id")
