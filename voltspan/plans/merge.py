"""Incremental merge of landed export batches into a readings table and a quarantine.

Each batch is parsed on its own (every parsing rule is local to one file)
and stored in its own ``batch_id=<n>`` partition; re-running a batch
overwrites that partition.  The readings table merges on read by the key
``(meter_id, source_file, row_no)``: for each file only its latest landing
counts, so a file landing again replaces all its earlier rows, including
rows it no longer has, whatever the order of the batches.  A landing spread
over several batches is put together and parsed again as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.operators import readings as rd
from voltspan.schemas import EXPORT_COLUMNS
from voltspan.sources.exports import current_export_rows

READING_COLUMNS = ["account_id", "meter_id", "source_file", "row_no", "local_ts", "ts_utc",
                   "usage_kwh"]
REJECT_COLUMNS = ["meter_id", "source_file", "row_no", "date", "usage", "reason"]


def merge_export_batch(batch: DataFrame, store_dir: str, batch_id: int, zone: str = ZONE) -> None:
    """Parse one batch of landed export rows and store it under ``batch_id``."""
    classified = rd.classified_rows(current_export_rows(batch), zone)
    classified.write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/batch_id={batch_id}")


def _current(spark: SparkSession, store_dir: str, zone: str) -> DataFrame:
    """Parsed rows of every file's latest landing."""
    in_file = Window.partitionBy("meter_id", "source_file")
    latest = (spark.read.parquet(store_dir).withColumn("_latest", F.max("landed_at").over(in_file))
              .where(F.col("landed_at") == F.col("_latest")).drop("_latest")
              .withColumn("_in_parts", F.min("batch_id").over(in_file) != F.max("batch_id").over(in_file)))
    joined = latest.where("_in_parts").select(*EXPORT_COLUMNS)
    columns = [*dict.fromkeys(READING_COLUMNS + REJECT_COLUMNS)]
    return latest.where("not _in_parts").select(*columns).unionByName(
        rd.classified_rows(current_export_rows(joined), zone).select(*columns))


def merged_readings(spark: SparkSession, store_dir: str, zone: str = ZONE) -> DataFrame:
    """The readings table: valid readings of every file's latest landing."""
    return _current(spark, store_dir, zone).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def merged_quarantine(spark: SparkSession, store_dir: str, zone: str = ZONE) -> DataFrame:
    """The quarantine: rejected rows of every file's latest landing, with reasons."""
    return _current(spark, store_dir, zone).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
