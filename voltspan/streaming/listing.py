"""Streaming high-water marks over a download folder listing as new paths appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltspan.operators import downloads as dl
from voltspan.schemas import LISTING_SCHEMA
from voltspan.sources.listing import export_manifest
from voltspan.streaming.exports import ANY_AGE


def track_newest_held(spark: SparkSession, listing_dir: str, state_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None,
                      run_to_end: bool = True) -> StreamingQuery:
    """Maintain each meter's newest day held as listing rows stream in.

    Odd names are skipped by the manifest parser.  A streaming aggregation
    keeps the running maximum per meter in the checkpointed state store; each
    micro-batch writes the meters it changed to its own ``batch_id``
    partition, overwritten if the batch is replayed.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    newest = (export_manifest(reader.parquet(listing_dir))
              .groupBy("meter_id").agg(F.max("file_date").alias("newest_held")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    writer = (newest.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    query = writer.trigger(availableNow=True).start() if run_to_end else writer.start()
    if run_to_end:
        query.awaitTermination()
    return query


def high_water_mark_view(spark: SparkSession, state_dir: str, meters: DataFrame, as_of,
                         lookback_days: int = dl.LOOKBACK_DAYS) -> DataFrame:
    """Current high-water mark per registered meter from the maintained newest days."""
    newest = (spark.read.parquet(state_dir).select("meter_id", "newest_held")
              .withColumnRenamed("newest_held", "file_date"))
    return dl.high_water_mark(meters, newest, as_of, lookback_days)
