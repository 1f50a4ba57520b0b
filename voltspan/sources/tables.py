"""Read the engine's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Parquet keeps filters and column selections of later operators pushed
    down into the scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
