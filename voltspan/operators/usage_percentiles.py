"""Percentiles of hourly usage over long ranges, from stored monthly summaries.

Each account and month has one summary of a few kilobytes, a KLL sketch.  Summaries
can be merged, so a year comes from its months, and a new month needs only its own
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that a summary keeps at its top level.  Ranks are then off by less than 1% of the readings.
SUMMARY_SIZE = 800


def monthly_usage_summaries(valid: DataFrame) -> DataFrame:
    """``account_id, year, month, summary``; tasks summarize their own readings before any are moved."""
    local_ts = F.col("local_ts")
    return valid.groupBy("account_id", F.year(local_ts).alias("year"), F.month(local_ts).alias("month")).agg(
        F.kll_sketch_agg_double(F.col("usage_kwh").cast("double"), SUMMARY_SIZE).alias("summary"))


def yearly_usage_percentiles(summaries: DataFrame) -> DataFrame:
    """``account_id, year, n_readings, p50_kwh, p95_kwh`` from the summaries alone.

    ``n_readings`` is exact; the percentiles are readings whose rank is within 1% of the wanted one.
    """
    years = summaries.groupBy("account_id", "year").agg(F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("all"))
    percentile = lambda rank: F.kll_sketch_get_quantile_double("all", F.lit(rank))
    return years.select("account_id", "year", F.kll_sketch_get_n_double("all").alias("n_readings"),
                        percentile(0.5).alias("p50_kwh"), percentile(0.95).alias("p95_kwh"))
