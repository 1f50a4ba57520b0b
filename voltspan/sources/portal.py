"""Availability checks from the customer portal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def available_days(portal_days: DataFrame) -> DataFrame:
    """Distinct ``(meter_id, day)`` the portal reported data for at least once.

    A later check with data wins over an earlier one without, so only the
    positive checks matter; the aggregation combines map-side.
    """
    return (portal_days.where(F.col("has_data"))
            .groupBy("meter_id", "day").agg(F.count(F.lit(1)).alias("_n_checks"))
            .select("meter_id", "day"))
