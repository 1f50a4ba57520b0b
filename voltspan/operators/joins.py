"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a dimension is shipped to every task.  Above them
# the join shuffles both sides and adaptive execution handles any skew.
PLAN_BROADCAST_ROWS = 100_000
METER_BROADCAST_ROWS = 500_000
# Of two or three numbers each.
DAY_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
