"""Broadcast only what is proven small.

A side is broadcast after its row count has been measured and found within a
limit; otherwise it is returned unchanged and the planner shuffles it (and AQE
may still switch strategy at run time from real shuffle sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows we are willing to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows.

    The count stops early: only ``max_rows + 1`` rows are ever counted.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
