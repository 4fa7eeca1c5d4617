"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A reference list at or under this many rows may be copied to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a side for broadcast only when it has at most ``max_rows`` rows.

    The count reads the side once; beyond the bound the frame is returned
    as is and Spark plans a shuffle join (with adaptive skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
