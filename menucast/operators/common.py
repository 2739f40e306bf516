"""Join helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped whole to every task. A dish row is
# about 100 bytes, so this keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Above the bound the frame is returned unmarked, and the planner falls back to a
    shuffled sort-merge join, where adaptive execution splits skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
