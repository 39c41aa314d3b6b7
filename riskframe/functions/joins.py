"""Broadcast hints that are only given to tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count of a lookup table (runs, bin plans) that is shipped to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count stops at ``max_rows + 1`` rows; above the bound the join is
    planned as usual and AQE picks a shuffled join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
