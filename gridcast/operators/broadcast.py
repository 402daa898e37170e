"""Size-checked broadcast of a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup broadcast to every task without a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``lookup`` for broadcast only after counting it under ``max_rows``; beyond the
    bound it is returned as is and joins fall back to a shuffle (sort-merge) join."""
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
