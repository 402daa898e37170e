"""Keep-latest / keep-first selection per key.

Both are expressed as a grouped ``max_by``/``min_by`` over a struct of the wanted columns.
That is a hash aggregate with a map-side partial step: every task reduces its rows per key
before the shuffle, so a key repeated many times (revisions, resent batches, a hot key)
costs one row per task in the exchange instead of all of its copies, and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order_col: str, columns: list[str] | None,
          agg) -> DataFrame:
    value_cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    picked = df.groupBy(*keys).agg(agg(packed, F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in value_cols])


def latest_by_key(df: DataFrame, keys: list[str], order_col: str,
                  columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row with the highest ``order_col``.

    The winning row is taken whole, NULLs included (a newer record with a missing value
    replaces an older value). Rows that tie on ``order_col`` must be copies of each other.
    Null keys form their own group, as in SQL GROUP BY.
    """
    return _pick(df, keys, order_col, columns, F.max_by)


def earliest_by_key(df: DataFrame, keys: list[str], order_col: str,
                    columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row with the lowest ``order_col``."""
    return _pick(df, keys, order_col, columns, F.min_by)
