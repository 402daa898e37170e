"""Reindexing an irregular series onto a regular time grid (as-of backward).

Every grid point from the first to the last timestamp takes the whole latest row at or
before it. Instead of an unpartitioned window, each row is paired with the next row's
timestamp (an equi-join on the dense ordinal) and emits the grid points in
[its timestamp, next timestamp), so the work spreads over all tasks and a grid point is
produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import ORD, add_ordinal


def regularize(rows: DataFrame, ts_col: str, step_seconds: int, ord_col: str = ORD) -> DataFrame:
    """Rows on the grid t0 + k*step (t0 = first timestamp) with ``ord_col`` = k.

    ``rows`` must have one row per timestamp. Columns keep their order; the timestamp
    becomes the grid point.
    """
    bounds = rows.agg(F.min(F.unix_micros(ts_col)).alias("lo"),
                      F.max(F.unix_micros(ts_col)).alias("hi")).first()
    if bounds["lo"] is None:
        return rows.withColumn(ord_col, F.lit(None).cast("long")).limit(0)
    lo_us, hi_us = bounds["lo"], bounds["hi"]
    step_us = step_seconds * 1_000_000
    last_k = (hi_us - lo_us) // step_us

    numbered = add_ordinal(rows, ts_col, ord_col="_i")
    following = numbered.select((F.col("_i") - 1).alias("_i"), F.unix_micros(ts_col).alias("_next_us"))
    paired = numbered.join(following, "_i", "left")
    t_us = F.unix_micros(ts_col) - F.lit(lo_us)
    first_k = F.ceil(t_us / F.lit(step_us))
    end_k = F.coalesce(F.ceil((F.col("_next_us") - F.lit(lo_us)) / F.lit(step_us)) - 1, F.lit(last_k))
    points = paired.withColumn("_k", F.explode(F.sequence(first_k.cast("long"), end_k.cast("long"))))
    # sequence() counts down when end < start; such rows own no grid point.
    points = points.where((F.col("_k") >= first_k) & (F.col("_k") <= end_k))
    grid_ts = F.timestamp_micros(F.lit(lo_us) + F.col("_k") * F.lit(step_us))
    return points.select(*[grid_ts.alias(c) if c == ts_col else F.col(c) for c in rows.columns],
                         F.col("_k").cast("long").alias(ord_col))
