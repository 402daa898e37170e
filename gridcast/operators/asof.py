"""As-of selection of forecast vintages.

A forecast table holds many vintages (publications) per target time. A trader deciding at
``target - min_lead`` can only have seen vintages published by then; the usable vintage
is the latest of those. This is an as-of (backward) lookup within each target, written as
a filter plus a grouped ``max_by`` so that it runs as one partial hash aggregate keyed by
the target time, with no sort and no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dedup import latest_by_key


def latest_vintage(df: DataFrame, target_col: str, publish_col: str,
                   min_lead: dt.timedelta = dt.timedelta(hours=1),
                   max_age: dt.timedelta | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Per distinct ``target_col``: the row with the latest ``publish_col`` among rows
    published at least ``min_lead`` before the target (and, when ``max_age`` is given, no
    earlier than ``target - max_age``). Targets without a qualifying vintage drop out.
    Values of the chosen row are kept as they are, NULLs included."""
    lead_s = int(min_lead.total_seconds())
    cond = F.col(publish_col) <= F.col(target_col) - F.make_dt_interval(secs=F.lit(lead_s))
    if max_age is not None:
        age_s = int(max_age.total_seconds())
        cond = cond & (F.col(publish_col) >= F.col(target_col) - F.make_dt_interval(secs=F.lit(age_s)))
    return latest_by_key(df.where(cond), [target_col], publish_col, columns)


#: Time that one task looks at together when targets and rows share a long timeline.
TIMELINE_BLOCK_S = 7 * 86400


def known_at(targets: DataFrame, at: str, rows: DataFrame, known: str, best: list[str], found: str,
             min_lead: dt.timedelta = dt.timedelta(0), keys: list[str] | None = None, block_seconds: int = TIMELINE_BLOCK_S) -> DataFrame:
    """``targets`` with the struct ``found``: of all ``rows`` with the same ``keys`` that were ``known``
    at least ``min_lead`` before the target's time ``at``, the one with the greatest ``best`` columns
    (by the first, then the next); null if there was none.

    With the time known first in ``best`` this is an as-of join to the latest row; a greatest age is
    then a condition on ``found``. Targets and rows are laid on one timeline, which is cut into
    blocks. A block starts with the best row of the blocks before it, so no task needs all of it.
    """
    keys = keys or []
    moment = F.unix_micros(F.col(at)) - round(min_lead.total_seconds() * 1_000_000)
    line = targets.select(*keys, moment.alias("_t"), F.lit(1).alias("_side"), F.struct(*targets.columns).alias("_target")).unionByName(
        rows.where(F.col(known).isNotNull()).select(*keys, F.unix_micros(known).alias("_t"), F.lit(0).alias("_side"), F.struct(*best).alias("_best")), allowMissingColumns=True)
    line = line.withColumn("_block", F.floor(F.col("_t") / (block_seconds * 1_000_000)))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per series and block: the running maximum over them stays small.
    carried = line.groupBy(*keys, "_block").agg(F.max("_best").alias("_own")).select(*keys, "_block", F.max("_own").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_block").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("a._block").eqNullSafe(F.col("b._block"))
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    so_far = line.withColumn("_seen", F.max("_best").over(inside)).where("_side = 1")
    joined = so_far.alias("a").join(carried.alias("b"), same, "left")
    return joined.select("a._target.*", F.greatest("a._seen", "b._carried").alias(found))
