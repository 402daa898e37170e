"""Order statistics of large groups: running counts over sorted values, and exact quantiles.

An exact percentile of a group holds all of its values in one task, and so does a window that is
ordered by them. Here the sorted values are dealt out by range. Each range counts its rows by
itself and starts from what the ranges before it hold, of which there is one small row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .broadcast import broadcast_if_bounded

_RANGE = "_range"


def running_totals(rows: DataFrame, keys: list[str], value: str, counts: list[str]) -> DataFrame:
    """``rows`` with each of ``counts`` replaced by its total over all rows of the same ``keys`` whose
    ``value`` is the same or lower. No two rows share both keys and value."""
    dealt = cut_lineage(rows.repartitionByRange(*keys, value).withColumn(_RANGE, F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(_RANGE, *keys).agg(*[F.sum(c).alias(c) for c in counts])
    starts = totals.select(_RANGE, *keys, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in counts])
    inside = Window.partitionBy(_RANGE, *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in rows.columns if c not in counts]
    return dealt.join(broadcast_if_bounded(starts), [_RANGE, *keys]).select(
        *others, *[(F.sum(c).over(inside) + F.col(f"_before_{c}")).alias(c) for c in counts])


def quantiles(values: DataFrame, keys: list[str], value: str, shares: list[float], times: str | None = None) -> DataFrame:
    """(keys, quantiles): the values below which ``shares`` of each group's non-null values lie, in
    the order given, interpolated between the two nearest ranks as exact percentiles are.

    ``keys`` are never null; without any, all rows are one group. Groups without values are left out.
    ``times`` names a column that says how many times a row counts.
    """
    if not keys:
        return quantiles(values.withColumn("_all", F.lit(0)), ["_all"], value, shares, times).drop("_all")
    distinct = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg((F.sum(times) if times else F.count("*")).alias("n"))
    ranked = cut_lineage(running_totals(distinct.withColumn("last", F.col("n")), keys, value, ["last"]))
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(s)) * (F.col("size") - 1)).alias("at")) for i, s in enumerate(shares)]))
    wanted = ranked.groupBy(*keys).agg(F.max("last").alias("size")).select(*keys, place.alias("q")).select(*keys, "q.*")
    # A value has the ranks from last - n to last - 1.
    holds = lambda rank: (rank >= F.col("last") - F.col("n")) & (rank < F.col("last"))
    low, high = F.floor("at"), F.ceil("at")
    near = ranked.join(broadcast_if_bounded(wanted), keys).where(holds(low) | holds(high))
    ends = near.groupBy(*keys, "i", "at").agg(F.max(F.when(holds(low), F.col(value))).alias("lo"), F.max(F.when(holds(high), F.col(value))).alias("hi"))
    between = F.when(low == high, F.col("lo")).otherwise((high - F.col("at")) * F.col("lo") + (F.col("at") - low) * F.col("hi"))
    found = ends.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("i", between.alias("v")))).alias("found"))
    return found.select(*keys, F.transform("found", lambda q: q["v"]).alias("quantiles"))
