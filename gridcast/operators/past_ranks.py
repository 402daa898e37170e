"""Exact quantiles of what was known at each of many moments.

Every moment sees all values up to it, so comparing each moment with its whole past takes time
that grows with the square of the history. Here the values are dealt into buckets by size. How
many values each bucket holds at each moment is a running count, and these counts tell in which
bucket a wanted rank lies. Only the values of that bucket are then looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .broadcast import broadcast_if_bounded

#: Ranges of values that a group is dealt into, about equally full.
BUCKETS = 256


def quantiles_so_far(values: DataFrame, moments: DataFrame, keys: list[str], shares: list[float]) -> DataFrame:
    """(keys, moment, quantiles): for each row of ``moments`` (keys, moment), the values below which
    ``shares`` of the group's values up to that moment lie, interpolated between the two nearest ranks.

    ``values`` is (keys, at, value); a value counts from ``at`` on, null ones never. Keys are never
    null and no moment comes twice. Moments without earlier values are left out.
    """
    present = values.where("value is not null and at is not null")
    cuts = F.percentile_approx("value", [k / BUCKETS for k in range(1, BUCKETS)], 20 * BUCKETS)
    bounds = broadcast_if_bounded(present.groupBy(*keys).agg(cuts.alias("bounds")))
    # A value that is a bound itself has a bucket of its own (an odd one), so that a very frequent
    # value never fills a bucket that has to be searched.
    bucket = 2 * F.size(F.filter("bounds", lambda b: b < F.col("value"))) + F.array_contains("bounds", F.col("value")).cast("int")
    dealt = cut_lineage(present.join(bounds, keys).select(*keys, "at", "value", bucket.alias("bucket")))

    buckets = dealt.groupBy(*keys, "bucket").agg(F.min("value").alias("least"))
    asked = moments.join(buckets, keys).withColumn("at", F.col("moment"))
    steps = dealt.groupBy(*keys, "bucket", "at").agg(F.count("*").alias("n"))
    so_far = Window.partitionBy(*keys, "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = steps.unionByName(asked, allowMissingColumns=True).withColumn("held", F.coalesce(F.sum("n").over(so_far), F.lit(0))) \
        .where("moment is not null and held > 0")

    seen = Window.partitionBy(*keys, "moment")
    below = F.sum("held").over(seen.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("held")
    counted = held.withColumn("below", below).withColumn("size", F.sum("held").over(seen))
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(s)) * (F.col("size") - 1)).alias("place")) for i, s in enumerate(shares)]))
    placed = counted.select("*", place.alias("wanted")).select(*keys, "moment", "bucket", "least", "held", "below", "wanted.*")
    near = placed.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))))
    wanted = cut_lineage(near.withColumn("nth", F.col("rank") - F.col("below")).where("nth >= 0 and nth < held").drop("held", "below"))

    searched = wanted.where("bucket % 2 = 0")
    by_value = Window.partitionBy(*keys, "moment", "bucket").orderBy("value")
    inside = dealt.join(searched.select(*keys, "moment", "bucket").distinct(), [*keys, "bucket"]).where("at <= moment") \
        .select(*keys, "moment", "bucket", "value", (F.row_number().over(by_value) - 1).cast("long").alias("nth"))
    ends = searched.join(inside, [*keys, "moment", "bucket", "nth"]) \
        .unionByName(wanted.where("bucket % 2 = 1").withColumn("value", F.col("least")))

    low, high = F.floor("place"), F.ceil("place")
    pairs = ends.groupBy(*keys, "moment", "i", "place").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    between = F.when(low == high, F.col("lo")).otherwise((high - F.col("place")) * F.col("lo") + (F.col("place") - low) * F.col("hi"))
    found = pairs.groupBy(*keys, "moment").agg(F.sort_array(F.collect_list(F.struct("i", between.alias("v")))).alias("found"))
    return found.select(*keys, "moment", F.transform("found", lambda q: q["v"]).alias("quantiles"))
