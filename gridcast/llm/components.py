"""Connected components of a large, sparse graph by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import cut_lineage


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b: long); nodes of a component share a root.

    In each round every node moves to the neighbour (or itself) that comes first in an order
    drawn anew for the round. The nodes moved to form the next, smaller graph; a random order
    leaves a fixed share of them on average, so that long chains take few rounds too.
    """
    edges = cut_lineage(edges.where("a <> b").distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(c, F.lit(len(moves))).alias("rank"), F.col(c).alias("node"))
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
        move = cut_lineage(near.select(F.col("a").alias("node"), F.least("near", ranked("a"))["node"].alias("root")))
        moves.append(move)
        ends = [move.toDF(c, f"{c}_root") for c in "ab"]
        edges = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        edges = cut_lineage(edges.where("a <> b").distinct())
    if not moves:
        return edges.toDF("node", "root")
    follow = lambda later, move: move.join(later.toDF("root", "last"), "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return reduce(follow, reversed(moves))
