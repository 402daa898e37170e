"""Many keyed series side by side in one shuffle.

Each series has at most one row per key. A chain of outer joins would shuffle an ever wider table
once per series; here all rows are stacked and grouped by their keys once. Null keys match each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_series(series: list[DataFrame], keys: list[str], how: str = "outer") -> DataFrame:
    """``keys`` and then the other columns of each of ``series``, null where it has no row.

    ``how``: 'outer' keeps the keys of any series, 'left' those of the first, 'inner' those in all.
    The second series with a column of some name has it as ``<name>_source2``, the third as
    ``<name>_source3``.
    """
    if how not in ("outer", "left", "inner"):
        raise ValueError(f"unknown way to merge: {how}")
    seen: dict[str, int] = {}
    parts, columns = [], []
    for i, df in enumerate(series):
        values = [c for c in df.columns if c not in keys]
        for c in values:
            seen[c] = seen.get(c, 0) + 1
            columns.append(F.col(f"_{i}")[c].alias(c if seen[c] == 1 else f"{c}_source{seen[c]}"))
        parts.append(df.select(*keys, F.struct(F.lit(True).alias("_known"), *values).alias(f"_{i}")))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    merged = stacked.groupBy(*keys).agg(*[F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(series))])
    needed = {"outer": [], "left": [0], "inner": range(len(series))}[how]
    return merged.where(reduce(lambda a, i: a & F.col(f"_{i}").isNotNull(), needed, F.lit(True))).select(*keys, *columns)
