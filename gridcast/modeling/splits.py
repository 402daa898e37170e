"""Temporal splits on a dense row ordinal (no shuffling of time)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import ORD

TS = "valueDateTimeOffset"


def holdout_bounds(n: int, train_frac: float = 0.8, max_lag: int = 96,
                   require_test: bool = True) -> tuple[int, int]:
    """(cut, test_start): train is ord < cut, test is ord >= test_start; the gap of
    ``max_lag`` rows keeps lagged features of test rows out of the training span.
    An empty test side is an error unless only the training side is wanted."""
    cut = int(math.floor(train_frac * n))
    test_start = min(cut + max_lag, n)
    if require_test and test_start >= n:
        raise ValueError(f"holdout split leaves no test rows (n={n}, cut={cut}, gap={max_lag})")
    return cut, test_start


def holdout_sides(matrix: DataFrame, train_frac: float = 0.8, max_lag: int = 96) -> DataFrame:
    """valueDateTimeOffset, ord, side ('train' / 'test') for rows in either side. A table too
    short for the gap has no test rows."""
    cut, test_start = holdout_bounds(matrix.count(), train_frac, max_lag, require_test=False)
    side = F.when(F.col(ORD) < cut, "train").when(F.col(ORD) >= test_start, "test")
    return matrix.select(TS, F.col(ORD).cast("long").alias(ORD), side.alias("side")).where(F.col("side").isNotNull())


def date_bounds(train_end: str, test_start: str) -> tuple[dt.datetime, dt.datetime]:
    end = dt.datetime.combine(dt.date.fromisoformat(train_end), dt.time(23, 59, 59), dt.timezone.utc)
    start = dt.datetime.combine(dt.date.fromisoformat(test_start), dt.time(0, 0), dt.timezone.utc)
    return end, start


def date_sides(matrix: DataFrame, train_end: str, test_start: str) -> DataFrame:
    """valueDateTimeOffset, side: train up to ``train_end`` 23:59:59 UTC, test from
    ``test_start`` 00:00 UTC; a row in both sides appears twice. Empty sides are errors."""
    end, start = date_bounds(train_end, test_start)
    train = matrix.where(F.col(TS) <= F.lit(end)).select(TS, F.lit("train").alias("side"))
    test = matrix.where(F.col(TS) >= F.lit(start)).select(TS, F.lit("test").alias("side"))
    counts = train.unionByName(test).groupBy("side").count().collect()
    have = {r["side"]: r["count"] for r in counts}
    if not have.get("train") or not have.get("test"):
        raise ValueError(f"date split has an empty side: {have}")
    return train.unionByName(test)


def expanding_folds(n: int, k: int = 3, min_train: float = 0.6) -> list[tuple[int, int, int]]:
    """(fold, train_end, val_end) for k expanding-window folds over n ordered rows."""
    m = int(math.floor(min_train * n))
    return [(i, m + (n - m) * (i + 1) // (k + 1), m + (n - m) * (i + 2) // (k + 1)) for i in range(k)]


def walk_forward_steps(n: int, steps: int = 5, min_frac: float = 0.6) -> list[tuple[int, int, int]]:
    """(step, train_end, test_end): fit on ord < train_end, test on [train_end, test_end)."""
    m = int(math.floor(min_frac * n))
    size = (n - m) // steps
    return [(i, m + i * size, m + (i + 1) * size) for i in range(steps)]
