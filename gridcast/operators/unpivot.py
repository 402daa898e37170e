"""Statistics of many columns as one keyed aggregation.

An aggregate with one expression per column and statistic takes longer to compile than to run once
a table has hundreds of columns, and its last step holds all of them in one task. With one row per
value, keyed by column, the plan stays small and every column has its own group.

In long tables, even one row per value is too many. There every task first sums up its own rows as
arrays, and only what it found is keyed by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "position"
VALUE = "value"


def column_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per row of ``df`` and column: its ``position`` in ``cols`` and ``value`` as double."""
    return df.select(F.posexplode(doubles(cols)).alias(POSITION, VALUE))


def column_statistics(df: DataFrame, cols: list[str], *statistics: Column) -> DataFrame:
    """``position``, ``column_name`` and ``statistics`` (aggregates of ``value``) of every column.
    Statistics are null where ``df`` has no rows."""
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), f"{POSITION} int, column_name string")
    found = column_values(df, cols).groupBy(POSITION).agg(*statistics)
    return names.join(found, POSITION, "left")


def value_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values (rows by columns) of batches whose first column is an array of ``width`` doubles, and
    which of them are there. Missing ones are 0."""
    for batch in batches:
        flat = batch.column(0).flatten()
        there = flat.is_valid().to_numpy(zero_copy_only=False).reshape(-1, width)
        yield flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, width), there


def column_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """``position``, ``column_name`` and, over the non-null values of every column, their number ``n``,
    ``mean``, sum of squared deviations ``squares``, ``lowest`` and ``highest``; ``rows`` counts all rows.
    All are null where ``df`` has no rows, and the last four without values. Equal columns get equal results."""
    width = len(cols)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n, mean, squares = 0, np.zeros(width), np.zeros(width), np.zeros(width)
        lowest, highest = np.full(width, np.nan), np.full(width, -np.inf)
        with np.errstate(all="ignore"):  # columns may hold infinite values
            for x, there in value_blocks(batches, width):
                count = there.sum(axis=0)
                least, most = np.fmin.reduce(np.where(there, x, np.nan), axis=0), np.where(there, x, -np.inf).max(axis=0)
                # The mean of equal values is that value, without round-off.
                center = np.where(least == most, least, x.sum(axis=0) / np.maximum(count, 1))
                spread = (np.where(there, x - center, 0.0) ** 2).sum(axis=0)
                total, step = np.maximum(n + count, 1), center - mean
                squares += np.where(count > 0, spread + step * step * n * (count / total), 0.0)
                mean += np.where(count > 0, step * (count / total), 0.0)
                rows, n = rows + len(x), n + count
                lowest, highest = np.fmin(lowest, least), np.maximum(highest, most)
        if rows:
            found = [pa.array(v, mask=n == 0) for v in (mean, squares, lowest, highest)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype="int32")), pa.array(np.full(width, rows)), pa.array(n.astype("int64")), *found],
                                             [POSITION, "rows", "n", "mean", "squares", "lowest", "highest"])

    parts = df.select(doubles(cols)).mapInArrow(sum_up, f"{POSITION} int, rows long, n long, mean double, squares double, lowest double, highest double")
    # One row per task and column. In a fixed order, they add up to the same for equal columns.
    merged = parts.groupBy(POSITION).agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "squares")))).alias("parts"))
    add = lambda term: F.aggregate("parts", F.lit(0.0), lambda total, part: total + term(part))
    first = F.get("parts", F.lit(0))["mean"]
    merged = merged.withColumn("mean", F.when(F.col("n") > 0, first + add(lambda p: p["n"] * (p["mean"] - first)) / F.col("n")))
    squares = F.when(F.col("n") > 0, add(lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), f"{POSITION} int, column_name string")
    return names.join(merged.select(POSITION, "rows", "n", "mean", squares.alias("squares"), "lowest", "highest"), POSITION, "left")


def central_values(df: DataFrame, cols: list[str], bounds: list[tuple[float, float]]) -> DataFrame:
    """``position``, ``value`` and the number ``n`` of times that a task found it, for the non-null values
    of every column within its ``bounds``. Values outside count as infinitely low or high, so ranks stay as they are."""
    width = len(cols)
    low, high = np.array(bounds, float).T

    def clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.zeros((2, width), "int64")
        batch = lambda position, value, n: pa.RecordBatch.from_arrays([pa.array(position.astype("int32")), pa.array(value), pa.array(n)], [POSITION, VALUE, "n"])
        for x, there in value_blocks(batches, width):
            below, above = there & (x < low), there & ~(x <= high)
            ends += below.sum(axis=0), above.sum(axis=0)
            position, row = np.nonzero((there & ~below & ~above).T)
            yield batch(position, x[row, position], np.ones(len(row), "int64"))
        for value, n in zip((-np.inf, np.inf), ends):
            found = np.nonzero(n)[0]
            yield batch(found, np.full(len(found), value), n[found])

    return df.select(doubles(cols)).mapInArrow(clip, f"{POSITION} int, {VALUE} double, n long")


def doubles(cols: list[str]) -> Column:
    """The values of ``cols`` as an array of doubles. It is stated as SQL text, since hundreds of
    column objects take seconds to make."""
    quoted = ["`" + c.replace("`", "``") + "`" for c in cols]
    return F.expr(f"cast(array({', '.join(f'cast({c} as double)' for c in quoted)}) as array<double>)")
