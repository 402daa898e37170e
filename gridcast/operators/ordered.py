"""Row-order operators on long time series without a single-task window.

Many features are defined on row position in a time-ordered series (shift by k rows,
rolling windows of w rows, forward fill of at most k rows). A Spark window with an
ORDER BY but no PARTITION BY moves the whole series into one task. Instead:

``add_ordinal`` numbers rows 0..n-1 in time order. Rows are grouped into fixed time
blocks; a tiny per-block count table gives every block its starting offset, and a window
partitioned by block numbers the rows inside it. The result equals a global row_number.

``ordered_select`` evaluates row-order expressions in blocks of ``block_rows`` ordinals.
The last ``lookback`` rows of every block are copied into the next block as a halo, so
every expression that looks back at most ``lookback`` rows sees exactly the rows it would
see in one global window; halo copies are dropped after evaluation.

With ``keys``, each combination of their values is a series of its own. Long series are cut into
blocks as above, while short ones share tasks, so thousands of both go side by side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..session import cut_lineage
from .broadcast import broadcast_if_bounded

ORD = "ord"
_BLK = "_blk"
_OWN = "_own"

#: Default time block used to number rows (one week).
ORDINAL_BLOCK_SECONDS = 7 * 86400
#: Default number of ordinals evaluated together: some times the usual look-back of 334 rows,
#: and few enough for a year of half-hours to keep a dozen tasks busy.
BLOCK_ROWS = 1536


def _with_block_values(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per series and block. Null keys match."""
    by = [*keys, _BLK]
    named = values.withColumnsRenamed({c: f"_by_{c}" for c in by})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by])
    return rows.join(broadcast_if_bounded(named), same, "left").drop(*(f"_by_{c}" for c in by))


def add_ordinal(df: DataFrame, ts_col: str, tie_cols: list[str] | None = None,
                block_seconds: int = ORDINAL_BLOCK_SECONDS, ord_col: str = ORD, keys: list[str] | None = None) -> DataFrame:
    """Add ``ord_col`` = 0-based position of each row of its series in (ts_col, *tie_cols) order."""
    keys = keys or []
    blk = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(block_seconds * 1_000_000)).alias(_BLK)
    keyed = df.withColumn(_BLK, blk)
    counts = keyed.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("_n"))
    # One row per series and time block: the running total of a series is tiny.
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BLK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, _BLK).orderBy(F.col(ts_col), *[F.col(c) for c in (tie_cols or [])])
    numbered = _with_block_values(keyed, offsets, keys) \
        .withColumn(ord_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
    return numbered.drop(_BLK, "_off")


def renumber(df: DataFrame, ord_col: str = ORD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df``, some rows of an ordered series, with ``ord_col`` counted from 0 again in the same order.

    Rows stay in their tasks: only their positions are collected, in one list for each block of the
    series (8 bytes a row), and every row looks up its place in the list of its block.
    """
    blocked = df.withColumn(_BLK, F.floor(F.col(ord_col) / block_rows))
    left = blocked.groupBy(_BLK).agg(F.array_sort(F.collect_list(ord_col)).alias("_left"))
    # One row per block: the running total is tiny.
    before = Window.partitionBy().orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(left.select(_BLK, "_left", F.coalesce(F.sum(F.size("_left")).over(before), F.lit(0)).alias("_off")))
    place = (F.col("_off") + F.array_position("_left", F.col(ord_col)) - 1).cast("long")
    return _with_block_values(blocked, offsets, []).withColumn(ord_col, place).drop(_BLK, "_off", "_left")


def _with_halo(df: DataFrame, lookback: int, ord_col: str, block_rows: int) -> DataFrame:
    """Rows with their block, and copies of the last ``lookback`` ones in the next block, which are not its own."""
    block = max(block_rows, lookback)
    o = F.col(ord_col)
    home = F.floor(o / block)
    in_tail = (o % block) >= (block - lookback) if lookback > 0 else F.lit(False)
    targets = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    return df.withColumn(_BLK, F.explode(targets)).withColumn(_OWN, F.col(_BLK) == home)


def ordered_select(df: DataFrame, build: Callable[[WindowSpec], list[Column]], lookback: int,
                   ord_col: str = ORD, block_rows: int = BLOCK_ROWS, keys: list[str] | None = None) -> DataFrame:
    """Select ``df``'s columns plus ``build(w)``, where ``w`` orders the rows of a series by ``ord_col``.

    Expressions from ``build`` may look back at most ``lookback`` rows (lags, frames
    ending at the current row). ``ord_col`` must be a dense 0-based ordinal.
    """
    spread = _with_halo(df, lookback, ord_col, block_rows)
    w = Window.partitionBy(*(keys or []), _BLK).orderBy(ord_col)
    built = spread.select(*df.columns, _OWN, *build(w))
    return built.where(F.col(_OWN)).drop(_OWN)


def ordered_blocks(df: DataFrame, build: Callable[[pa.Table], list[pa.Array]], added: list[StructField], lookback: int,
                   ord_col: str = ORD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df``'s columns plus those ``added``, which ``build`` computes from the rows of a block in order.

    Like ``ordered_select``, for hundreds of columns or wide frames: a window would go through every
    frame again for each row.
    """
    names = df.columns
    fields = [f.name for f in added]

    def block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(ord_col)
        full = pa.table([*(rows[c] for c in names), *build(rows)], names=[*names, *fields])
        return full.filter(rows[_OWN])

    schema = StructType([*df.schema.fields, *added])
    return _with_halo(df, lookback, ord_col, block_rows).groupBy(_BLK).applyInArrow(block, schema)


def forward_fill(c: str, w: WindowSpec, limit: int) -> Column:
    """NULL takes the nearest earlier non-null value at most ``limit`` rows back."""
    return F.last(F.col(c), ignorenulls=True).over(w.rowsBetween(-limit, 0))


def forward_fill_unbounded(df: DataFrame, c: str, ord_col: str = ORD,
                           block_rows: int = BLOCK_ROWS, out_col: str | None = None) -> DataFrame:
    """NULLs of ``c`` take the last earlier non-null value, however far back."""
    out_col = out_col or c
    return fill_all_forward(df.withColumn(out_col, F.col(c)), [out_col], ord_col, block_rows)


def fill_all_forward(df: DataFrame, cols: list[str], ord_col: str = ORD, block_rows: int = BLOCK_ROWS,
                     keys: list[str] | None = None) -> DataFrame:
    """NULLs of every one of ``cols`` take its last earlier non-null value in the series, however far back.

    Two-level scan: a fill inside each block of ordinals, then a carry-in per block taken
    from a tiny table of each block's last non-null values.
    """
    keys = keys or []
    keyed = df.withColumn(_BLK, F.floor(F.col(ord_col) / block_rows))
    lasts = keyed.groupBy(*keys, _BLK).agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ord_col))).alias(c) for c in cols])
    # One row per series and block: the running carry of a series is small.
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(*keys, _BLK, *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])
    inside = Window.partitionBy(*keys, _BLK).orderBy(ord_col).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.select(_BLK, *[(F.last(c, ignorenulls=True).over(inside) if c in cols else F.col(c)).alias(c) for c in df.columns])
    filled = [F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    return _with_block_values(local, carry, keys).select(*filled)
