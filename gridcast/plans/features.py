"""Time-series features of the half-hourly dataset.

The dataset is first put on a regular half-hour grid; its dense grid index ``ord`` then
drives every row-order feature (lags, rolling statistics), evaluated in blocks with a
halo (see ``operators.ordered``) so that a long series is spread over many tasks. Scalar
features (Fourier terms, calendar) are plain column expressions. Interactions multiply
the most variable features, found by one aggregation over all candidate columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import calendar_columns
from ..functions.fourier import FOURIER_HARMONICS, FOURIER_PERIODS_H, fourier_columns
from ..operators.ordered import ORD, add_ordinal, fill_all_forward, forward_fill_unbounded, ordered_blocks, ordered_select, renumber
from ..operators.regrid import regularize
from ..operators.unpivot import column_moments
from ..session import cut_lineage
from .dataset import PRE_SHIFTED, TARGET, TS, load_dataset

GRID_STEP_S = 1800


@dataclass(frozen=True)
class FeatureSpec:
    """Which features to build. Columns already shifted by two periods in the dataset
    get lags and windows two shorter, so the same history depth is not duplicated."""
    max_lag: int = 96
    lags: tuple[int, ...] = (1, 2, 4, 8, 16, 24, 48)
    shifted_lags: tuple[int, ...] = (1, 2, 6, 14, 22, 46, 94, 334)
    windows: tuple[int, ...] = (4, 8, 16, 24, 48)
    shifted_windows: tuple[int, ...] = (2, 6, 14, 22, 46, 94, 334)
    pre_shifted: tuple[str, ...] = tuple(PRE_SHIFTED)
    fourier_periods: tuple[int, ...] = tuple(FOURIER_PERIODS_H)
    harmonics: int = FOURIER_HARMONICS
    outlier_threshold: float = 3.0
    top_variance: int = 15
    max_interactions: int = 20
    step_seconds: int = GRID_STEP_S

    def lag_set(self, col: str) -> list[int]:
        lags = self.shifted_lags if col in self.pre_shifted else self.lags
        return [k for k in lags if k <= self.max_lag]

    def window_set(self, col: str) -> list[int]:
        return list(self.shifted_windows if col in self.pre_shifted else self.windows)

    def within(self, n: int) -> FeatureSpec:
        """The same without windows longer than ``n`` rows, which no row of such a table can fill."""
        fits = lambda windows: tuple(w for w in windows if w <= n)
        return replace(self, windows=fits(self.windows), shifted_windows=fits(self.shifted_windows))


DEFAULT_SPEC = FeatureSpec()
ROLLING_STATS = ("mean", "std", "min", "max")


# ------------------------------------------------------------------------- selection

def numeric_regressors(schema: T.StructType, ts_col: str = TS, target: str = TARGET,
                       exclude: tuple[str, ...] = (ORD,)) -> list[str]:
    """Numeric or boolean columns other than the timestamp, the target and ``exclude``,
    in schema order."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, (T.NumericType, T.BooleanType))
            and f.name not in (ts_col, target, *exclude)]


def regressor_table(spark: SparkSession, schema: T.StructType, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    names = numeric_regressors(schema)
    rows = [(i + 1, n, n in spec.pre_shifted) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, column_name string, pre_shifted boolean")


def _numeric(c: str, schema: T.StructType) -> Column:
    dtype = schema[c].dataType
    return F.col(c).cast("int") if isinstance(dtype, T.BooleanType) else F.col(c)


# ---------------------------------------------------------------------- expressions

def lag_names(cols: list[str], spec: FeatureSpec) -> list[str]:
    return [f"{c}_lag_{k}" for c in cols for k in spec.lag_set(c)]


def shifted(column: pa.ChunkedArray, k: int) -> pa.Array:
    """The value ``k`` rows earlier, as a number."""
    values = column.combine_chunks()
    if pa.types.is_boolean(values.type):
        values = values.cast(pa.int32())
    return pa.concat_arrays([pa.nulls(min(k, len(values)), values.type), values.slice(0, max(len(values) - k, 0))])


def rolling_statistics(values: np.ndarray, size: int) -> list[np.ndarray]:
    """``ROLLING_STATS`` of the last ``size`` values at every row; NaN where one of them is missing."""
    out = np.full((len(ROLLING_STATS), len(values)), np.nan)
    if len(values) >= size:
        last = sliding_window_view(values, size)
        # Added one by one, oldest first, the same values always give the same mean.
        mean = sum(last[:, k] for k in range(size)) / size
        deviation = last.std(axis=1, ddof=1) if size > 1 else np.nan
        for row, stat in zip(out, (mean, deviation, last.min(axis=1), last.max(axis=1))):
            row[size - 1:] = stat
    return list(out)


def rolling_names(cols: list[str], spec: FeatureSpec) -> list[str]:
    return [f"{c}_rolling_{s}_{w}" for c in cols for w in spec.window_set(c) for s in ROLLING_STATS]


def elapsed_hours(ts_col: str, t0_us: int) -> Column:
    return (F.unix_micros(ts_col) - F.lit(t0_us)) / F.lit(3_600_000_000.0)


def min_micros(df: DataFrame, ts_col: str = TS) -> int | None:
    return df.agg(F.min(F.unix_micros(ts_col)).alias("t0")).first()["t0"]


# ---------------------------------------------------------------------- feature steps

def regularized(dataset: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Dataset rows on the regular grid, with the grid index as ``ord``."""
    rows = dataset.drop(ORD) if ORD in dataset.columns else dataset
    return cut_lineage(regularize(rows, TS, spec.step_seconds))


def temporal_features(grid: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                      lags: bool = True, rolling: bool = True, target_lags: tuple[int, ...] = ()
                      ) -> DataFrame:
    """Grid rows plus lag and rolling columns of every numeric regressor (one pass over blocks
    of rows), and optional lags of the target.

    Rolling mean, sample deviation, min and max cover the last w rows (current included); NULL
    unless all w rows exist and are non-null.
    """
    regs = numeric_regressors(grid.schema)
    shifts = [(TARGET, k) for k in target_lags] + [(c, k) for c in regs for k in spec.lag_set(c) if lags]
    windows = [(c, size) for c in regs for size in spec.window_set(c) if rolling]
    depth = max([k for _, k in shifts] + [size - 1 for _, size in windows] + [0])
    number = {c: T.IntegerType() if isinstance(grid.schema[c].dataType, T.BooleanType) else grid.schema[c].dataType for c in {c for c, _ in shifts}}
    added = [T.StructField(f"{c}_lag_{k}", number[c]) for c, k in shifts]
    added += [T.StructField(f"{c}_rolling_{name}_{size}", T.DoubleType()) for c, size in windows for name in ROLLING_STATS]

    def block_features(rows: pa.Table) -> list[pa.Array]:
        out = [shifted(rows[c], k) for c, k in shifts]
        values = {c: rows[c].cast(pa.float64()).to_numpy() for c in {c for c, _ in windows}}
        return out + [pa.array(v, from_pandas=True) for c, size in windows for v in rolling_statistics(values[c], size)]

    return ordered_blocks(grid, block_features, added, lookback=depth)


def with_fourier(df: DataFrame, t0_us: int, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return df.select("*", *fourier_columns(elapsed_hours(TS, t0_us), list(spec.fourier_periods), spec.harmonics))


def with_calendar(df: DataFrame) -> DataFrame:
    return df.select("*", *calendar_columns(TS))


def outlier_filter(df: DataFrame, target: str = TARGET, threshold: float = 3.0, series: DataFrame | None = None) -> DataFrame:
    """Drop rows whose target is more than ``threshold`` sample standard deviations from
    its mean (both over non-null targets); rows with a null target are kept. ``series``: a
    table with the same targets that takes less to read."""
    stats = (series or df).agg(F.avg(target).alias("m"), F.stddev_samp(target).alias("s")).first()
    if stats["m"] is None or stats["s"] is None:
        return df
    far = F.abs(F.col(target) - F.lit(stats["m"])) > F.lit(threshold * stats["s"])
    return df.where(~F.coalesce(far, F.lit(False)))


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column, or in any of ``cols``."""
    return df.na.drop(how="any", subset=cols)


def variance_ranking(features: DataFrame, top: int = 15, exclude_prefix: str = f"{TARGET}_",
                     exclude: tuple[str, ...] = (TS, TARGET, ORD)) -> DataFrame:
    """Rank numeric columns by sample variance (non-null values), dropping null and zero
    variances; ties keep column order. Columns: rank, column_name, variance."""
    cands = [f.name for f in features.schema.fields
             if isinstance(f.dataType, (T.NumericType, T.BooleanType))
             and f.name not in exclude and not f.name.startswith(exclude_prefix)]
    if not cands:
        return features.sparkSession.createDataFrame([], "rank int, column_name string, variance double")
    found = column_moments(features, cands).withColumn("variance", F.when(F.col("n") > 1, F.col("squares") / (F.col("n") - 1)))
    kept = found.where(F.col("variance").isNotNull() & (F.col("variance") > 0) & ~F.isnan("variance"))
    # At most one row per candidate column: the ranking runs in one small task.
    ranked = kept.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("variance").desc(), F.col("position"))).cast("int"))
    return ranked.where(F.col("rank") <= top).select("rank", "column_name", "variance")


def interaction_pairs(ranked_names: list[str], max_pairs: int = 20) -> list[tuple[str, str]]:
    """Pairs (a, b) with b ranked after a, in ranking order, the first ``max_pairs``."""
    pairs = []
    for i, a in enumerate(ranked_names):
        for b in ranked_names[i + 1:]:
            if len(pairs) == max_pairs:
                return pairs
            pairs.append((a, b))
    return pairs


def interaction_columns(pairs: list[tuple[str, str]], schema: T.StructType) -> list[Column]:
    return [(_numeric(a, schema) * _numeric(b, schema)).cast("double").alias(f"{a}_x_{b}") for a, b in pairs]


def interactions_long(features: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per (row, pair): valueDateTimeOffset, pair, feature_a, feature_b, product."""
    schema = features.schema
    if not pairs:
        return features.sparkSession.createDataFrame(
            [], "valueDateTimeOffset timestamp, pair int, feature_a string, feature_b string, product double")
    items = F.array(*[F.struct(F.lit(i + 1).alias("pair"), F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                               (_numeric(a, schema) * _numeric(b, schema)).cast("double").alias("product"))
                      for i, (a, b) in enumerate(pairs)])
    return features.select(TS, F.explode(items).alias("p")).select(TS, "p.*")


def ranked_names(ranking: DataFrame) -> list[str]:
    """Column names of a ranking in rank order (at most a few dozen reach the driver)."""
    return [r["column_name"] for r in ranking.orderBy("rank").collect()]


def candidate_features(grid: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Grid rows with lag, rolling, Fourier and calendar columns, in that order."""
    t0 = min_micros(grid)
    return cut_lineage(with_calendar(with_fourier(temporal_features(grid, spec), t0, spec)))


def fill_gaps(grid: DataFrame) -> DataFrame:
    """Grid rows in which every missing regressor has its last earlier value. The target and
    text columns keep their gaps, as do regressors before their first value."""
    return fill_all_forward(grid, numeric_regressors(grid.schema))


def training_matrix(dataset: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, target_lags: tuple[int, ...] = ()) -> DataFrame:
    """Training feature table: lags, rolling statistics and Fourier terms on the regular
    grid, then outlier removal, calendar attributes, interactions of the most variable
    features, and finally rows with any missing value dropped.

    Gaps of the regressors are filled first, so that a feed that covers only part of the
    periods keeps its features and costs no rows but those before its first value. Windows longer
    than the whole history are left out. Keeps ``ord``, renumbered 0..n-1 over the kept rows, for splits.

    ``target_lags`` adds earlier values of the target. They cost no rows where they are missing.

    With hundreds of columns, the table is by far the largest one here. It is stored once, before the
    interactions, and its rows are not shuffled after that.
    """
    grid = cut_lineage(fill_gaps(regularized(dataset, spec)))
    spec = spec.within(grid.count())
    feats = with_fourier(temporal_features(grid, spec, target_lags=target_lags), min_micros(grid), spec)
    feats = cut_lineage(with_calendar(outlier_filter(feats, TARGET, spec.outlier_threshold, grid)))
    names = ranked_names(variance_ranking(feats, spec.top_variance))
    pairs = interaction_pairs(names, spec.max_interactions)
    feats = feats.select("*", *interaction_columns(pairs, feats.schema))
    lagged = [f"{TARGET}_lag_{k}" for k in target_lags]
    needed = [c for c in feats.columns if c not in lagged]
    complete = renumber(drop_incomplete(feats, needed))
    return complete.select(*(c for c in needed if c != ORD), *lagged, ORD)


# ---------------------------------------------------------------- forecast-time extras

TARGET_LAGS = (1, 2, 4, 8, 16, 24, 48)


def lag_cross_interactions(grid: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, n_target_lags: int = 5,
                           max_pairs: int = 10) -> DataFrame:
    """Products of the first target lags with regressor lags, the first ``max_pairs``."""
    regs = numeric_regressors(grid.schema)
    reg_lags = lag_names(regs, spec)
    t_lags = [f"{TARGET}_lag_{k}" for k in TARGET_LAGS][:n_target_lags]
    pairs = [(t, r) for t in t_lags for r in reg_lags][:max_pairs]
    feats = temporal_features(grid, spec, rolling=False, target_lags=TARGET_LAGS)
    return feats.select(TS, *[(F.col(t) * F.col(r)).cast("double").alias(f"{t}_x_{r}") for t, r in pairs])


def seasonal_decomposition(dataset: DataFrame, max_period: int = 24, min_rows: int = 48) -> DataFrame:
    """Classical additive decomposition of the forward-filled target in row order.

    trend: centred moving average over ``period`` rows (an even period uses period+1 rows
    with half-weight ends), extended at both ends by the least-squares line through the
    nearest ``period`` trend values; seasonal: mean detrended value per position modulo
    period, centred; residual: the rest.
    """
    rows = dataset.select(TS, TARGET)
    numbered = add_ordinal(rows, TS)
    filled = forward_fill_unbounded(numbered, TARGET, out_col="y")
    n = filled.count()
    if n < min_rows:
        return filled.select(TS, F.col("y").alias("trend"), F.lit(0.0).alias("seasonal"),
                             F.lit(0.0).alias("residual"))
    period = min(max_period, n // 4)
    even = period % 2 == 0
    span = period + 1 if even else period
    half = span // 2

    def build(w):
        frame = w.rowsBetween(-(span - 1), 0)
        total = F.sum("y").over(frame)
        if even:
            total = total - 0.5 * F.col("y") - 0.5 * F.lag("y", span - 1).over(w)
        full = F.count("y").over(frame) == span
        return [F.when(full, total / period).alias("_t")]

    trailing = ordered_select(filled.select(ORD, "y"), build, lookback=span - 1)
    centred = trailing.select((F.col(ORD) - half).alias(ORD), F.col("_t").alias("trend_c"))
    with_trend = filled.join(centred, ORD, "left")
    # Rows before the first target value have no trend, wherever the series starts.
    ends = with_trend.where(F.col("trend_c").isNotNull()).agg(F.min(ORD).alias("front"), F.max(ORD).alias("back")).first()
    if ends["front"] is None:
        return filled.select(TS, F.col("y").alias("trend"), F.lit(0.0).alias("seasonal"), F.lit(0.0).alias("residual"))
    front, back = ends["front"], ends["back"]
    fits = with_trend.agg(
        F.regr_slope(F.when(F.col(ORD) < front + period, F.col("trend_c")), F.col(ORD)).alias("b1"),
        F.regr_intercept(F.when(F.col(ORD) < front + period, F.col("trend_c")), F.col(ORD)).alias("a1"),
        F.regr_slope(F.when(F.col(ORD) > back - period, F.col("trend_c")), F.col(ORD)).alias("b2"),
        F.regr_intercept(F.when(F.col(ORD) > back - period, F.col("trend_c")), F.col(ORD)).alias("a2"),
    ).first()
    o = F.col(ORD)
    trend = (F.when(o < front, F.lit(fits["a1"]) + F.lit(fits["b1"]) * o)
             .when(o > back, F.lit(fits["a2"]) + F.lit(fits["b2"]) * o)
             .otherwise(F.col("trend_c")))
    detrended = with_trend.withColumn("trend", trend).withColumn("_phase", o % period) \
        .withColumn("_d", F.col("y") - F.col("trend"))
    # ``period`` rows (at most ``max_period``): broadcast by construction.
    phase_means = detrended.groupBy("_phase").agg(F.avg("_d").alias("_pm"))
    centred_means = phase_means.select(
        "_phase", (F.col("_pm") - F.avg("_pm").over(Window.partitionBy())).alias("seasonal"))
    out = detrended.join(F.broadcast(centred_means), "_phase")
    return out.select(TS, "trend", "seasonal", (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def modal_time_step(dataset: DataFrame) -> DataFrame:
    """Most frequent spacing (seconds) between consecutive timestamps, smallest on ties,
    and the forecast frequency it maps to (60, 3600 or 86400 seconds)."""
    rows = dataset.select(TS).where(F.col(TS).isNotNull()).distinct()
    numbered = add_ordinal(rows, TS)
    diffs = ordered_select(numbered, lambda w: [
        (F.unix_micros(TS) - F.lag(F.unix_micros(TS), 1).over(w)).alias("_d")], lookback=1)
    counts = diffs.where(F.col("_d").isNotNull()).groupBy((F.col("_d") / 1_000_000).cast("long").alias("step_seconds")) \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    best = counts.agg(F.min_by(F.struct("step_seconds", "occurrences"),
                               F.struct((-F.col("occurrences")).alias("o"), F.col("step_seconds"))).alias("b")).select("b.*")
    freq = (F.when(F.col("step_seconds") <= 60, 60).when(F.col("step_seconds") <= 3600, 3600)
            .otherwise(86400)).cast("long")
    return best.where(F.col("step_seconds").isNotNull()).select("step_seconds", "occurrences", freq.alias("freq_seconds"))


def future_grid(spark: SparkSession, last_us: int, freq_seconds: int, n_steps: int = 24,
                first_offset_s: int = 3600) -> DataFrame:
    """n_steps timestamps: last + ``first_offset_s``, then every ``freq_seconds``."""
    ids = spark.range(1, n_steps + 1)
    ts = F.timestamp_micros(F.lit(last_us + first_offset_s * 1_000_000)
                            + (F.col("id") - 1) * F.lit(freq_seconds * 1_000_000))
    return ids.select(F.col("id").cast("int").alias("step"), ts.alias(TS))


# ------------------------------------------------------------- (spark, data_dir) forms

def load_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    return regularized(load_dataset(spark, data_dir)).drop(ORD)


def _grid(spark, data_dir):
    return regularized(load_dataset(spark, data_dir))


def load_fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = _grid(spark, data_dir)
    return with_fourier(grid.select(TS), min_micros(grid))


def load_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(_grid(spark, data_dir).select(TS))


def load_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_filter(_grid(spark, data_dir).drop(ORD))


def load_drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_grid(spark, data_dir).drop(ORD))


def load_numeric_regressor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressor_table(spark, load_dataset(spark, data_dir).schema)


def load_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = _grid(spark, data_dir)
    feats = temporal_features(grid, rolling=False)
    return feats.select(TS, *lag_names(numeric_regressors(grid.schema), DEFAULT_SPEC))


def load_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = _grid(spark, data_dir)
    feats = temporal_features(grid, lags=False)
    return feats.select(TS, *rolling_names(numeric_regressors(grid.schema), DEFAULT_SPEC))


def load_variance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return variance_ranking(candidate_features(_grid(spark, data_dir)))


def load_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = candidate_features(_grid(spark, data_dir))
    pairs = interaction_pairs(ranked_names(variance_ranking(feats)), DEFAULT_SPEC.max_interactions)
    return interactions_long(feats, pairs)


def load_training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_matrix(load_dataset(spark, data_dir)).drop(ORD)


def load_lag_cross_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_cross_interactions(_grid(spark, data_dir))


def load_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_decomposition(load_dataset(spark, data_dir))


def load_modal_time_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return modal_time_step(load_dataset(spark, data_dir))


def load_future_grid(spark: SparkSession, data_dir: str, n_steps: int = 24) -> DataFrame:
    dataset = load_dataset(spark, data_dir)
    step = modal_time_step(dataset).first()
    last_us = dataset.agg(F.max(F.unix_micros(TS)).alias("t")).first()["t"]
    return future_grid(spark, last_us, step["freq_seconds"] if step else 3600, n_steps)
