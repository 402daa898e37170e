"""Training and forecasting jobs.

Training: feature matrix -> temporal split -> hyper-parameter search per member (ridge,
lasso, boosted trees) -> fit on the training side -> score the test side with the members
and their mean ensemble -> metrics and best model -> residual percentiles (95% interval
width) -> importance -> refit the winner (or all members for the ensemble) on all rows ->
save the bundle, metrics and test forecast tables.

Forecast: load the bundle and history, lay out future times from the history's modal
step, carry the last regressor values forward, build the same features with one batch
plan (no step depends on an earlier prediction because the models use no target lags),
score, and add intervals. Models with lags of the target forecast step by step instead.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import calendar_columns
from ..functions.fourier import fourier_columns
from ..modeling import models as M
from ..modeling.bundle import load_bundle, load_residuals, save_bundle
from ..modeling.prep import feature_columns, fit_preprocessing, median_table, scaler_table
from ..modeling.recursive import predictor, recursive_steps
from ..modeling.search import TRIALS, search
from ..modeling.splits import (date_bounds, date_sides, expanding_folds, holdout_bounds, holdout_sides,
                               walk_forward_steps)
from ..operators.ordered import ORD, add_ordinal
from ..operators.ranks import quantiles
from ..session import cut_lineage, output_folder, prepare, save_table, scratch_path
from ..sources.history import read_history, write_text
from .dataset import TARGET, TS, load_dataset
from .evaluation import CONFIDENCE, LOWER_Q, UPPER_Q, listing_rank
from .features import (DEFAULT_SPEC, TARGET_LAGS, FeatureSpec, elapsed_hours, fill_gaps, future_grid, min_micros,
                       modal_time_step, regularized, temporal_features, training_matrix)

ORDER = ["ridge", "lasso", "gbt", "ensemble"]
#: Forward steps of a walk-forward evaluation.
WALK_STEPS = 5


# ------------------------------------------------------------------ shared preparation

def feature_matrix(spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
                   ) -> tuple[DataFrame, list[str]]:
    prepare(spark)
    matrix = training_matrix(load_dataset(spark, data_dir), spec)
    return matrix, feature_columns(matrix)


def split_rows(matrix: DataFrame, max_lag: int = 96, train_end: str | None = None,
               test_start: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the hold-out rule, or by dates when both are given."""
    if train_end and test_start:
        end, start = date_bounds(train_end, test_start)
        train, test = matrix.where(F.col(TS) <= F.lit(end)), matrix.where(F.col(TS) >= F.lit(start))
        if train.isEmpty() or test.isEmpty():
            raise ValueError("date split has an empty side")
        return train, test
    cut, test_start_ord = holdout_bounds(matrix.count(), 0.8, max_lag)
    return matrix.where(F.col(ORD) < cut), matrix.where(F.col(ORD) >= test_start_ord)


def _best(metrics: list[tuple[str, float, float]]) -> str:
    return min(metrics, key=lambda m: (m[1], ORDER.index(m[0])))[0]


def _residuals(scored: DataFrame, model: str) -> DataFrame:
    return scored.select((F.col(TARGET) - F.col(model)).alias("residual")).where("residual is not null")


def residual_percentiles(scored: DataFrame, model: str) -> tuple[float, float]:
    return tuple(quantiles(_residuals(scored, model), [], "residual", [LOWER_Q, UPPER_Q]).first()["quantiles"])


def importance_rows(fitted: dict[str, M.Fitted], best: str, top: int = 10) -> list[tuple[int, str, float]]:
    member = fitted["gbt"] if best == M.ENSEMBLE else fitted[best]
    ranked = sorted(M.importances(member), key=lambda x: -x[1])[:top]
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]


# ------------------------------------------------------------------------ training job

def train_models(dataset: DataFrame, bundle_path: str, output_dir: str | None = None,
                 spec: FeatureSpec = DEFAULT_SPEC, train_end: str | None = None, test_start: str | None = None,
                 trials: dict | None = None, parallelism: int = 8, walk_steps: int = 0) -> dict:
    """Train on ``dataset``: features, split, search, fit, score, refit and bundle.

    Returns metrics (model, mae, rmse, is_best), the test forecast table, residual percentiles,
    importance, search results and the bundle path. With ``walk_steps``, every tuned model is also
    refitted over so many forward steps, and metrics has walk_mae_mean and walk_mae_std.
    ``output_dir`` gets all of these tables; what it holds already is never replaced.
    """
    spark = dataset.sparkSession
    matrix = training_matrix(dataset, spec)
    features = feature_columns(matrix)
    train, test = split_rows(matrix, spec.max_lag, train_end, test_start)
    trials = {**TRIALS, **(trials or {})}
    preps: dict = {}
    searched = {kind: search(kind, train, features, trials[kind], parallelism=parallelism, preps=preps)
                for kind in M.MEMBERS}
    train_prep = fit_preprocessing(train.where(F.col(TARGET).isNotNull()), features)
    fitted = {kind: M.fit_member(kind, train, features, searched[kind][0]["params"], train_prep)
              for kind in M.MEMBERS}
    scored = cut_lineage(M.predict_members(fitted, test, [TS, ORD, TARGET]))
    metrics = M.mae_rmse(scored, ORDER)
    best = _best(metrics)
    p_lower, p_upper = residual_percentiles(scored, best)
    importance = importance_rows(fitted, best)

    members = list(M.MEMBERS) if best == M.ENSEMBLE else [best]
    all_prep = fit_preprocessing(matrix.where(F.col(TARGET).isNotNull()), features)
    refit = {k: M.fit_member(k, matrix, features, fitted[k].params, all_prep) for k in members}
    save_bundle(spark, bundle_path, refit, {
        "best": best, "features": features, "p_lower": p_lower, "p_upper": p_upper,
        "confidence": CONFIDENCE, "t0_us": min_micros(dataset), "step_seconds": spec.step_seconds,
        "max_lag": spec.max_lag,
    }, _residuals(scored, best))

    metrics_df = spark.createDataFrame([(m, mae, rmse, m == best) for m, mae, rmse in metrics],
                                       "model string, mae double, rmse double, is_best boolean")
    if walk_steps:
        walked = walk_forward(matrix, features, walk_steps, {k: f.params for k, f in fitted.items()})
        walked_df = spark.createDataFrame([w[:3] for w in walked], "model string, walk_mae_mean double, walk_mae_std double")
        metrics_df = metrics_df.join(walked_df, "model").select("model", "mae", "rmse", "walk_mae_mean", "walk_mae_std", "is_best")
    forecast_df = scored.select(F.col(TS).alias("timestamp"), F.col(TARGET).alias("y_true"),
                                F.col(best).alias("y_pred"))
    importance_df = spark.createDataFrame(importance, "rank int, feature string, importance double")
    search_df = spark.createDataFrame(
        [(r["model"], r["trial"], json.dumps(r["params"], sort_keys=True), r["mae"])
         for kind in M.MEMBERS for r in searched[kind]],
        "model string, trial int, params string, mean_fold_mae double")
    percentiles_df = spark.createDataFrame([(best, p_lower, p_upper)], "model string, p_lower double, p_upper double")
    if output_dir:
        root = output_dir.rstrip("/")
        save_table(metrics_df, f"{root}/metrics")
        save_table(forecast_df, f"{root}/test_forecast", "timestamp")
        save_table(importance_df, f"{root}/importance")
        save_table(percentiles_df, f"{root}/residual_percentiles")
        save_table(search_df, f"{root}/search")
    return {"metrics": metrics_df, "forecast": forecast_df, "importance": importance_df,
            "search": search_df, "percentiles": percentiles_df, "bundle": bundle_path, "best": best}


def run_training(spark: SparkSession, data_dir: str, bundle_path: str, output_dir: str | None = None, **options) -> dict:
    """The whole training job from the landed tables; ``options`` and results as in ``train_models``."""
    return train_models(load_dataset(spark, data_dir), bundle_path, output_dir, **options)


# ------------------------------------------------------------------------ forecast job

def _interaction_parts(name: str, available: set[str]) -> tuple[str, str] | None:
    pos = name.find("_x_")
    while pos != -1:
        a, b = name[:pos], name[pos + 3:]
        if a in available and b in available:
            return a, b
        pos = name.find("_x_", pos + 1)
    return None


def future_features(history: DataFrame, rows: DataFrame, meta: dict, n_steps: int, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The features that a bundle's ``meta`` names for ``n_steps`` times after ``history``.

    ``rows`` is the history as lags count it, with ``ord`` and without gaps in its regressors. The
    last one's regressors are carried forward. Lags of the target are left to the caller.
    """
    step = modal_time_step(history).first()
    last_us = history.agg(F.max(F.unix_micros(TS)).alias("t")).first()["t"]
    times = future_grid(history.sparkSession, last_us, step["freq_seconds"] if step else 3600, n_steps)
    last = rows.agg(F.max(ORD).alias("o")).first()["o"]
    lookback = max(spec.shifted_windows + spec.windows + spec.lags + spec.shifted_lags)
    # One row of scalars, joined to a handful of future times.
    carried = rows.where(F.col(ORD) == last).drop(TS, ORD, TARGET)
    future = times.select(TS, (F.lit(last) + F.col("step")).alias(ORD), F.lit(None).cast("double").alias(TARGET)).crossJoin(F.broadcast(carried))
    combined = cut_lineage(rows.where(F.col(ORD) > last - lookback - 1).unionByName(future))
    feats = temporal_features(combined, spec)
    feats = feats.select("*", *fourier_columns(elapsed_hours(TS, meta["t0_us"]), list(spec.fourier_periods),
                                               spec.harmonics), *calendar_columns(TS))
    feats = feats.where(F.col(ORD) > last)
    available = set(feats.columns)
    extra = []
    for name in meta["features"]:
        if name in available or name in target_lag_features():
            continue
        parts = _interaction_parts(name, available)
        extra.append((F.col(parts[0]) * F.col(parts[1])).cast("double").alias(name) if parts
                     else F.lit(0.0).alias(name))
    return feats.select("*", *extra)


def forecast_steps(history: DataFrame, meta: dict, fitted: dict[str, M.Fitted], n_steps: int, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """valueDateTimeOffset and y_pred of the bundle's best model (member mean for the ensemble)
    for ``n_steps`` times after ``history``."""
    grid = cut_lineage(fill_gaps(regularized(history, spec)))
    scored = M.predict_members(fitted, future_features(history, grid, meta, n_steps, spec), [TS])
    return scored.select(TS, F.col(meta["best"]).alias("y_pred"))


def run_forecast(spark: SparkSession, data_dir: str, bundle_path: str, n_steps: int = 24,
                 output_path: str | None = None, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast ``n_steps`` future times with the bundle's best model and 95% intervals from the
    stored residual percentiles."""
    prepare(spark)
    meta, fitted = load_bundle(spark, bundle_path)
    y = F.col("y_pred")
    lo, hi = min(meta["p_lower"], 0.0), max(meta["p_upper"], 0.0)
    out = forecast_steps(load_dataset(spark, data_dir), meta, fitted, n_steps, spec).select(
        TS, y, (y + F.lit(lo)).alias("y_lower"), (y + F.lit(hi)).alias("y_upper"), F.lit(meta["confidence"]).alias("confidence_level")).orderBy(TS)
    if output_path:
        return save_table(out, output_path, TS)
    return out


def forecast_with_levels(history: DataFrame, bundle_path: str, n_steps: int = 96, levels: tuple[float, ...] = (0.5, 0.8, 0.95),
                         spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """valueDateTimeOffset, confidence_level, y_pred, y_lower and y_upper: the forecast of the
    bundle's best model after ``history``, with an interval for each level from the residuals that
    the bundle holds. Nothing is fitted."""
    spark = history.sparkSession
    meta, fitted = load_bundle(spark, bundle_path)
    ends = [share for c in levels for share in ((1 - c) / 2, (1 + c) / 2)]
    p = quantiles(load_residuals(spark, bundle_path), [], "residual", ends).first()["quantiles"]
    widths = F.array(*[F.struct(F.lit(float(c)).alias("confidence_level"), F.lit(p[2 * i]).alias("lo"), F.lit(p[2 * i + 1]).alias("hi")) for i, c in enumerate(levels)])
    steps = cut_lineage(forecast_steps(history, meta, fitted, n_steps, spec))
    return steps.select("*", F.inline(widths)).select(TS, "confidence_level", "y_pred", (F.col("y_pred") + F.col("lo")).alias("y_lower"),
                                                      (F.col("y_pred") + F.col("hi")).alias("y_upper"))


# --------------------------------------------------------- forecasts from own forecasts

def target_lag_features(lags: tuple[int, ...] = TARGET_LAGS) -> dict[str, int]:
    """Name and number of rows back of every lag of the target."""
    return {f"{TARGET}_lag_{k}": k for k in lags}


def fit_recursive(dataset: DataFrame, bundle_path: str, spec: FeatureSpec = DEFAULT_SPEC, params: dict | None = None) -> None:
    """Fit all members on every feature row of ``dataset``, with lags of the target among the
    features, and save them as a bundle."""
    matrix = training_matrix(dataset, spec, TARGET_LAGS)
    features = feature_columns(matrix)
    prep = fit_preprocessing(matrix.where(F.col(TARGET).isNotNull()), features)
    fitted = {k: M.fit_member(k, matrix, features, (params or {}).get(k), prep) for k in M.MEMBERS}
    save_bundle(dataset.sparkSession, bundle_path, fitted, {"best": M.ENSEMBLE, "features": features, "t0_us": min_micros(dataset)})


def recursive_forecast(history: DataFrame, bundle_path: str, n_steps: int = 96, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """step, valueDateTimeOffset and y_pred: each forecast counts as the target of its time for the
    steps after it.

    Lags count the rows of ``history``, which future times follow one by one, so going on from a
    history that ends with earlier forecasts gives the same as forecasting further at once.
    """
    spark = history.sparkSession
    meta, fitted = load_bundle(spark, bundle_path)
    rows = cut_lineage(fill_gaps(add_ordinal(history, TS)))
    lags = {name: k for name, k in target_lag_features().items() if name in meta["features"]}
    future = cut_lineage(future_features(history, rows, meta, n_steps, spec).withColumn("series", F.lit(0)))
    last = rows.agg(F.max(ORD).alias("o")).first()["o"]
    tail = rows.where(F.col(ORD) > last - max(lags.values(), default=0)).withColumn("series", F.lit(0))
    models = [predictor(spark, f, meta["features"], f"{bundle_path.rstrip('/')}/models/{name}") for name, f in fitted.items()]
    found = recursive_steps(future, tail, ["series"], ORD, TARGET, lags, meta["features"], models)
    return found.join(F.broadcast(future.select(ORD, TS)), ORD).select((F.col(ORD) - last).cast("int").alias("step"), TS, "y_pred")


# ------------------------------------------------------------- (spark, data_dir) forms

def _bundle_dir(spark: SparkSession) -> str:
    return scratch_path(spark, f"bundle-{uuid.uuid4().hex}")


def load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix, _ = feature_matrix(spark, data_dir)
    return holdout_sides(matrix, 0.8, DEFAULT_SPEC.max_lag)


def default_split_dates(matrix: DataFrame) -> tuple[str, str]:
    """Dates splitting the rows near 80% at a day boundary: test_start = the first day,
    after the first day of the data, on or after the day of the row at 80%; train_end =
    the day before. Needs rows on at least two days."""
    n = matrix.count()
    # one row per calendar day: small enough for the driver at any scale
    days = sorted(r["d"] for r in matrix.select(F.date_format(TS, "yyyy-MM-dd").alias("d")).distinct().collect())
    if len(days) < 2:
        raise ValueError("a date split needs rows on at least two days")
    row = matrix.where(F.col(ORD) == int(0.8 * n)).select(F.date_format(TS, "yyyy-MM-dd").alias("d")).first()
    start = next(d for d in days[1:] if d >= row["d"]) if row["d"] <= days[-1] else days[-1]
    test_start = dt.date.fromisoformat(start)
    return (test_start - dt.timedelta(days=1)).isoformat(), test_start.isoformat()


def load_date_split(spark: SparkSession, data_dir: str, train_end: str | None = None,
                    test_start: str | None = None) -> DataFrame:
    matrix, _ = feature_matrix(spark, data_dir)
    # The split goes through the rows some times and needs none of the features.
    times = cut_lineage(matrix.select(TS, ORD))
    if not (train_end and test_start):
        train_end, test_start = default_split_dates(times)
    return date_sides(times, train_end, test_start)


def _train_side(spark, data_dir):
    """Feature matrix, its hold-out training side, and the test side (possibly empty)."""
    matrix, features = feature_matrix(spark, data_dir)
    cut, test_start = holdout_bounds(matrix.count(), 0.8, DEFAULT_SPEC.max_lag, require_test=False)
    return matrix, matrix.where(F.col(ORD) < cut), matrix.where(F.col(ORD) >= test_start), features


def load_expanding_window_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, _ = _train_side(spark, data_dir)
    folds = expanding_folds(train.count(), 3, 0.6)
    return spark.createDataFrame(folds, "fold int, train_end bigint, val_end bigint")


def load_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, features = _train_side(spark, data_dir)
    return median_table(train, features)


def load_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, features = _train_side(spark, data_dir)
    return scaler_table(train, features)


def _coefficients(spark, data_dir, kind, alpha):
    _, train, _, features = _train_side(spark, data_dir)
    fitted = M.fit_member(kind, train, features, {"alpha": alpha})
    return spark.createDataFrame(M.coefficient_table(fitted), "feature string, coefficient double")


def load_ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    return _coefficients(spark, data_dir, "ridge", alpha)


def load_lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    return _coefficients(spark, data_dir, "lasso", alpha)


def load_gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of trees fitted with default parameters on the training side, for the rows of
    both sides."""
    _, train, test, features = _train_side(spark, data_dir)
    fitted = M.fit_member("gbt", train, features)
    rows = train.withColumn("side", F.lit("train")).union(test.withColumn("side", F.lit("test")))
    return fitted.predict(rows).select(TS, "side", F.col(TARGET).alias("y_true"), "y_pred")


def load_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the trees after every round, and the round that early stopping keeps."""
    _, train, _, features = _train_side(spark, data_dir)
    n = train.count()
    earlier = train.where(F.col(ORD) < n - int(M.VALIDATION_FRACTION * n))
    errors = M.boosting_errors(train, fit_preprocessing(earlier, features))
    rows = [(k + 1, error, k + 1 == M.kept_round(errors)) for k, error in enumerate(errors)]
    return spark.createDataFrame(rows, "round int, validation_mse double, is_kept boolean")


def load_hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _, features = _train_side(spark, data_dir)
    rows = [(r["model"], r["trial"], json.dumps(r["params"], sort_keys=True), r["mae"])
            for kind in M.MEMBERS for r in search(kind, train, features)]
    return spark.createDataFrame(rows, "model string, trial int, params string, mean_fold_mae double")


def walk_forward(matrix: DataFrame, features: list[str], steps: int = WALK_STEPS, params: dict | None = None
                 ) -> list[tuple[str, float, float, int]]:
    """Refit every member per forward step with fixed parameters; (model, mae_mean,
    mae_std (population), steps) including the member-mean ensemble."""

    def maes(step: tuple[int, int, int]) -> dict[str, float]:
        _, train_end, test_end = step
        train = matrix.where(F.col(ORD) < train_end)
        test = matrix.where((F.col(ORD) >= train_end) & (F.col(ORD) < test_end))
        prep = fit_preprocessing(train.where(F.col(TARGET).isNotNull()), features)
        fitted = {k: M.fit_member(k, train, features, (params or {}).get(k), prep) for k in M.MEMBERS}
        return {m: mae for m, mae, _ in M.mae_rmse(M.predict_members(fitted, test, [TS, ORD, TARGET]), ORDER)}

    # Boosting is many short jobs one after another, so the steps run side by side.
    with ThreadPoolExecutor(max_workers=steps) as pool:
        found = list(pool.map(maes, walk_forward_steps(matrix.count(), steps)))
    out = []
    for m in ORDER:
        vals = [step[m] for step in found]
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        out.append((m, mean, std, len(vals)))
    return out


def load_walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix, features = feature_matrix(spark, data_dir)
    return spark.createDataFrame(walk_forward(matrix, features),
                                 "model string, mae_mean double, mae_std double, steps int")


def load_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance in the best of the members fitted with default parameters; choosing the
    best needs test rows, so an empty hold-out test side is an error."""
    matrix, features = feature_matrix(spark, data_dir)
    train, test = split_rows(matrix, DEFAULT_SPEC.max_lag)
    prep = fit_preprocessing(train.where(F.col(TARGET).isNotNull()), features)
    fitted = {k: M.fit_member(k, train, features, prep=prep) for k in M.MEMBERS}
    best = _best(M.mae_rmse(M.predict_members(fitted, test, [TS, ORD, TARGET]), ORDER))
    return spark.createDataFrame(importance_rows(fitted, best), "rank int, feature string, importance double")


def load_train_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and writes metrics, test forecast, importance, percentiles and search results."""
    return run_training(spark, data_dir, _bundle_dir(spark), output_folder(spark, "training"))["metrics"]


def load_refit_and_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, refits the winner on all rows and saves the bundle; returns what was saved."""
    path = _bundle_dir(spark)
    run_training(spark, data_dir, path)
    meta, fitted = load_bundle(spark, path)
    rows = [(name, f.kind, len(f.prep.features), meta["best"], path) for name, f in fitted.items()]
    return spark.createDataFrame(rows, "member string, kind string, features int, best string, bundle string")


def load_forecast_future(spark: SparkSession, data_dir: str, n_steps: int = 24) -> DataFrame:
    path = _bundle_dir(spark)
    run_training(spark, data_dir, path)
    return run_forecast(spark, data_dir, path, n_steps, f"{output_folder(spark, 'forecast')}/forecast")


def _saved_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built dataset, written as text files and read back from them."""
    path = f"{output_folder(spark, 'dataset-text')}/dataset"
    write_text(load_dataset(spark, data_dir), path)
    return cut_lineage(read_history(spark, path, "csv"))


def load_train_from_saved_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains from a saved dataset and checks the tuned models by walk-forward refits."""
    return train_models(_saved_dataset(spark, data_dir), _bundle_dir(spark), output_folder(spark, "training"), walk_steps=WALK_STEPS)["metrics"]


def load_forecast_from_saved_dataset(spark: SparkSession, data_dir: str, n_steps: int = 96) -> DataFrame:
    """Trains once, then forecasts from the saved dataset and bundle alone and writes the forecast."""
    history, bundle = _saved_dataset(spark, data_dir), _bundle_dir(spark)
    train_models(history, bundle)
    return save_table(forecast_with_levels(history, bundle, n_steps), f"{output_folder(spark, 'forecast')}/forecast", TS, "confidence_level")


def load_recursive_forecast(spark: SparkSession, data_dir: str, n_steps: int = 96) -> DataFrame:
    """Fits models with lags of the premium, saves and loads them, and forecasts step by step."""
    history, bundle = load_dataset(spark, data_dir), _bundle_dir(spark)
    fit_recursive(history, bundle)
    return save_table(recursive_forecast(history, bundle, n_steps), f"{output_folder(spark, 'forecast')}/forecast", "step")
