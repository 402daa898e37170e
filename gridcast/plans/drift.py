"""Drift check: how far the recent values of each column have moved from earlier ones.

Models are trained on the older part of a dataset. Before they forecast, this compares every
column there with its latest rows: means, missing values and the whole distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import ORD, add_ordinal
from ..operators.ranks import running_totals
from ..operators.unpivot import POSITION, VALUE, doubles
from ..session import cut_lineage
from .dataset import TARGET, TS, load_dataset
from .features import numeric_regressors

#: Share of the rows, in time order, that the recent ones are compared with.
BASELINE_SHARE = 0.8
#: Decimals that count when distributions are compared.
DECIMALS = 6


def column_drift(rows: DataFrame, columns: list[str], recent: str) -> DataFrame:
    """One row for each of ``columns``, comparing the rows where the condition ``recent`` holds with
    the others.

    column_name; baseline_mean and recent_mean; mean_shift, their difference in sample standard
    deviations of the baseline (null if that is null or 0); baseline_null_pct and recent_null_pct;
    ks_distance, the greatest gap between the shares of both sides at or below any value
    (Kolmogorov-Smirnov). NaN counts as null. What needs values of a side is null without any.
    """
    values = rows.select(F.expr(recent).alias("recent"), F.posexplode(doubles(columns)).alias(POSITION, VALUE)) \
        .withColumn(VALUE, F.expr(f"nanvl({VALUE}, null)"))
    side = lambda is_recent, what: F.when(F.col("recent") == is_recent, what)
    x, missing = F.col(VALUE), F.when(F.col(VALUE).isNull(), 100.0).otherwise(0.0)
    stats = values.groupBy(POSITION).agg(
        F.avg(side(False, x)).alias("baseline_mean"), F.avg(side(True, x)).alias("recent_mean"), F.stddev_samp(side(False, x)).alias("spread"),
        F.avg(side(False, missing)).alias("baseline_null_pct"), F.avg(side(True, missing)).alias("recent_null_pct"))
    # Adding 0 makes one value of -0.0 and 0.0.
    counts = values.where(x.isNotNull()).groupBy(POSITION, (F.round(VALUE, DECIMALS) + 0.0).alias(VALUE)) \
        .agg(F.count(side(False, x)).alias("old"), F.count(side(True, x)).alias("new"))
    below = cut_lineage(running_totals(counts, [POSITION], VALUE, ["old", "new"]))
    sizes = below.groupBy(POSITION).agg(F.max("old").alias("all_old"), F.max("new").alias("all_new"))
    gap = F.abs(F.expr("old / nullif(all_old, 0) - new / nullif(all_new, 0)"))
    # One row per column: small at any number of rows.
    gaps = below.join(F.broadcast(sizes), POSITION).groupBy(POSITION).agg(F.max(gap).alias("ks_distance"))
    names = rows.sparkSession.createDataFrame(list(enumerate(columns)), f"{POSITION} int, column_name string")
    shift = F.expr("(recent_mean - baseline_mean) / nullif(spread, 0)").alias("mean_shift")
    return names.join(stats, POSITION, "left").join(gaps, POSITION, "left").select(
        "column_name", "baseline_mean", "recent_mean", shift, "baseline_null_pct", "recent_null_pct", "ks_distance")


def dataset_drift(dataset: DataFrame, baseline_share: float = BASELINE_SHARE) -> DataFrame:
    """Drift of the target and every regressor between the first ``baseline_share`` of the rows, in
    time order, and the others."""
    columns = [TARGET, *numeric_regressors(dataset.schema)]
    rows = cut_lineage(add_ordinal(dataset.select(TS, *columns), TS))
    return column_drift(rows, columns, f"{ORD} >= {math.floor(baseline_share * rows.count())}")


def load_dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the built dataset's latest fifth."""
    return dataset_drift(load_dataset(spark, data_dir))
