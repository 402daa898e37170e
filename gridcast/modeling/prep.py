"""Preprocessing statistics fitted on training rows only: exact medians for imputation and
mean / population standard deviation for scaling. They come from one aggregation keyed by feature;
its results (one row per feature) are small enough to keep on the driver and in bundles."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordered import ORD
from ..operators.ranks import quantiles
from ..operators.unpivot import POSITION, VALUE, central_values, column_moments, column_statistics, column_values, doubles

TS = "valueDateTimeOffset"
TARGET = "premium"
#: Values that differ by less than this share of the largest differ by round-off only, as rolling
#: statistics of a regular pattern do. Scaled by such a spread, the next other value would explode.
ROUND_OFF = 1e-12
#: Rows up to which one task may hold all values of a feature to find their median. Beyond it, only
#: the values around the median are ranked, over many tasks, which gives the same.
GROUPED_ROWS = 50_000
#: Rows (about) that tell where to look for the medians of a longer table, and the share of its
#: values that is then ranked on either side.
GUIDE_ROWS = 20_000
NEAR_MEDIAN = 0.02


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = (TS, TARGET, ORD)) -> list[str]:
    """Numeric (and boolean) columns other than timestamp, target and ordinal."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and f.name not in exclude]


def median_table(train: DataFrame, features: list[str], n: int | None = None) -> DataFrame:
    """feature, median (exact; mean of the two middle values for an even count) of the ``n`` rows of
    ``train``, which are counted if not given."""
    n = train.count() if n is None else n
    if n <= GROUPED_ROWS:
        found = column_statistics(train, features, F.median(VALUE).alias("median"))
        return found.select(F.col("column_name").alias("feature"), "median")
    medians = _ranked_medians(train, features, n)
    return train.sparkSession.createDataFrame([(f, medians.get(f)) for f in features], "feature string, median double")


def _ranked_medians(train: DataFrame, features: list[str], n: int) -> dict[str, float]:
    """Medians of the features that have values. Some rows only tell between which bounds to look; the
    ranks are those among all rows, and a median outside its bounds is found among all values."""
    guide = column_statistics(train.sample(min(1.0, GUIDE_ROWS / n), seed=42), features,
                              F.percentile(VALUE, F.array(F.lit(0.5 - NEAR_MEDIAN), F.lit(0.5 + NEAR_MEDIAN))).alias("ends")).collect()
    ends = {r["column_name"]: r["ends"] for r in guide}
    near = central_values(train, features, [ends[f] or (0.0, 0.0) for f in features])
    medians = _first_quantile(quantiles(near, [POSITION], VALUE, [0.5], "n"), features)
    missed = [f for f in features if not math.isfinite(medians.get(f, 0.0))]
    return medians | (_first_quantile(quantiles(column_values(train, missed), [POSITION], VALUE, [0.5]), missed) if missed else {})


def _first_quantile(ranked: DataFrame, features: list[str]) -> dict[str, float]:
    return {features[r[POSITION]]: r["quantiles"][0] for r in ranked.collect()}


def scaler_table(train: DataFrame, features: list[str]) -> DataFrame:
    """feature, mean, std (population), scale (std, or 1 where std is 0)."""
    stats = column_moments(train, features).withColumn("std", F.sqrt(F.col("squares") / F.col("n")))
    scale = F.when((F.col("std") == 0) | F.col("std").isNull(), 1.0).otherwise(F.col("std"))
    return stats.select(F.col("column_name").alias("feature"), "mean", "std", scale.alias("scale"))


@dataclass
class Preprocessing:
    """Median, mean and scale by feature; ``constant`` names the features that have one value in
    the training rows once imputed, up to round-off."""
    features: list[str]
    medians: dict[str, float | None]
    means: dict[str, float]
    scales: dict[str, float]
    constant: frozenset[str] = frozenset()

    def rows(self) -> list[tuple]:
        return [(f, self.medians.get(f), self.means.get(f), self.scales.get(f)) for f in self.features]

    def without_constants(self) -> Preprocessing:
        """The same for the features that vary; for all if none does."""
        varying = [f for f in self.features if f not in self.constant]
        return Preprocessing(varying or self.features, self.medians, self.means, self.scales)


def fit_preprocessing(train: DataFrame, features: list[str]) -> Preprocessing:
    """Medians of ``train``, and means and scales of its values with gaps filled by the median."""
    same = F.col("highest") - F.col("lowest") <= ROUND_OFF * F.greatest(F.abs("lowest"), F.abs("highest"))
    stats = column_moments(train, features).select("*", (F.col("squares") / F.col("n")).alias("var"), same.alias("same")).collect()
    medians = dict(map(tuple, median_table(train, features, max((r["rows"] or 0 for r in stats), default=0)).collect()))
    prep = Preprocessing(features, {}, {}, {}, frozenset(r["column_name"] for r in stats if r["same"] is not False))
    for r in stats:
        name = r["column_name"]
        prep.medians[name] = medians[name]
        if not r["n"]:
            prep.means[name], prep.scales[name] = None, 1.0
            continue
        # The values and the filled gaps are two groups, the second without spread.
        known = r["n"] / r["rows"]
        gap = medians[name] - r["mean"]
        prep.means[name] = r["mean"] + (1 - known) * gap
        spread = math.sqrt(known * r["var"] + known * (1 - known) * gap * gap)
        prep.scales[name] = 1.0 if name in prep.constant or spread == 0 else spread
    return prep


def assemble(df: DataFrame, prep: Preprocessing, scale: bool, out: str = "features") -> DataFrame:
    """Impute (and optionally scale) the features, then assemble them into the vector ``out``.
    A feature without any training value counts as 0."""
    medians = [prep.medians.get(c) for c in prep.features]
    x = F.zip_with(doubles(prep.features), _constants([m or 0.0 for m in medians]), lambda v, fill: F.coalesce(v, fill))
    if scale:
        x = F.zip_with(x, _constants([prep.means.get(c) or 0.0 for c in prep.features]), lambda v, mean: v - mean)
        x = F.zip_with(x, _constants([prep.scales.get(c) or 1.0 for c in prep.features]), lambda v, unit: v / unit)
    return df.select("*", array_to_vector(x).alias(out))


def _constants(values: list[float]) -> Column:
    items = ", ".join(f"double('{float(v)!r}')" for v in values)
    return F.expr(f"array({items})")
