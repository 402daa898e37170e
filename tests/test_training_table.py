"""The training table keeps the features of a feed with gaps, and source lists that can't be joined fail."""

import datetime as dt
import math

import pytest

from gridcast.modeling.splits import holdout_sides
from gridcast.operators.ordered import renumber
from gridcast.plans import features
from gridcast.plans.dataset import join_sources
from gridcast.plans.features import DEFAULT_SPEC, lag_names, rolling_names, training_matrix


def test_feed_missing_on_a_third_of_rows_keeps_its_features(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(minutes=30 * i), math.sin(i), float(i % 11), None if i % 3 == 1 else float(i % 17)) for i in range(520)]
    matrix = training_matrix(spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double, indo double, totalBSAD double"))
    names = lag_names(["indo", "totalBSAD"], DEFAULT_SPEC) + rolling_names(["indo", "totalBSAD"], DEFAULT_SPEC)
    assert set(names) <= set(matrix.columns)
    # indo has windows of 334 rows; the first full one ends at row 333
    assert matrix.count() == 520 - 333
    filled = {r[0]: r[1] for r in matrix.select("valueDateTimeOffset", "totalBSAD").collect()}
    assert filled[rows[400][0]] == float(399 % 17)
    assert {r.side for r in holdout_sides(matrix.where("ord < 100")).collect()} == {"train"}


def test_feature_columns_are_stored_once(spark, monkeypatch):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(minutes=30 * i), 900.0 if i == 100 else math.sin(i), float(i * i % 11)) for i in range(200)]
    store, widths = features.cut_lineage, []
    monkeypatch.setattr(features, "cut_lineage", lambda df: widths.append(len(df.columns)) or store(df))
    matrix = training_matrix(spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double, tsdf double"), target_lags=(1, 60))
    assert len([w for w in widths if w > 20]) == 1
    # The longest lag is 48 rows. Row 100 is an outlier, but still the target before row 101.
    found = {r.valueDateTimeOffset: r for r in matrix.collect()}
    kept = [t for i, (t, *_) in enumerate(rows) if i > 47 and i != 100]
    assert [found[t].ord for t in kept] == list(range(len(found)))
    assert rows[100][0] not in found and found[rows[101][0]].premium_lag_1 == 900.0
    assert found[rows[50][0]].premium_lag_60 is None


def test_renumbered_rows_keep_their_order_over_many_blocks(spark):
    kept = [i for i in range(500) if i % 7 and not 100 <= i < 180]
    found = renumber(spark.createDataFrame([(i, f"r{i}") for i in reversed(kept)], "ord long, name string"), block_rows=16)
    assert {r.name: r.ord for r in found.collect()} == {f"r{i}": k for k, i in enumerate(kept)}


def test_source_lists_without_the_imbalance_series(spark):
    totals = spark.createDataFrame([("2024-01-01", 1, 2.0)], "settlementDate string, settlementPeriod int, totalBSAD double")
    forecast = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1, 5.0)], "valueDateTimeOffset timestamp, settlementPeriod int, ndf double")
    assert join_sources({2: forecast}).count() == 1
    for loaded in ({5: totals}, {2: forecast, 5: totals}, {5: totals, 7: forecast}):
        with pytest.raises(ValueError):
            join_sources(loaded)
