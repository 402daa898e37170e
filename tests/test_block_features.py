"""Lags and rolling statistics that cross the borders of blocks, against plain Python."""

import datetime as dt
import statistics

import numpy as np
import pytest

from gridcast.operators.ordered import BLOCK_ROWS
from gridcast.plans.features import ROLLING_STATS, FeatureSpec, rolling_statistics, temporal_features


def test_features_at_a_block_border(spark):
    n, missing = BLOCK_ROWS + 60, BLOCK_ROWS + 40
    values = [None if i == missing else float(i * i % 101) for i in range(n)]
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(minutes=30 * i), i * 1.0, v, i % 3 == 0, i) for i, v in enumerate(values)]
    grid = spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double, ndf double, flag boolean, ord long")
    found = {r.ord: r for r in temporal_features(grid, FeatureSpec(lags=(1, 30), windows=(4, 30)), target_lags=(2,)).collect()}
    assert len(found) == n
    for i in (0, 29, BLOCK_ROWS - 1, BLOCK_ROWS, BLOCK_ROWS + 10, missing, missing + 3, missing + 4):
        row = found[i]
        assert row.premium_lag_2 == (i - 2.0 if i >= 2 else None)
        assert row.ndf_lag_30 == (values[i - 30] if i >= 30 else None)
        assert row.flag_lag_1 == (int((i - 1) % 3 == 0) if i else None)
        for size in (4, 30):
            last = values[i - size + 1:i + 1] if i >= size - 1 else [None]
            want = None if None in last else [statistics.fmean(last), statistics.stdev(last), min(last), max(last)]
            got = [row[f"ndf_rolling_{name}_{size}"] for name in ROLLING_STATS]
            assert got == ([None] * 4 if want is None else pytest.approx(want))


def test_window_longer_than_the_rows():
    assert all(v != v for stat in rolling_statistics(np.array([1.0, 2.0]), 3) for v in stat)


def test_mean_adds_values_in_their_order():
    values = [0.1, 0.7, -0.3, 1e6, 0.2, -1e6, 0.4, -0.8, 0.3, 0.6]
    total = 0.0
    for v in values:
        total += v
    assert rolling_statistics(np.array(values), 10)[0][-1] == total / 10
