"""Classical additive decomposition on a series built as trend + daily cycle."""

import datetime as dt
import math

import pytest

from gridcast.plans.features import seasonal_decomposition


def test_trend_plus_cycle_is_recovered(spark):
    t0 = dt.datetime(2024, 1, 1)
    n = 240
    rows = [(t0 + dt.timedelta(minutes=30 * i), 0.5 * i + 10.0 * math.sin(2 * math.pi * i / 24)) for i in range(n)]
    df = spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double")
    out = seasonal_decomposition(df).orderBy("valueDateTimeOffset").collect()
    assert len(out) == n
    for i, r in enumerate(out):
        assert r["trend"] == pytest.approx(0.5 * i, abs=1e-6)
        assert r["seasonal"] == pytest.approx(10.0 * math.sin(2 * math.pi * i / 24), abs=1e-6)
        assert r["residual"] == pytest.approx(0.0, abs=1e-6)


def test_missing_first_values_leave_no_hole_later(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(minutes=30 * i), 0.5 * i if i > 2 else None) for i in range(120)]
    out = seasonal_decomposition(spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double")).orderBy("valueDateTimeOffset").collect()
    assert [r["trend"] for r in out] == pytest.approx([0.5 * i for i in range(120)])
