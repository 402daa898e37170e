"""Quantiles and drift against direct computations on small tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.ranks import quantiles, running_totals
from gridcast.plans.drift import column_drift, dataset_drift


@pytest.fixture
def many_ranges(spark):
    """Small tables in many ranges too, as large ones have them."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_running_totals(spark, many_ranges):
    pick = random.Random(1)
    rows = [(pick.choice("aab"), v, pick.randrange(4)) for v in range(400)]
    found = running_totals(spark.createDataFrame(rows, "k string, v int, n long"), ["k"], "v", ["n"])
    assert {tuple(r) for r in found.select("k", "v", "n").collect()} == {(k, v, sum(m for j, u, m in rows if j == k and u <= v)) for k, v, _ in rows}


def test_quantiles_equal_exact_percentiles(spark, many_ranges):
    pick = random.Random(2)
    rows = [(k, pick.choice([None, 1.5, pick.gauss(0, 9), float(pick.randrange(4))])) for k in "aaaaab" for _ in range(301)] + [("one", 3.0), ("none", None)]
    table = spark.createDataFrame(rows, "k string, v double")
    shares = [0.025, 0.5, 0.975, 0.0, 1.0]
    got = {r.k: r.quantiles for r in quantiles(table, ["k"], "v", shares).collect()}
    want = {r.k: r.p for r in table.groupBy("k").agg(F.percentile("v", F.array(*map(F.lit, shares))).alias("p")).collect() if r.p}
    assert got == want and set(got) == {"a", "b", "one"}


def test_drift_equals_direct_computation(spark, many_ranges):
    pick = random.Random(3)
    rows = [(k, pick.choice([None, float("nan"), pick.gauss(k / 100, 1), 1.0]), pick.randrange(5) if k < 160 else None, None, -0.0 if k % 2 else 0.0) for k in range(200)]
    table = spark.createDataFrame(rows, "id long, a double, b int, c double, d double")
    got = {r.column_name: r for r in column_drift(table, list("abcd"), "id >= 150").collect()}
    for j, name in enumerate("abcd", 1):
        clean = lambda side: [float(r[j]) for r in rows if (r[0] >= 150) == side and r[j] is not None and not math.isnan(r[j])]
        old, new = clean(False), clean(True)
        r = got[name]
        assert r.baseline_null_pct == pytest.approx(100 * (1 - len(old) / 150)) and r.recent_null_pct == pytest.approx(100 * (1 - len(new) / 50))
        if not old:
            assert r.baseline_mean is r.mean_shift is r.ks_distance is None
            continue
        assert r.recent_mean == pytest.approx(np.mean(new)) and r.baseline_mean == pytest.approx(np.mean(old))
        sd = np.std(old, ddof=1)
        assert r.mean_shift == (pytest.approx((np.mean(new) - np.mean(old)) / sd) if sd else None)
        below = lambda side, v: sum(round(x, 6) <= v for x in side) / len(side)
        assert r.ks_distance == pytest.approx(max(abs(below(old, v) - below(new, v)) for v in {round(x, 6) for x in old + new}))


def test_drift_of_a_dataset_goes_by_time(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(minutes=30 * k), float(k >= 8), "text", 2 * float(k)) for k in reversed(range(10))]
    table = spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double, note string, x double")
    got = {r.column_name: r for r in dataset_drift(table).collect()}
    assert set(got) == {"premium", "x"}
    assert (got["premium"].baseline_mean, got["premium"].recent_mean, got["premium"].mean_shift, got["premium"].ks_distance) == (0, 1, None, 1)
    assert dataset_drift(table.limit(0)).count() == 2
