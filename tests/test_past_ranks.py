"""Quantiles of a growing past against a direct look at each moment's past."""

import random

import numpy as np
import pytest

from gridcast.operators import past_ranks


@pytest.mark.parametrize("buckets", [past_ranks.BUCKETS, 3])
def test_equals_direct_quantiles(spark, monkeypatch, buckets):
    monkeypatch.setattr(past_ranks, "BUCKETS", buckets)
    pick = random.Random(3)
    # One value makes up a third of a group; times tie with each other and with moments.
    value = lambda: pick.choice([7.0, pick.gauss(0, 20), float(pick.randrange(-3, 4)), None])
    rows = [(k, pick.randrange(60), value()) for k in "aaaaabb" for _ in range(90)] + [("late", 50, 1.0), ("one", 5, 2.0), ("none", 1, None)]
    moments = [(k, m) for k in ("a", "b", "late", "one", "none", "other") for m in range(-1, 60, 4)]
    shares = [0.025, 0.5, 0.9, 0.0, 1.0]
    got = past_ranks.quantiles_so_far(spark.createDataFrame(rows, "k string, at int, value double"),
                                      spark.createDataFrame(moments, "k string, moment int"), ["k"], shares)
    past = {(k, m): [v for j, at, v in rows if j == k and at <= m and v is not None] for k, m in moments}
    found = {(r.k, r.moment): r.quantiles for r in got.collect()}
    assert set(found) == {where for where, seen in past.items() if seen}
    for where, q in found.items():
        assert q == pytest.approx(np.quantile(past[where], shares), abs=1e-9)


def test_no_rows(spark):
    values = spark.createDataFrame([], "k string, at int, value double")
    assert past_ranks.quantiles_so_far(values, spark.createDataFrame([("a", 1)], "k string, moment int"), ["k"], [0.5]).count() == 0
