"""Merging many series, and the best row known at a time, against plain code."""

import datetime as dt
import random

import pytest

from gridcast.operators.asof import known_at
from gridcast.operators.merge import merge_series

START = dt.datetime(2024, 1, 1)


def test_merge_series_by_hand(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (None, "x", 3.0)], "k int, j string, v double")
    b = spark.createDataFrame([(2, None, 20.0), (None, "x", None), (4, "x", 40.0)], "k int, j string, v double")
    c = spark.createDataFrame([(None, "x", 5, 300.0), (2, None, 6, None)], "k int, j string, w int, v double")
    merge = lambda how: merge_series([a, b, c], ["k", "j"], how)
    assert merge("outer").columns == ["k", "j", "v", "v_source2", "w", "v_source3"]
    both = {(2, None, 2.0, 20.0, 6, None), (None, "x", 3.0, None, 5, 300.0)}
    assert {tuple(r) for r in merge("inner").collect()} == both
    assert {tuple(r) for r in merge("left").collect()} == both | {(1, "x", 1.0, None, None, None)}
    assert {tuple(r) for r in merge("outer").collect()} == both | {(1, "x", 1.0, None, None, None), (4, "x", None, 40.0, None, None)}
    with pytest.raises(ValueError):
        merge("cross")


@pytest.mark.parametrize("block_seconds", [7 * 86400, 600])
def test_known_at_equals_a_search(spark, block_seconds):
    pick = random.Random(5)
    at = lambda: START + dt.timedelta(minutes=pick.randrange(300))
    rows = [(pick.choice(["p", "q", None]), at() if pick.random() < 0.95 else None, pick.randrange(9), k) for k in range(150)]
    targets = [(k, pick.choice(["p", "q", "r", None]), at()) for k in range(120)]
    t = spark.createDataFrame(targets, "id int, s string, at timestamp")
    r = spark.createDataFrame(rows, "s string, seen timestamp, rank int, n int")
    lead = dt.timedelta(minutes=20)
    got = {x.id: x.found and tuple(x.found) for x in known_at(t, "at", r, "seen", ["rank", "n"], "found", lead, ["s"], block_seconds).collect()}
    want = {i: max(((rank, n) for k, seen, rank, n in rows if k == s and seen and seen <= when - lead), default=None) for i, s, when in targets}
    assert got == want and None in want.values()
    # Ordered by the time known, it is the latest row; of equal times the one with the next greater column.
    got = {x.id: x.found and x.found.n for x in known_at(t, "at", r, "seen", ["seen", "n"], "found", lead, ["s"], block_seconds).collect()}
    assert got == {i: max(((seen, n) for k, seen, _, n in rows if k == s and seen and seen <= when - lead), default=(0, None))[1] for i, s, when in targets}
