"""Row-order, dedup, as-of, grid and split operators on small tables built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.modeling.splits import expanding_folds, holdout_bounds, walk_forward_steps
from gridcast.operators.asof import latest_vintage
from gridcast.operators.dedup import earliest_by_key, latest_by_key
from gridcast.operators.ordered import ORD, add_ordinal, forward_fill, forward_fill_unbounded, ordered_select
from gridcast.operators.regrid import regularize

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _series(spark, n=700, seed=3, null_share=0.3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        v = None if rng.random() < null_share else float(rng.normal())
        rows.append((T0 + dt.timedelta(minutes=30 * i), v))
    # shuffle so nothing depends on input order
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "ts timestamp, v double")


def test_add_ordinal_equals_global_row_number(spark):
    df = _series(spark)
    # blocks of 6 hours: many blocks, so offsets across blocks are exercised
    mine = add_ordinal(df, "ts", block_seconds=6 * 3600).select("ts", ORD)
    ref = df.select("ts", (F.row_number().over(Window.orderBy("ts")) - 1).alias("want"))
    bad = mine.join(ref, "ts").where(F.col(ORD) != F.col("want")).count()
    assert bad == 0 and mine.count() == 700


def test_blocked_window_equals_global_window(spark):
    df = add_ordinal(_series(spark), "ts")

    def build(w):
        frame = w.rowsBetween(-9, 0)
        return [F.lag("v", 7).over(w).alias("lag7"),
                F.when(F.count("v").over(frame) == 10, F.avg("v").over(frame)).alias("mean10"),
                F.max("v").over(frame).alias("max10"),
                forward_fill("v", w, 2).alias("ff2")]

    blocked = ordered_select(df, build, lookback=9, block_rows=32).toPandas().sort_values(ORD)
    glob = df.select("*", *build(Window.orderBy(ORD))).toPandas().sort_values(ORD)
    assert len(blocked) == len(glob) == 700
    for c in ["lag7", "mean10", "max10", "ff2"]:
        a, b = blocked[c].to_numpy(dtype=float), glob[c].to_numpy(dtype=float)
        assert np.allclose(a, b, equal_nan=True), c
    # limit-2 forward fill equals pandas ffill(limit=2)
    want = glob["v"].ffill(limit=2).to_numpy(dtype=float)
    assert np.allclose(blocked["ff2"].to_numpy(dtype=float), want, equal_nan=True)


def test_unbounded_forward_fill_crosses_blocks(spark):
    rows = [(i, None if 3 <= i < 90 else float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "ord long, v double")
    out = forward_fill_unbounded(df, "v", block_rows=8).toPandas().sort_values("ord")
    want = pd.Series([r[1] for r in rows]).ffill()
    assert np.allclose(out["v"].to_numpy(dtype=float), want.to_numpy(dtype=float), equal_nan=True)


def test_latest_and_earliest_by_key(spark):
    rows = [("a", 1, 10.0), ("a", 3, None), ("a", 2, 30.0), ("b", 5, 1.0), ("b", 5, 1.0), (None, 1, 7.0)]
    df = spark.createDataFrame(rows, "k string, seq int, v double")
    latest = {r["k"]: (r["seq"], r["v"]) for r in latest_by_key(df, ["k"], "seq").collect()}
    # the newest record wins whole, a NULL value included; copies count once
    assert latest == {"a": (3, None), "b": (5, 1.0), None: (1, 7.0)}
    first = {r["k"]: r["v"] for r in earliest_by_key(df, ["k"], "seq").collect()}
    assert first["a"] == 10.0


def test_latest_vintage_respects_lead(spark):
    target = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(target, target - dt.timedelta(minutes=m), float(m)) for m in (30, 59, 60, 90, 240)]
    rows.append((target + dt.timedelta(hours=1), target, 1.0))
    rows.append((target + dt.timedelta(hours=2), target - dt.timedelta(hours=2), 2.0))
    df = spark.createDataFrame(rows, "t timestamp, pub timestamp, v double")
    out = {r["t"]: r["v"] for r in latest_vintage(df, "t", "pub").collect()}
    # published exactly one hour ahead qualifies; later vintages do not
    assert out[target.replace(tzinfo=None)] == 60.0
    assert out[(target + dt.timedelta(hours=1)).replace(tzinfo=None)] == 1.0
    assert out[(target + dt.timedelta(hours=2)).replace(tzinfo=None)] == 2.0
    # with a maximum age of 75 minutes the 4-hour-old vintage no longer counts
    aged = {r["t"]: r["v"] for r in latest_vintage(df, "t", "pub", max_age=dt.timedelta(minutes=75)).collect()}
    assert aged == {target.replace(tzinfo=None): 60.0, (target + dt.timedelta(hours=1)).replace(tzinfo=None): 1.0}


def test_regularize_carries_last_row_and_keeps_regular_input(spark):
    base = T0
    rows = [(base, 1.0), (base + dt.timedelta(minutes=30), None), (base + dt.timedelta(minutes=75), 3.0),
            (base + dt.timedelta(minutes=150), 4.0)]
    df = spark.createDataFrame(rows, "ts timestamp, v double")
    out = regularize(df, "ts", 1800).orderBy(ORD).collect()
    assert [r[ORD] for r in out] == [0, 1, 2, 3, 4, 5]
    # 60 min takes the 30-min row (null kept), 90 and 120 min take the 75-min row
    assert [r["v"] for r in out] == [1.0, None, None, 3.0, 3.0, 4.0]
    regular = spark.createDataFrame([(base + dt.timedelta(minutes=30 * i), float(i)) for i in range(50)],
                                    "ts timestamp, v double")
    same = regularize(regular, "ts", 1800).select("ts", "v")
    assert same.exceptAll(regular).count() == 0 and regular.exceptAll(same).count() == 0


def test_split_bounds():
    assert holdout_bounds(1000, 0.8, 96) == (800, 896)
    with pytest.raises(ValueError):
        holdout_bounds(97, 0.8, 96)
    assert holdout_bounds(97, 0.8, 96, require_test=False) == (77, 97)
    assert expanding_folds(100, 3, 0.6) == [(0, 70, 80), (1, 80, 90), (2, 90, 100)]
    steps = walk_forward_steps(100, 5)
    assert steps[0] == (0, 60, 68) and steps[-1] == (4, 92, 100)
