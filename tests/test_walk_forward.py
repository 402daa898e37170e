"""Walk-forward refits: one row per model, five steps, and the ensemble's convexity bound."""

import datetime as dt

import numpy as np

from gridcast.plans.training import walk_forward


def test_walk_forward_rows_and_ensemble_bound(spark):
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(200):
        a, b = float(rng.normal()), float(rng.normal())
        rows.append((t0 + dt.timedelta(minutes=30 * i), i, a, b, 2.0 * a - b + 0.3 * float(rng.normal())))
    df = spark.createDataFrame(rows, "valueDateTimeOffset timestamp, ord long, a double, b double, premium double")
    params = {"gbt": {"maxIter": 10, "maxDepth": 3, "minInstancesPerNode": 5}}
    out = {m: (mean, std, steps) for m, mean, std, steps in walk_forward(df, ["a", "b"], 5, params)}
    assert list(out) == ["ridge", "lasso", "gbt", "ensemble"]
    assert all(steps == 5 and std >= 0 for _, std, steps in out.values())
    # |y - mean(p)| <= mean(|y - p|) on every row, so the ensemble MAE is bounded by the members' mean
    members = np.mean([out[m][0] for m in ("ridge", "lasso", "gbt")])
    assert out["ensemble"][0] <= members + 1e-12
