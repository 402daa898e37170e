"""Linear models against closed forms and a brute-force solver on small built tables."""

import numpy as np
import pytest
from gridcast.modeling.prep import fit_preprocessing, median_table, scaler_table

P = 4


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    n = 240
    x = rng.normal(size=(n, P)) * np.array([1.0, 5.0, 0.2, 30.0]) + np.array([0.0, 10.0, -3.0, 100.0])
    y = 3.0 + x @ np.array([2.0, -0.5, 0.0, 0.05]) + rng.normal(scale=0.5, size=n)
    rows = [(i, float(y[i]), *[float(v) for v in x[i]]) for i in range(n)]
    # odd rows: a missing feature value (imputed by the median) and a missing target (skipped)
    rows.append((n, 1.0, None, 1.0, 1.0, 1.0))
    rows.append((n + 1, None, 1.0, 1.0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "ord long, premium double, a double, b double, c double, d double")
    return df, ["a", "b", "c", "d"]


def _scaled(df, feats):
    pdf = df.toPandas()
    pdf = pdf[pdf["premium"].notna()]
    x = pdf[feats].astype(float)
    x = x.fillna(x.median())
    xs = (x - x.mean()) / x.std(ddof=0)
    return xs.to_numpy(), pdf["premium"].to_numpy()


def _lasso_objective(xs, y, b0, b, alpha):
    r = y - b0 - xs @ b
    return (r @ r) / (2 * len(y)) + alpha * np.abs(b).sum()


def _lasso_brute(xs, y, alpha, sweeps=5000):
    """Plain coordinate descent on centred data: the textbook lasso solution."""
    n = len(y)
    yc = y - y.mean()
    b = np.zeros(xs.shape[1])
    col_sq = (xs * xs).sum(axis=0) / n
    for _ in range(sweeps):
        for j in range(xs.shape[1]):
            r = yc - xs @ b + xs[:, j] * b[j]
            rho = xs[:, j] @ r / n
            b[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / col_sq[j]
    return y.mean() - xs.mean(axis=0) @ b, b


def test_preprocessing_tables(table, spark):
    df, feats = table
    train = df.where("premium is not null")
    pdf = train.toPandas()
    med = {r["feature"]: r["median"] for r in median_table(train, feats).collect()}
    for f in feats:
        assert med[f] == pytest.approx(pdf[f].median())
    sc = {r["feature"]: r for r in scaler_table(train, feats).collect()}
    for f in feats:
        assert sc[f]["mean"] == pytest.approx(pdf[f].mean())
        assert sc[f]["std"] == pytest.approx(pdf[f].std(ddof=0))
    const = spark.createDataFrame([(1.0,), (1.0,)], "k double")
    row = scaler_table(const, ["k"]).first()
    assert row["std"] == 0.0 and row["scale"] == 1.0
    prep = fit_preprocessing(train, feats)
    assert prep.features == feats


def test_medians_ranked_over_many_tasks_are_the_same(table, monkeypatch):
    df, feats = table
    df = df.selectExpr("*", "cast(null as double) as nothing")
    names = [*feats, "nothing"]
    grouped = {tuple(r) for r in median_table(df, names).collect()}
    monkeypatch.setattr("gridcast.modeling.prep.GROUPED_ROWS", 10)
    assert {tuple(r) for r in median_table(df, names).collect()} == grouped and ("nothing", None) in grouped
