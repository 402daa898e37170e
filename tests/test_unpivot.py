"""Keyed statistics of many columns on small tables with values set by hand."""

import numpy as np
from pyspark.sql import functions as F

from gridcast.modeling import prep
from gridcast.modeling.prep import assemble, fit_preprocessing, scaler_table
from gridcast.operators.unpivot import VALUE, column_moments, column_statistics


def test_statistics_by_column_with_gaps_and_odd_names(spark):
    df = spark.createDataFrame([(1, None, True), (3, None, False), (8, None, None)], "`a b` int, `c``d` double, e boolean")
    found = column_statistics(df, ["a b", "c`d", "e"], F.median(VALUE).alias("median"), F.count(VALUE).alias("n"))
    assert {tuple(r) for r in found.collect()} == {(0, "a b", 3.0, 3), (1, "c`d", None, 0), (2, "e", 0.5, 2)}


def test_every_column_has_a_row_without_input(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert {tuple(r) for r in scaler_table(df, ["a", "b"]).collect()} == {("a", None, None, 1.0), ("b", None, None, 1.0)}


def test_gaps_are_filled_before_scaling(spark):
    df = spark.createDataFrame([(0.0, 0.1, None), (2.0, 0.1, None), (10.0, 0.1, None), (None, None, None)],
                               "a double, same double, none double")
    prep = fit_preprocessing(df, ["a", "same", "none"])
    # a with its gap filled is 0, 2, 10, 2: mean 3.5, variance 14.75
    assert prep.medians == {"a": 2.0, "same": 0.1, "none": None}
    assert abs(prep.means["a"] - 3.5) < 1e-12 and abs(prep.scales["a"] - 14.75 ** 0.5) < 1e-12
    assert prep.constant == {"same", "none"} and prep.without_constants().features == ["a"]
    last = assemble(df, prep, scale=True).where("a is null").first()["features"]
    assert abs(last[0] + 1.5 / 14.75 ** 0.5) < 1e-12 and abs(last[1]) < 1e-12 and last[2] == 0.0
    assert list(assemble(df, prep, scale=False).where("a is null").first()["features"]) == [2.0, 0.1, 0.0]


def test_a_spread_of_round_off_is_none(spark):
    df = spark.createDataFrame([(13.999999999999996, 1e-9), (14.000000000000005, 3e-9)], "std double, small double")
    prep = fit_preprocessing(df, ["std", "small"])
    assert prep.constant == {"std"} and prep.scales["std"] == 1.0 and abs(prep.scales["small"] - 1e-9) < 1e-20


def test_moments_by_task_add_up_to_those_of_all_rows(spark):
    rows = [(0.1, float(k * k), None if k % 3 else 1e9 + k, k % 2 == 0) for k in range(100)]
    df = spark.createDataFrame(rows, "same double, a double, gaps double, flag boolean").repartition(7)
    found = {r.column_name: r for r in column_moments(df.selectExpr("*", "a as twin", "cast(null as int) as none"), [*df.columns, "twin", "none"]).collect()}
    assert found["same"].squares == 0.0 and found["same"].mean == found["same"].lowest == found["same"].highest == 0.1
    assert (found["none"].rows, found["none"].n, found["none"].mean, found["none"].lowest) == (100, 0, None, None)
    assert found["a"][2:] == found["twin"][2:]
    for i, name in enumerate(df.columns):
        values = np.array([float(r[i]) for r in rows if r[i] is not None])
        r = found[name]
        assert (r.n, r.lowest, r.highest) == (len(values), values.min(), values.max())
        assert np.allclose((r.mean, r.squares), (values.mean(), values.var() * len(values)), rtol=1e-12)


def test_long_tables_are_not_spread_to_a_row_per_value(spark, monkeypatch):
    df = spark.range(300).selectExpr("cast(id % 7 as double) as week", "cast(id * id as double) as square", "if(id < 200, 5, id) as mostly")
    want = {"week": 3.0, "square": (149 ** 2 + 150 ** 2) / 2, "mostly": 5.0}
    rows = []
    spread = prep.column_values
    monkeypatch.setattr(prep, "GROUPED_ROWS", 100)
    monkeypatch.setattr(prep, "column_values", lambda df, cols: rows.append(cols) or spread(df, cols))
    assert dict(map(tuple, prep.median_table(df, df.columns).collect())) == want and not rows
    # Bounds that miss a median cost time, not its value.
    near = prep.central_values
    monkeypatch.setattr(prep, "central_values", lambda df, cols, bounds: near(df, cols, [(0.0, 1.0), (0.0, 9.0), (5.0, 5.0)]))
    assert dict(map(tuple, prep.median_table(df, df.columns).collect())) == want and rows == [["week", "square"]]
