"""Variance ranking and interaction pairs on a small built table."""

from gridcast.plans.features import interaction_pairs, numeric_regressors, variance_ranking


def test_variance_ranking_order_ties_and_exclusions(spark):
    rows = [(1.0, 10.0, 5.0, 1.0, 2.0, True, "x", 100.0, 7.0),
            (2.0, 20.0, 5.0, 2.0, 3.0, False, "y", 200.0, None),
            (3.0, 30.0, 5.0, 3.0, 4.0, True, None, 300.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, const double, tie1 double, tie2 double, flag boolean, "
                                     "txt string, premium double, single double")
    ranked = [(r["rank"], r["column_name"]) for r in variance_ranking(df, top=4).orderBy("rank").collect()]
    # b varies most; a, tie1 and tie2 tie and keep column order; zero variance (const),
    # a single value (null variance), text and the target are left out
    assert ranked == [(1, "b"), (2, "a"), (3, "tie1"), (4, "tie2")]
    assert numeric_regressors(df.schema) == ["a", "b", "const", "tie1", "tie2", "flag", "single"]


def test_interaction_pairs_follow_ranking_order():
    names = ["a", "b", "c", "d"]
    assert interaction_pairs(names, 4) == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c")]
    assert len(interaction_pairs([f"f{i}" for i in range(15)], 20)) == 20
    assert interaction_pairs([f"f{i}" for i in range(15)], 20)[-1] == ("f1", "f7")
