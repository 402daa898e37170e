"""Row-order features of many series at once against one global window per series."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.operators.ordered import add_ordinal, fill_all_forward, ordered_select
from tests.compare import assert_same_rows, spark_result


def test_one_long_series_among_short_ones(spark):
    pick = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    value = lambda: None if pick.random() < 0.4 else float(pick.randrange(100))
    rows = [("long", 1, start + dt.timedelta(minutes=30 * k), value()) for k in range(3000)]
    rows += [(pick.choice(["a", "b", None]) and f"s{k}", k % 2, start + dt.timedelta(hours=37 * j), value()) for k in range(400) for j in range(1 + k % 7)]
    rows = list({r[:3]: r for r in rows}.values())
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "unit string, part int, ts timestamp, v double")
    keys = ["unit", "part"]
    whole = Window.partitionBy(*keys).orderBy("ts")
    features = lambda w: [F.lag("v", 5).over(w).alias("lag"), F.sum("v").over(w.rowsBetween(-7, 0)).alias("sum")]
    want = table.select("*", (F.row_number().over(whole) - 1).cast("long").alias("ord"), *features(whole), F.last("v", True).over(whole).alias("filled"))
    numbered = add_ordinal(table, "ts", keys=keys)
    got = ordered_select(numbered, features, 7, block_rows=64, keys=keys)
    got = fill_all_forward(got.withColumn("filled", F.col("v")), ["filled"], block_rows=64, keys=keys)
    assert_same_rows(spark_result(got), spark_result(want))
