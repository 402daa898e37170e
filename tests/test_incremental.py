"""An updated dataset equals a full build, and only days that new records reach are built again."""

import os

import pytest
from pyspark.sql import functions as F

from gridcast.plans import incremental
from gridcast.plans.dataset import load_dataset
from gridcast.sources import versioned
from gridcast.sources.tables import TABLE_COLUMNS, table_path

#: What landed before the last day of the small tables, by table.
EARLIER = {"imbalance_volumes": "received_at < '{day}'", "demand_forecasts": "publishTime < '{day}'", "indicated_imbalance": "publishTime < '{day}'",
           "demand_outturn": "settlementDate < '{day}'", "physical_notifications": "settlementDate < '{day}'"}


def test_update_equals_full_build(spark, sf001, tmp_path, monkeypatch):
    tables = [t for t in TABLE_COLUMNS if t != "model_forecasts"]
    old, new, both, table = (f"{tmp_path}/{name}" for name in ("old", "new", "both", "table"))
    os.makedirs(both)
    day = spark.read.parquet(table_path(sf001, "imbalance_volumes")).agg(F.max("settlementDate")).first()[0]
    for name in tables:
        rows = spark.read.parquet(table_path(sf001, name))
        is_old = F.coalesce(F.expr(EARLIER.get(name, "true").format(day=day)), F.lit(False))
        rows.where(is_old).write.parquet(table_path(old, name))
        rows.where(~is_old).write.parquet(table_path(new, name))
        os.symlink(table_path(sf001, name), table_path(both, name))
    incremental.create_dataset(spark, old, table)
    full = load_dataset(spark, both)
    before = versioned.read_buckets(spark, table, full.schema).toPandas()
    want = {r.settlementDate: (r.rows_added, r.rows_changed) for r in incremental.dataset_changes(versioned.read_buckets(spark, table, full.schema), full).collect()}
    assert any(a for a, _ in want.values()) and any(c for _, c in want.values())

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versioned, "commit", stop)
        incremental.update_dataset(spark, both, new, table)
    assert versioned.read_buckets(spark, table, full.schema).toPandas().equals(before)

    got = incremental.update_dataset(spark, both, new, table)
    assert {r.settlementDate: (r.rows_added, r.rows_changed) for r in got.collect()} == want
    after = versioned.read_buckets(spark, table, full.schema)
    assert after.count() == full.count() and incremental.dataset_changes(after, full).isEmpty()
    assert incremental.update_dataset(spark, both, new, table).isEmpty()


def test_affected_dates():
    counts = {f"2024-01-{d:02d}": 48 for d in range(1, 21)} | {"2024-01-11": 1}
    changed, read = incremental.affected_dates(["2024-01-10"], counts)
    assert changed == ["2024-01-10", "2024-01-11", "2024-01-12"]
    assert read == ["2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12", "2024-01-13"]
    assert incremental.affected_dates([], counts) == ([], [])
