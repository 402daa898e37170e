"""The imbalance current-value stream: late revisions, repeated records and restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from gridcast.sources import versioned
from gridcast.streaming import imbalance
from gridcast.streaming.imbalance import current_imbalance, start_current_imbalance

T0 = dt.datetime(2024, 3, 1, 0, 0)
SCHEMA = ("startTime timestamp, settlementDate string, settlementPeriod int, netImbalanceVolume double, "
          "ingest_seq long, received_at timestamp")


def _rec(k, value, seq, late_days=0):
    start = T0 + dt.timedelta(minutes=30 * k)
    return (start, "2024-03-01", k + 1, value, seq, start + dt.timedelta(days=late_days, hours=1))


def test_stream_applies_late_revisions_and_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="gridcast-stream-test-")
    landing, table, state = f"{root}/landing", f"{root}/table", f"{root}/state"
    first = [_rec(0, 10.0, 1), _rec(1, 20.0, 2), _rec(2, 30.0, 3), _rec(2, 30.0, 3),  # a repeated record
             (None, "2024-03-01", 9, 5.0, 4, T0)]  # no period start: never enters the table
    second = [_rec(1, 21.0, 7, late_days=3),  # revision landing days late
              _rec(3, float("nan"), 8),  # NaN is the feed's spelling of missing
              _rec(0, 9.0, 0)]  # an older record arriving late must not win
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave_0")
    start_current_imbalance(spark, f"{landing}/*", table, state).awaitTermination()
    after_first = {r["settlementPeriod"]: r["netImbalanceVolume"] for r in current_imbalance(spark, table).collect()}
    assert after_first == {1: 20.0, 2: 40.0, 3: 60.0}

    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave_1")
    # restart from the same checkpoint: only the new file is read
    start_current_imbalance(spark, f"{landing}/*", table, state).awaitTermination()
    # a restart with nothing new changes nothing
    start_current_imbalance(spark, f"{landing}/*", table, state).awaitTermination()
    rows = current_imbalance(spark, table).collect()
    got = {r["settlementPeriod"]: r["netImbalanceVolume"] for r in rows}
    assert got == {1: 20.0, 2: 42.0, 3: 60.0, 4: None}
    assert len(rows) == 4


def test_a_stop_between_write_and_commit_loses_nothing(spark, tmp_path, monkeypatch):
    landing, table, state = (f"{tmp_path}/{name}" for name in ("landing", "table", "state"))
    run = lambda: start_current_imbalance(spark, f"{landing}/*", table, state).awaitTermination()
    values = lambda: {r.settlementPeriod: r.netImbalanceVolume for r in current_imbalance(spark, table).collect()}
    spark.createDataFrame([_rec(0, 1.0, 1), _rec(1, 2.0, 2)], SCHEMA).coalesce(1).write.parquet(f"{landing}/wave_0")
    run()
    spark.createDataFrame([_rec(1, 5.0, 3), _rec(40 * 48, 7.0, 4)], SCHEMA).coalesce(1).write.parquet(f"{landing}/wave_1")

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    for when in ("before", "after"):
        with monkeypatch.context() as patch:
            done = versioned.commit
            patch.setattr(versioned, "commit", stop if when == "before" else lambda *a: (done(*a), stop()))
            with pytest.raises(StreamingQueryException):
                run()
        assert values() == ({1: 2.0, 2: 4.0} if when == "before" else {1: 2.0, 2: 10.0, 1921: 14.0})
    run()
    assert values() == {1: 2.0, 2: 10.0, 1921: 14.0}


def test_a_read_has_one_row_per_period(spark, tmp_path):
    table = str(tmp_path)
    for batch in range(4):
        imbalance.upsert(table, spark.createDataFrame([_rec(k, float(batch), 10 * batch + k) for k in range(3)], SCHEMA))
    version, folders = versioned.bucket_folders(spark, table)
    assert (version, list(folders)) == (4, ["2024-03"])
    assert spark.read.parquet(f"{table}/data/{folders['2024-03']}").count() == 3
    assert {r.netImbalanceVolume for r in current_imbalance(spark, table).collect()} == {6.0}
    assert current_imbalance(spark, f"{table}/nothing").count() == 0
