"""Modal time step and the future forecast grid."""

import datetime as dt

from gridcast.plans.features import future_grid, modal_time_step

T0 = dt.datetime(2024, 1, 1)


def _history(spark, offsets_min):
    rows = [(T0 + dt.timedelta(minutes=m), 1.0) for m in offsets_min]
    return spark.createDataFrame(rows, "valueDateTimeOffset timestamp, premium double")


def test_modal_step_prefers_smallest_on_ties(spark):
    # steps: 30, 30, 60, 60, 90 -> 30 and 60 tie twice; the smaller wins
    row = modal_time_step(_history(spark, [0, 30, 60, 120, 180, 270])).first()
    assert (row["step_seconds"], row["occurrences"], row["freq_seconds"]) == (1800, 2, 3600)
    # repeated timestamps do not count as zero steps
    row = modal_time_step(_history(spark, [0, 0, 60, 120, 120, 180])).first()
    assert (row["step_seconds"], row["freq_seconds"]) == (3600, 3600)
    row = modal_time_step(_history(spark, [0, 1, 2, 4])).first()
    assert row["freq_seconds"] == 60


def test_future_grid_starts_one_hour_after_the_end(spark):
    last_us = int(dt.datetime(2024, 1, 1, 22, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    rows = future_grid(spark, last_us, 3600, 12).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(1, 13))
    assert rows[0]["valueDateTimeOffset"] == dt.datetime(2024, 1, 1, 23, 30)
    assert rows[-1]["valueDateTimeOffset"] == dt.datetime(2024, 1, 2, 10, 30)
