"""Production from unit schedules: overlaps, missing levels, resent records and odd ends."""

import datetime as dt

from gridcast.operators.segments import kept_segments
from gridcast.plans.production import production_half_hourly, production_minute_totals, unit_minute_levels, unit_schedule_revisions

SEGMENT = ("record_id long, nationalGridBmUnit string, settlementDate string, settlementPeriod int, "
           "timeFrom string, timeTo string, levelFrom double, levelTo double")
DAY = "2024-03-01"


def _segment(record_id, unit, start, end, level_from, level_to):
    """A schedule record made up for the test, with times such as 00:10."""
    times = [f"{DAY}T{t}:00Z" if len(t) == 5 else f"{DAY}T{t}Z" for t in (start, end)]
    return (record_id, unit, DAY, 1, *times, level_from, level_to)


def _levels(spark, rows):
    levels = unit_minute_levels(spark.createDataFrame(rows, SEGMENT)).collect()
    return {(r["nationalGridBmUnit"], r["minute"].strftime("%H:%M")): r["level"] for r in levels}


def test_later_record_owns_shared_minutes_even_without_a_level(spark):
    rows = [_segment(1, "A", "00:00", "00:04", 0.0, 30.0), _segment(2, "A", "00:02", "00:03", None, None),
            _segment(3, "B", "00:00", "00:01", 7.0, 9.0)]
    assert _levels(spark, rows) == {("A", "00:00"): 0.0, ("A", "00:01"): 10.0, ("A", "00:02"): None, ("A", "00:03"): 30.0,
                                    ("B", "00:00"): 7.0}


def test_a_resent_record_keeps_its_first_place(spark):
    old, new = ("A", "00:00", "00:02", 5.0, 5.0), ("A", "00:00", "00:02", 8.0, 8.0)
    rows = [_segment(1, *old), _segment(2, *new), _segment(3, *old)]
    assert _levels(spark, rows) == {("A", "00:00"): 8.0, ("A", "00:01"): 8.0}


def test_ends_off_the_minute_and_empty_spans_are_skipped(spark):
    rows = [_segment(1, "A", "00:00:30", "00:02", 1.0, 1.0), _segment(2, "A", "00:05", "00:05", 1.0, 1.0),
            _segment(3, "A", "00:07", "00:08", 4.0, 6.0)]
    assert _levels(spark, rows) == {("A", "00:07"): 4.0}


def test_totals_by_minute_and_half_hour(spark):
    rows = [_segment(1, "A", "00:00", "01:00", 10.0, 69.0),       # a ramp over two half-hours
            _segment(2, "A", "00:00", "00:10", 100.0, 100.0),     # takes the first ten minutes over
            _segment(3, "unlisted", "00:30", "00:31", 30.0, 30.0),
            _segment(4, "G", "00:00", "01:10", 500.0, 500.0)]     # no production unit, but stretches the grid
    reference = spark.createDataFrame([("A", "T"), ("G", "G")], "nationalGridBmUnit string, bmUnitType string")
    raw = spark.createDataFrame(rows, SEGMENT)
    totals = {r["minute"].strftime("%H:%M"): r["totalProduction"] for r in production_minute_totals(spark, raw, reference).collect()}
    assert len(totals) == 70
    assert [totals[m] for m in ("00:00", "00:10", "00:30", "00:59", "01:09")] == [100.0, 20.0, 70.0, 69.0, 0.0]
    halves = {r["valueDateTimeOffset"]: r["totalProduction"] for r in production_half_hourly(spark, raw, reference).collect()}
    first = (10 * 100 + sum(range(20, 40))) / 30
    second = (sum(range(40, 70)) + 30) / 30
    want = {dt.datetime(2024, 3, 1, 0, 0): first, dt.datetime(2024, 3, 1, 0, 30): second, dt.datetime(2024, 3, 1, 1, 0): 0.0}
    assert halves.keys() == want.keys() and all(abs(halves[t] - want[t]) < 1e-9 for t in want)


def test_minutes_are_neither_shuffled_nor_gathered(spark):
    rows = [_segment(1, "A", "00:00", "00:30", 0.0, 29.0), _segment(2, "A", "00:10", "00:20", 5.0, 5.0)]
    levels = unit_minute_levels(spark.createDataFrame(rows, SEGMENT))
    steps = levels._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")
    # From the top down: once pieces are expanded to minutes, nothing groups, sorts or deals them.
    assert not any(step in steps[0] for step in ("Aggregate", "Window", "Sort", "Repartition"))
    assert levels.count() == 30


def test_each_time_is_parsed_once(spark):
    rows = spark.createDataFrame([_segment(1, "A", "00:00", "00:30", 0.0, 29.0)], SEGMENT)
    plan = kept_segments(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


def test_revisions_go_through_the_schedules_once(spark):
    rows = [_segment(1, "A", "00:00", "00:10", 5.0, 5.0), _segment(2, "A", "00:04", "00:06", 8.0, 8.0), _segment(3, "G", "00:00", "00:10", 1.0, 1.0)]
    reference = spark.createDataFrame([("A", "T"), ("G", "G")], "nationalGridBmUnit string, bmUnitType string")
    found = unit_schedule_revisions(spark.createDataFrame(rows, SEGMENT), reference)
    assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[:5] for r in found.collect()} == {("A", True, 10, 2, 2), ("G", False, 10, 0, 0)}
