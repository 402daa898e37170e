"""The settlement calendar and the date range rules."""

import datetime as dt
from collections import Counter
from zoneinfo import ZoneInfo

import pytest

from gridcast.plans.ingest import DateRange, local_settlement_calendar, settlement_calendar


def test_calendar_periods_and_starts(spark):
    rows = settlement_calendar(spark, "2024-02-28", "2024-03-01").orderBy("valueDateTimeOffset").collect()
    assert len(rows) == 3 * 48
    first, last = rows[0], rows[-1]
    # period 1 of a day starts at 23:00 UTC of the day before
    assert (first["settlementDate"], first["settlementPeriod"]) == ("2024-02-28", 1)
    assert first["valueDateTimeOffset"] == dt.datetime(2024, 2, 27, 23, 0)
    assert (last["settlementDate"], last["settlementPeriod"]) == ("2024-03-01", 48)
    assert last["valueDateTimeOffset"] == dt.datetime(2024, 3, 1, 22, 30)
    starts = [r["valueDateTimeOffset"] for r in rows]
    assert all(b - a == dt.timedelta(minutes=30) for a, b in zip(starts, starts[1:]))
    # leap day is a day like any other
    assert sum(r["settlementDate"] == "2024-02-29" for r in rows) == 48


def test_date_range_rules(spark):
    with pytest.raises(ValueError):
        DateRange("2024-03-02", "2024-03-01")
    with pytest.raises(ValueError):
        settlement_calendar(spark, "2024-03-02", "2024-03-01")
    df = spark.createDataFrame([("2024-02-29",), ("2024-03-01",), ("2024-03-02",)], "settlementDate string")
    kept = sorted(r[0] for r in DateRange("2024-03-01", "2024-03-02").on_date(df).collect())
    assert kept == ["2024-03-01", "2024-03-02"]


@pytest.mark.parametrize("zone, short, long", [("Europe/London", "2024-03-31", "2024-10-27"), ("America/Havana", "2024-03-10", "2024-11-03")])
def test_local_days_follow_the_clocks(spark, zone, short, long):
    """In the second zone the clocks change at midnight itself."""
    rows = local_settlement_calendar(spark, "2024-01-01", "2024-12-31", zone).collect()
    sizes = Counter(r.settlementDate for r in rows)
    assert {d: n for d, n in sizes.items() if n != 48} == {short: 46, long: 50} and len(sizes) == 366
    starts = [r.valueDateTimeOffset.replace(tzinfo=dt.timezone.utc) for r in sorted(rows, key=lambda r: (r.settlementDate, r.settlementPeriod))]
    assert all(b - a == dt.timedelta(minutes=30) for a, b in zip(starts, starts[1:]))
    assert [r.settlementDate for r in sorted(rows, key=lambda r: r.valueDateTimeOffset)] == [t.astimezone(ZoneInfo(zone)).date().isoformat() for t in starts]
