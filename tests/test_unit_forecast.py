"""Unit forecasts: levels as in the minute table, nothing from the forecast day, and no worse than yesterday."""

import math

from pyspark.sql import functions as F

from gridcast.plans import unit_forecast as module
from gridcast.plans.ingest import load_production_unit_flags, load_unit_reference
from gridcast.plans.production import load_production_half_hourly, load_unit_minute_levels
from gridcast.plans.unit_forecast import load_unit_production_forecast, unit_forecast
from gridcast.sources.tables import read_table


def test_forecast_of_the_last_day(spark, sf001):
    got = load_unit_production_forecast(spark, sf001).toPandas()
    times = sorted(r[0] for r in load_production_half_hourly(spark, sf001).select("valueDateTimeOffset").collect())[-48:]
    minutes = load_unit_minute_levels(spark, sf001).join(load_production_unit_flags(spark, sf001).where("is_production"), "nationalGridBmUnit")
    bins = minutes.groupBy("nationalGridBmUnit", F.window("minute", "30 minutes").start.alias("t")).agg((F.coalesce(F.sum("level"), F.lit(0.0)) / 30).alias("y")).toPandas()
    level = {(u, t): y for u, t, y in zip(bins["nationalGridBmUnit"], bins["t"], bins["y"])}
    units = {u for u, t in level if t < times[0]}
    assert len(got) == 48 * len(units) and set(got["nationalGridBmUnit"]) == units and set(got["valueDateTimeOffset"]) == set(times)
    day = times[-1] - times[-1].replace(day=times[-1].day - 1)
    for r in got.itertuples():
        assert math.isclose(r.y_true, level.get((r.nationalGridBmUnit, r.valueDateTimeOffset), 0), abs_tol=1e-6)
        assert math.isclose(r.y_naive, level.get((r.nationalGridBmUnit, r.valueDateTimeOffset - day), 0), abs_tol=1e-6)
    rmse = lambda c: math.sqrt(((got["y_true"] - got[c]) ** 2).mean())
    assert got["y_pred"].notna().all() and rmse("y_pred") <= 1.1 * rmse("y_naive") + 1

    # Other levels on the forecast day change no forecast.
    raw = read_table(spark, sf001, "physical_notifications")
    late = F.col("timeFrom") >= times[0].isoformat()
    other = raw.withColumns({c: F.when(late, F.col(c) * 3 + 7).otherwise(F.col(c)) for c in ("levelFrom", "levelTo")})
    again = unit_forecast(other, load_unit_reference(spark, sf001)).toPandas()
    merged = got.merge(again, on=["nationalGridBmUnit", "valueDateTimeOffset"])
    assert len(merged) == len(got) and (merged["y_pred_x"] - merged["y_pred_y"]).abs().max() < 1e-6 and (merged["y_true_x"] != merged["y_true_y"]).any()


def test_only_a_row_for_each_unit_is_stored(spark, monkeypatch):
    # Schedules made up for the test: twenty days, an hour at noon each; G is no production unit, N is new on the last day.
    schema = "record_id long, nationalGridBmUnit string, settlementDate string, settlementPeriod int, timeFrom string, timeTo string, levelFrom double, levelTo double"
    hour = lambda k, unit, day: (k, unit, f"2024-03-{day:02d}", 25, f"2024-03-{day:02d}T12:00:00Z", f"2024-03-{day:02d}T13:00:00Z", 10.0 + day, 10.0 + day)
    rows = [hour(100 * k + day, unit, day) for k, unit in enumerate("AG") for day in range(1, 21)] + [hour(999, "N", 20)]
    reference = spark.createDataFrame([("A", "T"), ("G", "G")], "nationalGridBmUnit string, bmUnitType string")
    stored = []
    keep = module.cut_lineage
    monkeypatch.setattr(module, "cut_lineage", lambda df: stored.append(df.count()) or keep(df))
    got = {r.valueDateTimeOffset.strftime("%d %H:%M"): r for r in unit_forecast(spark.createDataFrame(rows, schema), reference).collect()}
    assert sum(stored) <= 3 and len(got) == 48 and {r.nationalGridBmUnit for r in got.values()} == {"A"}
    assert (got["20 12:30"].y_true, got["20 12:30"].y_naive, got["20 12:30"].y_pred) == (30.0, 29.0, 29.0)
