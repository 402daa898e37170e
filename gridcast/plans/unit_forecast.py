"""Day-ahead forecast of every production unit's scheduled level.

Future production is else taken as its last value. Here each unit repeats its own days: as the day
before, or as the mean of the last few days, whichever would have been closer on the days before
the forecast. Only the last days of the schedules are expanded, whatever the length of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.segments import HALF_HOUR_S, MINUTE_S, grid_bounds, half_hour_sums, kept_segments
from ..session import cut_lineage, prepare
from ..sources.tables import read_table
from .ingest import load_unit_reference
from .production import of_production_units, production_segments

DAY = 48
#: Days whose mean a forecast may be, and days before it on which the choice is made.
MEAN_DAYS, JUDGED_DAYS = (1, 3, 7), 3


def unit_forecast(raw_segments: DataFrame, reference: DataFrame) -> DataFrame:
    """nationalGridBmUnit, valueDateTimeOffset, y_true, y_naive, y_pred for the last 48 half-hours of the
    schedules, from levels before them. Half-hours without schedule count as 0.

    ``y_naive`` is the level 24 hours earlier. Units are those that had a schedule before the forecast.
    """
    # One row per unit: the first and last minute that it covers.
    spans = cut_lineage(kept_segments(raw_segments).groupBy("nationalGridBmUnit").agg(F.min("s").alias("s"), F.max("e").alias("e")))
    lo, hi = grid_bounds(spans)
    if lo is None:
        return raw_segments.sparkSession.createDataFrame([], "nationalGridBmUnit string, valueDateTimeOffset timestamp, y_true double, y_naive double, y_pred double")
    first, last = (t - t % HALF_HOUR_S for t in (lo, hi))
    start = last - (DAY - 1) * HALF_HOUR_S
    begin = max(first, start - (JUDGED_DAYS + max(MEAN_DAYS)) * DAY * HALF_HOUR_S)
    units = of_production_units(spans.where(F.col("s") < start), reference).select("nationalGridBmUnit")
    # The text of a time starts with its date, so older records leave before their times are parsed.
    recent = raw_segments.where(F.col("timeTo") >= dt.datetime.fromtimestamp(begin, dt.timezone.utc).date().isoformat())
    levels = half_hour_sums(production_segments(recent, reference).where(F.col("e") >= begin), ("nationalGridBmUnit", "bin"))
    # A bounded number of half-hours for each unit.
    grid = units.withColumn("bin", F.explode(F.sequence(F.lit(begin), F.lit(last), F.lit(HALF_HOUR_S))))
    rows = grid.join(levels, ["nationalGridBmUnit", "bin"], "left").withColumn("y", F.coalesce("total", F.lit(0.0)) / (HALF_HOUR_S // MINUTE_S))

    series = Window.partitionBy("nationalGridBmUnit").orderBy("bin")
    earlier = [F.lag("y", k * DAY).over(series) for k in range(1, max(MEAN_DAYS) + 1)]
    known = lambda n: F.filter(F.slice("days", 1, n), lambda v: v.isNotNull())
    mean = lambda n: F.aggregate(known(n), F.lit(0.0), lambda a, v: a + v) / F.nullif(F.size(known(n)), F.lit(0))
    guesses = rows.withColumn("days", F.array(*earlier)).withColumn("guesses", F.array(*[mean(n) for n in MEAN_DAYS]))

    judged = F.when((F.col("bin") < start) & (F.col("bin") >= start - JUDGED_DAYS * DAY * HALF_HOUR_S), F.col("y"))
    errors = F.array(*[F.struct(F.coalesce(F.sum((judged - F.col("guesses")[i]) ** 2), F.lit(0.0)).alias("error"), F.lit(i).alias("i")) for i in range(len(MEAN_DAYS))])
    chosen = guesses.groupBy("nationalGridBmUnit").agg(F.array_min(errors)["i"].alias("i"))
    future = guesses.where(F.col("bin") >= start).join(chosen, "nationalGridBmUnit")
    return future.select("nationalGridBmUnit", F.timestamp_seconds("bin").alias("valueDateTimeOffset"), F.col("y").alias("y_true"),
                         F.coalesce(F.col("days")[0], F.lit(0.0)).alias("y_naive"), F.coalesce(F.get("guesses", F.col("i")), F.lit(0.0)).alias("y_pred"))


def load_unit_production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every production unit's level over the last day of the schedules, forecast from the days before."""
    prepare(spark)
    return unit_forecast(read_table(spark, data_dir, "physical_notifications"), load_unit_reference(spark, data_dir))
