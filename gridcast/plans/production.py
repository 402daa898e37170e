"""Scheduled production from unit schedule segments.

The unit schedule feed is the largest landed table. These jobs turn it into a one-minute
level per unit, a one-minute national production total and the half-hourly production
series that joins the training dataset. Production units are those whose listed type
starts with T, E, I, V or M (unlisted and blank types count as 'M').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.broadcast import broadcast_if_bounded
from ..operators.segments import (HALF_HOUR_S, MINUTE_S, grid_bounds, half_hour_sums, kept_segments,
                                  minute_levels, unit_minutes, unit_revisions)
from ..session import cut_lineage, output_folder, prepare, save_table
from ..sources.tables import read_table
from .ingest import load_unit_reference, production_flag, production_unit_flags

MINUTE_TOTALS_SCHEMA = T.StructType([T.StructField("minute", T.TimestampType()),
                                     T.StructField("totalProduction", T.DoubleType())])
HALF_HOURLY_SCHEMA = T.StructType([T.StructField("valueDateTimeOffset", T.TimestampType()),
                                   T.StructField("totalProduction", T.DoubleType())])


def unit_minute_levels(raw_segments: DataFrame) -> DataFrame:
    """One row per (unit, minute) covered by a kept segment, later records overwriting."""
    return minute_levels(raw_segments)


def of_production_units(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """``rows`` of production units. Only units listed with another type drop out, so unlisted ones stay."""
    others = reference.where((F.col("bmUnitType") != "") & ~production_flag("bmUnitType")).select("nationalGridBmUnit")
    return rows.join(broadcast_if_bounded(others), "nationalGridBmUnit", "left_anti")


def production_segments(raw_segments: DataFrame, reference: DataFrame) -> DataFrame:
    """Kept segments of production units. The other units leave before anything is shuffled."""
    return kept_segments(of_production_units(raw_segments, reference))


def production_minute_totals(spark: SparkSession, raw_segments: DataFrame,
                             reference: DataFrame) -> DataFrame:
    """Total production level per grid minute; 0 where no production unit has a level.

    The grid spans the first to the last covered minute over all units' kept segments and
    is generated as a distributed range.
    """
    lo, hi = grid_bounds(kept_segments(raw_segments))
    if lo is None:
        return spark.createDataFrame([], MINUTE_TOTALS_SCHEMA)
    totals = unit_minutes(production_segments(raw_segments, reference)).groupBy("bin", "minute_s").agg(F.sum("level").alias("total"))
    spine = spark.range(0, (hi - lo) // MINUTE_S + 1).select(
        (F.lit(lo) + F.col("id") * MINUTE_S).alias("minute_s"))
    joined = spine.join(totals, "minute_s", "left")
    return joined.select(F.timestamp_seconds("minute_s").alias("minute"),
                         F.coalesce(F.col("total"), F.lit(0.0)).alias("totalProduction"))


def production_half_hourly(spark: SparkSession, raw_segments: DataFrame, reference: DataFrame,
                           span: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Half-hourly mean of the minute production totals over the grid minutes in each bin.

    ``span``: first and last covered minute of all segments, if ``raw_segments`` are only some.

    Computed without expanding minutes except where a unit's segments overlap: the bin
    sum of totals is the sum of every production piece's ramp over its minutes.
    """
    lo, hi = span or grid_bounds(kept_segments(raw_segments))
    if lo is None:
        return spark.createDataFrame([], HALF_HOURLY_SCHEMA)
    sums = half_hour_sums(production_segments(raw_segments, reference))
    first_bin = lo - lo % HALF_HOUR_S
    last_bin = hi - hi % HALF_HOUR_S
    bins = spark.range(0, (last_bin - first_bin) // HALF_HOUR_S + 1).select(
        (F.lit(first_bin) + F.col("id") * HALF_HOUR_S).alias("bin"))
    grid_minutes = ((F.least(F.col("bin") + (HALF_HOUR_S - MINUTE_S), F.lit(hi))
                     - F.greatest(F.col("bin"), F.lit(lo))) / MINUTE_S + 1)
    joined = bins.join(sums, "bin", "left")
    return joined.select(F.timestamp_seconds("bin").alias("valueDateTimeOffset"),
                         (F.coalesce(F.col("total"), F.lit(0.0)) / grid_minutes).alias("totalProduction"))


def schedule_span(raw_segments: DataFrame) -> tuple[int | None, int | None]:
    """First and last covered minute of all segments, from those of the first and last two
    settlement dates alone: segments lie within a day of the date that they are filed under."""
    ends = raw_segments.agg(F.min("settlementDate").alias("lo"), F.max("settlementDate").alias("hi")).first()
    if ends["lo"] is None:
        return None, None
    near = F.expr(f"settlementDate <= date_format(date_add('{ends['lo']}', 1), 'yyyy-MM-dd') or settlementDate >= date_format(date_sub('{ends['hi']}', 1), 'yyyy-MM-dd')")
    return grid_bounds(kept_segments(raw_segments.where(near)))


def load_unit_minute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return unit_minute_levels(read_table(spark, data_dir, "physical_notifications"))


def load_production_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return production_minute_totals(spark, read_table(spark, data_dir, "physical_notifications"),
                                    load_unit_reference(spark, data_dir))


def load_production_half_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return production_half_hourly(spark, read_table(spark, data_dir, "physical_notifications"),
                                  load_unit_reference(spark, data_dir))


def save_production_half_hourly(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the half-hourly series (``production``) in time order."""
    root = output_folder(spark, "production", output_dir)
    return save_table(load_production_half_hourly(spark, data_dir), f"{root}/production", "valueDateTimeOffset")


def unit_schedule_revisions(raw_segments: DataFrame, reference: DataFrame) -> DataFrame:
    """``unit_revisions`` of every unit, with ``is_production``."""
    # One row per unit, used twice below: stored, so that the schedules are gone through once.
    found = cut_lineage(unit_revisions(kept_segments(raw_segments)))
    flags = production_unit_flags(found.select("nationalGridBmUnit"), reference)
    return found.join(flags, "nationalGridBmUnit").select("nationalGridBmUnit", "is_production", *found.columns[1:])


def load_unit_schedule_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how far units change their schedules after the first submission."""
    prepare(spark)
    return unit_schedule_revisions(read_table(spark, data_dir, "physical_notifications"), load_unit_reference(spark, data_dir))
