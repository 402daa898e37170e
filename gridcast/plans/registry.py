"""Numbered source registry of the dataset build.

Sources are looked up by number. A source that fails to load (missing table, unreadable
data) or yields no rows is skipped and reported; the build goes on with the rest and
fails only when nothing loads. Source outputs are small (one row per half-hour, or per
unit for the reference table), so they are persisted once, counted for the status table
and reused by the joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import ingest, production
from .ingest import DateRange


@dataclass(frozen=True)
class Source:
    number: int
    name: str
    load: Callable[[SparkSession, str, DateRange], DataFrame]
    is_series: bool = True


def _production(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    raw = ingest.read_table(spark, data_dir, "physical_notifications")
    span = production.schedule_span(raw) if isinstance(dates, ingest.DateSet) else None
    return production.production_half_hourly(spark, dates.on_date(raw), ingest.load_unit_reference(spark, data_dir), span)


SOURCES: dict[int, Source] = {
    1: Source(1, "imbalance", ingest.load_imbalance),
    2: Source(2, "demand_forecast", ingest.load_demand_forecast),
    3: Source(3, "demand_outturn", ingest.load_demand_outturn),
    4: Source(4, "indicated_imbalance", ingest.load_indicated_imbalance),
    5: Source(5, "adjustments", ingest.load_adjustment_totals),
    6: Source(6, "unit_reference", lambda spark, d, dates: ingest.load_unit_reference(spark, d), False),
    7: Source(7, "production", _production),
}

STATUS_SCHEMA = T.StructType([
    T.StructField("source", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
])


def load_sources(spark: SparkSession, data_dir: str, numbers: list[int] | None = None,
                 dates: DateRange | None = None) -> tuple[dict[int, DataFrame], DataFrame]:
    """Load the requested sources; return the loaded ones by number and a status table
    (source, name, status 'loaded' / 'failed' / 'unknown', rows)."""
    dates = dates or DateRange()
    loaded: dict[int, DataFrame] = {}
    status = []
    for number in (numbers if numbers is not None else sorted(SOURCES)):
        source = SOURCES.get(number)
        if source is None:
            status.append((number, None, "unknown", None))
            continue
        try:
            df = source.load(spark, data_dir, dates).persist()
            rows = df.count()
        except Exception:
            status.append((number, source.name, "failed", None))
            continue
        # A source that is only silent on some chosen dates still has its columns.
        if rows == 0 and not (isinstance(dates, ingest.DateSet) and not source.load(spark, data_dir, ingest.FULL_RANGE).isEmpty()):
            df.unpersist()
            status.append((number, source.name, "failed", None))
            continue
        loaded[number] = df
        status.append((number, source.name, "loaded", rows))
    return loaded, spark.createDataFrame(status, STATUS_SCHEMA)


def source_registry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of sources 1..7 over the full range."""
    _, status = load_sources(spark, data_dir)
    return status.orderBy(F.col("source"))
