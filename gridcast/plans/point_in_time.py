"""Dataset without hindsight: what a trader could know one hour before each half-hour starts.

The training dataset holds revised and final values. To judge a strategy, every row here has only
forecasts and imbalance records that had been published by then, next to the premium that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import known_at, latest_vintage
from ..session import prepare
from ..sources.tables import no_nan, read_table
from .dataset import TARGET, TS
from .ingest import MWH_PER_HALF_HOUR_TO_MW, imbalance_series, load_settlement_calendar

#: How long before a half-hour the decision is made, and the oldest forecast that is used then.
LEAD, OLDEST = dt.timedelta(hours=1), dt.timedelta(hours=4)


def point_in_time_dataset(calendar: DataFrame, imbalance: DataFrame, demand: DataFrame, indicated: DataFrame) -> DataFrame:
    """One row per half-hour of ``calendar`` with the last forecasts and the last imbalance known
    LEAD before it. Records that arrive later change ``premium`` only.

    The last imbalance is that of the latest period for which a record had arrived, by its newest
    record then.
    """
    vintage = lambda rows, columns: latest_vintage(rows, "startTime", "publishTime", LEAD, OLDEST, ["publishTime", *columns]).withColumnRenamed("startTime", TS)
    seen = vintage(demand, ["transmissionSystemDemand", "nationalDemand"]).toDF(TS, "demand_published", "tsdf", "ndf")
    shown = vintage(indicated, ["indicatedGeneration", "indicatedImbalance"]).withColumnRenamed("publishTime", "indicated_published")
    records = imbalance.where("startTime is not null").withColumn("volume", no_nan("netImbalanceVolume"))
    rows = known_at(calendar, TS, records, "received_at", ["startTime", "ingest_seq", "volume"], "last", LEAD)
    premium = imbalance_series(imbalance).select(TS, "settlementPeriod", F.col("netImbalanceVolume").alias(TARGET))
    return rows.join(seen, TS, "left").join(shown, TS, "left").join(premium, [TS, "settlementPeriod"], "left").select(
        "settlementDate", "settlementPeriod", TS, "demand_published", "tsdf", "ndf", "indicated_published", "indicatedGeneration", "indicatedImbalance",
        F.col("last.startTime").alias("last_start"), (F.col("last.volume") * MWH_PER_HALF_HOUR_TO_MW).alias("last_imbalance"), TARGET)


def load_point_in_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset without hindsight over all landed settlement dates."""
    prepare(spark)
    feeds = [read_table(spark, data_dir, name) for name in ("imbalance_volumes", "demand_forecasts", "indicated_imbalance")]
    return point_in_time_dataset(load_settlement_calendar(spark, data_dir), *feeds)
