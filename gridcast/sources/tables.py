"""Landed market-feed tables.

Every table is read as parquet from a data folder with its columns named explicitly, so
Catalyst prunes the scan to the columns a job uses and pushes row filters into it.
Floating point NaN is the landing feed's second spelling of "missing"; it is turned into
NULL at the scan so that sums, means and null checks see one missing marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of each landed table, in landing order.
TABLE_COLUMNS = {
    "imbalance_volumes": ["startTime", "settlementDate", "settlementPeriod",
                          "netImbalanceVolume", "ingest_seq", "received_at"],
    "demand_forecasts": ["startTime", "settlementDate", "settlementPeriod", "publishTime",
                         "transmissionSystemDemand", "nationalDemand"],
    "indicated_imbalance": ["startTime", "settlementPeriod", "publishTime",
                            "indicatedGeneration", "indicatedImbalance"],
    "demand_outturn": ["startTime", "settlementDate", "settlementPeriod", "initialDemandOutturn",
                       "initialTransmissionSystemDemandOutturn", "ingest_seq"],
    "adjustment_payloads": ["payload_id", "endpoint", "batch_from", "batch_to", "fetched_at",
                            "http_status", "body"],
    "model_forecasts": ["run_id", "model", "issued_at", "valueDateTimeOffset", "y_true", "y_pred"],
    "bm_units": ["nationalGridBmUnit", "bmUnitType", "fuelType", "registeredCapacity",
                 "listing_seq"],
    "physical_notifications": ["record_id", "nationalGridBmUnit", "settlementDate",
                               "settlementPeriod", "timeFrom", "timeTo", "levelFrom", "levelTo"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def no_nan(c: Column | str) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one landed table, selecting ``columns`` (default: all known columns).

    Double columns have NaN mapped to NULL.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    wanted = columns or TABLE_COLUMNS.get(name) or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for c in wanted:
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            out.append(no_nan(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
