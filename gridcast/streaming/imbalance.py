"""Incremental current-value table of the net imbalance landing.

Landed imbalance records arrive as files, in arrival order, and may revise a period days
after its first value. The stream keeps one current record per (period start, settlement
period), the one with the highest ``ingest_seq``.

The table is kept in buckets, one for each month of period starts (see ``sources.versioned``). A
micro-batch merges its records into the buckets that they touch and replaces these as a whole, so
readers see a batch wholly or not at all, and one row per period however many batches ran. A batch
that stopped before its commit has changed nothing and is merged again after the restart; one that
stopped after it finds its own records there, which are copies.

Copies of a record (same ``ingest_seq``) are idempotent: they carry the same values. The stream has
no state and no watermark: revisions may arrive arbitrarily late and must still win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import MWH_PER_HALF_HOUR_TO_MW
from ..session import cut_lineage
from ..sources.tables import no_nan
from ..sources.versioned import read_buckets, replace_buckets

KEYS = ["startTime", "settlementPeriod"]

#: Schema of landed imbalance record files.
LANDING_SCHEMA = T.StructType([
    T.StructField("startTime", T.TimestampType()),
    T.StructField("settlementDate", T.StringType()),
    T.StructField("settlementPeriod", T.IntegerType()),
    T.StructField("netImbalanceVolume", T.DoubleType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

RECORD_SCHEMA = "startTime timestamp, settlementPeriod int, ingest_seq long, settlementDate string, netImbalanceVolume double"


def current_records(records: DataFrame) -> DataFrame:
    """Per key the record with the highest ingest_seq."""
    rows = records.where(F.col("startTime").isNotNull())
    latest = F.max_by(F.struct(F.col("ingest_seq"), F.col("settlementDate"),
                               no_nan("netImbalanceVolume").alias("netImbalanceVolume")),
                      F.col("ingest_seq"))
    picked = rows.groupBy(*KEYS).agg(latest.alias("r"))
    return picked.select(*KEYS, "r.ingest_seq", "r.settlementDate", "r.netImbalanceVolume")


def upsert(table_dir: str, records: DataFrame) -> None:
    """Merge landed ``records`` into the table: per key the highest ingest_seq stays."""
    spark, month = records.sparkSession, F.date_format("startTime", "yyyy-MM")
    new = current_records(records).persist()
    try:
        touched = [r["month"] for r in new.select(month.alias("month")).distinct().collect()]
        if touched:
            kept = read_buckets(spark, table_dir, RECORD_SCHEMA, touched)
            replace_buckets(table_dir, cut_lineage(current_records(kept.unionByName(new))), month, touched)
    finally:
        new.unpersist()


def start_current_imbalance(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                            files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_dir`` (parquet record files, oldest first) into the
    current-value table under ``table_dir``; progress is kept in ``checkpoint``.

    With ``available_now`` the query processes what has landed and stops; otherwise it
    polls for new files every 30 seconds.
    """
    stream = (spark.readStream.schema(LANDING_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda records, _: upsert(table_dir, records)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_imbalance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-value table in the imbalance series form (MW)."""
    current = read_buckets(spark, table_dir, RECORD_SCHEMA)
    return current.select(
        F.col("startTime").alias("valueDateTimeOffset"), "settlementDate", "settlementPeriod",
        (F.col("netImbalanceVolume") * F.lit(MWH_PER_HALF_HOUR_TO_MW)).alias("netImbalanceVolume"))
