"""Tables that are replaced bucket by bucket, each time as a whole or not at all.

A change writes the buckets that it touches anew into a folder of its own and then commits: one
small file names the folder of every bucket. Readers follow the last commit. A change that stops
before its commit has changed nothing, and no file is ever replaced. One job at a time may change a
table. Folders that no commit names any more may be deleted once nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A commit names the folder that holds each bucket. Its own folder gives version and attempt.
COMMIT_SCHEMA = "bucket string, folder string, version long, attempt string"


def bucket_folders(spark: SparkSession, table_dir: str) -> tuple[int, dict[str, str]]:
    """Version of the table and the folder of each of its buckets. Version 0 is the empty table."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    last = commits.agg(F.max(F.struct("version", "attempt")).alias("c")).first()["c"]
    if last is None:
        return 0, {}
    rows = commits.where((F.col("version") == last["version"]) & (F.col("attempt") == last["attempt"])).collect()
    return last["version"], {r["bucket"]: r["folder"] for r in rows}


def read_buckets(spark: SparkSession, table_dir: str, schema: T.StructType | str, buckets: list[str] | None = None) -> DataFrame:
    """The table's rows, or those of some ``buckets``. Columns that a bucket lacks are null."""
    _, folders = bucket_folders(spark, table_dir)
    paths = [f"{table_dir.rstrip('/')}/data/{folder}/bucket={bucket}" for bucket, folder in folders.items() if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit(spark: SparkSession, table_dir: str, version: int, attempt: str, folders: dict[str, str]) -> None:
    """Make ``folders`` the table, by one new file."""
    spark.createDataFrame(list(folders.items()), "bucket string, folder string").coalesce(1) \
        .write.parquet(f"{table_dir.rstrip('/')}/commits/version={version}/attempt={attempt}")


def replace_buckets(table_dir: str, rows: DataFrame, bucket: Column, buckets: list[str]) -> None:
    """Put ``rows`` in place of all that ``buckets`` hold. ``bucket`` gives the one of each row; the
    number of buckets must suit the driver, as that of days or months does."""
    spark, attempt = rows.sparkSession, uuid.uuid4().hex
    rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{table_dir.rstrip('/')}/data/{attempt}")
    written = {r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()}
    version, before = bucket_folders(spark, table_dir)
    kept = {b: f for b, f in before.items() if b not in buckets}
    commit(spark, table_dir, version + 1, attempt, {**kept, **dict.fromkeys(sorted(written), attempt)})
