"""Data-quality profile and validation of a dataset.

The profile is one aggregation pass (row count, time span, null count per column and the
distinct-row count) turned into one row per column. Validation checks the schema on the
driver (no job) and data properties in one aggregation; it returns a check table so a
writer can refuse to write when an error-level check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def quality_profile(df: DataFrame, ts_col: str) -> DataFrame:
    """One row per column: column_name, null_count, null_pct, row_count, column_count,
    min_ts, max_ts, duplicate_rows (rows minus distinct rows)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.min(ts_col).alias("min_ts"), F.max(ts_col).alias("max_ts"),
            F.count_distinct(F.struct(*[F.col(f.name) for f in fields])).alias("_distinct")]
    aggs += [F.sum(_is_missing(f.name, f.dataType).cast("long")).alias(f"_n{i}")
             for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias("null_count"))
        for i, f in enumerate(fields)])).alias("c")
    rows = one.select(per_col, "_rows", "min_ts", "max_ts", "_distinct")
    return rows.select(
        F.col("c.column_name").alias("column_name"),
        F.col("c.null_count").cast("long").alias("null_count"),
        F.when(F.col("_rows") > 0, F.col("c.null_count") * 100.0 / F.col("_rows")).alias("null_pct"),
        F.col("_rows").cast("long").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        "min_ts", "max_ts",
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"))


def validate(df: DataFrame, ts_col: str, target_col: str, require_target: bool = False) -> DataFrame:
    """Checks (check, severity, passed): has_timestamp, timestamp_type, has_premium,
    premium_numeric, no_duplicate_timestamps, no_missing_values. The last two are
    warnings and never fail a job."""
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    has_ts = ts_col in types
    ts_typed = has_ts and isinstance(types[ts_col], T.TimestampType)
    has_target = target_col in types
    numeric = has_target and isinstance(types[target_col], (T.NumericType, T.BooleanType))
    schema_checks = spark.createDataFrame([
        ("has_timestamp", "error", has_ts),
        ("timestamp_type", "error", bool(ts_typed)),
        ("has_premium", "error" if require_target else "warning", has_target),
        ("premium_numeric", "error" if require_target or has_target else "warning",
         bool(numeric) if has_target else not require_target),
    ], "check string, severity string, passed boolean")
    any_missing = F.max(F.greatest(*[_is_missing(f.name, f.dataType) for f in df.schema.fields])) \
        if len(df.schema.fields) > 1 else F.max(_is_missing(df.schema.fields[0].name, df.schema.fields[0].dataType))
    data_aggs = [F.coalesce(~any_missing, F.lit(True)).alias("no_missing")]
    if has_ts:
        data_aggs.append((F.count(ts_col) == F.count_distinct(ts_col)).alias("no_dup"))
    else:
        data_aggs.append(F.lit(True).alias("no_dup"))
    data = df.agg(*data_aggs).select(F.explode(F.array(
        F.struct(F.lit("no_duplicate_timestamps").alias("check"), F.lit("warning").alias("severity"),
                 F.col("no_dup").alias("passed")),
        F.struct(F.lit("no_missing_values").alias("check"), F.lit("warning").alias("severity"),
                 F.col("no_missing").alias("passed")))).alias("c")).select("c.*")
    return schema_checks.unionByName(data)


def failed_errors(checks: DataFrame) -> list[str]:
    """Names of failed error-level checks (a handful of rows reach the driver)."""
    return [r["check"] for r in checks.where((F.col("severity") == "error") & ~F.col("passed")).collect()]
