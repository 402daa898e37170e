"""Check of the landed feeds against the columns that the dataset build needs.

Each source is checked by itself: one that lacks a column, has it in another type or can't be read
is reported, and the others go on. Rows that can't be used are listed with the reason; the build
itself still reads all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeparse import parse_utc_text
from ..session import output_folder, prepare, save_table
from ..sources.landing import payload_items
from ..sources.tables import table_path

NUMBER, TEXT, TIME, TIME_TEXT = "number", "text", "time", "time as text"

#: Required columns of each source and what they hold.
CONTRACT = {
    "imbalance_volumes": {"startTime": TIME, "settlementPeriod": NUMBER, "settlementDate": TEXT, "netImbalanceVolume": NUMBER},
    "demand_forecasts": {"startTime": TIME, "settlementPeriod": NUMBER, "publishTime": TIME, "transmissionSystemDemand": NUMBER, "nationalDemand": NUMBER},
    "demand_outturn": {"startTime": TIME, "settlementPeriod": NUMBER, "initialDemandOutturn": NUMBER, "initialTransmissionSystemDemandOutturn": NUMBER},
    "indicated_imbalance": {"startTime": TIME, "settlementPeriod": NUMBER, "indicatedGeneration": NUMBER, "indicatedImbalance": NUMBER},
    "adjustment_payloads": {"settlementDate": TEXT, "settlementPeriod": NUMBER, "volume": NUMBER},
    "bm_units": {"nationalGridBmUnit": TEXT, "bmUnitType": TEXT},
    "physical_notifications": {"nationalGridBmUnit": TEXT, "settlementDate": TEXT, "settlementPeriod": NUMBER, "timeFrom": TIME_TEXT, "timeTo": TIME_TEXT,
                               "levelFrom": NUMBER, "levelTo": NUMBER},
}
#: Columns whose gaps have a meaning of their own, so that their rows are used.
MAY_BE_MISSING = {("bm_units", "bmUnitType")}

REPORT_SCHEMA = "source string, column_name string, rows long, missing long, invalid long, rejected_rows long"
REJECTS_SCHEMA = "source string, row string, reason string"


def _has_type(kind: str, dtype: T.DataType) -> bool:
    types = {NUMBER: T.NumericType, TIME: (T.TimestampType, T.TimestampNTZType)}.get(kind, T.StringType)
    return isinstance(dtype, types)


def column_problem(rows: DataFrame, name: str, kind: str) -> Column:
    """'missing', 'invalid' or null for each row. All values of a column that is absent are missing,
    all others of one in a wrong type are invalid."""
    if name not in rows.columns:
        return F.lit("missing")
    dtype, value = rows.schema[name].dataType, F.col(name)
    missing = value.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(value)
    if isinstance(dtype, T.StringType):
        missing = missing | (F.trim(value) == "")
    invalid = F.lit(not _has_type(kind, dtype))
    if kind == TIME_TEXT and isinstance(dtype, T.StringType):
        invalid = parse_utc_text(value).isNull()
    return F.when(missing, "missing").when(invalid, "invalid")


def check_source(source: str, rows: DataFrame, columns: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(report, rejects) of one source: counts for each required column, and the rows that can't be
    used as JSON with what is wrong. Repeated rows count each time."""
    columns = columns or CONTRACT[source]
    problems = {c: column_problem(rows, c, kind) for c, kind in columns.items()}
    fatal = [F.when(p.isNotNull(), F.concat(F.lit(f"{c} "), p)) for c, p in problems.items() if (source, c) not in MAY_BE_MISSING]
    checked = rows.select(F.struct(*rows.columns).alias("row"), F.concat_ws(", ", *fatal).alias("reason"), F.struct(*[p.alias(c) for c, p in problems.items()]).alias("problem"))
    count = lambda c, what: F.count(F.when(F.col("problem")[c] == what, 1)).alias(what)
    counts = checked.agg(F.count("*").alias("rows"), F.count(F.when(F.col("reason") != "", 1)).alias("rejected_rows"),
                         F.array(*[F.struct(F.lit(c).alias("column_name"), count(c, "missing"), count(c, "invalid")) for c in columns]).alias("found"))
    report = counts.select(F.lit(source).alias("source"), "rows", "rejected_rows", F.inline("found")) \
        .select("source", "column_name", "rows", "missing", "invalid", "rejected_rows")
    return report, checked.where("reason <> ''").select(F.lit(source).alias("source"), F.to_json("row").alias("row"), "reason")


def save_source_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check all sources; write the rows that can't be used (``rejects``) and return the counts.

    A source that can't be read has null counts and one reject with the reason.
    """
    prepare(spark)
    reports, rejects = [], []
    for source, columns in CONTRACT.items():
        try:
            rows = spark.read.parquet(table_path(data_dir, source))
            if source == "adjustment_payloads":
                rows = payload_items(rows)
        except AnalysisException as error:
            reports.append(spark.createDataFrame([(source, c, None, None, None, None) for c in columns], REPORT_SCHEMA))
            rejects.append(spark.createDataFrame([(source, None, f"can't be read: {error.getCondition()}")], REJECTS_SCHEMA))
            continue
        report, rejected = check_source(source, rows)
        reports.append(report)
        rejects.append(rejected)
    save_table(reduce(DataFrame.union, rejects), f"{output_folder(spark, 'source-report', output_dir)}/rejects")
    return reduce(DataFrame.union, reports)
