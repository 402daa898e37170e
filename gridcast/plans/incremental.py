"""Bring a built dataset up to date with records that landed since.

Only the settlement dates that new records can reach are built again. Error features and filled gaps
look back a few rows, so the rows before such a date are read with it, and the next date's first rows
change too. The dataset is a versioned table with a bucket for each date: an update that stops midway
leaves the old dataset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import ORD
from ..session import cut_lineage, prepare
from ..sources.landing import payload_items
from ..sources.tables import read_table
from ..sources.versioned import read_buckets, replace_buckets
from .dataset import FILL_LIMIT, SHIFT, TS, build_dataset
from .ingest import DateSet, settlement_date

#: Earlier rows that a dataset row depends on.
LOOKBACK = FILL_LIMIT + SHIFT
#: Numbers that differ by no more are the same.
TOLERANCE = 1e-6


def reached_dates(spark: SparkSession, new_dir: str) -> list[str]:
    """Settlement dates that the records in ``new_dir`` belong to, one entry per day. Schedules may
    reach into the days before and after."""
    read = lambda name, *columns: read_table(spark, new_dir, name, list(columns))
    dated = [read(name, "settlementDate") for name in ("imbalance_volumes", "demand_forecasts", "demand_outturn")]
    dated.append(read("indicated_imbalance", "startTime").select(settlement_date("startTime").alias("settlementDate")))
    dated.append(payload_items(read_table(spark, new_dir, "adjustment_payloads")).select("settlementDate"))
    around = F.explode(F.array(*[F.date_format(F.date_add("settlementDate", k), "yyyy-MM-dd") for k in (-1, 0, 1)]))
    dated.append(read("physical_notifications", "settlementDate").distinct().select(around.alias("settlementDate")))
    found = set()
    for dates in dated:
        found |= {r[0] for r in dates.where("settlementDate is not null").distinct().collect()}
    return sorted(found)


def _with_rows(dates: list[str], counts: dict[str, int], start: int, step: int) -> list[str]:
    """The dates next to ``dates[start]`` on one side that hold LOOKBACK rows together."""
    found, rows = [], 0
    while rows < LOOKBACK and 0 <= (start := start + step) < len(dates):
        found.append(dates[start])
        rows += counts.get(dates[start], 0)
    return found


def affected_dates(reached: list[str], counts: dict[str, int]) -> tuple[list[str], list[str]]:
    """(changed, read): dates whose rows can differ once the dates ``reached`` have new records, and
    all dates that these rows depend on. ``counts``: rows per date so far; dates only gain rows."""
    dates = sorted({*counts, *reached})
    place = {d: i for i, d in enumerate(dates)}
    changed = {*reached}.union(*(_with_rows(dates, counts, place[d], 1) for d in reached))
    needed = changed.union(*(_with_rows(dates, counts, place[d], -1) for d in changed))
    # Schedules filed under the days around reach into a date.
    near = {(dt.date.fromisoformat(d) + dt.timedelta(days=k)).isoformat() for d in changed for k in (-1, 1)}
    return sorted(changed), sorted(needed | near)


def dataset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """settlementDate, rows_added, rows_changed: how the rows ``after`` differ from those ``before``,
    matched by time. Numbers differ by more than TOLERANCE; a column absent before counts as null."""
    names = [c for c in after.columns if c != TS]
    numeric = {f.name for f in after.schema if f.dataType.typeName() in ("double", "float", "integer", "long")}
    old = before.select(F.col(TS), F.lit(True).alias("_known"), *[(F.col(c) if c in before.columns else F.lit(None)).alias(f"_old_{c}") for c in names])
    differs = F.lit(False)
    for c in names:
        same = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        if c in numeric:
            same = same | F.coalesce(F.abs(F.col(c) - F.col(f"_old_{c}")) <= TOLERANCE, F.lit(False))
        differs = differs | ~same
    known = F.col("_known").isNotNull()
    counts = after.join(old, TS, "left").groupBy("settlementDate").agg(
        F.count(F.when(~known, 1)).alias("rows_added"), F.count(F.when(known & differs, 1)).alias("rows_changed"))
    return counts.where("rows_added + rows_changed > 0")


def create_dataset(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Build the dataset over all records in ``data_dir`` as a versioned table."""
    rows, _, _ = build_dataset(spark, data_dir)
    replace_buckets(table_dir, rows.drop(ORD), F.col("settlementDate"), [])


def update_dataset(spark: SparkSession, data_dir: str, new_dir: str, table_dir: str) -> DataFrame:
    """Apply new records to the dataset in ``table_dir`` and return its ``dataset_changes``.

    ``data_dir`` holds all records, those in ``new_dir`` included. The dataset is afterwards what a
    full build would give. Applying the same records again changes nothing. New unit listings may
    change the production of any day, so all days are built again then.
    """
    prepare(spark)
    so_far = read_buckets(spark, table_dir, "settlementDate string").groupBy("settlementDate").count()
    counts = {r["settlementDate"]: r["count"] for r in so_far.collect()}
    reached = reached_dates(spark, new_dir)
    if not read_table(spark, new_dir, "bm_units", ["listing_seq"]).isEmpty():
        reached = sorted({*reached, *counts})
    changed, needed = affected_dates(reached, counts)
    rows, _, _ = build_dataset(spark, data_dir, dates=DateSet(needed))
    rows = rows.drop(ORD).where(F.col("settlementDate").isin(changed))
    changes = cut_lineage(dataset_changes(read_buckets(spark, table_dir, rows.schema, changed), rows))
    replace_buckets(table_dir, rows, F.col("settlementDate"), changed)
    return changes

