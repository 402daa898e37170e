"""The half-hourly training dataset: join, clean, derive, check and write.

Sources (see ``registry``) are left-joined onto the primary series in source order, then
the series is put in time order with short gaps filled forward, error features and
two-period shifts are derived and the target is renamed ``premium``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import latest_by_key
from ..operators.merge import merge_series
from ..operators.ordered import ORD, add_ordinal, forward_fill, ordered_select
from ..operators.quality import failed_errors, quality_profile, validate
from ..session import cut_lineage, output_folder, prepare, save_table
from .ingest import DateRange, save_unit_reference, settlement_date, settlement_period
from .registry import SOURCES, load_sources

TS = "valueDateTimeOffset"
TARGET_RAW = "netImbalanceVolume"
TARGET = "premium"

#: Forecast and outturn columns whose short gaps are filled forward, and the gap limit.
FILL_COLUMNS = ["tsdf", "ndf", "indo", "itsdo", "indicatedGeneration", "indicatedImbalance"]
FILL_LIMIT = 2

#: Rows back of the shift applied to error features and the lagged target.
SHIFT = 2

#: Columns shifted in place by two periods at the end of the derivations.
SHIFTED_IN_PLACE = ["indo", "indo_ndf", "modelError", "itsdo", "itsdo_tsdf"]

#: Columns already shifted by two periods in the dataset (in-place shifts plus the
#: lagged target).
PRE_SHIFTED = ["indo", "indo_ndf", "modelError", "itsdo", "itsdo_tsdf", "HH_NET_SUM"]


# ------------------------------------------------------------------------------- join

def join_series(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join one source series onto the accumulated series.

    Keys: the timestamp, plus ``settlementPeriod`` when both sides carry it; a right side
    without a timestamp but with a settlement date joins on (settlementDate,
    settlementPeriod). Right columns already present on the left are dropped (the earlier
    source keeps them); integer values coming from the right become double.
    """
    if TS in right.columns:
        keys = [TS] + (["settlementPeriod"] if "settlementPeriod" in left.columns
                       and "settlementPeriod" in right.columns else [])
    elif "settlementDate" in right.columns:
        keys = ["settlementDate", "settlementPeriod"]
        if not set(keys) <= set(left.columns):
            raise ValueError("a settlement-keyed source needs settlementDate and settlementPeriod "
                             "on the primary series")
    else:
        raise ValueError(f"cannot join a source with columns {right.columns}")
    kept = []
    for f in right.schema.fields:
        if f.name in keys or f.name in left.columns:
            continue
        is_integral = isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
        kept.append(F.col(f.name).cast("double").alias(f.name) if is_integral else F.col(f.name))
    return left.join(right.select(*keys, *kept), keys, how)


def join_sources(loaded: dict[int, DataFrame]) -> DataFrame:
    """Fold left joins of the loaded series sources onto the lowest-numbered one that has
    timestamps. A source without them needs settlement dates on the primary to join by."""
    series = [n for n in sorted(loaded) if SOURCES[n].is_series]
    timed = [n for n in series if TS in loaded[n].columns]
    if not timed:
        raise ValueError("no series source with timestamps loaded")
    out = loaded[timed[0]]
    for n in series:
        right = loaded[n]
        if n == timed[0]:
            continue
        if TS not in right.columns and "settlementDate" not in out.columns:
            raise ValueError(f"source {n} has settlement dates only, which source {timed[0]} lacks; load source 1 too")
        out = join_series(out, right)
    return out


def load_series_join(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    loaded, _ = load_sources(spark, data_dir)
    return join_sources(loaded)


def merge_sources(loaded: dict[int, DataFrame], how: str = "outer") -> DataFrame:
    """All series sources side by side by period start and number, keeping the half-hours that any
    source knows ('outer'), those of the imbalance ('left') or those in all of them ('inner').

    The settlement calendar gives adjustments their start and production its period; adjustments
    without a proper date and period are left out. Integer values become double.
    """
    keys = [TS, "settlementPeriod"]
    series = []
    for n in sorted(n for n in loaded if SOURCES[n].is_series):
        rows = loaded[n]
        if TS not in rows.columns:
            proper = r"settlementDate rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' and try_cast(settlementDate as date) is not null and settlementPeriod between 1 and 48"
            start = "timestampadd(minute, 30 * (settlementPeriod - 1) - 60, cast(try_cast(settlementDate as date) as timestamp))"
            rows = rows.where(proper).withColumn(TS, F.expr(start)).drop("settlementDate")
        elif "settlementPeriod" not in rows.columns:
            rows = rows.withColumn("settlementPeriod", settlement_period(TS))
        whole = [f.name for f in rows.schema if isinstance(f.dataType, (T.IntegerType, T.LongType)) and f.name not in keys]
        series.append(rows.withColumns({c: F.col(c).cast("double") for c in whole}))
    merged = merge_series(series, keys, how)
    date = F.coalesce("settlementDate", settlement_date(TS)) if "settlementDate" in merged.columns else settlement_date(TS)
    return merged.select(*keys, date.alias("settlementDate"), *(c for c in merged.columns if c not in (*keys, "settlementDate")))


def load_outer_series_join(spark: SparkSession, data_dir: str, how: str = "outer") -> DataFrame:
    """Every half-hour that any source knows, also where the imbalance has not landed."""
    prepare(spark)
    loaded, _ = load_sources(spark, data_dir)
    return merge_sources(loaded, how)


# ------------------------------------------------------------------------------ clean

def clean_series(joined: DataFrame) -> DataFrame:
    """One row per timestamp in time order with an ``ord`` column; gaps of at most two
    rows in the forecast and outturn columns filled forward."""
    rows = joined.where(F.col(TS).isNotNull())
    if "settlementPeriod" in rows.columns:
        rows = latest_by_key(rows, [TS], "settlementPeriod", rows.columns)
    numbered = add_ordinal(rows, TS)
    fill = [c for c in FILL_COLUMNS if c in rows.columns]
    if not fill:
        return numbered
    others = [c for c in numbered.columns if c not in fill]
    filled = ordered_select(numbered.select(*others, *[F.col(c).alias(f"_raw_{c}") for c in fill]),
                            lambda w: [forward_fill(f"_raw_{c}", w, FILL_LIMIT).alias(c) for c in fill],
                            lookback=FILL_LIMIT)
    return filled.select(*[c for c in joined.columns], ORD)


# ----------------------------------------------------------------------------- derive

@dataclass(frozen=True)
class Derivation:
    name: str
    needs: tuple[str, ...]


#: Derivations in order of application.
DERIVATIONS = [
    Derivation("indo_ndf", ("indo", "ndf")),
    Derivation("itsdo_tsdf", ("itsdo", "tsdf")),
    Derivation("totalProduction", ("totalProduction", "totalBSAD")),
    Derivation("prodError", ("ndf", "totalProduction")),
    Derivation("modelError", (TARGET_RAW, "prodError")),
    Derivation("prodErrorAdj", ("prodError", "modelError")),
    Derivation("HH_NET_SUM", (TARGET_RAW,)),
]


def derive_features(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Error features and two-period shifts on the ordered series.

    Returns (rows, report). ``report`` lists each derivation as created or skipped with
    the inputs it lacked.
    """
    spark = clean.sparkSession
    have = set(clean.columns)
    report = []
    plain: dict[str, Column] = {}
    cols = {c: F.col(c) for c in clean.columns}
    created = set()
    for d in DERIVATIONS[:5]:
        missing = [c for c in d.needs if c not in have and c not in created]
        if missing:
            report.append((d.name, "skipped", ",".join(missing)))
            continue
        if d.name == "indo_ndf":
            expr = cols["indo"] - cols["ndf"]
        elif d.name == "itsdo_tsdf":
            expr = cols["itsdo"] - cols["tsdf"]
        elif d.name == "totalProduction":
            expr = cols["totalProduction"] - cols["totalBSAD"]
        elif d.name == "prodError":
            expr = cols["ndf"] - cols["totalProduction"]
        else:
            expr = cols[TARGET_RAW] - cols["prodError"]
        cols[d.name] = expr
        plain[d.name] = expr
        created.add(d.name)
        report.append((d.name, "created", None))
    stage1 = clean.select(*[cols[c].alias(c) for c in clean.columns],
                          *[plain[c].alias(c) for c in plain if c not in clean.columns])

    shift_exprs = {}
    for d in DERIVATIONS[5:]:
        missing = [c for c in d.needs if c not in stage1.columns]
        if missing:
            report.append((d.name, "skipped", ",".join(missing)))
            continue
        shift_exprs[d.name] = d
        report.append((d.name, "created", None))
    in_place = [c for c in SHIFTED_IN_PLACE if c in stage1.columns]

    def build(w):
        out = []
        if "prodErrorAdj" in shift_exprs:
            out.append((F.col("prodError") + F.lag("modelError", SHIFT).over(w)).alias("prodErrorAdj"))
        if "HH_NET_SUM" in shift_exprs:
            out.append(F.lag(TARGET_RAW, SHIFT).over(w).alias("HH_NET_SUM"))
        out += [F.lag(c, SHIFT).over(w).alias(f"_shift_{c}") for c in in_place]
        return out

    shifted = ordered_select(stage1, build, lookback=SHIFT)
    final = []
    for c in stage1.columns:
        name = TARGET if c == TARGET_RAW else c
        final.append(F.col(f"_shift_{c}").alias(name) if c in in_place else F.col(c).alias(name))
    final += [F.col(c) for c in ("prodErrorAdj", "HH_NET_SUM") if c in shift_exprs]
    rows = shifted.select(*final)
    ordered = [c for c in DATASET_COLUMNS if c in rows.columns] + \
        [c for c in rows.columns if c not in DATASET_COLUMNS]
    report_df = spark.createDataFrame(report, "derivation string, status string, missing_inputs string")
    return rows.select(*ordered), report_df


#: Column order of the dataset with every source loaded.
DATASET_COLUMNS = [TS, "settlementDate", "settlementPeriod", TARGET, "publishTime", "tsdf", "ndf",
                   "indo", "itsdo", "indicatedGeneration", "indicatedImbalance", "totalBSAD",
                   "totalProduction", "indo_ndf", "itsdo_tsdf", "prodError", "modelError",
                   "prodErrorAdj", "HH_NET_SUM", ORD]


def build_dataset(spark: SparkSession, data_dir: str, start_date: str | None = None,
                  end_date: str | None = None, sources: list[int] | None = None, dates: DateRange | None = None
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dataset rows (with ``ord``), source status and derivation report, from ``start_date`` to
    ``end_date`` or for any ``dates``."""
    prepare(spark)
    loaded, status = load_sources(spark, data_dir, sources, dates or DateRange(start_date, end_date))
    if not any(SOURCES[n].is_series for n in loaded):
        raise RuntimeError("no series source could be loaded")
    rows, report = derive_features(clean_series(join_sources(loaded)))
    # The dataset is the hand-over point to feature and model jobs, which run several
    # actions over it: materialise it once instead of re-running every source plan.
    rows = cut_lineage(rows)
    for df in loaded.values():
        df.unpersist()
    return rows, status, report


def load_bounded_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    loaded, _ = load_sources(spark, data_dir)
    return clean_series(join_sources(loaded)).drop(ORD)


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset over all sources and the full range, without the ordinal."""
    rows, _, _ = build_dataset(spark, data_dir)
    return rows.drop(ORD)


# -------------------------------------------------------------------- profile / checks

def load_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_profile(load_dataset(spark, data_dir), TS)


def load_validation(spark: SparkSession, data_dir: str, require_premium: bool = False) -> DataFrame:
    return validate(load_dataset(spark, data_dir), TS, TARGET, require_premium)


# ------------------------------------------------------------------------------- write

def write_dataset(rows: DataFrame, path: str) -> None:
    """Write the dataset partitioned by settlement date. Only the dates present in
    ``rows`` are replaced, so a rerun over a range overwrites that range and nothing else."""
    rows.repartition("settlementDate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("settlementDate").parquet(path)


def save_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 start_date: str | None = None, end_date: str | None = None,
                 sources: list[int] | None = None, require_premium: bool = False) -> DataFrame:
    """The dataset build job: load sources, join, clean, derive and validate, then write the
    dataset (``dataset``, partitioned by date). Returns the dataset's rows.

    A rerun replaces the dates that it covers. Everything else goes to a new folder of the run
    beside it: load status of the sources (``status``), ``derivations``, ``checks`` and the unit
    reference (``unit_reference``). A failed check of level error stops the job before it writes
    the dataset.
    """
    rows, status, report = build_dataset(spark, data_dir, start_date, end_date, sources)
    rows = rows.drop(ORD)
    root = output_folder(spark, "dataset", output_dir)
    run = f"{root}/run-{uuid.uuid4().hex}"
    status = save_table(status, f"{run}/status")
    save_table(report, f"{run}/derivations")
    errors = failed_errors(save_table(validate(rows, TS, TARGET, require_premium), f"{run}/checks"))
    if errors:
        raise ValueError(f"dataset failed validation: {errors}")
    if "settlementDate" in rows.columns:
        write_dataset(rows, f"{root}/dataset")
    else:
        save_table(rows, f"{run}/dataset")
    if not status.where("source = 6 and status = 'loaded'").isEmpty():
        save_unit_reference(spark, data_dir, run)
    return rows


def report_derived_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The dataset's rows; which derivations were made or skipped is written as ``derivations``."""
    rows, _, report = build_dataset(spark, data_dir)
    save_table(report, f"{output_folder(spark, 'dataset', output_dir)}/derivations")
    return rows.drop(ORD)
