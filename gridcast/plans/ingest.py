"""Per-source series: each landed feed reduced to its current, usable form.

Every function here takes the raw landed DataFrame (so it can be fed from any reader, a
stream micro-batch or a test) and an optional inclusive settlement-date range; the
``load_*`` wrappers read the table from a data folder first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import parse_utc_text
from ..operators.asof import latest_vintage
from ..operators.dedup import earliest_by_key, latest_by_key
from ..session import output_folder, prepare, save_table
from ..sources.landing import payload_items, payload_quarantine
from ..sources.tables import read_table

#: Pre-shift factor from MWh per half-hour to MW.
MWH_PER_HALF_HOUR_TO_MW = 2.0

#: Type letters of units that count as production (unknown types are listed as 'M').
PRODUCTION_TYPE_PREFIXES = ["T", "E", "I", "V", "M"]


class DateRange:
    """Inclusive settlement-date range; either end may be open."""

    def __init__(self, start: str | None = None, end: str | None = None):
        if start and end and dt.date.fromisoformat(start) > dt.date.fromisoformat(end):
            raise ValueError(f"start date {start} is after end date {end}")
        self.start, self.end = start, end

    def on_date(self, df: DataFrame, date_col: str = "settlementDate") -> DataFrame:
        """Rows whose settlement date (text YYYY-MM-DD) is in range; pushed to the scan."""
        if self.start:
            df = df.where(F.col(date_col) >= self.start)
        if self.end:
            df = df.where(F.col(date_col) <= self.end)
        return df

    def on_period_start(self, df: DataFrame, ts_col: str = "startTime") -> DataFrame:
        """Rows whose period start falls in a settlement day of the range (a settlement
        day D runs from D 00:00 - 1 h to D+1 00:00 - 1 h, UTC)."""
        if self.start:
            lo = dt.datetime.fromisoformat(self.start) - dt.timedelta(hours=1)
            df = df.where(F.col(ts_col) >= F.lit(lo.replace(tzinfo=dt.timezone.utc)))
        if self.end:
            hi = dt.datetime.fromisoformat(self.end) + dt.timedelta(days=1, hours=-1)
            df = df.where(F.col(ts_col) < F.lit(hi.replace(tzinfo=dt.timezone.utc)))
        return df


class DateSet(DateRange):
    """Any settlement dates. Their number must suit a filter, as that of days does."""

    def __init__(self, dates: list[str]):
        super().__init__(min(dates, default=None), max(dates, default=None))
        self.dates = sorted(dates)

    def on_date(self, df: DataFrame, date_col: str = "settlementDate") -> DataFrame:
        return df.where(F.col(date_col).isin(self.dates))

    def on_period_start(self, df: DataFrame, ts_col: str = "startTime") -> DataFrame:
        return super().on_period_start(df, ts_col).where(settlement_date(ts_col).isin(self.dates))


def settlement_date(ts_col: str) -> Column:
    """The settlement date of a period start, which begins an hour before midnight UTC."""
    return F.date_format(F.col(ts_col) + F.expr("interval 1 hour"), "yyyy-MM-dd")


def settlement_period(ts_col: str) -> Column:
    """The number of a period start within its settlement date, from 1."""
    return (F.floor(F.pmod(F.unix_seconds(F.col(ts_col)) + 3600, F.lit(86400)) / 1800) + 1).cast("int")


FULL_RANGE = DateRange()


# ---------------------------------------------------------------- imbalance (source 1)

def imbalance_series(raw: DataFrame, dates: DateRange = FULL_RANGE) -> DataFrame:
    """Current net imbalance per (period start, settlement period), in MW.

    The record with the highest ``ingest_seq`` wins whole (a revision to NULL wins too);
    rows without a period start are dropped; value MWh -> MW.
    """
    rows = dates.on_date(raw).where(F.col("startTime").isNotNull())
    current = latest_by_key(rows, ["startTime", "settlementPeriod"], "ingest_seq",
                            ["settlementDate", "netImbalanceVolume", "ingest_seq"])
    return current.select(
        F.col("startTime").alias("valueDateTimeOffset"), "settlementDate", "settlementPeriod",
        (F.col("netImbalanceVolume") * F.lit(MWH_PER_HALF_HOUR_TO_MW)).alias("netImbalanceVolume"))


def load_imbalance(spark: SparkSession, data_dir: str, dates: DateRange = FULL_RANGE) -> DataFrame:
    prepare(spark)
    return imbalance_series(read_table(spark, data_dir, "imbalance_volumes"), dates)


# ---------------------------------------------------------- demand forecast (source 2)

def demand_forecast_selection(raw: DataFrame, dates: DateRange = FULL_RANGE,
                              min_lead: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per target half-hour, the demand forecast vintage published at least ``min_lead``
    before the period starts (the latest such vintage)."""
    chosen = latest_vintage(dates.on_date(raw), "startTime", "publishTime", min_lead,
                            columns=["settlementPeriod", "publishTime",
                                     "transmissionSystemDemand", "nationalDemand"])
    return chosen.select(F.col("startTime").alias("valueDateTimeOffset"), "settlementPeriod",
                         "publishTime", F.col("transmissionSystemDemand").alias("tsdf"),
                         F.col("nationalDemand").alias("ndf"))


def load_demand_forecast(spark: SparkSession, data_dir: str, dates: DateRange = FULL_RANGE) -> DataFrame:
    prepare(spark)
    return demand_forecast_selection(read_table(spark, data_dir, "demand_forecasts"), dates)


# ---------------------------------------------------------- demand outturn (source 3)

def demand_outturn_series(raw: DataFrame, dates: DateRange = FULL_RANGE) -> DataFrame:
    """Current initial demand outturn per period after merging overlapping batch loads:
    the highest ``ingest_seq`` wins, its values taken as they are."""
    current = latest_by_key(dates.on_date(raw), ["startTime", "settlementPeriod"], "ingest_seq",
                            ["initialDemandOutturn", "initialTransmissionSystemDemandOutturn",
                             "ingest_seq"])
    return current.select(F.col("startTime").alias("valueDateTimeOffset"), "settlementPeriod",
                          F.col("initialDemandOutturn").alias("indo"),
                          F.col("initialTransmissionSystemDemandOutturn").alias("itsdo"))


def load_demand_outturn(spark: SparkSession, data_dir: str, dates: DateRange = FULL_RANGE) -> DataFrame:
    prepare(spark)
    return demand_outturn_series(read_table(spark, data_dir, "demand_outturn"), dates)


# ------------------------------------------------------ indicated imbalance (source 4)

def indicated_imbalance_selection(raw: DataFrame, dates: DateRange = FULL_RANGE,
                                  min_lead: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per target half-hour, the indicated generation/imbalance vintage published at least
    ``min_lead`` before the period starts. The feed has no date column, so the range
    applies to the period start."""
    chosen = latest_vintage(dates.on_period_start(raw), "startTime", "publishTime", min_lead,
                            columns=["settlementPeriod", "publishTime",
                                     "indicatedGeneration", "indicatedImbalance"])
    return chosen.select(F.col("startTime").alias("valueDateTimeOffset"), "settlementPeriod",
                         "publishTime", "indicatedGeneration", "indicatedImbalance")


def load_indicated_imbalance(spark: SparkSession, data_dir: str,
                             dates: DateRange = FULL_RANGE) -> DataFrame:
    prepare(spark)
    return indicated_imbalance_selection(read_table(spark, data_dir, "indicated_imbalance"), dates)


# ------------------------------------------------------------- adjustments (source 5)

def adjustment_totals(items: DataFrame, dates: DateRange = FULL_RANGE) -> DataFrame:
    """Total adjustment volume (MWh) per (settlementDate, settlementPeriod).

    An item resent in several responses counts once (by item id); items without date or
    period are dropped; a period whose volumes are all missing totals 0.
    """
    keyed = items.where(F.col("settlementDate").isNotNull() & F.col("settlementPeriod").isNotNull())
    keyed = dates.on_date(keyed)
    with_id = keyed.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    without_id = keyed.where(F.col("id").isNull())
    unique_items = with_id.unionByName(without_id)
    return (unique_items.groupBy("settlementDate", "settlementPeriod")
            .agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("totalBSAD")))


def load_adjustment_items(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return payload_items(read_table(spark, data_dir, "adjustment_payloads"))


def land_adjustment_items(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the items of all usable responses (``items``) and the responses that yield none,
    with the reason (``quarantine``); returns the items."""
    prepare(spark)
    payloads = read_table(spark, data_dir, "adjustment_payloads")
    root = output_folder(spark, "adjustments", output_dir)
    save_table(payload_quarantine(payloads), f"{root}/quarantine")
    return save_table(payload_items(payloads), f"{root}/items")


def load_adjustment_totals(spark: SparkSession, data_dir: str, dates: DateRange = FULL_RANGE) -> DataFrame:
    return adjustment_totals(load_adjustment_items(spark, data_dir), dates)


# ---------------------------------------------------------- unit reference (source 6)

def unit_reference(units: DataFrame) -> DataFrame:
    """One type per unit id, the lowest ``listing_seq`` winning; types kept as listed."""
    first = earliest_by_key(units, ["nationalGridBmUnit"], "listing_seq", ["bmUnitType", "listing_seq"])
    return first.select("nationalGridBmUnit", "bmUnitType")


def load_unit_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    units = read_table(spark, data_dir, "bm_units", ["nationalGridBmUnit", "bmUnitType", "listing_seq"])
    return unit_reference(units)


def save_unit_reference(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the reference table on its own (``unit_reference``), sorted by unit id."""
    root = output_folder(spark, "units", output_dir)
    return save_table(load_unit_reference(spark, data_dir), f"{root}/unit_reference", "nationalGridBmUnit")


def production_flag(type_col: str = "unitType"):
    starts = [F.col(type_col).startswith(p) for p in PRODUCTION_TYPE_PREFIXES]
    out = starts[0]
    for s in starts[1:]:
        out = out | s
    return out


def production_unit_flags(schedule_units: DataFrame, reference: DataFrame) -> DataFrame:
    """Classify scheduled units: type from the reference (unlisted, null or blank -> 'M'),
    production when the type starts with T, E, I, V or M.

    ``schedule_units`` holds one row per distinct unit id. The reference has one row per
    listed unit; its size is bounded by the number of registered units, and the join lets
    the adaptive planner broadcast it when it is small.
    """
    typed = schedule_units.join(reference, "nationalGridBmUnit", "left")
    unit_type = F.when(F.col("bmUnitType").isNull() | (F.col("bmUnitType") == ""), F.lit("M")) \
        .otherwise(F.col("bmUnitType"))
    return typed.select("nationalGridBmUnit", unit_type.alias("unitType")) \
        .withColumn("is_production", production_flag("unitType"))


def load_production_unit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    units = read_table(spark, data_dir, "physical_notifications", ["nationalGridBmUnit"]).distinct()
    return production_unit_flags(units, load_unit_reference(spark, data_dir))


# ------------------------------------------------------------------ schedule segments

def parse_segments(raw: DataFrame) -> DataFrame:
    """Segment ends as UTC timestamps; unparsable text becomes NULL, the row is kept."""
    return raw.select("record_id", "nationalGridBmUnit",
                      parse_utc_text("timeFrom").alias("timeFrom"),
                      parse_utc_text("timeTo").alias("timeTo"),
                      "levelFrom", "levelTo")


def unparsable_end_count(raw: DataFrame) -> DataFrame:
    """Counts of segment ends that did not parse (one row: timeFrom, timeTo, total)."""
    bad_from = F.sum(F.when(parse_utc_text("timeFrom").isNull(), 1).otherwise(0))
    bad_to = F.sum(F.when(parse_utc_text("timeTo").isNull(), 1).otherwise(0))
    return raw.agg(bad_from.alias("unparsable_timeFrom"), bad_to.alias("unparsable_timeTo")) \
        .withColumn("unparsable_total", F.col("unparsable_timeFrom") + F.col("unparsable_timeTo"))


def load_parsed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return parse_segments(read_table(spark, data_dir, "physical_notifications"))


def report_parsed_segments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The parsed segments; how many ends did not parse is written as ``unparsable_ends``."""
    parsed = load_parsed_segments(spark, data_dir)
    counts = unparsable_end_count(read_table(spark, data_dir, "physical_notifications", ["timeFrom", "timeTo"]))
    save_table(counts, f"{output_folder(spark, 'schedules', output_dir)}/unparsable_ends")
    return parsed


# ------------------------------------------------------------------ settlement calendar

def settlement_calendar(spark: SparkSession, start_date: str, end_date: str,
                        periods_per_day: int = 48, day_start_offset_hours: float = -1.0) -> DataFrame:
    """48 half-hour periods per settlement date in [start_date, end_date].

    Period p of day D starts at D 00:00 UTC + ``day_start_offset_hours`` + (p-1)*30 min.
    Rows are generated by a distributed range, so a long calendar is spread over tasks.
    """
    first = dt.date.fromisoformat(start_date)
    last = dt.date.fromisoformat(end_date)
    if first > last:
        raise ValueError(f"start date {start_date} is after end date {end_date}")
    n = ((last - first).days + 1) * periods_per_day
    ids = spark.range(0, n)
    day = F.date_add(F.lit(first), (F.col("id") / periods_per_day).cast("int"))
    period = (F.col("id") % periods_per_day + 1).cast("int")
    start_s = (F.unix_date(day).cast("long") * 86400 + int(day_start_offset_hours * 3600)
               + (period.cast("long") - 1) * 1800)
    return ids.select(F.date_format(day, "yyyy-MM-dd").alias("settlementDate"),
                      period.alias("settlementPeriod"),
                      F.timestamp_seconds(start_s).alias("valueDateTimeOffset"))


def local_settlement_calendar(spark: SparkSession, start_date: str, end_date: str, time_zone: str = "Europe/London") -> DataFrame:
    """The half-hours of each day in [start_date, end_date] from one local midnight to the next.

    Days on which the clocks change thus have 46 or 50 periods where they change by an hour. Columns
    are those of ``settlement_calendar``.
    """
    first, last = dt.date.fromisoformat(start_date), dt.date.fromisoformat(end_date)
    if first > last:
        raise ValueError(f"start date {start_date} is after end date {end_date}")
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    zero = F.lit(0)
    midnight = lambda day: F.unix_seconds(F.make_timestamp(F.year(day), F.month(day), F.day(day), zero, zero, zero, F.lit(time_zone)))
    bounds = days.select("day", midnight(F.col("day")).alias("start_s"), midnight(F.date_add("day", 1)).alias("end_s"))
    periods = F.sequence(F.lit(1), ((F.col("end_s") - F.col("start_s")) / 1800).cast("int"))
    return bounds.select("day", "start_s", F.explode(periods).alias("settlementPeriod")).select(
        F.date_format("day", "yyyy-MM-dd").alias("settlementDate"), "settlementPeriod",
        F.timestamp_seconds(F.col("start_s") + (F.col("settlementPeriod") - 1) * 1800).alias("valueDateTimeOffset"))


def load_settlement_calendar(spark: SparkSession, data_dir: str, start_date: str | None = None,
                             end_date: str | None = None) -> DataFrame:
    """Calendar over the given dates, by default the span of landed imbalance dates."""
    prepare(spark)
    if start_date is None or end_date is None:
        span = read_table(spark, data_dir, "imbalance_volumes", ["settlementDate"]) \
            .agg(F.min("settlementDate").alias("lo"), F.max("settlementDate").alias("hi")).first()
        start_date = start_date or span["lo"]
        end_date = end_date or span["hi"]
    return settlement_calendar(spark, start_date, end_date)
