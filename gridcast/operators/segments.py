"""Piecewise-linear unit schedule segments.

A segment (unit, timeFrom, timeTo, levelFrom, levelTo) ramps linearly over the minutes
s = timeFrom .. e = timeTo - 1 min: with n minutes, minute j (0-based) has level
levelFrom + (levelTo - levelFrom) * j / (n - 1), or levelFrom when n = 1. Where segments
of one unit overlap, the later record (higher record_id) owns the minute, even with a
missing level. Segments with a missing or off-minute end, or no minutes, are skipped.

The segments are cut into the half-hour bins that they touch and dealt by bin, so a unit that files
a large share of all records still spreads over many tasks. This is the only shuffle of the feed:
resent copies are removed after it, and the minutes that a piece owns are found from bit masks of the
pieces of its unit and bin, without a row for each minute. Sums by half-hour expand only the pieces
that lose a minute to a later record; the ramp of every other piece is summed in closed form,
cnt*lf + (lt-lf)/(n-1) * (j0+j1)*cnt/2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import is_whole_minute, parse_utc_text

MINUTE_S = 60
HALF_HOUR_S = 1800


def kept_segments(raw: DataFrame) -> DataFrame:
    """Parsed, valid segments: record_id, nationalGridBmUnit, first and last minute s and e
    (epoch seconds), levels lf and lt, and a hash of the ``content`` that these don't show."""
    # As the row of a generator, both ends are parsed once and not again for each use.
    ends = F.inline(F.array(F.struct(parse_utc_text("timeFrom").alias("tf"), parse_utc_text("timeTo").alias("tt"))))
    parsed = raw.select("record_id", "nationalGridBmUnit", F.col("levelFrom").alias("lf"), F.col("levelTo").alias("lt"),
                        F.xxhash64("settlementDate", "settlementPeriod", "timeFrom", "timeTo").alias("content"), ends)
    valid = parsed.where(is_whole_minute(F.col("tf")) & is_whole_minute(F.col("tt")))
    seg = valid.select("record_id", "nationalGridBmUnit", F.unix_seconds("tf").alias("s"),
                       (F.unix_seconds("tt") - MINUTE_S).alias("e"), "lf", "lt", "content")
    return seg.where("e >= s")


def ramp_level(j: Column, n: Column, lf: Column, lt: Column) -> Column:
    """Level at minute j of an n-minute ramp from lf to lt."""
    return F.when(n == 1, lf).otherwise(lf + (lt - lf) * j / (n - 1))


def _level_at(minute: str) -> Column:
    return ramp_level(((F.col(minute) - F.col("s")) / MINUTE_S).cast("long"), F.col("n"), F.col("lf"), F.col("lt"))


def grid_bounds(seg: DataFrame) -> tuple[int | None, int | None]:
    """First and last covered minute (epoch seconds) over all kept segments. Reads the two
    time columns only."""
    row = seg.agg(F.min("s").alias("lo"), F.max("e").alias("hi")).first()
    return row["lo"], row["hi"]


def bin_pieces(seg: DataFrame) -> DataFrame:
    """One row per segment and half-hour ``bin`` that it touches, dealt by bin, with the segment's
    minute count n and the first and last minute of the piece, ps and pe. Records equal in all but
    record_id count once, at their lowest record_id."""
    first_bin, last_bin = (F.col(c) - F.pmod(F.col(c), F.lit(HALF_HOUR_S)) for c in "se")
    dealt = seg.withColumn("bin", F.explode(F.sequence(first_bin, last_bin, F.lit(HALF_HOUR_S)))).repartition("bin")
    once = dealt.groupBy("bin", *(c for c in seg.columns if c != "record_id")).agg(F.min("record_id").alias("record_id"))
    return once.withColumns({"n": ((F.col("e") - F.col("s")) / MINUTE_S).cast("long") + 1, "ps": F.greatest("s", "bin"),
                             "pe": F.least(F.col("e"), F.col("bin") + (HALF_HOUR_S - MINUTE_S))})


def owned_pieces(seg: DataFrame) -> DataFrame:
    """The pieces of ``bin_pieces`` that own a minute: bit k of ``owned`` tells whether no later record
    of the unit covers minute k of the bin. ``whole``: the piece owns all its minutes."""
    mask = F.expr(f"shiftleft(shiftleft(1L, int((pe - ps) / {MINUTE_S}) + 1) - 1, int((ps - bin) / {MINUTE_S}))")
    later = Window.partitionBy("bin", "nationalGridBmUnit").orderBy(F.desc("record_id")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = bin_pieces(seg).withColumn("mask", mask).withColumn("taken", F.coalesce(F.bit_or("mask").over(later), F.lit(0)))
    owned = F.col("mask").bitwiseAND(F.bitwise_not("taken"))
    return pieces.withColumn("owned", owned).where("owned <> 0").withColumn("whole", F.col("owned") == F.col("mask"))


def _owned_minutes(pieces: DataFrame, last: Column) -> DataFrame:
    """A row for each ``minute_s`` from ps to ``last`` that the piece owns."""
    minutes = pieces.withColumn("minute_s", F.explode(F.sequence(F.col("ps"), last, F.lit(MINUTE_S))))
    return minutes.where(F.col("whole") | F.expr(f"getbit(owned, int((minute_s - bin) / {MINUTE_S})) = 1"))


def unit_minutes(seg: DataFrame) -> DataFrame:
    """(nationalGridBmUnit, bin, minute_s, level) of every minute that a segment covers. The later
    record owns a minute, and its level is taken even when NULL."""
    return _owned_minutes(owned_pieces(seg), F.col("pe")).select("nationalGridBmUnit", "bin", "minute_s", _level_at("minute_s").alias("level"))


def piece_sum(ps: Column, pe: Column, s: Column, n: Column, lf: Column, lt: Column) -> Column:
    """Sum of the ramp levels over minutes [ps, pe] of a segment, NULL levels counting 0."""
    j0 = (ps - s) / MINUTE_S
    j1 = (pe - s) / MINUTE_S
    cnt = j1 - j0 + 1
    ramp = cnt * lf + (lt - lf) / (n - 1) * (j0 + j1) * cnt / 2
    return F.coalesce(F.when(n == 1, cnt * lf).otherwise(ramp), F.lit(0.0))


def minute_parts(seg: DataFrame) -> DataFrame:
    """The pieces of ``bin_pieces``, with ``shares``: whether another segment of the unit covers one of
    their minutes. Those have a row for each ``minute_s``, the others one row at their start."""
    # Sorted by start, a piece shares a minute with another one of its unit and bin exactly when
    # it starts by the latest end before it or ends at or after the next start.
    by_bin = Window.partitionBy("bin", "nationalGridBmUnit").orderBy("ps", "pe", "record_id")
    hits_earlier = F.col("ps") <= F.max("pe").over(by_bin.rowsBetween(Window.unboundedPreceding, -1))
    hits_later = F.lead("ps").over(by_bin) <= F.col("pe")
    shares = F.coalesce(hits_earlier, F.lit(False)) | F.coalesce(hits_later, F.lit(False))
    pieces = bin_pieces(seg).withColumn("shares", shares)
    last = F.when(F.col("shares"), F.col("pe")).otherwise(F.col("ps"))
    return pieces.withColumn("minute_s", F.explode(F.sequence(F.col("ps"), last, F.lit(MINUTE_S))))


def half_hour_sums(seg: DataFrame, by: tuple[str, ...] = ("bin",)) -> DataFrame:
    """(by, total): the sum over the minutes of each bin of all units' levels, NULL ignored; with
    nationalGridBmUnit in ``by``, for each unit."""
    closed = piece_sum(*map(F.col, ("ps", "pe", "s", "n", "lf", "lt")))
    parts = _owned_minutes(owned_pieces(seg), F.when(F.col("whole"), F.col("ps")).otherwise(F.col("pe")))
    return parts.groupBy(*by).agg(F.sum(F.when(F.col("whole"), closed).otherwise(_level_at("minute_s"))).alias("total"))


#: Levels in MW that differ by no more are the same.
SAME_LEVEL = 1e-6


def unit_revisions(seg: DataFrame) -> DataFrame:
    """Per unit: covered ``minutes``, ``resubmitted_minutes`` that two segments or more cover, and
    ``revised_minutes``, for which the last of these has another level than the first. mean_change,
    mean_abs_change and max_abs_change are in MW, over revised minutes where both levels are known."""
    length = F.when(F.col("shares"), 1).otherwise((F.col("pe") - F.col("ps")) / MINUTE_S + 1).cast("long")
    level = _level_at("minute_s")
    minutes = minute_parts(seg).groupBy("nationalGridBmUnit", "bin", "minute_s").agg(
        F.max(length).alias("minutes"), (F.count("*") > 1).alias("resubmitted"),
        F.min_by(level, F.col("record_id")).alias("first"), F.max_by(level, F.col("record_id")).alias("last"))
    change = F.col("last") - F.col("first")
    differs = F.coalesce(F.abs(change) > SAME_LEVEL, F.col("first").isNull() != F.col("last").isNull())
    judged = minutes.withColumn("revised", F.col("resubmitted") & differs).withColumn("change", F.when(F.col("revised"), change))
    return judged.groupBy("nationalGridBmUnit").agg(
        F.sum("minutes").alias("minutes"), F.count(F.when(F.col("resubmitted"), 1)).alias("resubmitted_minutes"),
        F.count(F.when(F.col("revised"), 1)).alias("revised_minutes"), F.avg("change").alias("mean_change"),
        F.avg(F.abs("change")).alias("mean_abs_change"), F.max(F.abs("change")).alias("max_abs_change"))


def minute_levels(raw: DataFrame) -> DataFrame:
    """One row per (unit, minute) covered by a kept segment: unit, minute (timestamp), level."""
    levels = unit_minutes(kept_segments(raw))
    return levels.select("nationalGridBmUnit", F.timestamp_seconds("minute_s").alias("minute"), "level")
