"""Parsing of timestamp text that lands in the schedule feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted spelling of a UTC instant: date, 'T' or space, hh:mm:ss, optional fraction,
#: then 'Z' or '+00:00'. Anything else is unparsable.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"


def parse_utc_text(c: Column | str) -> Column:
    """ISO-8601 UTC text to a timestamp (microseconds kept); NULL when the text does not
    match the accepted spelling or names an impossible date or time."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(UTC_TEXT_PATTERN), c.try_cast("timestamp"))


def is_whole_minute(ts: Column) -> Column:
    """True when a timestamp has no seconds and no fraction."""
    return F.pmod(F.unix_micros(ts), F.lit(60_000_000)) == 0
