"""Calendar attributes of UTC timestamps (the session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Output names in order.
CALENDAR_COLUMNS = ["hour", "day_of_week", "day_of_month", "month", "quarter",
                    "is_weekend", "is_month_start", "is_month_end"]


def calendar_columns(ts: str) -> list[Column]:
    """hour, day_of_week (0 = Monday), day_of_month, month, quarter and 0/1 flags for
    weekend, first and last day of the month."""
    t = F.col(ts)
    dow = (F.dayofweek(t) + 5) % 7
    day = F.to_date(t)
    return [
        F.hour(t).cast("int").alias("hour"),
        dow.cast("int").alias("day_of_week"),
        F.dayofmonth(t).cast("int").alias("day_of_month"),
        F.month(t).cast("int").alias("month"),
        F.quarter(t).cast("int").alias("quarter"),
        (dow >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(t) == 1).cast("int").alias("is_month_start"),
        (day == F.last_day(day)).cast("int").alias("is_month_end"),
    ]
