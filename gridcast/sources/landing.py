"""Landing of raw API responses (balancing adjustment items).

Responses arrive as stored HTTP bodies. A usable body is a JSON array of items, or an
object whose ``data`` field is such an array. Anything else - a failed request, a null or
truncated body, an error object, an empty array - yields no items and goes to a quarantine
table with a reason, without failing the job. Items are parsed with a declared schema, so
the result does not depend on what the first payloads happen to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Declared schema of one balancing adjustment item.
ADJUSTMENT_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("settlementDate", T.StringType()),
    T.StructField("settlementPeriod", T.IntegerType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("soFlag", T.BooleanType()),
    T.StructField("storFlag", T.BooleanType()),
])


def _unwrapped(payloads: DataFrame, item_schema: T.StructType) -> DataFrame:
    """payload_id, reason (NULL when usable) and the parsed item array."""
    first = F.regexp_extract("body", r"^\s*(\S)", 1)
    as_array = F.from_json(F.col("body"), T.ArrayType(item_schema))
    as_envelope = F.from_json(
        F.col("body"), T.StructType([T.StructField("data", T.ArrayType(item_schema))])
    ).getField("data")
    items = (F.when(F.col("http_status") != 200, F.lit(None))
             .when(first == "[", as_array)
             .when(first == "{", as_envelope))
    parsed = payloads.select("payload_id", "http_status", "body", items.alias("items"))
    reason = (F.when(F.col("http_status") != 200,
                     F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
              .when(F.col("body").isNull(), F.lit("null_body"))
              .when(F.col("items").isNull(), F.lit("not_an_item_array"))
              .when(F.size("items") == 0, F.lit("no_items")))
    return parsed.select("payload_id", reason.alias("reason"), "items")


def payload_items(payloads: DataFrame, item_schema: T.StructType = ADJUSTMENT_ITEM) -> DataFrame:
    """One row per (payload_id, position) of every usable payload; fields of the item
    that are absent, null or of another JSON type are NULL."""
    unwrapped = _unwrapped(payloads, item_schema).where(F.col("reason").isNull())
    exploded = unwrapped.select("payload_id", F.posexplode("items").alias("position", "item"))
    return exploded.select("payload_id", F.col("position").cast("int").alias("position"),
                           *[F.col("item").getField(f.name).alias(f.name) for f in item_schema.fields])


def payload_quarantine(payloads: DataFrame, item_schema: T.StructType = ADJUSTMENT_ITEM) -> DataFrame:
    """Payloads that yield no items, with the reason."""
    return (_unwrapped(payloads, item_schema).where(F.col("reason").isNotNull())
            .select("payload_id", "reason"))
