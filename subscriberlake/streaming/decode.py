"""Decoding raw revenue messages into typed revenue events.

A message value is a JSON object with ``msisdn`` (string), ``week_number``
(integer), ``revenue_usd`` (a number, or a string holding a decimal number)
and ``timestamp`` ('yyyy-MM-dd HH:mm:ss', UTC).  Anything else is dropped:
malformed or truncated JSON, a missing or null field, a quoted or
fractional week, non-numeric revenue, another time format.  Extra fields are
ignored.  Works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from ..functions.time import parse_utc_seconds

CORRUPT = "_corrupt_record"

# Revenue is read as text so a quoted number is accepted; the JSON reader
# flags type mismatches in the other fields (e.g. a quoted week) as corrupt.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("revenue_usd", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

EVENT_COLUMNS = ["msisdn", "week_number", "revenue_usd", "timestamp"]


def parse_value(value: F.Column) -> F.Column:
    return F.from_json(value, MESSAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def _parsed(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Columns ``keep``, the event's fields, and ``_complete``, whether the message is a valid event."""
    value = F.col("value").cast("string")
    # The JSON reader would turn any key into text and stop at the end of the first object.
    text_key = F.schema_of_variant(F.try_variant_get(_listed(value), "$[0].msisdn", "variant")) == "STRING"
    event = F.when(text_key & _enclosed(value).isNotNull(), parse_value(value))
    # Exploding one event keeps the optimiser from repeating the parsing for every field and filter.
    parsed = messages.select(*keep, F.explode(F.array(event)).alias("m"))
    revenue_text = F.col("m.revenue_usd")
    events = parsed.select(
        *keep,
        F.col("m.msisdn").alias("msisdn"),
        F.col("m.week_number").alias("week_number"),
        F.when(revenue_text.rlike(DECIMAL_NUMBER), revenue_text.try_cast("double")).alias("revenue_usd"),
        parse_utc_seconds(F.col("m.timestamp")).alias("timestamp"),
        (F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull()).alias("_complete"),
    )
    for c in EVENT_COLUMNS:
        events = events.withColumn("_complete", F.col("_complete") & F.col(c).isNotNull())
    return events


def _listed(value: F.Column) -> F.Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def _enclosed(value: F.Column) -> F.Column:
    return F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}")))


def _is_one_value(value: F.Column) -> F.Column:
    """Whether the text is one JSON value; text after its end breaks at least one of two enclosures."""
    return _listed(value).isNotNull() & _enclosed(value).isNotNull()


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Typed events with the message columns in ``keep``; undecodable messages are dropped."""
    return _parsed(messages, keep).where("_complete").select(*keep, *EVENT_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The messages that ``decode_events`` drops, unchanged, each with the first ``reason`` that applies.

    'empty': no value, or white space only; 'malformed': not one complete JSON
    object; 'missing_field': a field of the event is absent or null;
    'bad_value': a field has another type or format.
    """
    columns = ["topic_partition", "msg_offset", "published_at", "value"]
    value = F.col("value").cast("string")
    is_object = F.schema_of_variant(F.try_variant_get(_listed(value), "$[0]", "variant")).startswith("OBJECT")
    missing = F.lit(False)
    for c in EVENT_COLUMNS:
        field = F.try_variant_get(_listed(value), f"$[0].{c}", "variant")
        missing |= field.isNull() | F.is_variant_null(field)
    reason = (
        F.when(value.isNull() | value.rlike(r"\A\s*\z"), "empty")
        .when(~(_is_one_value(value) & F.coalesce(is_object, F.lit(False))), "malformed")
        .when(missing, "missing_field")
        .otherwise("bad_value")
    )
    return _parsed(messages, tuple(columns)).where("NOT _complete").select(*columns, reason.alias("reason"))
