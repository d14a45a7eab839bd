"""Message-queue envelopes holding clickstream events.

An envelope carries ``key`` (user id bytes), ``topic``, ``partition``,
``offset``, broker ``timestamp`` (ms) and ``value``: UTF-8 JSON of one event.
Values are decoded with a declared event schema, never by inference over the
feed. A value that is not a JSON object is quarantined, not dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltline.functions.columns import whole_json_object
from quiltline.operators.joins import spread
from quiltline.schemas import DECODED_EVENT_COLUMNS, EVENT_JSON_SCHEMA


def value_text(c: str = "value") -> Column:
    return F.col(c).cast("string")


def parses(text: Column) -> Column:
    """True when the whole text is one JSON object; false or null for other
    JSON, broken JSON and text after the object."""
    return whole_json_object(text)


def decode(envelopes: DataFrame) -> DataFrame:
    """One flat, typed event per envelope whose value is a JSON object;
    redelivered copies stay separate rows."""
    text = value_text()
    if not envelopes.isStreaming:
        envelopes = spread(envelopes)
    rows = envelopes.filter(parses(text)).select(
        "topic", "partition", "offset",
        F.timestamp_millis("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key"),
        F.from_json(text, EVENT_JSON_SCHEMA).alias("e"))
    return rows.select(
        "topic", "partition", "offset", "broker_time", "key",
        F.col("e.user_id").alias("user_id"),
        F.col("e.device").alias("device"),
        F.col("e.event_name").alias("event_name"),
        F.col("e.event_timestamp").alias("event_timestamp"),
        F.col("e.event_previous_timestamp").alias("event_previous_timestamp"),
        F.col("e.traffic_source").alias("traffic_source"),
        F.col("e.geo.city").alias("geo_city"),
        F.col("e.geo.state").alias("geo_state"),
        F.col("e.ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
        F.col("e.ecommerce.total_item_quantity").alias("total_item_quantity"),
        F.col("e.ecommerce.unique_items").alias("unique_items"),
        F.col("e.items").alias("items"),
        F.col("e.user_first_touch_timestamp").alias("user_first_touch_timestamp"),
    ).select(*DECODED_EVENT_COLUMNS)


def undecodable(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose value is not a JSON object, with their coordinates."""
    return (envelopes.filter(~F.coalesce(parses(value_text()), F.lit(False)))
            .select("topic", "partition", "offset", F.col("value").alias("raw_value")))


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One envelope per (topic, partition, offset). Redelivered copies are
    identical, so the survivor does not matter; collapsing them before
    decoding means each record is decoded once."""
    return envelopes.dropDuplicates(["topic", "partition", "offset"])


def purchase_fields(envelopes: DataFrame) -> DataFrame:
    """Purchase events picked by reading single JSON fields, without decoding
    whole events."""
    text = value_text()
    return (envelopes
            .filter(parses(text) & (F.get_json_object(text, "$.event_name") == "purchase"))
            .select(F.col("key").cast("string").alias("key"), "offset",
                    F.get_json_object(text, "$.user_id").alias("user_id"),
                    F.get_json_object(text, "$.ecommerce.purchase_revenue_in_usd")
                    .try_cast("double").alias("revenue")))
