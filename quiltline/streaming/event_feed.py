"""Structured Streaming over the message-queue envelope feed.

``load_feed`` decodes every envelope once per arrived file (redelivered
copies stay, as the feed delivered them). ``load_distinct_feed`` keeps one
row per (topic, partition, offset): the stream's deduplication state holds
every key seen, so the result does not depend on the order in which files or
copies arrive. A watermark on broker time bounds that state when late
redeliveries past it may be dropped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quiltline.schemas import ENVELOPE_SCHEMA
from quiltline.sources import envelopes as env
from quiltline.streaming.order_stream import run_stream, stream_table_files

RECORD_KEY = ["topic", "partition", "offset"]


def load_feed(spark: SparkSession, feed_table: str, target: str, checkpoint: str,
              max_files_per_trigger: int = 1000) -> dict:
    feed = stream_table_files(spark, feed_table, schema=ENVELOPE_SCHEMA,
                              max_files_per_trigger=max_files_per_trigger)
    return run_stream(env.decode(feed), target, checkpoint, [], "feed")


def load_distinct_feed(spark: SparkSession, feed_table: str, target: str, checkpoint: str,
                       watermark: str | None = None, max_files_per_trigger: int = 1000) -> dict:
    feed = stream_table_files(spark, feed_table, schema=ENVELOPE_SCHEMA,
                              max_files_per_trigger=max_files_per_trigger)
    if watermark:
        feed = (feed.withColumn("_broker_time", F.timestamp_millis("timestamp"))
                .withWatermark("_broker_time", watermark)
                .dropDuplicatesWithinWatermark(RECORD_KEY).drop("_broker_time"))
    else:
        feed = feed.dropDuplicates(RECORD_KEY)
    return run_stream(env.decode(feed), target, checkpoint, [], "distinct-feed")
