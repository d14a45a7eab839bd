"""Streamed JSON order files.

A landed order file holds one JSON order per line, usually one order. The
same transforms serve the batch reader and the Structured Streaming loaders,
so a streamed row and a batch-derived row of the same file are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.functions.columns import month_key, strict_int, whole_json_object
from quiltline.operators.joins import spread
from quiltline.schemas import STREAM_ORDER_SCHEMA


def order_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty body line that parses as a JSON object, with its
    file name. Truncated or non-object lines give no row."""
    lines = files.select("file_name", F.explode(F.split("body", "\n")).alias("line"))
    if not files.isStreaming:
        lines = spread(lines)
    return (lines.filter(F.trim("line") != "")
            .filter(whole_json_object(F.col("line"))))


def order_documents(files: DataFrame) -> DataFrame:
    """Each order line parsed with the declared order schema."""
    return order_lines(files).select(
        "file_name", F.from_json("line", STREAM_ORDER_SCHEMA).alias("o"))


def orders_from_documents(docs: DataFrame, ingested_at) -> DataFrame:
    """Orders rows: ISO-8601 time to UTC, the address flattened and renamed."""
    submitted = F.trim("o.submittedAt").try_cast("timestamp")
    return docs.select(
        submitted.alias("submitted_at"),
        month_key(submitted).alias("submitted_yyyy_mm"),
        F.col("o.orderId").alias("order_id"),
        F.col("o.customerId").alias("customer_id"),
        F.col("o.salesRepId").alias("sales_rep_id"),
        F.col("o.shippingAddress.attention").alias("shipping_address_attention"),
        F.col("o.shippingAddress.address").alias("shipping_address_address"),
        F.col("o.shippingAddress.city").alias("shipping_address_city"),
        F.col("o.shippingAddress.state").alias("shipping_address_state"),
        strict_int(F.trim("o.shippingAddress.zip")).alias("shipping_address_zip"),
        F.col("file_name").alias("ingest_file_name"),
        ingested_at.cast("timestamp").alias("ingested_at"))


def line_items_from_documents(docs: DataFrame, ingested_at) -> DataFrame:
    """Line items rows: one per product of each order; empty or missing
    product lists give none."""
    exploded = docs.select("file_name", F.col("o.orderId").alias("order_id"),
                           F.explode("o.products").alias("p"))
    return exploded.select(
        "order_id",
        F.col("p.productId").alias("product_id"),
        strict_int(F.trim("p.quantity")).alias("product_quantity"),
        F.trim("p.soldPrice").try_cast("decimal(10,2)").alias("product_sold_price"),
        F.col("file_name").alias("ingest_file_name"),
        ingested_at.cast("timestamp").alias("ingested_at"))
