"""The order star schema: sales reps, orders and line items from raw order
lines, and product line items.

Deduplication is a group-by on the business columns with a deterministic
survivor for the lineage columns (the smallest file name and time). A
group-by aggregates partially on the map side, so a rep or order that holds a
large share of the lines is collapsed before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.functions.columns import (
    epoch_seconds_to_timestamp, month_key, plain_decimal, strict_int, strict_long)
from quiltline.schemas import LINEAGE_COLUMNS, SALES_REP_COLUMNS


def dedupe_keep_lineage(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct combination of ``keys`` (null equals null); the
    lineage columns come from one contributing row, the smallest."""
    survivor = F.min(F.struct(*[F.col(c) for c in LINEAGE_COLUMNS])).alias("_lineage")
    return (df.groupBy(*keys).agg(survivor)
            .select(*keys, *[F.col(f"_lineage.{c}").alias(c) for c in LINEAGE_COLUMNS]))


def build_sales_reps(raw: DataFrame) -> DataFrame:
    """Sales rep dimension: hyphenated SSNs flagged and repaired, SSN and zip
    cast, one row per distinct rep tuple. The flag is part of the key, so a
    rep seen with both SSN formats keeps two rows (see ``check_unique_key``)."""
    ssn = F.col("sales_rep_ssn")
    typed = raw.select(
        "sales_rep_id",
        strict_long(F.regexp_replace(ssn, "-", "")).alias("sales_rep_ssn"),
        "sales_rep_first_name", "sales_rep_last_name", "sales_rep_address",
        "sales_rep_city", "sales_rep_state",
        strict_int("sales_rep_zip").alias("sales_rep_zip"),
        (F.instr(ssn, "-") > 0).alias("_error_ssn_format"),
        *LINEAGE_COLUMNS)
    return dedupe_keep_lineage(typed, [*SALES_REP_COLUMNS, "_error_ssn_format"])


ORDER_KEY = ["submitted_at", "submitted_yyyy_mm", "order_id", "customer_id", "sales_rep_id",
             "shipping_address_attention", "shipping_address_address",
             "shipping_address_city", "shipping_address_state", "shipping_address_zip"]


def build_orders(raw: DataFrame) -> DataFrame:
    """Orders fact: epoch seconds to a UTC timestamp, a yyyy-MM month key, one
    row per distinct order tuple. Lines of one order that disagree on a
    shipping field give several rows, by design."""
    submitted = epoch_seconds_to_timestamp("submitted_at")
    typed = raw.select(
        submitted.alias("submitted_at"),
        month_key(submitted).alias("submitted_yyyy_mm"),
        "order_id", "customer_id", "sales_rep_id",
        "shipping_address_attention", "shipping_address_address",
        "shipping_address_city", "shipping_address_state",
        strict_int("shipping_address_zip").alias("shipping_address_zip"),
        *LINEAGE_COLUMNS)
    return dedupe_keep_lineage(typed, ORDER_KEY)


def build_line_items(raw: DataFrame) -> DataFrame:
    """Line items fact: typed quantity and price, one row per raw line.
    Deliberately not deduplicated: a line exported twice counts twice."""
    return raw.select(
        "order_id", "product_id",
        strict_int("product_quantity").alias("product_quantity"),
        plain_decimal("product_sold_price", 10, 2).alias("product_sold_price"),
        *LINEAGE_COLUMNS)


def build_product_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line items joined with their product, product prices as decimals.
    Line items of unknown products are left out; repeated lines stay."""
    from quiltline.operators.joins import join_lookup
    lines = line_items.select("order_id", "product_id", "product_quantity",
                              "product_sold_price")
    joined = join_lookup(lines, products, "product_id")
    return joined.select(
        "order_id", "product_id", "product_quantity", "product_sold_price",
        "color", "model_name", "model_number", "size",
        F.col("base_price").cast("decimal(10,2)").alias("base_price"),
        F.col("color_adj").cast("decimal(10,1)").alias("color_adj"),
        F.col("size_adj").cast("decimal(10,2)").alias("size_adj"),
        F.col("price").cast("decimal(10,2)").alias("price"))


def sales_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Orders joined with line items on order_id; every matching pair counts.
    ``amount`` is sold price times quantity, null when either is null."""
    o = orders.select("order_id", "submitted_at", "shipping_address_state")
    li = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    return (o.join(li, "order_id")
            .withColumn("amount", F.col("product_sold_price") * F.col("product_quantity")))
