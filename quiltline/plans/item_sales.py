"""Web purchases and the item sales report, kept as catalog tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.functions.columns import micros_to_timestamp, month_key
from quiltline.session import new_run_dir, read_input, use_utc
from quiltline.sinks import catalog

LATER_FROM = datetime(2020, 7, 1, tzinfo=timezone.utc)


def item_sales(purchases: DataFrame) -> DataFrame:
    """Purchases, units and revenue per month and item. An item that is in a
    purchase several times counts the purchase once: at its first place."""
    first = "NOT exists(slice(items, 1, place), other -> other.item_id <=> item.item_id AND other IS NOT NULL)"
    rows = (purchases.select(month_key(micros_to_timestamp("transaction_timestamp")).alias("sales_month"), "items",
                             F.posexplode("items").alias("place", "item"))
            .filter("item IS NOT NULL").selectExpr("sales_month", "item", f"{first} AS is_first"))
    return rows.groupBy("sales_month", F.col("item.item_id").alias("item_id")).agg(
        F.count_if("is_first").alias("orders"), F.sum("item.quantity").alias("units"),
        F.sum("item.item_revenue_in_usd").alias("revenue"))


def load_purchases(df: DataFrame, purchases: str, database: str, replace: bool) -> None:
    """Bring a load into the purchases table, in place of its rows or after them,
    and republish the report ``item_sales`` of the database. A load whose columns
    differ from the table's is refused as a whole."""
    (catalog.insert_overwrite if replace else catalog.insert_append)(df, purchases)
    catalog.write_managed_table(item_sales(df.sparkSession.table(purchases)), database, "item_sales")


def publish_item_sales(spark: SparkSession, data_dir: str, database: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Replace the purchases table with the historical load, append the later one
    and return the report, read by its name. Without names of its own a run uses
    a new database and a new folder."""
    use_utc(spark)
    database = database or f"quiltline_{uuid.uuid4().hex[:12]}"
    location = location or new_run_dir(spark, "purchases") + "/purchases"
    rows = read_input(spark, data_dir, "web_purchases")
    catalog.ensure_database(spark, database)
    purchases = f"{database}.purchases"
    catalog.create_external_table(spark, purchases, location, rows.schema)
    historical = micros_to_timestamp("transaction_timestamp") < F.lit(LATER_FROM)
    load_purchases(rows.filter(historical), purchases, database, replace=True)
    load_purchases(rows.filter(~historical), purchases, database, replace=False)
    return spark.table(f"{database}.item_sales")


PUBLISH_ITEM_SALES_SQL = """
WITH items AS (
  SELECT order_id, strftime(make_timestamp(transaction_timestamp), '%Y-%m') AS sales_month, unnest(items) AS item
  FROM web_purchases
)
SELECT sales_month, item.item_id AS item_id, count(DISTINCT order_id) AS orders,
       CAST(sum(item.quantity) AS BIGINT) AS units, sum(item.item_revenue_in_usd) AS revenue
FROM items WHERE item IS NOT NULL GROUP BY 1, 2
"""
