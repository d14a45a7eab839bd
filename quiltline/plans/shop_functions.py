"""Jobs that apply user-defined functions to the shop tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.functions import udfs
from quiltline.session import read_input, use_utc

ANNOUNCEMENT_FUNCTION = "quiltline_sale_announcement"
SIZE_LABEL_FUNCTION = "quiltline_item_size_label"
FIRST_LETTER_FUNCTION = "quiltline_first_letter"


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "shop_users")


def email_first_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """First letter of each e-mail with a row-at-a-time Python function."""
    users = _users(spark, data_dir)
    return users.select("email", udfs.first_letter("email").alias("first_letter"))


def email_first_letter_vectorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """First letter of each e-mail with a pandas (Arrow batch) function."""
    users = _users(spark, data_dir)
    return users.select("email", udfs.first_letter_vectorized("email").alias("first_letter"))


def email_first_letter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-letter function registered by name and called from SQL."""
    users = _users(spark, data_dir)
    name = udfs.register_first_letter(spark, FIRST_LETTER_FUNCTION)
    view = f"shop_users_{uuid.uuid4().hex[:8]}"
    users.createOrReplaceTempView(view)
    return spark.sql(f"SELECT email, {name}(email) AS first_letter FROM {view}")


def item_sale_announcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale announcement per shop item from a catalog SQL function."""
    use_utc(spark)
    name = udfs.register_sql_function(spark, udfs.SALE_ANNOUNCEMENT_SQL, ANNOUNCEMENT_FUNCTION)
    items = read_input(spark, data_dir, "shop_items")
    return items.select("item_id", F.expr(f"{name}(name, price)").alias("announcement"))


def item_size_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size label per shop item from a branching catalog SQL function."""
    use_utc(spark)
    name = udfs.register_sql_function(spark, udfs.SIZE_LABEL_SQL, SIZE_LABEL_FUNCTION)
    items = read_input(spark, data_dir, "shop_items")
    return items.select("item_id", F.expr(f"{name}(item_id)").alias("size_label"))


# ------------------------------------------------- reference SQL (DuckDB)

EMAIL_FIRST_LETTER_SQL = """
SELECT email, CASE WHEN email IS NULL OR email = '' THEN NULL ELSE substring(email, 1, 1) END AS first_letter
FROM shop_users
"""

ITEM_SALE_ANNOUNCEMENT_SQL = """
SELECT item_id, 'The ' || name || ' is on sale for $'
       || CAST(CAST(round(CAST(trunc(price) AS BIGINT) * 0.8) AS BIGINT) AS VARCHAR) AS announcement
FROM shop_items
"""

ITEM_SIZE_LABEL_SQL = """
SELECT item_id, CASE
  WHEN starts_with(item_id, 'MT_') AND ends_with(item_id, '_K') THEN 'king mattress'
  WHEN starts_with(item_id, 'MT_') AND ends_with(item_id, '_Q') THEN 'queen mattress'
  WHEN starts_with(item_id, 'MT_') THEN 'other mattress'
  WHEN starts_with(item_id, 'PW_') AND ends_with(item_id, '_K') THEN 'king pillow'
  WHEN starts_with(item_id, 'PW_') THEN 'standard pillow'
  ELSE 'unknown' END AS size_label
FROM shop_items
"""
