"""Declared schemas and layouts of the inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

# Fixed-width layout of the yearly order batch files: field name, 1-based
# start position and width. The same 19 names, in this order, head the
# delimited batch files.
ORDER_LINE_LAYOUT = (
    ("submitted_at", 1, 15),
    ("order_id", 16, 40),
    ("customer_id", 56, 40),
    ("sales_rep_id", 96, 40),
    ("sales_rep_ssn", 136, 15),
    ("sales_rep_first_name", 151, 15),
    ("sales_rep_last_name", 166, 15),
    ("sales_rep_address", 181, 40),
    ("sales_rep_city", 221, 20),
    ("sales_rep_state", 241, 2),
    ("sales_rep_zip", 243, 5),
    ("shipping_address_attention", 248, 30),
    ("shipping_address_address", 278, 40),
    ("shipping_address_city", 318, 20),
    ("shipping_address_state", 338, 2),
    ("shipping_address_zip", 340, 5),
    ("product_id", 345, 40),
    ("product_quantity", 385, 5),
    ("product_sold_price", 390, 20),
)
ORDER_LINE_FIELDS = tuple(name for name, _, _ in ORDER_LINE_LAYOUT)
LINEAGE_COLUMNS = ("ingest_file_name", "ingested_at")

# Valid text lengths of the order line fields that have one.
ORDER_LINE_VALID_LENGTHS = {
    "submitted_at": (10,),
    "order_id": (36,),
    "customer_id": (36,),
    "sales_rep_id": (36,),
    "sales_rep_ssn": (9, 11),
    "sales_rep_state": (2,),
    "sales_rep_zip": (5,),
    "shipping_address_zip": (5,),
    "product_id": (36,),
}

SALES_REP_COLUMNS = (
    "sales_rep_id", "sales_rep_ssn", "sales_rep_first_name", "sales_rep_last_name",
    "sales_rep_address", "sales_rep_city", "sales_rep_state", "sales_rep_zip",
)
SHIPPING_COLUMNS = (
    "shipping_address_attention", "shipping_address_address", "shipping_address_city",
    "shipping_address_state", "shipping_address_zip",
)

ORDERS_SCHEMA = T.StructType([
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("submitted_yyyy_mm", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sales_rep_id", T.StringType()),
    T.StructField("shipping_address_attention", T.StringType()),
    T.StructField("shipping_address_address", T.StringType()),
    T.StructField("shipping_address_city", T.StringType()),
    T.StructField("shipping_address_state", T.StringType()),
    T.StructField("shipping_address_zip", T.IntegerType()),
    T.StructField("ingest_file_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
ORDERS_COLUMNS = tuple(ORDERS_SCHEMA.fieldNames())

LINE_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_quantity", T.IntegerType()),
    T.StructField("product_sold_price", T.DecimalType(10, 2)),
    T.StructField("ingest_file_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
LINE_ITEMS_COLUMNS = tuple(LINE_ITEMS_SCHEMA.fieldNames())

# One streamed order, as one JSON object per line of an order file. Prices
# and zips are read as text so that no digits are lost before the casts.
STREAM_ORDER_SCHEMA = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("salesRepId", T.StringType()),
    T.StructField("submittedAt", T.StringType()),
    T.StructField("shippingAddress", T.StructType([
        T.StructField("attention", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ])),
    T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("productId", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("soldPrice", T.StringType()),
    ]))),
])

ORDER_STREAM_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Catalogue element <product>: attributes carry a leading underscore.
PRODUCT_XML_SCHEMA = T.StructType([
    T.StructField("_product_id", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_number", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("price", T.StructType([
        T.StructField("_base_price", T.StringType()),
        T.StructField("_color_adj", T.StringType()),
        T.StructField("_size_adj", T.StringType()),
        T.StructField("usd", T.StringType()),
    ])),
])

ITEM_STRUCT = T.StructType([
    T.StructField("coupon", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_revenue_in_usd", T.DoubleType()),
    T.StructField("price_in_usd", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

# One clickstream event as JSON text (message-queue value).
EVENT_JSON_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
    ])),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM_STRUCT)),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

DECODED_EVENT_COLUMNS = (
    "topic", "partition", "offset", "broker_time", "key", "user_id", "device",
    "event_name", "event_timestamp", "event_previous_timestamp", "traffic_source",
    "geo_city", "geo_state", "purchase_revenue_in_usd", "total_item_quantity",
    "unique_items", "items", "user_first_touch_timestamp",
)

USERS_COLUMNS = ("user_id", "user_first_touch_timestamp", "email", "updated")
HISTORY_COLUMNS = USERS_COLUMNS + ("_version", "_changed_at", "_op")

PURCHASE_EXPORT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("transaction_timestamp", T.LongType()),
    T.StructField("total_item_quantity", T.LongType()),
    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
    T.StructField("unique_items", T.LongType()),
    T.StructField("items_json", T.StringType()),
])
