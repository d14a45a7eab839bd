"""Order pipeline jobs: batch files and catalogue to the star tables.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the landing tables
``order_batch_lines``, ``order_stream_files`` and ``catalog_xml``. Jobs that
the pipeline defines as table loads write their table into a fresh folder
under the shared folder and return it read back; the read-only questions
compose the same operators lazily and let Catalyst plan them as one query.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.operators import star
from quiltline.schemas import (
    LINE_ITEMS_COLUMNS, LINE_ITEMS_SCHEMA, ORDERS_COLUMNS, ORDERS_SCHEMA)
from quiltline.session import new_run_dir, read_input, run_time, table_path, use_utc
from quiltline.sinks.tables import LOAD_ID, read_table, with_load_id, write_table
from quiltline.sources.catalog import build_products as parse_products
from quiltline.sources.order_files import (
    line_items_from_documents, order_documents, orders_from_documents)
from quiltline.sources.order_lines import (
    DEFAULT_ROUTES, file_headers, parse_order_lines, route_filter)

RAW_TABLE = "raw_order_lines"


# ---------------------------------------------------------------- lazy inputs

def raw_order_lines(spark: SparkSession, data_dir: str,
                    ingested_at: datetime | None = None) -> DataFrame:
    """Raw order lines of all batch files, as one lazy DataFrame."""
    lines = read_input(spark, data_dir, "order_batch_lines")
    return parse_order_lines(lines, ingested_at or run_time())


#: Tables of parsed order lines by application, input folder and state of its files.
_STORED_LINES: dict[tuple, str] = {}


def stored_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines of all batch files, read from a table that an application
    parses once for all its reports, and again only when the input files change or
    the table is gone. Reports then read just the columns they need."""
    files = (spark.read.format("binaryFile").load(table_path(data_dir, "order_batch_lines"))
             .selectExpr("count(*)", "bit_xor(xxhash64(path, length, modificationTime))").first())
    key = (spark.sparkContext.applicationId, data_dir, *files)
    if key in _STORED_LINES:
        try:
            return spark.read.parquet(_STORED_LINES[key])
        except AnalysisException:  # the shared folder was cleared
            del _STORED_LINES[key]
    path = f"{new_run_dir(spark, 'order-lines')}/{RAW_TABLE}"
    write_table(raw_order_lines(spark, data_dir), path)
    _STORED_LINES[key] = path
    return spark.read.parquet(path)


def streamed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_documents(read_input(spark, data_dir, "order_stream_files"))


def streamed_orders(spark: SparkSession, data_dir: str, ingested_at=None) -> DataFrame:
    """The rows the order stream appends, derived in batch from the landing table."""
    at = F.lit(ingested_at or run_time())
    return orders_from_documents(streamed_documents(spark, data_dir), at)


def streamed_line_items(spark: SparkSession, data_dir: str, ingested_at=None) -> DataFrame:
    at = F.lit(ingested_at or run_time())
    return line_items_from_documents(streamed_documents(spark, data_dir), at)


def all_orders(spark: SparkSession, data_dir: str, ingested_at=None,
               raw: DataFrame | None = None) -> DataFrame:
    """The orders table's rows: batch orders plus streamed orders."""
    at = ingested_at or run_time()
    raw = raw if raw is not None else raw_order_lines(spark, data_dir, at)
    return star.build_orders(raw).unionByName(streamed_orders(spark, data_dir, at))


def all_line_items(spark: SparkSession, data_dir: str, ingested_at=None,
                   raw: DataFrame | None = None) -> DataFrame:
    """The line items table's rows: batch line items plus streamed ones."""
    at = ingested_at or run_time()
    raw = raw if raw is not None else raw_order_lines(spark, data_dir, at)
    return star.build_line_items(raw).unionByName(streamed_line_items(spark, data_dir, at))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_products(read_input(spark, data_dir, "catalog_xml"))


def star_tables(spark: SparkSession, data_dir: str, ingested_at=None) -> dict[str, DataFrame]:
    """The star's tables as lazy DataFrames sharing one stored parse of the raw lines."""
    at = ingested_at or run_time()
    raw = stored_order_lines(spark, data_dir)
    return {
        "raw": raw,
        "orders": all_orders(spark, data_dir, at, raw),
        "line_items": all_line_items(spark, data_dir, at, raw),
        "sales_reps": star.build_sales_reps(raw),
        "products": products(spark, data_dir),
    }


# ------------------------------------------------------------- table loads

def load_raw_table(spark: SparkSession, data_dir: str, path: str,
                   ingested_at: datetime, routes=DEFAULT_ROUTES) -> DataFrame:
    """Write the raw table format by format: the first route overwrites, the
    others append. Each write reads only its own files' lines."""
    lines = read_input(spark, data_dir, "order_batch_lines")
    headers = file_headers(lines, routes)
    for i, route in enumerate(routes):
        part = lines.filter(route_filter(routes, route.name))
        write_table(parse_order_lines(part, ingested_at, routes, headers), path,
                    mode="overwrite" if i == 0 else "append")
    return spark.read.parquet(path)


def ingest_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three yearly batch formats into one raw table of order lines,
    all strings, with source file and ingest time."""
    use_utc(spark)
    run = new_run_dir(spark, "ingest")
    return load_raw_table(spark, data_dir, f"{run}/{RAW_TABLE}", run_time())


def _write_and_read(spark, df: DataFrame, path: str, partition_by=()) -> DataFrame:
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path).select(*df.columns)


def build_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rep dimension from the raw order lines, written as a table."""
    use_utc(spark)
    run = new_run_dir(spark, "sales-reps")
    raw = raw_order_lines(spark, data_dir)
    return _write_and_read(spark, star.build_sales_reps(raw), f"{run}/sales_reps")


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders fact from the raw batch lines, written partitioned by month."""
    use_utc(spark)
    run = new_run_dir(spark, "orders")
    path = f"{run}/orders"
    rows = with_load_id(star.build_orders(raw_order_lines(spark, data_dir)), "batch")
    write_table(rows, path, partition_by=["submitted_yyyy_mm", LOAD_ID])
    return read_table(spark, path, ORDERS_SCHEMA, ("submitted_yyyy_mm", LOAD_ID))


def build_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items fact from the raw batch lines (not deduplicated), written."""
    use_utc(spark)
    run = new_run_dir(spark, "line-items")
    path = f"{run}/line_items"
    rows = with_load_id(star.build_line_items(raw_order_lines(spark, data_dir)), "batch")
    write_table(rows, path, partition_by=[LOAD_ID])
    return read_table(spark, path, LINE_ITEMS_SCHEMA, (LOAD_ID,))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products dimension parsed from the XML catalogue, written."""
    use_utc(spark)
    run = new_run_dir(spark, "products")
    return _write_and_read(spark, products(spark, data_dir), f"{run}/products")


def build_product_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch line items joined with products, prices as decimals, written."""
    use_utc(spark)
    run = new_run_dir(spark, "product-line-items")
    lines = star.build_line_items(raw_order_lines(spark, data_dir))
    joined = star.build_product_line_items(lines, products(spark, data_dir))
    return _write_and_read(spark, joined, f"{run}/product_line_items")


def read_orders(spark: SparkSession, path: str, keep_load_id: bool = False) -> DataFrame:
    return read_table(spark, path, ORDERS_SCHEMA, ("submitted_yyyy_mm", LOAD_ID),
                      keep_load_id=keep_load_id)


def read_line_items(spark: SparkSession, path: str, keep_load_id: bool = False) -> DataFrame:
    return read_table(spark, path, LINE_ITEMS_SCHEMA, (LOAD_ID,), keep_load_id=keep_load_id)


__all__ = [
    "raw_order_lines", "streamed_orders", "streamed_line_items", "all_orders",
    "all_line_items", "products", "ingest_order_batches", "build_sales_reps", "build_orders",
    "build_line_items", "build_products", "build_product_line_items", "read_orders",
    "read_line_items", "ORDERS_COLUMNS", "LINE_ITEMS_COLUMNS",
]


# ------------------------------------------------- reference SQL (DuckDB)
# The order star stated in SQL over the landing tables, as an independent
# statement of what the jobs compute. Used by tests to check the Spark plans.

def raw_order_lines_sql(table: str = "order_batch_lines") -> str:
    from quiltline.functions.columns import python_normalize_name
    from quiltline.schemas import ORDER_LINE_LAYOUT
    picks = []
    for name, start, width in ORDER_LINE_LAYOUT:
        key = python_normalize_name(name)
        picks.append(f"CASE WHEN route = 'fixed' THEN substring(line, {start}, {width}) "
                     f"ELSE fields[list_position(names, '{key}')] END AS {name}")
    cleaned = [f"CASE WHEN trim({n}) IN ('', 'null') THEN NULL ELSE trim({n}) END AS {n}"
               for n, _, _ in ORDER_LINE_LAYOUT]
    return f"""
routed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_matches(file_name, '/2017/[^/]*\\.txt$') THEN 'fixed'
              WHEN regexp_matches(file_name, '/2018/') THEN 'tab'
              WHEN regexp_matches(file_name, '/2019/') THEN 'comma' END AS route
  FROM {table}
), split AS (
  SELECT *, CASE route
      WHEN 'tab' THEN string_split(line, chr(9))
      WHEN 'comma' THEN list_transform(
          regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
          lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS fields
  FROM routed WHERE route IS NOT NULL
), headers AS (
  SELECT file_name, list_transform(fields, lambda h: lower(replace(trim(h), '_', ''))) AS names
  FROM split WHERE route <> 'fixed' AND line_no = 1
), picked AS (
  SELECT s.file_name, s.line_no, s.line, s.route, s.fields, h.names
  FROM split s LEFT JOIN headers h USING (file_name)
  WHERE NOT (s.route <> 'fixed' AND s.line_no = 1)
), raw_values AS (
  SELECT file_name, line_no, line, {', '.join(picks)} FROM picked
), raw AS (
  SELECT {', '.join(cleaned)}, file_name AS ingest_file_name, line_no, line FROM raw_values
)"""


_INT = "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS {t}) END"
_DEC = "CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST({c} AS DECIMAL(10,2)) END"
_XML_TEXT = ("NULLIF(regexp_replace(replace(replace(replace(replace(replace("
             "regexp_extract(xml, '(?s)<{tag}>(.*?)</{tag}>', 1), '&lt;', '<'), '&gt;', '>'), "
             "'&quot;', '\"'), '&apos;', ''''), '&amp;', '&'), '^\\s+|\\s+$', '', 'g'), '')")
_XML_ATTR = "NULLIF(regexp_extract(xml, '(?s){tag}=\"([^\"]*)\"', 1), '')"

ORDER_STAR_SQL = "WITH " + raw_order_lines_sql().strip() + f""",
orders_batch AS (
  SELECT submitted_at, strftime(submitted_at, '%Y-%m') AS submitted_yyyy_mm, order_id, customer_id,
         sales_rep_id, shipping_address_attention, shipping_address_address,
         shipping_address_city, shipping_address_state, shipping_address_zip,
         min(ingest_file_name) AS ingest_file_name
  FROM (SELECT CASE WHEN regexp_matches(submitted_at, '^[+-]?[0-9]+$')
                    THEN make_timestamp(TRY_CAST(submitted_at AS BIGINT) * 1000000) END AS submitted_at,
               order_id, customer_id, sales_rep_id, shipping_address_attention,
               shipping_address_address, shipping_address_city, shipping_address_state,
               {_INT.format(c='shipping_address_zip', t='INTEGER')} AS shipping_address_zip,
               ingest_file_name FROM raw)
  GROUP BY ALL
), stream_docs AS (
  SELECT file_name, line FROM (
    SELECT file_name, unnest(string_split(body, chr(10))) AS line FROM order_stream_files)
  WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
), orders_stream AS (
  SELECT ts AS submitted_at, strftime(ts, '%Y-%m') AS submitted_yyyy_mm,
         line->>'$.orderId' AS order_id, line->>'$.customerId' AS customer_id,
         line->>'$.salesRepId' AS sales_rep_id,
         line->>'$.shippingAddress.attention' AS shipping_address_attention,
         line->>'$.shippingAddress.address' AS shipping_address_address,
         line->>'$.shippingAddress.city' AS shipping_address_city,
         line->>'$.shippingAddress.state' AS shipping_address_state,
         {_INT.format(c="trim(line->>'$.shippingAddress.zip')", t='INTEGER')} AS shipping_address_zip,
         file_name AS ingest_file_name
  FROM (SELECT *, timezone('UTC', TRY_CAST(trim(line->>'$.submittedAt') AS TIMESTAMPTZ)) AS ts
        FROM stream_docs)
), orders_all AS (
  SELECT * FROM orders_batch UNION ALL SELECT * FROM orders_stream
), line_items_batch AS (
  SELECT order_id, product_id,
         {_INT.format(c='product_quantity', t='INTEGER')} AS product_quantity,
         {_DEC.format(c='product_sold_price')} AS product_sold_price, ingest_file_name
  FROM raw
), line_items_stream AS (
  SELECT order_id, p->>'productId' AS product_id,
         {_INT.format(c="trim(p->>'quantity')", t='INTEGER')} AS product_quantity,
         TRY_CAST(trim(p->>'soldPrice') AS DECIMAL(10,2)) AS product_sold_price,
         file_name AS ingest_file_name
  FROM (SELECT file_name, line->>'$.orderId' AS order_id,
               unnest(json_extract(line, '$.products[*]')) AS p FROM stream_docs)
), line_items_all AS (
  SELECT * FROM line_items_batch UNION ALL SELECT * FROM line_items_stream
), products AS (
  SELECT * FROM (
    SELECT {_XML_ATTR.format(tag='product_id')} AS product_id,
           {_XML_TEXT.format(tag='color')} AS color,
           {_XML_TEXT.format(tag='model_name')} AS model_name,
           {_XML_TEXT.format(tag='model_number')} AS model_number,
           {_XML_TEXT.format(tag='size')} AS size,
           TRY_CAST({_XML_ATTR.format(tag='base_price')} AS DOUBLE) AS base_price,
           TRY_CAST({_XML_ATTR.format(tag='color_adj')} AS DOUBLE) AS color_adj,
           TRY_CAST({_XML_ATTR.format(tag='size_adj')} AS DOUBLE) AS size_adj,
           TRY_CAST({_XML_TEXT.format(tag='usd')} AS DOUBLE) AS price
    FROM catalog_xml)
  WHERE price IS NOT NULL
), sales_reps AS (
  SELECT sales_rep_id,
         {_INT.format(c="replace(sales_rep_ssn, '-', '')", t='BIGINT')} AS sales_rep_ssn,
         sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city,
         sales_rep_state, {_INT.format(c='sales_rep_zip', t='INTEGER')} AS sales_rep_zip,
         strpos(sales_rep_ssn, '-') > 0 AS _error_ssn_format
  FROM raw GROUP BY ALL
), sales_lines AS (
  SELECT o.order_id, o.submitted_at, o.shipping_address_state, li.product_id,
         li.product_quantity, li.product_sold_price,
         li.product_sold_price * li.product_quantity AS amount
  FROM orders_all o JOIN line_items_all li ON o.order_id = li.order_id
)
"""

BUILD_PRODUCTS_SQL = ORDER_STAR_SQL + "SELECT * FROM products"

BUILD_PRODUCT_LINE_ITEMS_SQL = ORDER_STAR_SQL + """
SELECT li.order_id, li.product_id, li.product_quantity, li.product_sold_price,
       p.color, p.model_name, p.model_number, p.size,
       CAST(p.base_price AS DECIMAL(10,2)) AS base_price,
       CAST(p.color_adj AS DECIMAL(10,1)) AS color_adj,
       CAST(p.size_adj AS DECIMAL(10,2)) AS size_adj,
       CAST(p.price AS DECIMAL(10,2)) AS price
FROM line_items_batch li JOIN products p ON li.product_id = p.product_id
"""
