"""Business questions and dashboard datasets on the order star, as jobs.

Each job builds the star lazily from the landing tables (batch lines, the
order files and the catalogue) and answers one question; Catalyst plans the
whole chain as one query, pruning columns down to the landing scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiltline.operators import reports
from quiltline.plans.orders import ORDER_STAR_SQL, products, star_tables
from quiltline.session import run_time, use_utc

# Dashboard parameters.
MONTHLY_START = "2019-08-01"
MONTHLY_END = "2019-10-31"
SALES_GOAL = 3_000_000
CHAT_STATE = "CA"
DASHBOARD_STATE = "NC"
GRID_YEARS = (2017, 2020)


def _star(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return star_tables(spark, data_dir, run_time())


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per shipping state, most first."""
    return reports.orders_by_state(_star(spark, data_dir)["orders"])


def top_rep_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales rep with the largest total profit."""
    s = _star(spark, data_dir)
    return reports.top_rep_by_profit(s["orders"], s["sales_reps"], s["line_items"],
                                     s["products"], k=1)


def segment_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold-price statistics of green products shipped to NC by reps whose
    SSN needed repair."""
    s = _star(spark, data_dir)
    return reports.segment_price_stats(s["orders"], s["sales_reps"], s["line_items"],
                                       s["products"], "green", "NC", True)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amount and count per month within the dashboard's date range."""
    s = _star(spark, data_dir)
    return reports.monthly_sales(s["orders"], s["line_items"], MONTHLY_START, MONTHLY_END)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amount per calendar day."""
    s = _star(spark, data_dir)
    return reports.daily_sales(s["orders"], s["line_items"])


def category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sale amount per product category (model name)."""
    s = _star(spark, data_dir)
    return reports.category_average(s["orders"], s["line_items"], s["products"])


def sales_vs_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales against the fixed goal."""
    s = _star(spark, data_dir)
    return reports.sales_vs_goal(s["orders"], s["line_items"], SALES_GOAL)


def customers_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers have orders shipped to California."""
    return reports.customers_in_state(_star(spark, data_dir)["orders"], CHAT_STATE)


def filtered_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly and category datasets with one state filter applied first."""
    s = _star(spark, data_dir)
    return reports.filtered_datasets(s["orders"], s["line_items"], s["products"],
                                     DASHBOARD_STATE, MONTHLY_START, MONTHLY_END)


def state_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts per state and month of 2017 to 2020, zero-filled."""
    return reports.state_month_grid(_star(spark, data_dir)["orders"],
                                    reports.month_range(*GRID_YEARS))


def order_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due date a week after submission and a follow-up a month later."""
    return reports.order_due_dates(_star(spark, data_dir)["orders"])


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and submission-time range per source file of the orders table."""
    return reports.file_profile(_star(spark, data_dir)["orders"])


def orphan_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, line items naming a product missing from the catalogue."""
    s = _star(spark, data_dir)
    return reports.orphan_line_items(s["line_items"], s["products"])


def price_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounding, ceiling, square root, log and cosine measures of catalogue prices."""
    use_utc(spark)
    return reports.price_math(products(spark, data_dir))


def distinct_order_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order, customer) pairs in the raw lines, with and without nulls."""
    return reports.distinct_order_customer_pairs(_star(spark, data_dir)["raw"])


# ------------------------------------------------- reference SQL (DuckDB)

ORDERS_BY_STATE_SQL = ORDER_STAR_SQL + """
SELECT shipping_address_state, count(*) AS count FROM orders_all
GROUP BY shipping_address_state ORDER BY count DESC, shipping_address_state ASC NULLS LAST
"""

TOP_REP_BY_PROFIT_SQL = ORDER_STAR_SQL + """
SELECT r.sales_rep_id, r.sales_rep_first_name, r.sales_rep_last_name,
       CAST(sum((li.product_sold_price - CAST(p.price AS DECIMAL(10,2))) * li.product_quantity)
            AS DECIMAL(38,2)) AS total_profit
FROM orders_all o
JOIN sales_reps r ON o.sales_rep_id = r.sales_rep_id
JOIN line_items_all li ON o.order_id = li.order_id
JOIN products p ON li.product_id = p.product_id
GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, 1, 2, 3
LIMIT 1
"""

MONTHLY_SALES_SQL = ORDER_STAR_SQL + f"""
SELECT strftime(submitted_at, '%m') AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales,
       count(*) AS sales_count
FROM sales_lines
WHERE CAST(submitted_at AS DATE) BETWEEN DATE '{MONTHLY_START}' AND DATE '{MONTHLY_END}'
GROUP BY 1
"""

DAILY_SALES_SQL = ORDER_STAR_SQL + """
SELECT CAST(submitted_at AS DATE) AS order_date, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales
FROM sales_lines GROUP BY 1
"""

CATEGORY_AVERAGE_SQL = ORDER_STAR_SQL + """
SELECT p.model_name AS product_category, avg(s.amount)::DOUBLE AS avg_sales, count(*) AS line_count
FROM sales_lines s JOIN products p ON s.product_id = p.product_id GROUP BY 1
"""

SALES_VS_GOAL_SQL = ORDER_STAR_SQL + f"""
SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales, CAST({SALES_GOAL} AS BIGINT) AS sales_goal,
       sum(amount) <= {SALES_GOAL} AS at_or_below_goal
FROM sales_lines
"""

CUSTOMERS_IN_STATE_SQL = ORDER_STAR_SQL + f"""
SELECT '{CHAT_STATE}' AS state, count(DISTINCT customer_id) AS customers
FROM orders_all WHERE shipping_address_state = '{CHAT_STATE}'
"""

FILTERED_DATASETS_SQL = ORDER_STAR_SQL + f"""
, kept AS (
  SELECT s.* FROM sales_lines s WHERE s.shipping_address_state = '{DASHBOARD_STATE}')
SELECT 'monthly_sales' AS dataset, strftime(submitted_at, '%m') AS label,
       CAST(sum(amount) AS DOUBLE) AS value, count(*) AS n
FROM kept WHERE CAST(submitted_at AS DATE) BETWEEN DATE '{MONTHLY_START}' AND DATE '{MONTHLY_END}'
GROUP BY 2
UNION ALL
SELECT 'category_average', p.model_name, avg(k.amount)::DOUBLE, count(*)
FROM kept k JOIN products p ON k.product_id = p.product_id GROUP BY 2
"""

STATE_MONTH_GRID_SQL = ORDER_STAR_SQL + f"""
, states AS (SELECT DISTINCT shipping_address_state FROM orders_all
             WHERE shipping_address_state IS NOT NULL),
months AS (SELECT strftime(make_date(y, m, 1), '%Y-%m') AS submitted_yyyy_mm
           FROM range({GRID_YEARS[0]}, {GRID_YEARS[1] + 1}) t(y), range(1, 13) u(m)),
counted AS (SELECT shipping_address_state, submitted_yyyy_mm, count(*) AS orders
            FROM orders_all GROUP BY ALL)
SELECT s.shipping_address_state, m.submitted_yyyy_mm, coalesce(c.orders, 0) AS orders
FROM states s CROSS JOIN months m
LEFT JOIN counted c ON c.shipping_address_state = s.shipping_address_state
                   AND c.submitted_yyyy_mm = m.submitted_yyyy_mm
"""

ORDER_DUE_DATES_SQL = ORDER_STAR_SQL + """
SELECT order_id, submitted_at,
       CAST(submitted_at AS DATE) + 7 AS due_date,
       CAST(CAST(submitted_at AS DATE) + 7 + INTERVAL 1 MONTH AS DATE) AS followup_date
FROM orders_all
"""

FILE_PROFILE_SQL = ORDER_STAR_SQL + """
SELECT ingest_file_name, count(*) AS rows, min(submitted_at) AS min_submitted_at,
       max(submitted_at) AS max_submitted_at, count(*) FILTER (WHERE submitted_at IS NULL) AS null_submitted
FROM orders_all GROUP BY 1
"""

ORPHAN_LINE_ITEMS_SQL = ORDER_STAR_SQL + """
SELECT li.ingest_file_name, count(*) AS lines,
       count(*) FILTER (WHERE p.product_id IS NULL) AS orphans
FROM line_items_all li LEFT JOIN (SELECT DISTINCT product_id FROM products) p
  ON li.product_id = p.product_id
GROUP BY 1
"""

DISTINCT_ORDER_CUSTOMER_PAIRS_SQL = ORDER_STAR_SQL + """
SELECT count(*) AS lines,
       count(DISTINCT (order_id, customer_id)) FILTER (
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) AS pairs,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id FROM raw)) AS pairs_with_nulls,
       count(DISTINCT order_id) AS orders
FROM raw
"""

PRICE_MATH_SQL = ORDER_STAR_SQL + """
SELECT product_id, round(price) AS price_round, CAST(ceil(price) AS BIGINT) AS price_ceil,
       sqrt(price) AS price_sqrt, CASE WHEN price > 0 THEN ln(price) END AS price_ln,
       cos(color_adj) AS adj_cos
FROM products
"""

SEGMENT_PRICE_STATS_SQL = ORDER_STAR_SQL + """
SELECT avg(li.product_sold_price)::DOUBLE AS avg_price, min(li.product_sold_price) AS min_price,
       max(li.product_sold_price) AS max_price, count(*) AS lines
FROM orders_all o
JOIN sales_reps r ON o.sales_rep_id = r.sales_rep_id
JOIN line_items_all li ON o.order_id = li.order_id
JOIN products p ON li.product_id = p.product_id
WHERE p.color = 'green' AND o.shipping_address_state = 'NC' AND r._error_ssn_format
"""
