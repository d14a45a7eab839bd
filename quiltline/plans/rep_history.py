"""Sales rep dimension with history, kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiltline.operators.periods import rep_periods, rep_sightings
from quiltline.plans.orders import raw_order_lines_sql
from quiltline.session import new_run_dir, read_input, run_time, use_utc
from quiltline.sinks.tables import LOAD_ID, write_table
from quiltline.sources.order_lines import DEFAULT_ROUTES, file_headers, parse_order_lines, route_filter


def apply_rep_batch(spark: SparkSession, raw: DataFrame, batch: str, store: str) -> DataFrame:
    """Bring one batch of raw order lines into the stored dimension and return it.

    ``store`` holds what was seen of each rep, by batch, and the periods derived
    from it. A batch replaces its own earlier load, so loading it again changes
    nothing, and an order that arrives late splits or joins past periods."""
    write_table(rep_sightings(raw), f"{store}/sightings/{LOAD_ID}={batch}")
    write_table(rep_periods(spark.read.parquet(f"{store}/sightings").drop(LOAD_ID)), f"{store}/sales_reps")
    return spark.read.parquet(f"{store}/sales_reps")


def orders_scd_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sales rep and period in which their details stayed the same,
    from the yearly order batches applied one after another."""
    use_utc(spark)
    store, lines = new_run_dir(spark, "rep-history"), read_input(spark, data_dir, "rep_batch_lines")
    headers = file_headers(lines)
    for route in DEFAULT_ROUTES:
        raw = parse_order_lines(lines.filter(route_filter(DEFAULT_ROUTES, route.name)), run_time(), headers=headers)
        dimension = apply_rep_batch(spark, raw, route.name, store)
    return dimension


ORDERS_SCD_SALES_REPS_SQL = "WITH " + raw_order_lines_sql("rep_batch_lines") + """,
typed AS (
  SELECT sales_rep_id,
         CASE WHEN regexp_matches(submitted_at, '^[+-]?[0-9]+$') THEN TRY_CAST(submitted_at AS BIGINT) END AS second,
         {'ssn': CASE WHEN regexp_matches(replace(sales_rep_ssn, '-', ''), '^[+-]?[0-9]+$')
                      THEN TRY_CAST(replace(sales_rep_ssn, '-', '') AS BIGINT) END,
          'first': sales_rep_first_name, 'last': sales_rep_last_name, 'address': sales_rep_address,
          'city': sales_rep_city, 'state': sales_rep_state,
          'zip': CASE WHEN regexp_matches(sales_rep_zip, '^[+-]?[0-9]+$') THEN TRY_CAST(sales_rep_zip AS INTEGER) END} AS d,
         coalesce(strpos(sales_rep_ssn, '-') > 0, false) AS hyphenated
  FROM raw
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY sales_rep_id, second ORDER BY
      d.ssn DESC NULLS LAST, d.first DESC NULLS LAST, d.last DESC NULLS LAST, d.address DESC NULLS LAST,
      d.city DESC NULLS LAST, d.state DESC NULLS LAST, d.zip DESC NULLS LAST) AS place
  FROM typed WHERE sales_rep_id IS NOT NULL AND second IS NOT NULL
), seen AS (
  SELECT sales_rep_id, second, any_value(d) AS d, bool_or(hyphenated) AS hyphenated
  FROM ranked WHERE place = 1 GROUP BY sales_rep_id, second
), marked AS (
  SELECT *, CASE WHEN lag(second) OVER w IS NOT NULL AND lag(d) OVER w IS NOT DISTINCT FROM d THEN 0 ELSE 1 END AS starts
  FROM seen WINDOW w AS (PARTITION BY sales_rep_id ORDER BY second)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sales_rep_id ORDER BY second) AS period FROM marked
), periods AS (
  SELECT sales_rep_id, period, any_value(d) AS d, bool_or(hyphenated) AS hyphenated, min(second) AS second
  FROM numbered GROUP BY sales_rep_id, period
)
SELECT sales_rep_id, d.ssn AS sales_rep_ssn, d.first AS sales_rep_first_name, d.last AS sales_rep_last_name,
       d.address AS sales_rep_address, d.city AS sales_rep_city, d.state AS sales_rep_state, d.zip AS sales_rep_zip,
       hyphenated AS _error_ssn_format, make_timestamp(second * 1000000) AS valid_from,
       make_timestamp(lead(second) OVER (PARTITION BY sales_rep_id ORDER BY period) * 1000000) AS valid_to
FROM periods
"""
