"""Data-quality jobs over the order pipeline's stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.functions.columns import epoch_seconds_to_timestamp, strict_long
from quiltline.operators import quality, star
from quiltline.plans.orders import ORDER_STAR_SQL, products, raw_order_lines
from quiltline.schemas import (
    LINEAGE_COLUMNS, ORDER_LINE_FIELDS, ORDER_LINE_VALID_LENGTHS)
from quiltline.session import new_run_dir, read_input, run_time, use_utc
from quiltline.sinks.tables import write_table
from quiltline.sources.order_lines import parse_order_lines

# Expected ranges of the catalogue's price adjustments, both inclusive.
ADJUSTMENT_RANGES = {"color_adj": (1.0, 1.1), "size_adj": (0.9, 1.0)}


def check_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, non-null and null counts for every raw order line column."""
    use_utc(spark)
    raw = raw_order_lines(spark, data_dir)
    return quality.null_profile(raw, [*ORDER_LINE_FIELDS, *LINEAGE_COLUMNS])


def check_string_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded, empty and literal-null values left in the ingested raw lines."""
    use_utc(spark)
    return quality.string_hygiene(raw_order_lines(spark, data_dir), list(ORDER_LINE_FIELDS))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of invalid length per file and column; lines with any such value
    are quarantined into their own table."""
    use_utc(spark)
    run = new_run_dir(spark, "lengths")
    raw_path = f"{run}/raw_order_lines"
    write_table(raw_order_lines(spark, data_dir), raw_path)
    raw = spark.read.parquet(raw_path)
    write_table(raw.filter(quality.any_bad_length(ORDER_LINE_VALID_LENGTHS)),
                f"{run}/quarantine_bad_lengths")
    return quality.bad_lengths(raw, ORDER_LINE_VALID_LENGTHS, "ingest_file_name")


def check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per file year that sit in another year's file, have an unreadable
    time, or were not ingested by this run."""
    use_utc(spark)
    at = run_time()
    raw = raw_order_lines(spark, data_dir, at)
    year = F.regexp_extract("ingest_file_name", r"/orders/(\d{4})/", 1)
    seconds = strict_long("submitted_at")
    line_year = F.year(epoch_seconds_to_timestamp("submitted_at"))
    return (raw.withColumn("file_year", F.when(year != "", year.cast("int")))
            .groupBy("file_year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(seconds.isNotNull() & (line_year != F.col("file_year")))
                 .alias("wrong_year"),
                 F.count_if(seconds.isNull()).alias("unreadable"),
                 F.count_if(F.to_date("ingested_at") != F.lit(at.date())).alias("stale_ingest")))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rep ids carried by more than one sales rep row."""
    use_utc(spark)
    reps = star.build_sales_reps(raw_order_lines(spark, data_dir))
    return quality.duplicate_keys(reps, ["sales_rep_id"])


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed extremes of the catalogue's price adjustments against the
    expected ranges."""
    use_utc(spark)
    return quality.value_ranges(products(spark, data_dir), ADJUSTMENT_RANGES)


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot count in the sales answers, with every reason.
    One pass writes them and the usable lines to a table each; together these hold
    every line except headers once."""
    use_utc(spark)
    run = new_run_dir(spark, "order-line-faults")
    lines = parse_order_lines(read_input(spark, data_dir, "order_batch_lines"), run_time(), keep_lines=True)
    (quality.order_line_faults(lines, products(spark, data_dir)).withColumn("usable", F.size("reasons") == 0)
     .write.partitionBy("usable").parquet(f"{run}/order_lines"))
    stored = spark.read.parquet(f"{run}/order_lines")
    return stored.filter("NOT usable").select(F.col("ingest_file_name").alias("file_name"), "line_no", "line", "reasons")


# ------------------------------------------------- reference SQL (DuckDB)


def _null_profile_sql() -> str:
    cols = [*ORDER_LINE_FIELDS, "ingest_file_name"]
    parts = [f"SELECT '{c}' AS column_name, count(*) AS total_rows, count({c}) AS non_null, "
             f"count(*) - count({c}) AS nulls FROM raw" for c in cols]
    parts.append("SELECT 'ingested_at', count(*), count(*), 0 FROM raw")
    return ORDER_STAR_SQL + "\nUNION ALL\n".join(parts)


def _hygiene_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} <> trim({c})) AS padded, "
             f"count(*) FILTER (WHERE {c} = '') AS empty, "
             f"count(*) FILTER (WHERE lower({c}) = 'null') AS null_text FROM raw"
             for c in ORDER_LINE_FIELDS]
    return ORDER_STAR_SQL + "\nUNION ALL\n".join(parts)


def _lengths_sql() -> str:
    parts = []
    for c, lengths in ORDER_LINE_VALID_LENGTHS.items():
        ok = ", ".join(str(n) for n in lengths)
        parts.append(f"SELECT ingest_file_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} "
                     f"IS NOT NULL AND length(trim({c})) NOT IN ({ok})) AS bad_values "
                     f"FROM raw GROUP BY 1")
    return ORDER_STAR_SQL + "\nUNION ALL\n".join(parts)


CHECK_NULL_PROFILE_SQL = _null_profile_sql()
CHECK_STRING_HYGIENE_SQL = _hygiene_sql()
CHECK_LENGTHS_SQL = _lengths_sql()

CHECK_LINEAGE_SQL = ORDER_STAR_SQL + """
SELECT CAST(regexp_extract(ingest_file_name, '/orders/([0-9]{4})/', 1) AS INTEGER) AS file_year,
       count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(submitted_at, '^[+-]?[0-9]+$')
           AND year(make_timestamp(CAST(submitted_at AS BIGINT) * 1000000))
               <> CAST(regexp_extract(ingest_file_name, '/orders/([0-9]{4})/', 1) AS INTEGER)) AS wrong_year,
       count(*) FILTER (WHERE submitted_at IS NULL
                        OR NOT regexp_matches(submitted_at, '^[+-]?[0-9]+$')) AS unreadable,
       CAST(0 AS BIGINT) AS stale_ingest
FROM raw GROUP BY 1
"""

CHECK_UNIQUE_KEY_SQL = ORDER_STAR_SQL + """
SELECT sales_rep_id, count(*) AS rows FROM sales_reps GROUP BY 1 HAVING count(*) > 1
"""

CHECK_VALUE_RANGE_SQL = ORDER_STAR_SQL + """
SELECT 'color_adj' AS column_name, min(color_adj) AS observed_min, max(color_adj) AS observed_max,
       1.0::DOUBLE AS expected_min, 1.1::DOUBLE AS expected_max,
       min(color_adj) >= 1.0 AND max(color_adj) <= 1.1 AS in_range FROM products
UNION ALL
SELECT 'size_adj', min(size_adj), max(size_adj), 0.9::DOUBLE, 1.0::DOUBLE,
       min(size_adj) >= 0.9 AND max(size_adj) <= 1.0 FROM products
"""

QUARANTINE_ORDER_LINES_SQL = ORDER_STAR_SQL + """, faults AS (
  SELECT ingest_file_name AS file_name, line_no, line, list_filter([
      CASE WHEN NOT coalesce(regexp_matches(product_sold_price, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                             AND TRY_CAST(product_sold_price AS DECIMAL(10,2)) IS NOT NULL, false) THEN 'bad_price' END,
      CASE WHEN NOT coalesce(regexp_matches(product_quantity, '^[+-]?[0-9]+$')
                             AND TRY_CAST(product_quantity AS INTEGER) IS NOT NULL, false) THEN 'bad_quantity' END,
      CASE WHEN NOT coalesce(regexp_matches(submitted_at, '^[+-]?[0-9]+$')
                             AND TRY_CAST(submitted_at AS BIGINT) IS NOT NULL, false) THEN 'bad_time' END,
      CASE WHEN order_id IS NULL THEN 'no_order' END,
      CASE WHEN sales_rep_id IS NULL THEN 'no_rep' END,
      CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
           THEN 'unknown_product' END], lambda r: r IS NOT NULL) AS reasons
  FROM raw
)
SELECT * FROM faults WHERE len(reasons) > 0
UNION ALL
SELECT file_name, line_no, line, ['unknown_layout'] FROM routed WHERE route IS NULL
"""
