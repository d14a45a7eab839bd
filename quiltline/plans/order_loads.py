"""Order table loads: batch plus stream into one table, reconciliation,
compaction, month reloads, schema inference and the whole star job.

Table layout: ``orders`` is partitioned by ``submitted_yyyy_mm`` and, below
it, by ``_load_id`` (``batch`` for the batch load, one id per stream
micro-batch); ``line_items`` by ``_load_id``. Readers drop ``_load_id``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiltline.operators import layout, quality, reports, star
from quiltline.plans.orders import (
    load_raw_table, products, raw_order_lines, read_line_items, read_orders, stored_order_lines, streamed_orders,
    streamed_line_items)
from quiltline.schemas import LINE_ITEMS_SCHEMA, ORDERS_COLUMNS, ORDERS_SCHEMA
from quiltline.sinks import catalog
from quiltline.session import new_run_dir, run_time, run_together, table_path, use_utc
from quiltline.sinks.tables import LOAD_ID, with_load_id, write_table
from quiltline.sources.json_schema import infer_json_leaves
from quiltline.sources.order_files import order_lines
from quiltline.streaming import order_stream

RELOAD_MONTHS = ("2019-12", "2020-01")


@dataclass
class Warehouse:
    """Folders of one run of the order job."""
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def load_batch_orders(spark: SparkSession, data_dir: str, wh: Warehouse, at) -> None:
    raw = raw_order_lines(spark, data_dir, at)
    write_table(with_load_id(star.build_orders(raw), "batch"), wh.table("orders"),
                partition_by=["submitted_yyyy_mm", LOAD_ID])


def load_batch_line_items(spark: SparkSession, data_dir: str, wh: Warehouse, at) -> None:
    raw = raw_order_lines(spark, data_dir, at)
    write_table(with_load_id(star.build_line_items(raw), "batch"), wh.table("line_items"),
                partition_by=[LOAD_ID])


def run_order_stream(spark: SparkSession, data_dir: str, wh: Warehouse) -> dict:
    return order_stream.stream_orders(spark, table_path(data_dir, "order_stream_files"),
                                      wh.table("orders"), wh.checkpoint("orders"))


def run_line_item_stream(spark: SparkSession, data_dir: str, wh: Warehouse) -> dict:
    return order_stream.stream_line_items(spark, table_path(data_dir, "order_stream_files"),
                                          wh.table("line_items"), wh.checkpoint("line_items"))


def _stream_rows(df: DataFrame, loader: str) -> DataFrame:
    return df.filter(F.col(LOAD_ID).startswith(loader)).drop(LOAD_ID)


def stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files into the orders table next to the batch rows;
    returns the streamed rows. The stream is run, stopped and restarted: the
    restart finds no unseen files and adds nothing."""
    use_utc(spark)
    wh = Warehouse(new_run_dir(spark, "stream-orders"))
    load_batch_orders(spark, data_dir, wh, run_time())
    run_order_stream(spark, data_dir, wh)
    restart = run_order_stream(spark, data_dir, wh)
    if restart["batches"]:
        raise RuntimeError("restarted order stream re-read files it had processed")
    return _stream_rows(read_orders(spark, wh.table("orders"), keep_load_id=True), "stream-")


def stream_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one line item per ordered product into the line items table next
    to the batch rows; returns the streamed rows."""
    use_utc(spark)
    wh = Warehouse(new_run_dir(spark, "stream-line-items"))
    load_batch_line_items(spark, data_dir, wh, run_time())
    run_line_item_stream(spark, data_dir, wh)
    restart = run_line_item_stream(spark, data_dir, wh)
    if restart["batches"]:
        raise RuntimeError("restarted line item stream re-read files it had processed")
    return _stream_rows(read_line_items(spark, wh.table("line_items"), keep_load_id=True),
                        "stream-")


def _raw_schema(spark: SparkSession, path: str) -> T.StructType:
    """A table's stored schema, partition columns typed as text."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.read.parquet(path).drop(LOAD_ID).schema
    finally:
        spark.conf.set(key, before)


def reconcile(spark: SparkSession, data_dir: str, wh: Warehouse, at,
              raw: DataFrame) -> DataFrame:
    """Table rows against batch rows (from the written raw table ``raw``) plus
    streamed rows, and schema checks."""
    facts = [
        ("orders", star.build_orders(raw), streamed_orders(spark, data_dir, at), ORDERS_SCHEMA),
        ("line_items", star.build_line_items(raw), streamed_line_items(spark, data_dir, at),
         LINE_ITEMS_SCHEMA),
    ]
    counts = run_together(*[
        (lambda df=df: df.count())
        for name, batch, streamed, _ in facts
        for df in (batch, streamed, spark.read.parquet(wh.table(name)))])
    rows = []
    for i, (name, _, _, schema) in enumerate(facts):
        batch_rows, stream_rows, table_rows = counts[3 * i: 3 * i + 3]
        ok = (table_rows == batch_rows + stream_rows
              and quality.schema_matches(_raw_schema(spark, wh.table(name)), schema))
        rows.append((name, batch_rows, stream_rows, table_rows, ok))
    return spark.createDataFrame(
        rows, "table_name string, batch_rows bigint, stream_rows bigint, table_rows bigint, "
              "matches boolean")


def _load_facts(spark: SparkSession, data_dir: str, wh: Warehouse, at) -> None:
    run_together(lambda: load_batch_orders(spark, data_dir, wh, at),
                 lambda: load_batch_line_items(spark, data_dir, wh, at))
    run_together(lambda: run_order_stream(spark, data_dir, wh),
                 lambda: run_line_item_stream(spark, data_dir, wh))


def check_reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """After batch and stream loads, table rows equal batch plus streamed rows."""
    use_utc(spark)
    at = run_time()
    wh = Warehouse(new_run_dir(spark, "reconcile"))
    _load_facts(spark, data_dir, wh, at)
    return reconcile(spark, data_dir, wh, at, stored_order_lines(spark, data_dir))


def compact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the orders table (one small file per streamed micro-batch and
    month) into files near the target size, keeping its rows and month
    partitioning. Readers use the table's catalog name; the compacted copy is
    written to a new folder and the name is repointed only once it is
    complete. Returns the table read through its name."""
    use_utc(spark)
    wh = Warehouse(new_run_dir(spark, "compact"))
    load_batch_orders(spark, data_dir, wh, run_time())
    run_order_stream(spark, data_dir, wh)
    database = f"quiltline_{uuid.uuid4().hex[:12]}"
    catalog.ensure_database(spark, database, f"{wh.root}/catalog")
    name = f"{database}.orders"
    catalog.publish(spark, name, wh.table("orders"), list(ORDERS_COLUMNS))
    current = spark.table(name)
    size = layout.input_bytes(spark.read.parquet(wh.table("orders")))
    compacted = wh.table("orders_compacted")
    layout.compact(with_load_id(current, "compacted"), compacted,
                   ["submitted_yyyy_mm", LOAD_ID], size, ["submitted_at", "order_id"])
    catalog.publish(spark, name, compacted, list(ORDERS_COLUMNS))
    return spark.table(name).select(
        *[F.col(f.name).cast(f.dataType) for f in ORDERS_SCHEMA.fields])


def reload_order_months(spark: SparkSession, data_dir: str,
                        months: tuple[str, ...] = RELOAD_MONTHS) -> DataFrame:
    """Rebuild the chosen months from both sources and replace just those
    month partitions; other months' files stay untouched."""
    use_utc(spark)
    wh = Warehouse(new_run_dir(spark, "reload"))
    load_batch_orders(spark, data_dir, wh, run_time())
    run_order_stream(spark, data_dir, wh)
    at = run_time()
    raw = raw_order_lines(spark, data_dir, at)
    rebuilt = (star.build_orders(raw).unionByName(streamed_orders(spark, data_dir, at))
               .filter(F.col("submitted_yyyy_mm").isin(list(months))))
    staged = wh.table("orders_reload")
    write_table(with_load_id(rebuilt, f"reload-{at:%Y%m%dT%H%M%S}"), staged,
                partition_by=["submitted_yyyy_mm", LOAD_ID])
    replace_months(spark, wh.table("orders"), staged, months)
    return read_orders(spark, wh.table("orders"))


def replace_months(spark: SparkSession, table: str, staged: str, months) -> list[str]:
    """Replace the listed month partitions of ``table`` with those of the
    staged rebuild (partitioned the same way); the files of every other
    month are not touched. A month without rebuilt rows is emptied. Returns
    the months replaced."""
    schema = spark.read.parquet(table).schema
    columns = [c for c in schema.names if c != "submitted_yyyy_mm"]
    rebuilt = spark.read.schema(schema).parquet(staged)
    for month in months:
        rows = rebuilt.filter(F.col("submitted_yyyy_mm") == month).select(*columns)
        write_table(rows, f"{table}/submitted_yyyy_mm={month}", partition_by=[LOAD_ID])
    return list(months)


def infer_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf field paths and inferred types of the streamed JSON orders; the
    schema is kept as DDL text next to the run for later stream reads."""
    use_utc(spark)
    leaves, ddl = infer_json_leaves(order_lines(spark.read.parquet(
        table_path(data_dir, "order_stream_files"))), "line")
    run = new_run_dir(spark, "order-schema")
    spark.createDataFrame([(ddl,)], "ddl string").write.mode("overwrite").text(f"{run}/schema_ddl")
    return leaves


def order_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole order job: raw table, star tables (batch and stream),
    checks, and the three answers written as tables. Returns row counts per
    written table."""
    use_utc(spark)
    at = run_time()
    wh = Warehouse(new_run_dir(spark, "order-star"))
    raw = load_raw_table(spark, data_dir, wh.table("raw_order_lines"), at)
    run_together(
        lambda: write_table(star.build_sales_reps(raw), wh.table("sales_reps")),
        lambda: write_table(with_load_id(star.build_orders(raw), "batch"), wh.table("orders"),
                            partition_by=["submitted_yyyy_mm", LOAD_ID]),
        lambda: write_table(with_load_id(star.build_line_items(raw), "batch"),
                            wh.table("line_items"), partition_by=[LOAD_ID]),
        lambda: write_table(products(spark, data_dir), wh.table("products")))
    reps = spark.read.parquet(wh.table("sales_reps"))
    prods = spark.read.parquet(wh.table("products"))
    batch_items = (read_line_items(spark, wh.table("line_items"), keep_load_id=True)
                   .filter(F.col(LOAD_ID) == "batch").drop(LOAD_ID))
    product_lines = star.build_product_line_items(batch_items, prods)
    run_together(lambda: write_table(product_lines, wh.table("product_line_items")),
                 lambda: run_order_stream(spark, data_dir, wh),
                 lambda: run_line_item_stream(spark, data_dir, wh))
    restarted = run_together(lambda: run_order_stream(spark, data_dir, wh),
                             lambda: run_line_item_stream(spark, data_dir, wh))
    if any(r["batches"] for r in restarted):
        raise RuntimeError("a restarted stream re-read files it had processed")

    checks = reconcile(spark, data_dir, wh, at, raw)
    if checks.filter(~F.col("matches")).count():
        raise RuntimeError("orders or line items do not reconcile with their sources")
    # Reps with several rows multiply their joined sales; the answers carry
    # that on purpose, and the offending ids are kept as a report table.
    write_table(quality.duplicate_keys(reps, ["sales_rep_id"]), wh.table("check_sales_rep_keys"))

    orders = read_orders(spark, wh.table("orders"))
    items = read_line_items(spark, wh.table("line_items"))
    answers = {
        "answer_orders_by_state": reports.orders_by_state(orders),
        "answer_segment_price_stats": reports.segment_price_stats(orders, reps, items, prods),
        "answer_top_rep_by_profit": reports.top_rep_by_profit(orders, reps, items, prods),
    }
    run_together(*[(lambda name=name, df=df: write_table(df, wh.table(name)))
                   for name, df in answers.items()])
    tables = ["raw_order_lines", "sales_reps", "orders", "line_items", "products",
              "product_line_items"]
    counts = run_together(*[(lambda t=t: spark.read.parquet(wh.table(t)).count()) for t in tables])
    return spark.createDataFrame(list(zip(tables, counts)), "table_name string, rows bigint")
