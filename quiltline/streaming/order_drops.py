"""Orders that land as daily drops of JSON lines, with a log of what each drop held.

The landing folder has a sub-folder ``drop_date=YYYY-MM-DD`` per drop. Each
micro-batch is parsed once and feeds two tables: the orders, and the intake log
with one row per drop that it touched. Both are written under the load id of the
micro-batch, so a replayed one replaces itself, and the log stays exact however
the files of a drop are spread over micro-batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.functions.columns import whole_json_object
from quiltline.schemas import STREAM_ORDER_SCHEMA
from quiltline.sinks.tables import LOAD_ID, write_table
from quiltline.sources.order_files import orders_from_documents
from quiltline.streaming.order_stream import load_name, run_batches


def load_order_drops(spark: SparkSession, landing: str, orders_path: str, log_path: str, checkpoint: str,
                     max_files_per_trigger: int = 100) -> dict:
    """Load the drops that have landed since the last run, then stop."""
    lines = (spark.readStream.schema("value string, drop_date date").option("lineSep", "\n")
             .option("maxFilesPerTrigger", max_files_per_trigger).text(landing)
             .select("drop_date", F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load = load_name(batch.sparkSession, "order-drops", checkpoint, batch_id)
        parsed = batch.select(
            "drop_date", "file_name", F.col("line").rlike(r"\S").alias("filled"),
            F.when(whole_json_object("line"), F.from_json("line", STREAM_ORDER_SCHEMA)).alias("o")).persist()
        try:
            orders = orders_from_documents(parsed.filter("o is not null"), F.current_timestamp())
            write_table(orders.withColumn(LOAD_ID, F.lit(load)), orders_path,
                        partition_by=["submitted_yyyy_mm", LOAD_ID], dynamic=True)
            write_table(count_drops(parsed), f"{log_path}/{LOAD_ID}={load}")
        finally:
            parsed.unpersist()

    return run_batches(lines, write_batch, checkpoint)


def count_drops(parsed: DataFrame) -> DataFrame:
    """What parsed lines ``(drop_date, filled, o)`` add to the log of their drops."""
    return parsed.groupBy("drop_date").agg(
        F.count("o").alias("orders"), F.count_if(F.col("filled") & F.col("o").isNull()).alias("unreadable"),
        F.sum(F.coalesce(F.size("o.products"), F.lit(0))).alias("line_items"),
        F.min(F.trim("o.submittedAt").try_cast("timestamp")).alias("oldest_submitted_at"))


def read_intake_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per drop: readable orders, unreadable lines, line items and the
    earliest submission."""
    return spark.read.parquet(log_path).groupBy("drop_date").agg(
        F.sum("orders").alias("orders"), F.sum("unreadable").alias("unreadable"),
        F.sum("line_items").alias("line_items"), F.min("oldest_submitted_at").alias("oldest_submitted_at"))
