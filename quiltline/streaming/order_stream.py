"""Structured Streaming loaders for the landed JSON order files.

The landing table holds one row per arrived order file ``(file_name,
arrived_at, body)``; its Parquet files are the stream's increments, taken in
arrival (modification time) order. Two independent queries, each with its own
checkpoint, append to the ``orders`` and ``line_items`` tables next to the
batch rows. Each micro-batch is written with ``foreachBatch`` into its own
``_load_id`` partition with dynamic overwrite: a replayed batch id replaces
its own files, so a restart or replay adds no rows, and the checkpoint makes
a restart read only unseen files. The load id names the stream as well, so
loads with checkpoints of their own keep each other's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.schemas import ORDER_STREAM_FILES_SCHEMA
from quiltline.sinks.tables import LOAD_ID, write_table
from quiltline.sources.order_files import (
    line_items_from_documents, order_documents, orders_from_documents)


def stream_table_files(spark: SparkSession, table: str, schema=ORDER_STREAM_FILES_SCHEMA,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming read of a Parquet table (a file or a folder of files)."""
    local = table.removeprefix("file:")
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if "://" not in table and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table)


def stream_order_files(spark: SparkSession, folder: str,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """A landing folder of JSON order files as a stream of ``(file_name,
    body)`` rows, one per line, in file arrival order; the same shape as the
    landing table, so the same transforms apply."""
    lines = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
             .text(folder))
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("value").alias("body"))


def stream_orders_from_folder(spark: SparkSession, folder: str, orders_path: str,
                              checkpoint: str, max_files_per_trigger: int = 1000) -> dict:
    """Append orders from a folder of JSON order files to the orders table."""
    files = stream_order_files(spark, folder, max_files_per_trigger)
    rows = orders_from_documents(order_documents(files), F.current_timestamp())
    return run_stream(rows, orders_path, checkpoint, ["submitted_yyyy_mm"], "stream-orders")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a started checkpoint. It outlives
    restarts, and every checkpoint has its own."""
    metadata = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata")
    return metadata.first()["id"]


def load_name(spark: SparkSession, loader: str, checkpoint: str, batch_id: int) -> str:
    """The load id of a micro-batch; a replay of the same batch has the same."""
    return f"{loader}-{stream_id(spark, checkpoint)}-{batch_id:010d}"


def _append_by_load(target: str, checkpoint: str, partition_by: list[str], loader: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load = load_name(batch.sparkSession, loader, checkpoint, batch_id)
        write_table(batch.withColumn(LOAD_ID, F.lit(load)), target, mode="overwrite",
                    partition_by=[*partition_by, LOAD_ID], dynamic=True)
    return write_batch


def run_batches(stream: DataFrame, write_batch, checkpoint: str) -> dict:
    """Process everything available now with ``write_batch``, then stop. Returns
    how many micro-batches there were; without unseen files there are none."""
    done = []

    def counted(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        done.append(batch_id)

    query = (stream.writeStream.foreachBatch(counted).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return {"batches": len(done)}


def run_stream(stream: DataFrame, target: str, checkpoint: str, partition_by: list[str], loader: str) -> dict:
    """Append everything available now to the table at ``target``, then stop."""
    return run_batches(stream, _append_by_load(target, checkpoint, partition_by, loader), checkpoint)


def stream_orders(spark: SparkSession, landing_table: str, orders_path: str,
                  checkpoint: str, max_files_per_trigger: int = 1000) -> dict:
    """Append streamed orders to the orders table, partitioned by month."""
    files = stream_table_files(spark, landing_table, max_files_per_trigger=max_files_per_trigger)
    rows = orders_from_documents(order_documents(files), F.current_timestamp())
    return run_stream(rows, orders_path, checkpoint, ["submitted_yyyy_mm"], "stream-orders")


def stream_line_items(spark: SparkSession, landing_table: str, line_items_path: str,
                      checkpoint: str, max_files_per_trigger: int = 1000) -> dict:
    """Append one line item per streamed order product to the line items table."""
    files = stream_table_files(spark, landing_table, max_files_per_trigger=max_files_per_trigger)
    rows = line_items_from_documents(order_documents(files), F.current_timestamp())
    return run_stream(rows, line_items_path, checkpoint, [], "stream-line-items")
