"""Table writers over Parquet folders.

A table is a Parquet folder, optionally partitioned. Loads that may be
replayed (stream micro-batches) write into their own ``_load_id``
sub-partition with dynamic partition overwrite, so a replayed load replaces
its own files instead of adding rows. Readers drop ``_load_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_ID = "_load_id"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | tuple[str, ...] = (),
                dynamic: bool = False, compression: str = "snappy") -> None:
    """Write ``df`` as Parquet. ``dynamic`` replaces only the partitions that
    ``df`` holds rows for; other partitions' files stay untouched.

    A partitioned write is rebalanced on its partition columns first: rows of
    one partition value meet in few tasks (few files per value instead of
    one per task), and adaptive execution splits a large value into
    advisory-size pieces, so a hot value never lands in a single task."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumn(LOAD_ID, F.lit(load_id))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               partition_by: tuple[str, ...] = (), keep_load_id: bool = False) -> DataFrame:
    """Read a table folder. With a ``schema``, partition columns take their
    declared types instead of inferred ones; columns come back in schema order."""
    if schema is None:
        df = spark.read.parquet(path)
        return df if keep_load_id or LOAD_ID not in df.columns else df.drop(LOAD_ID)
    full = T.StructType(list(schema.fields))
    if LOAD_ID in partition_by or keep_load_id:
        full = full.add(T.StructField(LOAD_ID, T.StringType()))
    df = spark.read.schema(full).parquet(path)
    cols = list(schema.fieldNames()) + ([LOAD_ID] if keep_load_id else [])
    return df.select(*cols)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    write_table(df, path, mode="overwrite", partition_by=partition_by, dynamic=True)
