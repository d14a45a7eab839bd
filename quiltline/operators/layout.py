"""Layout jobs: compaction, Z-order clustering, copy synchronisation and
per-file profiles.

A rewrite never happens in place. The new layout is written to a new
folder and only then becomes the table's location, so a reader sees either
the old files or the complete new ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Bits per dimension of the Z-order value (two dimensions fill a 32-bit key).
Z_BITS = 16


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a DataFrame reads, from file metadata (one
    small aggregate over file names, not a scan of the data)."""
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = files.agg(F.sum("file_size")).first()[0]
    return int(total or 0)


def files_for(size_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(size_bytes / target_bytes))


def compact(df: DataFrame, path: str, partition_by: list[str], size_bytes: int,
            order_by: list[str], target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite ``df`` into about ``size_bytes / target_bytes`` files.

    Range partitioning on the partition columns (then ``order_by``) gives each
    task a contiguous slice, so a partition value spans as few files as its
    size needs and a large partition is split across tasks instead of landing
    in one."""
    n = files_for(size_bytes, target_bytes)
    keys = [*partition_by, *order_by]
    laid = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    writer = laid.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rank_bucket(df: DataFrame, cols: list[str], partitions: int, bits: int) -> DataFrame:
    """Add ``_rank``: an order-preserving bucket of ``cols`` in 0 .. 2^bits-1.

    Spark's range partitioner samples the data for even boundaries; the
    partition a row lands in is its rank bucket. ``partitions`` follows the
    data size (one task per output file), not the bucket resolution, and
    partitioning on all of ``cols`` lets a single hot value of the first
    column spread over several tasks instead of one."""
    scale = (1 << bits) / max(partitions, 1)
    return (df.repartitionByRange(partitions, *cols)
            .withColumn("_rank", F.floor(F.spark_partition_id() * F.lit(scale)).cast("long")))


def interleave(x: Column, y: Column, bits: int = Z_BITS) -> Column:
    """Z-order value: the bits of ``x`` and ``y`` interleaved (x in the odd
    positions), with built-in bit expressions only."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = (z
             .bitwiseOR(F.shiftleft(F.shiftright(x, i).bitwiseAND(1), 2 * i + 1))
             .bitwiseOR(F.shiftleft(F.shiftright(y, i).bitwiseAND(1), 2 * i)))
    return z


def scaled(c: Column, lo: float, hi: float, bits: int = Z_BITS) -> Column:
    """Map a numeric column linearly from [lo, hi] onto 0 .. 2^bits - 1."""
    top = (1 << bits) - 1
    span = max(float(hi) - float(lo), 1.0)
    v = F.floor((c.cast("double") - F.lit(float(lo))) / F.lit(span) * F.lit(top))
    return F.least(F.greatest(F.coalesce(v, F.lit(0)), F.lit(0)), F.lit(top)).cast("long")


def cluster(df: DataFrame, path: str, first: str, second: str, size_bytes: int,
            target_bytes: int = TARGET_FILE_BYTES, min_files: int = 1,
            bits: int = 10) -> None:
    """Write ``df`` in Z-order of two columns so that every file's value
    ranges are narrow on both.

    ``first`` (any orderable type, e.g. text ids) becomes an order-preserving
    rank bucket; ``second`` (numeric) is scaled by its observed range (one
    aggregate). Their bits are interleaved, and files hold contiguous ranges
    of the interleaved value."""
    n = max(min_files, files_for(size_bytes, target_bytes))
    lo, hi = df.agg(F.min(second), F.max(second)).first()
    ranked = rank_bucket(df, [first, second], n, bits)
    y = scaled(F.col(second), lo if lo is not None else 0, hi if hi is not None else 0, bits)
    z = interleave(F.col("_rank"), y, bits)
    laid = (ranked.withColumn("_z", z).drop("_rank")
            .repartitionByRange(n, "_z", first, second)
            .sortWithinPartitions("_z", first, second))
    laid.drop("_z").write.mode("overwrite").parquet(path)


def changed_buckets(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    """The ``_bucket`` values whose multisets of rows differ, compared exactly:
    equal rows of both sides cancel out, and what is left has changed."""
    sides = (new.select("_bucket", *cols, F.lit(1).alias("_sign"))
             .unionAll(old.select("_bucket", *cols, F.lit(-1).alias("_sign"))))
    return (sides.groupBy("_bucket", *cols).agg(F.sum("_sign").alias("_left"))
            .filter("_left <> 0").select("_bucket").distinct())


def sync_copy(spark: SparkSession, source: DataFrame, copy_path: str, key: str,
              buckets: int = 16) -> list[int]:
    """Keep a copy in step with ``source``. The copy is partitioned by a hash
    bucket of ``key``; the first run writes everything, later runs rewrite
    only the buckets whose rows differ. Rows are compared whole, so a value
    that moves between two columns counts as a change. Returns the rewritten
    buckets."""
    rows = source.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    try:
        existing = spark.read.parquet(copy_path)
    except Exception:
        existing = None
    if existing is None:
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(copy_path)
        return list(range(buckets))
    cols = [c for c in rows.columns if c != "_bucket"]
    # At most ``buckets`` rows reach the driver.
    changed = sorted(r[0] for r in changed_buckets(rows, existing, cols).collect())
    if not changed:
        return []
    live = {r[0] for r in rows.filter(F.col("_bucket").isin(changed)).select("_bucket").distinct().collect()}
    if live != set(changed):
        # A bucket that became empty cannot be replaced by writing rows; rewrite all.
        staged = f"{copy_path.rstrip('/')}_staged"
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").partitionBy("_bucket").parquet(copy_path)
        return list(range(buckets))
    (rows.filter(F.col("_bucket").isin(changed)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(copy_path))
    return changed


def file_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and value range of each column per data file."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)
