"""Join helpers.

Spark picks the physical join. The one decision made here is whether a side
may be broadcast: only when its row count has been measured and is below a
bound. Above the bound the join stays a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that may be copied to every executor (lookup rows
# here are a few hundred bytes, so this keeps a broadcast to a few hundred MB).
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Counting stops as soon as the bound is passed, so a large side costs one
    bounded scan, not a full count.
    """
    probe = df.limit(max_rows + 1).count()
    return F.broadcast(df) if probe <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan yields fewer
    partitions than that, before a CPU-heavy per-row step such as text or
    JSON parsing. A large input already has one task per split and is left
    as it is, so this never adds a shuffle at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def join_lookup(fact: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large table with a lookup table, broadcasting the lookup only
    when its size is proven small."""
    return fact.join(broadcast_if_small(lookup, max_rows), on, how)
