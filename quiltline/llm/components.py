"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.session import new_run_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_least(pairs: DataFrame) -> DataFrame:
    """Add to every ``(node, other)`` pair the least of the node and its others."""
    least = (pairs.groupBy("node").agg(F.min("other").alias("_other"))
             .select("node", F.least("node", "_other").alias("least")))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes: ``(node, component)`` with the smallest node of the
    component, one row per node that has a link to another.

    ``links`` has two columns of one orderable type; direction, repetition and
    self-links don't matter, and links with a null are ignored. Each round
    hangs the larger neighbours of every node under its smallest one, then the
    smaller ones likewise, until nothing moves; the number of rounds grows with
    the logarithm of the longest chain. Rounds are written to the shared folder,
    so lost executors cost no more than a round.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    a, b = links.columns
    pairs = _stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                    .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                    .distinct(), f"{run}/0")
    state, round_no = None, 0
    while True:
        both = pairs.union(pairs.select("other", "node"))
        large = (_with_least(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        large = _stored(large.distinct(), f"{run}/{round_no}-large")
        small = _with_least(large)
        hung = (small.filter("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                .union(small.select("node", F.col("least").alias("other"))))
        round_no += 1
        pairs = _stored(hung.distinct(), f"{run}/{round_no}")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")),
                        F.bit_xor(F.xxhash64("other", "node"))).first()
        if now == state:
            return pairs.select("node", F.col("other").alias("component"))
        state = now
