"""Broadcast only under a proven row bound; spreading only small inputs."""

from quiltline.operators.joins import broadcast_if_small, join_lookup, spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        lookup = spark.range(50).withColumnRenamed("id", "k")
        small = facts.join(broadcast_if_small(lookup, max_rows=100), "k")
        assert "BroadcastHashJoin" in _plan(small)
        large = facts.join(broadcast_if_small(lookup, max_rows=10), "k")
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 50
        assert join_lookup(facts, lookup, "k", max_rows=10).count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_leaves_wide_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide) is wide
