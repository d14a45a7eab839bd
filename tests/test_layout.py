"""Layout jobs keep the same rows and produce the promised layout."""

import os

from pyspark.sql import functions as F

from quiltline.operators import layout
from quiltline.plans import clickstream, order_loads
from quiltline.plans.orders import all_orders
from quiltline.schemas import ORDERS_COLUMNS
from quiltline.session import read_input

NO_TIME = [c for c in ORDERS_COLUMNS if c != "ingested_at"]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_compaction_keeps_rows_and_month_partitions(spark, small_dir):
    compacted = order_loads.compact_orders(spark, small_dir)
    assert _rows(compacted, NO_TIME) == _rows(all_orders(spark, small_dir), NO_TIME)
    files = compacted.select(F.input_file_name().alias("f")).distinct().collect()
    for r in files:
        month = compacted.filter(F.input_file_name() == r.f).select("submitted_yyyy_mm").distinct()
        assert month.count() == 1


def test_reload_months_keeps_rows_and_other_partitions(spark, small_dir):
    reloaded = order_loads.reload_order_months(spark, small_dir)
    assert _rows(reloaded, NO_TIME) == _rows(all_orders(spark, small_dir), NO_TIME)


def test_cluster_narrows_value_ranges_per_file(spark, medium_dir, tmp_path):
    events = read_input(spark, medium_dir, "web_events")
    path = str(tmp_path / "clustered")
    layout.cluster(events, path, "user_id", "event_timestamp", size_bytes=8, target_bytes=1)
    out = spark.read.parquet(path)
    assert _rows(out, ["user_id", "event_timestamp", "event_name"]) == \
        _rows(events, ["user_id", "event_timestamp", "event_name"])
    ranges = layout.file_ranges(out, ["event_timestamp"]).collect()
    assert len(ranges) >= 4
    full = events.agg(F.max("event_timestamp") - F.min("event_timestamp")).first()[0]
    widest = max(r.max_event_timestamp - r.min_event_timestamp for r in ranges)
    assert widest < full


def test_cluster_events_job_returns_same_rows(spark, small_dir):
    out = clickstream.cluster_events(spark, small_dir)
    events = read_input(spark, small_dir, "web_events")
    assert out.count() == events.count()
    assert out.exceptAll(events.select(*out.columns)).count() == 0


def test_sync_rewrites_only_changed_buckets(spark, tmp_path):
    copy = str(tmp_path / "copy")
    source = spark.createDataFrame([(f"u{i}", i) for i in range(200)], "user_id string, n int")
    assert len(layout.sync_copy(spark, source, copy, "user_id")) == 16
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(copy) for f in fs}
    changed = source.withColumn("n", F.when(F.col("user_id") == "u7", -1).otherwise(F.col("n")))
    rewritten = layout.sync_copy(spark, changed, copy, "user_id")
    assert len(rewritten) == 1
    got = spark.read.parquet(copy).drop("_bucket")
    assert _rows(got, ["user_id", "n"]) == _rows(changed, ["user_id", "n"])
    after = {f for d, _, fs in os.walk(copy) for f in fs}
    assert len(set(before) & after) > 0
    assert layout.sync_copy(spark, changed, copy, "user_id") == []


def test_sync_sees_a_value_that_moves_between_columns(spark, tmp_path):
    copy, schema = str(tmp_path / "copy"), "user_id string, a string, b string"
    layout.sync_copy(spark, spark.createDataFrame([("u1", "x", None), ("u2", None, None)], schema), copy, "user_id")
    moved = spark.createDataFrame([("u1", None, "x"), ("u2", None, None)], schema)
    assert len(layout.sync_copy(spark, moved, copy, "user_id")) == 1
    got = spark.read.parquet(copy).select("user_id", "a", "b").collect()
    assert {tuple(r) for r in got} == {("u1", None, "x"), ("u2", None, None)}


def test_a_month_rebuilt_to_no_rows_is_emptied(spark, tmp_path):
    from quiltline.plans.order_loads import replace_months
    from quiltline.sinks.tables import write_table

    table, staged = str(tmp_path / "orders"), str(tmp_path / "staged")
    schema, parts = "submitted_yyyy_mm string, _load_id string, n int", ["submitted_yyyy_mm", "_load_id"]
    write_table(spark.createDataFrame([("2019-11", "batch", 1), ("2019-12", "batch", 2)], schema), table,
                partition_by=parts)
    write_table(spark.createDataFrame([("2020-01", "reload-1", 3)], schema), staged, partition_by=parts)
    replace_months(spark, table, staged, ["2019-12", "2020-01"])
    assert sorted(r.n for r in spark.read.parquet(table).collect()) == [1, 3]


def test_replacing_months_leaves_other_partitions_untouched(spark, tmp_path):
    from quiltline.plans.order_loads import replace_months
    from quiltline.sinks.tables import write_table

    table, staged = str(tmp_path / "orders"), str(tmp_path / "staged")
    rows = spark.createDataFrame([("2019-11", "batch", 1), ("2019-12", "batch", 2),
                                  ("2020-01", "batch", 3)], "submitted_yyyy_mm string, _load_id string, n int")
    write_table(rows, table, partition_by=["submitted_yyyy_mm", "_load_id"])
    other = tmp_path / "orders" / "submitted_yyyy_mm=2019-11"
    before = {p.name: p.stat().st_mtime_ns for p in other.rglob("*.parquet")}
    rebuilt = spark.createDataFrame([("2019-12", "reload-1", 20), ("2020-01", "reload-1", 30)],
                                    "submitted_yyyy_mm string, _load_id string, n int")
    write_table(rebuilt, staged, partition_by=["submitted_yyyy_mm", "_load_id"])
    assert replace_months(spark, table, staged, ["2019-12", "2020-01"]) == ["2019-12", "2020-01"]
    after = {p.name: p.stat().st_mtime_ns for p in other.rglob("*.parquet")}
    assert before == after
    got = sorted((r.submitted_yyyy_mm, r._load_id, r.n) for r in spark.read.parquet(table).collect())
    assert got == [("2019-11", "batch", 1), ("2019-12", "reload-1", 20), ("2020-01", "reload-1", 30)]
