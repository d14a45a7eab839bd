"""Physical plans: filters and column pruning reach the Parquet scan, the
lookup joins broadcast only small sides, and the raw-line parse runs once."""

from quiltline.plans import clickstream, order_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_pushed_to_scan(spark, small_dir):
    plan = _plan(clickstream.event_revenue_by_source(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,purchase)]" in plan
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "traffic_source" in read and "user_id" not in read and "items" not in read


def test_reports_share_one_parse_of_the_order_lines(spark, small_dir, tmp_path):
    from quiltline.plans import orders
    from quiltline.session import read_input

    raw = _plan(orders.raw_order_lines(spark, small_dir))
    assert raw.count("from_csv(") <= 2 and "Generate inline" in raw
    for report in (order_reports.filtered_datasets, order_reports.top_rep_by_profit, order_reports.monthly_sales):
        assert "from_csv(" not in _plan(report(spark, small_dir))
    lines = read_input(spark, small_dir, "order_batch_lines")
    lines.limit(50).write.parquet(str(tmp_path / "order_batch_lines.parquet"))
    first, again = (orders.stored_order_lines(spark, str(tmp_path)).inputFiles() for _ in range(2))
    assert first == again
    lines.limit(10).write.mode("append").parquet(str(tmp_path / "order_batch_lines.parquet"))
    assert orders.stored_order_lines(spark, str(tmp_path)).inputFiles() != first


def test_top_rep_aggregates_lines_before_joining_reps(spark, small_dir):
    plan = _plan(order_reports.top_rep_by_profit(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_merge_with_small_source_does_not_shuffle_target(spark, small_dir):
    from quiltline.operators import changes as ch
    from quiltline.plans import users
    from quiltline.session import read_input
    target = users.clean_users_core(read_input(spark, small_dir, "shop_users"))
    source = users.feed_batch(read_input(spark, small_dir, "user_changes"), 1, ("insert", "update"))
    plan = _plan(ch.merge_join(target, source.drop("batch_no"), ["user_id"]))
    assert "FullOuter" not in plan and "BroadcastHashJoin" in plan


def test_partitioned_write_keeps_few_files_per_value(spark, small_dir):
    import collections

    from quiltline.plans import orders
    written = orders.build_orders(spark, small_dir)
    per_month = collections.Counter(f.split("submitted_yyyy_mm=")[1].split("/")[0]
                                    for f in written.inputFiles())
    assert max(per_month.values()) == 1
