"""Runs in time order: periods of sales reps and visits of users."""

import itertools
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quiltline.operators.periods import join_runs, visits
from quiltline.plans.rep_history import apply_rep_batch
from quiltline.schemas import ORDER_LINE_FIELDS

START = 1_500_000_000


def raw_lines(spark, sightings):
    """Raw order lines (made up) of (second, city, ssn)."""
    schema = ", ".join(f"{c} string" for c in ORDER_LINE_FIELDS)
    blank = dict.fromkeys(ORDER_LINE_FIELDS)
    return spark.createDataFrame([tuple((blank | {
        "submitted_at": str(START + at), "sales_rep_id": "rep", "sales_rep_ssn": ssn, "sales_rep_city": city}).values())
        for at, city, ssn in sightings], schema)


BATCHES = {"a": [(0, "Oslo", "123456789"), (9_000, "Oslo", "123-45-6789"), (400_000, "Bergen", "123456789")],
           "b": [(5_000, "Bergen", "123456789"), (500_000, "Bergen", "123456789"), (500_000, "Arendal", "123-45-6789")],
           "c": [(200_000, "Bergen", "123456789"), (300_000, None, None), (600_000, "Oslo", "123456789")]}


@pytest.mark.parametrize("order", [*itertools.permutations("abc")][::2] + [tuple("abcba")])
def test_late_orders_correct_past_periods_in_any_order(spark, tmp_path, order):
    for batch in order:
        found = apply_rep_batch(spark, raw_lines(spark, BATCHES[batch]), batch, str(tmp_path))
    rows = found.orderBy("valid_from").selectExpr(
        "sales_rep_city", "_error_ssn_format", f"unix_seconds(valid_from) - {START}", f"unix_seconds(valid_to) - {START}")
    assert [tuple(r) for r in rows.collect()] == [
        ("Oslo", False, 0, 5_000), ("Bergen", False, 5_000, 9_000), ("Oslo", True, 9_000, 200_000),
        ("Bergen", False, 200_000, 300_000), (None, False, 300_000, 400_000), ("Bergen", False, 400_000, 600_000),
        ("Oslo", False, 600_000, None)]


def test_runs_do_not_depend_on_the_slices(spark):
    rows = spark.range(3000).selectExpr(
        "id % 3 as key", "timestamp_seconds(id * id % 90007) as started", "(id * id % 90007) div 7000 % 2 as state")
    found = [join_runs(rows.dropDuplicates(["key", "started"]), "key", lambda before: before["state"] == F.col("state"),
                       {"started": F.min, "state": F.max}, slice_seconds=n).collect() for n in (60, 3600, 10**9)]
    assert sorted(found[0]) == sorted(found[1]) == sorted(found[2]) and len(found[0]) > 30


def test_visits_end_after_half_an_hour(spark):
    at = lambda *seconds: [1_592_000_000 + s for s in seconds]
    rows = [("u", s * 1_000_000, name, source, revenue) for (s, name, source, revenue) in zip(
        at(0, 0, 1800, 3600, 5401, 90_000), ["home", "cart", "purchase", "purchase", "home", "purchase"],
        [None, "mail", "a", "b", None, "web"], [None, None, 5.0, None, 7.0, None])]
    events = spark.createDataFrame(rows, "user_id string, event_timestamp bigint, event_name string, traffic_source string, "
                                         "revenue double").withColumn("ecommerce", F.struct(F.col("revenue").alias("purchase_revenue_in_usd")))
    found = [tuple(r) for r in visits(events).orderBy("session_start").collect()]
    time = lambda s: datetime.fromtimestamp(1_592_000_000 + s, timezone.utc).replace(tzinfo=None)
    assert found == [("u", time(0), time(3600), 4, "mail", 2, 5.0), ("u", time(5401), time(5401), 1, None, 0, None),
                     ("u", time(90_000), time(90_000), 1, "web", 1, None)]
