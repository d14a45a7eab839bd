"""Streaming loads: batch rows survive, restarts and replays add nothing, and
the streamed rows equal the batch derivation of the same files."""

from pyspark.sql import functions as F

from quiltline.plans import clickstream, order_loads
from quiltline.plans.orders import streamed_line_items, streamed_orders
from quiltline.schemas import ORDERS_COLUMNS
from quiltline.sinks.tables import LOAD_ID
from quiltline.streaming.order_stream import _append_by_load

NO_TIME = [c for c in ORDERS_COLUMNS if c != "ingested_at"]


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_streamed_orders_equal_batch_derivation(spark, small_dir):
    streamed = order_loads.stream_orders(spark, small_dir)
    assert _multiset(streamed, NO_TIME) == _multiset(streamed_orders(spark, small_dir), NO_TIME)


def test_streamed_line_items_equal_batch_derivation(spark, small_dir):
    cols = ["order_id", "product_id", "product_quantity", "product_sold_price", "ingest_file_name"]
    streamed = order_loads.stream_line_items(spark, small_dir)
    assert _multiset(streamed, cols) == _multiset(streamed_line_items(spark, small_dir), cols)


def test_tables_reconcile_after_batch_and_stream(spark, small_dir):
    rows = order_loads.check_reconcile_orders(spark, small_dir).collect()
    assert {r.table_name for r in rows} == {"orders", "line_items"}
    assert all(r.matches and r.table_rows == r.batch_rows + r.stream_rows for r in rows)


def test_replayed_micro_batch_replaces_its_own_files(spark, tmp_path):
    target = str(tmp_path / "t")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, m string")
    checkpoint = tmp_path / "ckpt"
    checkpoint.mkdir()
    (checkpoint / "metadata").write_text('{"id":"s1"}')
    writer = _append_by_load(target, str(checkpoint), ["m"], "loader")
    writer(batch, 0)
    writer(batch, 0)
    writer(batch.filter("id = 1"), 1)
    df = spark.read.parquet(target)
    assert df.count() == 3
    assert sorted(r[0] for r in df.select(LOAD_ID).distinct().collect()) == [
        "loader-s1-0000000000", "loader-s1-0000000001"]


def test_loads_with_own_checkpoints_keep_each_others_rows(spark, tmp_path):
    from quiltline.streaming.order_stream import stream_orders_from_folder

    target = str(tmp_path / "orders")
    for name in ("north", "south"):
        (tmp_path / name).mkdir()
        # Made-up order file for the test.
        (tmp_path / name / "a.json").write_text(
            f'{{"orderId": "{name}", "submittedAt": "2020-01-02T03:04:05Z", "products": []}}\n')
        for _ in range(2):  # the second run finds nothing new
            stream_orders_from_folder(spark, str(tmp_path / name), target, str(tmp_path / f"ckpt-{name}"))
    assert sorted(r.order_id for r in spark.read.parquet(target).collect()) == ["north", "south"]


def test_event_feed_load_equals_decoded_feed(spark, small_dir):
    loaded = clickstream.load_event_feed(spark, small_dir)
    decoded = clickstream.decode_event_envelopes(spark, small_dir)
    cols = [c for c in loaded.columns if c != "items"]
    assert _multiset(loaded, cols) == _multiset(decoded, cols)
    assert loaded.filter(F.col("items").isNotNull()).count() == \
        decoded.filter(F.col("items").isNotNull()).count()


def test_streamed_dedupe_ignores_arrival_order(spark, data_root, tmp_path):
    import os
    import time

    from quiltline.sources import envelopes as env
    from quiltline.streaming.event_feed import load_distinct_feed

    folder = f"{data_root}/odd"
    feed = spark.read.parquet(f"{folder}/event_envelopes.parquet")
    expected = _multiset(env.decode(env.distinct_records(feed)),
                         ["topic", "partition", "offset", "user_id", "event_name"])
    for order in ("forward", "reverse"):
        landing = tmp_path / f"landing-{order}"
        # The feed split into two arrivals; each holds copies of the other's records.
        parts = [feed.filter(F.col("offset") % 2 == 0).unionByName(feed.limit(50)),
                 feed.filter(F.col("offset") % 2 == 1).unionByName(feed.limit(50))]
        if order == "reverse":
            parts.reverse()
        for i, part in enumerate(parts):
            part.coalesce(1).write.parquet(str(landing / f"part{i}"))
            for f in os.listdir(landing / f"part{i}"):
                os.utime(landing / f"part{i}" / f, (time.time() + i, time.time() + i))
        files = [str(p) for p in landing.glob("part*/*.parquet")]
        flat = landing / "flat"
        flat.mkdir()
        for i, f in enumerate(sorted(files, key=os.path.getmtime)):
            os.link(f, flat / f"{i}.parquet")
            os.utime(flat / f"{i}.parquet", (time.time() + i, time.time() + i))
        target = str(tmp_path / f"out-{order}")
        load_distinct_feed(spark, str(flat), target, str(tmp_path / f"ckpt-{order}"),
                           max_files_per_trigger=1)
        got = _multiset(spark.read.parquet(target), ["topic", "partition", "offset", "user_id",
                                                     "event_name"])
        assert got == expected, order


def test_folder_stream_is_throttled_and_matches_batch(spark, tmp_path):
    import json

    from quiltline.sinks.tables import LOAD_ID
    from quiltline.sources.order_files import order_documents, orders_from_documents
    from quiltline.streaming.order_stream import stream_orders_from_folder

    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up order files: one per order, one holding two orders, one cut off.
    docs = []
    for i in range(4):
        docs.append({"orderId": f"o-{i}", "customerId": "c", "salesRepId": "r",
                     "submittedAt": f"2020-0{i + 1}-02T03:04:05Z",
                     "shippingAddress": {"state": "NC", "zip": "01234"},
                     "products": [{"productId": "p", "quantity": 2, "soldPrice": 10.005}]})
    (landing / "a.json").write_text(json.dumps(docs[0]) + "\n")
    (landing / "b.json").write_text(json.dumps(docs[1]) + "\n" + json.dumps(docs[2]) + "\n")
    (landing / "c.json").write_text(json.dumps(docs[3])[:40] + "\n")
    target, checkpoint = str(tmp_path / "orders"), str(tmp_path / "ckpt")
    first = stream_orders_from_folder(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    assert first["batches"] == 3
    again = stream_orders_from_folder(spark, str(landing), target, checkpoint, max_files_per_trigger=1)
    assert again["batches"] == 0
    got = spark.read.parquet(target).drop(LOAD_ID)
    assert sorted(r.order_id for r in got.collect()) == ["o-0", "o-1", "o-2"]
    assert {r.shipping_address_zip for r in got.collect()} == {1234}
    batch = spark.createDataFrame(
        [("a.json", (landing / "a.json").read_text())], "file_name string, body string")
    expected = orders_from_documents(order_documents(batch), F.current_timestamp()).first()
    row = got.filter("order_id = 'o-0'").first()
    assert row.submitted_at == expected.submitted_at and row.submitted_yyyy_mm == "2020-01"


def test_intake_log_stays_exact_across_restarts_and_late_drops(spark, tmp_path):
    from quiltline.streaming.order_drops import load_order_drops, read_intake_log

    landing, paths = tmp_path / "landing", [str(tmp_path / p) for p in ("orders", "log", "ckpt")]

    def drop(day, name, *lines):
        # Made-up order lines for the test.
        (landing / f"drop_date={day}").mkdir(parents=True, exist_ok=True)
        (landing / f"drop_date={day}" / name).write_text("\n".join(lines) + "\n", newline="")

    order = '{"orderId": "%s", "submittedAt": "2020-03-0%dT10:00:00+09:00", "products": %s}'
    drop("2020-03-05", "a", order % ("a", 4, '[{"productId": "p"}, {}]'), "", " \t\r", order % ("b", 3, "null"))
    drop("2020-03-05", "b", '{"orderId": "c", "submittedAt"', '{"orderId": "d", "orderId": "d"}', '{"orderId": "e"} x')
    drop("2020-03-07", "a", "  ")
    assert load_order_drops(spark, str(landing), *paths, max_files_per_trigger=1)["batches"] == 3
    assert load_order_drops(spark, str(landing), *paths)["batches"] == 0
    first = {str(r[0]): r[1:4] for r in read_intake_log(spark, paths[1]).collect()}
    assert first == {"2020-03-05": (3, 2, 2), "2020-03-07": (0, 0, 0)}
    drop("2020-03-06", "a", order % ("f", 6, "[]"), order % ("f", 6, "[{}]"))
    drop("2020-03-05", "late", order % ("g", 2, "[{}]"))
    assert load_order_drops(spark, str(landing), *paths)["batches"] == 1
    log = {str(r.drop_date): r for r in read_intake_log(spark, paths[1]).collect()}
    assert log["2020-03-05"][1:4] == (4, 2, 3) and log["2020-03-06"][1:4] == (2, 0, 1)
    assert str(log["2020-03-05"].oldest_submitted_at) == "2020-03-02 01:00:00"
    orders = spark.read.parquet(paths[0])
    assert sorted(r.order_id for r in orders.collect()) == ["a", "b", "d", "f", "f", "g"]
