"""Clickstream jobs over ``web_events`` and the ``event_envelopes`` feed.

Aggregations over events meet one hot user (a crawler holding a large share
of the rows). Every per-user measure is computed with partial (map-side)
aggregation or distinct-set aggregation, so the hot user's rows are combined
inside each task before the shuffle instead of being gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.functions.columns import micros_to_timestamp
from quiltline.operators import layout
from quiltline.operators.periods import visits
from quiltline.schemas import DECODED_EVENT_COLUMNS
from quiltline.session import new_run_dir, read_input, table_path, use_utc
from quiltline.sinks.tables import write_table
from quiltline.sources import envelopes as env
from quiltline.streaming import event_feed

SAMPLE_SEED = 42
FUNNEL_STEPS = ("cart", "checkout", "purchase")
SUMMARY_COLUMNS = {
    "event_timestamp": "event_timestamp",
    "event_previous_timestamp": "event_previous_timestamp",
    "user_first_touch_timestamp": "user_first_touch_timestamp",
    "purchase_revenue_in_usd": "ecommerce.purchase_revenue_in_usd",
}
WEB_EVENT_COLUMNS = ("user_id", "device", "event_name", "event_previous_timestamp",
                     "event_timestamp", "geo", "ecommerce", "items", "traffic_source",
                     "user_first_touch_timestamp")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "web_events")


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "event_envelopes")


def events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo and ecommerce fields promoted to columns, event time typed."""
    e = _events(spark, data_dir)
    return e.select("user_id", "event_name",
                    micros_to_timestamp("event_timestamp").alias("event_time"),
                    F.col("geo.city").alias("city"), F.col("geo.state").alias("state"),
                    F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
                    F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
                    F.col("ecommerce.unique_items").alias("unique_items"),
                    F.when(F.col("items").isNotNull(), F.size("items")).alias("item_count"))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event name and visitor state."""
    e = _events(spark, data_dir)
    return (e.groupBy("event_name", F.col("geo.state").alias("state"))
            .agg(F.count(F.lit(1)).alias("events")))


def event_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per UTC day and hour."""
    e = _events(spark, data_dir)
    ts = micros_to_timestamp("event_timestamp")
    hourly = (e.select("user_id", ts.alias("_ts"))
              .groupBy(F.to_date("_ts").alias("event_date"), F.hour("_ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))
    return hourly.select("event_date", "hour",
                         F.date_format("event_date", "EEEE").alias("day_name"),
                         F.date_format("event_date", "MMMM").alias("month_name"),
                         "events", "users")


def event_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and revenue statistics per traffic source."""
    e = _events(spark, data_dir).filter(F.col("event_name") == "purchase")
    rev = F.col("ecommerce.purchase_revenue_in_usd")
    return e.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(rev).alias("total_revenue"),
        F.avg(rev).alias("avg_revenue"), F.min(rev).alias("min_revenue"),
        F.max(rev).alias("max_revenue"))


def event_sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform random number per event, for sampling and bucketing."""
    e = _events(spark, data_dir)
    return e.select("user_id", "event_timestamp", F.rand(SAMPLE_SEED).alias("r"))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the
    numeric event columns, in one scan."""
    e = _events(spark, data_dir)
    aggs = []
    for name, path in SUMMARY_COLUMNS.items():
        v = F.col(path).cast("double")
        aggs += [F.count(v).alias(f"{name}__count"), F.avg(v).alias(f"{name}__mean"),
                 F.stddev_samp(v).alias(f"{name}__stddev"), F.min(v).alias(f"{name}__min"),
                 F.max(v).alias(f"{name}__max")]
    parts = []
    for name in SUMMARY_COLUMNS:
        parts += [f"'{name}'"] + [f"`{name}__{m}`" for m in ("count", "mean", "stddev", "min", "max")]
    return e.agg(*aggs).selectExpr(
        f"stack({len(SUMMARY_COLUMNS)}, {', '.join(parts)}) AS (column_name, count, mean, stddev, min, max)")


def mac_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """macOS events, earliest first."""
    e = _events(spark, data_dir).filter(F.col("device") == "macOS")
    return (e.select("user_id", "event_timestamp")
            .orderBy("event_timestamp", "user_id")
            .select("user_id", micros_to_timestamp("event_timestamp").alias("event_timestamp")))


def approx_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users (HyperLogLog++, 5% relative error) and exact
    event counts per traffic source."""
    e = _events(spark, data_dir)
    return e.groupBy("traffic_source").agg(
        F.approx_count_distinct("user_id", 0.05).alias("approx_users"),
        F.count(F.lit(1)).alias("events"))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per traffic source who reached cart, checkout and
    purchase. Users are first collapsed per (source, user), then counted."""
    e = _events(spark, data_dir)
    flags = [F.max(F.when(F.col("event_name") == step, 1).otherwise(0)).alias(step)
             for step in FUNNEL_STEPS]
    per_user = e.groupBy("traffic_source", "user_id").agg(*flags)
    return per_user.groupBy("traffic_source").agg(
        *[F.sum(F.when(F.col("user_id").isNotNull(), F.col(step)).otherwise(0))
          .cast("bigint").alias(f"{step}_users") for step in FUNNEL_STEPS])


def revenue_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of purchase revenue and its correlation with item quantity."""
    e = _events(spark, data_dir)
    rev = F.col("ecommerce.purchase_revenue_in_usd")
    qty = F.col("ecommerce.total_item_quantity").cast("double")
    rows = e.filter((F.col("event_name") == "purchase") & rev.isNotNull() & qty.isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(rev).alias("stddev_samp"),
                    F.var_pop(rev).alias("var_pop"), F.corr(qty, rev).alias("corr"))


def user_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sorted distinct event names and sorted distinct carted item ids.

    Both are distinct-set aggregates (bounded by the event vocabulary and the
    catalogue), merged partially inside each task."""
    e = _events(spark, data_dir)
    names = e.groupBy("user_id").agg(F.sort_array(F.collect_set("event_name")).alias("event_history"))
    items = (e.select("user_id", F.explode("items.item_id").alias("item_id"))
             .groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("cart_history")))
    return (names.join(items, "user_id", "left")
            .select("user_id", "event_history",
                    F.coalesce("cart_history", F.array().cast("array<string>")).alias("cart_history")))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the clickstream's users, with length, entry source and purchases.
    A visit ends with a pause of more than 30 minutes; repeated rows count once."""
    return visits(_events(spark, data_dir).distinct())


VISITOR_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER w <= 1800000000 THEN 0 ELSE 1 END AS starts
  FROM (SELECT DISTINCT * FROM web_events) WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_timestamp
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM marked
), placed AS (
  SELECT *, min(event_timestamp) OVER (PARTITION BY user_id, visit) AS first_at FROM numbered
)
SELECT user_id, make_timestamp(min(event_timestamp)) AS session_start,
       make_timestamp(max(event_timestamp)) AS session_end, count(*) AS events,
       min(traffic_source) FILTER (event_timestamp = first_at) AS traffic_source,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       sum(ecommerce.purchase_revenue_in_usd) FILTER (event_name = 'purchase') AS revenue
FROM placed GROUP BY user_id, visit
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that users with an e-mail put in their cart but never bought.

    Carted and bought items of a user meet in one set per user and item, so a
    busy user's events are reduced to distinct items before the shuffle. Web-shop
    purchases are matched through every e-mail of the user."""
    emails = (read_input(spark, data_dir, "shop_users").filter("user_id IS NOT NULL AND email IS NOT NULL")
              .select("user_id", F.lower("email").alias("email")).distinct())
    carted = F.col("event_name").isin("add_item", "cart", "checkout")
    seen = (_events(spark, data_dir).filter(carted | (F.col("event_name") == "purchase"))
            .select("user_id", F.explode("items.item_id").alias("item_id"), carted.alias("carted"))
            .groupBy("user_id", "item_id").agg(F.bool_or("carted").alias("carted"), F.bool_or(~F.col("carted")).alias("bought")))
    sold = (read_input(spark, data_dir, "web_purchases")
            .select(F.lower("email").alias("email"), F.explode("items.item_id").alias("item_id")).distinct()
            .join(emails, "email").select("user_id", "item_id", F.lit(False).alias("carted"), F.lit(True).alias("bought")))
    left = (seen.unionByName(sold).filter("item_id IS NOT NULL").groupBy("user_id", "item_id")
            .agg(F.bool_or("carted").alias("carted"), F.bool_or("bought").alias("bought"))
            .filter("carted AND NOT bought")
            .groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (left.join(emails.groupBy("user_id").agg(F.min("email").alias("email")), "user_id")
            .select("user_id", "email", "item_ids"))


ABANDONED_CARTS_SQL = """
WITH emails AS (
  SELECT DISTINCT user_id, lower(email) AS email FROM shop_users WHERE user_id IS NOT NULL AND email IS NOT NULL
), seen AS (
  SELECT user_id, event_name, unnest(items).item_id AS item_id FROM web_events
  WHERE event_name IN ('add_item', 'cart', 'checkout', 'purchase')
), bought AS (
  SELECT user_id, item_id FROM seen WHERE event_name = 'purchase'
  UNION ALL
  SELECT e.user_id, p.item_id FROM (SELECT lower(email) AS email, unnest(items).item_id AS item_id FROM web_purchases) p
  JOIN emails e ON e.email = p.email
), unbought AS (
  SELECT DISTINCT user_id, item_id FROM seen s
  WHERE event_name <> 'purchase' AND item_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = s.user_id AND b.item_id = s.item_id)
)
SELECT user_id, (SELECT min(email) FROM emails e WHERE e.user_id = u.user_id) AS email,
       list(item_id ORDER BY item_id) AS item_ids
FROM unbought u WHERE user_id IN (SELECT user_id FROM emails) GROUP BY user_id
"""


def decode_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes decoded into flat, typed events; undecodable values are
    quarantined with their coordinates."""
    envs = _envelopes(spark, data_dir)
    run = new_run_dir(spark, "decode-envelopes")
    write_table(env.undecodable(envs), f"{run}/quarantine")
    return env.decode(envs)


def dedupe_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events, one per (topic, partition, offset)."""
    return env.decode(env.distinct_records(_envelopes(spark, data_dir)))


def purchase_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events read field by field from envelope JSON, by key and offset."""
    rows = env.purchase_fields(_envelopes(spark, data_dir))
    return rows.orderBy(F.asc_nulls_first("key"), "offset")


def union_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web events and decoded feed events in one table, by column name."""
    web = _events(spark, data_dir).select(
        F.lit("web").alias("source"), "user_id", "event_name", "event_timestamp", "device",
        "traffic_source", F.col("geo.state").alias("state"))
    feed = env.decode(_envelopes(spark, data_dir)).select(
        F.lit("feed").alias("source"), "user_id", "event_name", "event_timestamp", "device",
        "traffic_source", F.col("geo_state").alias("state"))
    return web.unionByName(feed)


def load_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the envelope feed into an events table: a
    checkpointed stream over the feed's files decodes each file once; a
    restart with no new files adds nothing."""
    use_utc(spark)
    run = new_run_dir(spark, "event-feed")
    target, checkpoint = f"{run}/events", f"{run}/checkpoint"

    def load() -> dict:
        return event_feed.load_feed(spark, table_path(data_dir, "event_envelopes"), target,
                                    checkpoint)

    load()
    if load()["batches"]:
        raise RuntimeError("restarted feed load re-read files it had processed")
    return spark.read.parquet(target).select(*DECODED_EVENT_COLUMNS)


def stream_dedupe_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The redelivery dedupe run as a stream over the feed's files: keyed
    state keeps every (topic, partition, offset) seen, so the loaded table is
    the same whatever order files and copies arrive in; a restart adds
    nothing."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-dedupe")
    target, checkpoint = f"{run}/events", f"{run}/checkpoint"
    feed_table = table_path(data_dir, "event_envelopes")
    event_feed.load_distinct_feed(spark, feed_table, target, checkpoint)
    if event_feed.load_distinct_feed(spark, feed_table, target, checkpoint)["batches"]:
        raise RuntimeError("restarted dedupe stream re-read files it had processed")
    return spark.read.parquet(target).select(*DECODED_EVENT_COLUMNS)


def cluster_events(spark: SparkSession, data_dir: str,
                   target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the events in Z-order of user and event time; returns the
    rewritten table read back."""
    e = _events(spark, data_dir)
    run = new_run_dir(spark, "cluster-events")
    size = layout.input_bytes(e)
    layout.cluster(e, f"{run}/events", "user_id", "event_timestamp", size, target_bytes)
    return spark.read.parquet(f"{run}/events").select(*WEB_EVENT_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB)

EVENTS_FLATTEN_SQL = """
SELECT user_id, event_name, make_timestamp(event_timestamp) AS event_time,
       geo.city AS city, geo.state AS state,
       ecommerce.purchase_revenue_in_usd AS purchase_revenue_in_usd,
       ecommerce.total_item_quantity AS total_item_quantity,
       ecommerce.unique_items AS unique_items, CAST(len(items) AS INTEGER) AS item_count
FROM web_events
"""

EVENT_COUNTS_SQL = "SELECT event_name, geo.state AS state, count(*) AS events FROM web_events GROUP BY 1, 2"

EVENT_DAY_HOUR_SQL = """
SELECT CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS hour,
       dayname(ts) AS day_name, monthname(ts) AS month_name,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT user_id, make_timestamp(event_timestamp) AS ts FROM web_events)
GROUP BY 1, 2, 3, 4
"""

EVENT_REVENUE_BY_SOURCE_SQL = """
SELECT traffic_source, count(*) AS purchases, sum(r) AS total_revenue, avg(r) AS avg_revenue,
       min(r) AS min_revenue, max(r) AS max_revenue
FROM (SELECT traffic_source, ecommerce.purchase_revenue_in_usd AS r FROM web_events
      WHERE event_name = 'purchase')
GROUP BY 1
"""

EVENT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT CAST({path} AS DOUBLE) AS x FROM web_events)"
    for name, path in SUMMARY_COLUMNS.items())

MAC_EVENTS_SQL = """
SELECT user_id, make_timestamp(event_timestamp) AS event_timestamp FROM web_events
WHERE device = 'macOS' ORDER BY web_events.event_timestamp, user_id
"""

CHECKOUT_FUNNEL_SQL = """
SELECT traffic_source,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'cart') AS cart_users,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'checkout') AS checkout_users,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase') AS purchase_users
FROM web_events GROUP BY 1
"""

REVENUE_STATISTICS_SQL = """
SELECT count(*) AS n, stddev_samp(r) AS stddev_samp, var_pop(r) AS var_pop, corr(q, r) AS corr
FROM (SELECT ecommerce.purchase_revenue_in_usd AS r,
             CAST(ecommerce.total_item_quantity AS DOUBLE) AS q
      FROM web_events WHERE event_name = 'purchase')
WHERE r IS NOT NULL AND q IS NOT NULL
"""

USER_EVENT_HISTORY_SQL = """
WITH n AS (SELECT user_id, list_sort(list_distinct(list(event_name))) AS event_history
           FROM web_events GROUP BY 1),
i AS (SELECT user_id, list_sort(list_distinct(list(it.item_id))) AS cart_history
      FROM (SELECT user_id, unnest(items) AS it FROM web_events) GROUP BY 1)
SELECT n.user_id, n.event_history, coalesce(i.cart_history, []::VARCHAR[]) AS cart_history
FROM n LEFT JOIN i ON n.user_id = i.user_id
"""

_ITEMS_TYPE = ('[{"coupon":"VARCHAR","item_id":"VARCHAR","item_name":"VARCHAR",'
               '"item_revenue_in_usd":"DOUBLE","price_in_usd":"DOUBLE","quantity":"BIGINT"}]')

DECODE_EVENT_ENVELOPES_SQL = f"""
SELECT topic, "partition", "offset", make_timestamp("timestamp" * 1000) AS broker_time,
       decode(key) AS key, txt->>'$.user_id' AS user_id, txt->>'$.device' AS device,
       txt->>'$.event_name' AS event_name,
       TRY_CAST(txt->>'$.event_timestamp' AS BIGINT) AS event_timestamp,
       TRY_CAST(txt->>'$.event_previous_timestamp' AS BIGINT) AS event_previous_timestamp,
       txt->>'$.traffic_source' AS traffic_source,
       txt->>'$.geo.city' AS geo_city, txt->>'$.geo.state' AS geo_state,
       TRY_CAST(txt->>'$.ecommerce.purchase_revenue_in_usd' AS DOUBLE) AS purchase_revenue_in_usd,
       TRY_CAST(txt->>'$.ecommerce.total_item_quantity' AS BIGINT) AS total_item_quantity,
       TRY_CAST(txt->>'$.ecommerce.unique_items' AS BIGINT) AS unique_items,
       from_json(json_extract(txt, '$.items'), '{_ITEMS_TYPE}') AS items,
       TRY_CAST(txt->>'$.user_first_touch_timestamp' AS BIGINT) AS user_first_touch_timestamp
FROM (SELECT *, decode(value) AS txt FROM event_envelopes)
WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
"""

DEDUPE_EVENT_RECORDS_SQL = ("SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM ("
                            + DECODE_EVENT_ENVELOPES_SQL + ")")

LOAD_EVENT_FEED_SQL = DECODE_EVENT_ENVELOPES_SQL

STREAM_DEDUPE_EVENT_RECORDS_SQL = DEDUPE_EVENT_RECORDS_SQL

PURCHASE_ENVELOPES_SQL = """
SELECT decode(key) AS key, "offset", txt->>'$.user_id' AS user_id,
       TRY_CAST(txt->>'$.ecommerce.purchase_revenue_in_usd' AS DOUBLE) AS revenue
FROM (SELECT *, decode(value) AS txt FROM event_envelopes)
WHERE json_valid(txt) AND json_type(txt) = 'OBJECT' AND txt->>'$.event_name' = 'purchase'
ORDER BY key ASC NULLS FIRST, "offset"
"""

UNION_EVENT_SOURCES_SQL = f"""
SELECT 'web' AS source, user_id, event_name, event_timestamp, device, traffic_source,
       geo.state AS state FROM web_events
UNION ALL
SELECT 'feed', user_id, event_name, event_timestamp, device, traffic_source, geo_state
FROM ({DECODE_EVENT_ENVELOPES_SQL})
"""

CLUSTER_EVENTS_SQL = "SELECT * FROM web_events"
