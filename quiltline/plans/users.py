"""User-table jobs: cleaning the raw export, merges from the change feed,
conditional updates and deletes, a synced copy, and the change history.

Inputs: ``shop_users`` (raw export) and ``user_changes`` (labelled change
feed in numbered batches). Jobs whose result is a table's next contents
write it; sequential batch application writes every version so each step
reads the previous one from storage and the lineage stays one step long.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.functions.columns import email_domain, micros_to_timestamp
from quiltline.operators import changes as ch
from quiltline.operators import history as hist
from quiltline.operators.cleaning import consolidate_by_key, dedupe_rows, fill_and_replace
from quiltline.schemas import HISTORY_COLUMNS, USERS_COLUMNS
from quiltline.session import new_run_dir, read_input, use_utc
from quiltline.sinks.tables import write_table

UTC = timezone.utc
VALUE_COLUMNS = ["user_first_touch_timestamp", "email", "updated"]
# Parameters of the maintenance jobs.
FEED_BATCHES = range(1, 21)
SYNC_BATCHES = range(1, 11)
UPSERT_BATCH = 1
NEW_COLUMN_BATCH = 2
HISTORY_BASE = datetime(2020, 8, 1, tzinfo=UTC)
AS_OF_VERSION = 10
RESTORE_VERSION = 5
COMPARED = (datetime(2020, 8, 5, 12, tzinfo=UTC), datetime(2020, 8, 15, 12, tzinfo=UTC))
PRUNE_NOW = datetime(2020, 8, 21, tzinfo=UTC)
PRUNE_RETAIN = timedelta(days=7)
LOWERCASE_RUN_TIME = datetime(2020, 9, 1, tzinfo=UTC)
EARLY_USER_CUTOFF = datetime(2020, 2, 1, tzinfo=UTC)
MISSING_EMAIL = "unknown@none.invalid"
RETIRED_EMAILS = {"crawler.ops@corp.example.com": "bot@none.invalid"}
# Largest change batch applied by broadcasting it to the target's tasks.
MAX_BROADCAST_CHANGES = 1_000_000
# Targets up to this many rows are simply shuffled against each batch.
SHUFFLE_TARGET_ROWS = 10_000_000


# ------------------------------------------------------------ operators

def clean_users_core(users: DataFrame) -> DataFrame:
    """Drop rows without a user id; one row per (user, first touch) with the
    largest non-null e-mail and update time of the group."""
    return consolidate_by_key(users, ["user_id", "user_first_touch_timestamp"], ["user_id"],
                              ["email", "updated"]).select(*USERS_COLUMNS)


def with_first_touch_fields(users: DataFrame) -> DataFrame:
    """First touch as a timestamp, its date and clock text, and the e-mail domain."""
    touch = micros_to_timestamp("user_first_touch_timestamp")
    return users.select(*USERS_COLUMNS,
                        touch.alias("first_touch"),
                        F.to_date(touch).alias("first_touch_date"),
                        F.date_format(touch, "HH:mm:ss.SSSSSS").alias("first_touch_time"),
                        email_domain("email").alias("email_domain"))


def check_key_unique(df: DataFrame, keys: list[str]) -> None:
    """Fail when a key occurs twice (checked before a write)."""
    dupes = df.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dupes:
        raise ValueError(f"key {keys} is not unique")


def feed_batch(changes: DataFrame, batch: int | None = None,
               ops: tuple[str, ...] | None = None) -> DataFrame:
    """Changes with a user id, one per (batch, user): the largest change_id."""
    rows = changes.filter(F.col("user_id").isNotNull())
    if batch is not None:
        rows = rows.filter(F.col("batch_no") == batch)
    if ops is not None:
        rows = rows.filter(F.col("op").isin(*ops))
    return ch.latest_per_key(rows, ["batch_no", "user_id"], "change_id")


def change_values() -> dict:
    """New values a labelled update or insert sets."""
    return {"user_first_touch_timestamp": ch.src("user_first_touch_timestamp"),
            "email": ch.src("email"), "updated": ch.src("changed_at")}


def apply_feed_batches(spark: SparkSession, target: DataFrame, changes: DataFrame,
                       batches, folder: str) -> DataFrame:
    """Apply change batches in order, writing each version's contents; the
    next batch reads the version just written.

    The feed is reduced (one change per batch and user) once and stored. When
    the target is large and the largest batch small enough to broadcast,
    every batch is applied without shuffling the target; a small target is
    cheaper to shuffle once per batch than to probe with extra jobs."""
    reduced_path = f"{folder}/feed"
    write_table(feed_batch(changes).filter(F.col("batch_no").isin(list(batches))), reduced_path,
                partition_by=["batch_no"])
    reduced = spark.read.parquet(reduced_path)
    largest = reduced.groupBy("batch_no").count().agg(F.max("count")).first()[0] or 0
    v0 = f"{folder}/v0000"
    write_table(target, v0)
    current = spark.read.parquet(v0).select(*USERS_COLUMNS)
    broadcast = (largest <= MAX_BROADCAST_CHANGES
                 and current.limit(SHUFFLE_TARGET_ROWS + 1).count() > SHUFFLE_TARGET_ROWS)
    for b in batches:
        batch = reduced.filter(F.col("batch_no") == b)
        nxt = ch.apply_labelled_changes(current, batch, "user_id", "op", change_values(),
                                        broadcast=broadcast)
        path = f"{folder}/v{b:04d}"
        write_table(nxt, path)
        current = spark.read.parquet(path).select(*USERS_COLUMNS)
    return current


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_input(spark, data_dir, "shop_users"), read_input(spark, data_dir, "user_changes")


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users history for versions 0 to 20, lazily."""
    users, changes = _inputs(spark, data_dir)
    clean = clean_users_core(users)
    initial = (clean.groupBy("user_id")
               .agg(F.max(F.struct(*VALUE_COLUMNS)).alias("_r"))
               .select("user_id", *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS]))
    reduced = feed_batch(changes).filter(F.col("batch_no").isin(list(FEED_BATCHES)))
    return hist.history_from_changes(
        initial, reduced, "user_id", VALUE_COLUMNS, HISTORY_BASE,
        {"user_first_touch_timestamp": F.col("user_first_touch_timestamp"),
         "email": F.col("email"), "updated": F.col("changed_at")})


def _written_history(spark: SparkSession, data_dir: str, label: str) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, label)
    path = f"{run}/users_history"
    write_table(history_table(spark, data_dir), path, partition_by=["_version"])
    return path, spark.read.parquet(path).select(*HISTORY_COLUMNS)


# ------------------------------------------------------------------ jobs

def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users with first-touch time, date, clock text and e-mail domain;
    the key is checked unique before the table is written."""
    users, _ = _inputs(spark, data_dir)
    clean = with_first_touch_fields(clean_users_core(users))
    check_key_unique(clean, ["user_id", "user_first_touch_timestamp"])
    path = f"{new_run_dir(spark, 'clean-users')}/users"
    write_table(clean, path)
    return spark.read.parquet(path).select(*clean.columns)


def users_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows of the raw export removed."""
    users, _ = _inputs(spark, data_dir)
    return dedupe_rows(users.select(*USERS_COLUMNS))


def email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per lower-cased e-mail domain."""
    users, _ = _inputs(spark, data_dir)
    rows = users.filter(F.col("user_id").isNotNull() & F.col("email").isNotNull())
    return (rows.groupBy(F.lower(email_domain("email")).alias("domain"))
            .agg(F.count_distinct("user_id").alias("users")))


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids with more than one distinct non-null e-mail in the raw export."""
    users, _ = _inputs(spark, data_dir)
    pairs = (users.filter(F.col("user_id").isNotNull() & F.col("email").isNotNull())
             .select("user_id", "email").distinct())
    return (pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("emails"))
            .filter(F.col("emails") > 1))


def fill_missing_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty rows dropped, missing e-mails filled, retired addresses mapped."""
    users, _ = _inputs(spark, data_dir)
    return fill_and_replace(users.select(*USERS_COLUMNS), {"email": MISSING_EMAIL},
                            RETIRED_EMAILS, ["email"])


def merge_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-1 inserts and updates merged into clean users: missing e-mails of
    existing users filled, unseen users inserted."""
    users, changes = _inputs(spark, data_dir)
    source = feed_batch(changes, UPSERT_BATCH, ("insert", "update")).drop("batch_no")
    fill = F.col("email").isNull() & ch.src("email").isNotNull()
    merged = ch.merge_upsert(
        clean_users_core(users), source, ["user_id"], fill,
        {"email": ch.src("email"), "updated": ch.src("changed_at")},
        {"user_id": ch.src("user_id"),
         "user_first_touch_timestamp": ch.src("user_first_touch_timestamp"),
         "email": ch.src("email"), "updated": ch.src("changed_at")})
    path = f"{new_run_dir(spark, 'merge-upsert')}/users"
    write_table(merged, path)
    return spark.read.parquet(path).select(*USERS_COLUMNS)


def merge_insert_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of the feed's inserts whose user id is new."""
    users, changes = _inputs(spark, data_dir)
    source = changes.filter(F.col("user_id").isNotNull() & (F.col("op") == "insert"))
    return ch.merge_insert_only(
        clean_users_core(users), source, ["user_id"],
        {"user_id": F.col("user_id"),
         "user_first_touch_timestamp": F.col("user_first_touch_timestamp"),
         "email": F.col("email"), "updated": F.col("changed_at")})


def apply_user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users after change batches 1 to 20, applied in order."""
    users, changes = _inputs(spark, data_dir)
    folder = f"{new_run_dir(spark, 'change-feed')}/users"
    return apply_feed_batches(spark, clean_users_core(users), changes, FEED_BATCHES, folder)


def merge_users_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of batch-2 changes carrying ``batch_no``, which the target gains."""
    users, changes = _inputs(spark, data_dir)
    source = (feed_batch(changes, NEW_COLUMN_BATCH, ("insert", "update"))
              .select("user_id", "user_first_touch_timestamp", "email",
                      F.col("changed_at").alias("updated"), "batch_no"))
    return ch.merge_evolve_schema(clean_users_core(users), source, "user_id")


def lowercase_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails holding capitals lower-cased, with the change time stamped."""
    users, _ = _inputs(spark, data_dir)
    email = F.col("email")
    return ch.update_where(clean_users_core(users), email != F.lower(email),
                           {"email": F.lower(email),
                            "updated": F.lit(LOWERCASE_RUN_TIME).cast("timestamp")})


def delete_early_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users first seen before February 2020 removed."""
    users, _ = _inputs(spark, data_dir)
    cutoff_micros = int(EARLY_USER_CUTOFF.timestamp()) * 1_000_000
    return ch.delete_where(clean_users_core(users),
                           F.col("user_first_touch_timestamp") < F.lit(cutoff_micros))


def copy_and_sync_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent copy of clean users, synced again after batches 1 to 10
    changed the source; the second sync rewrites only changed buckets."""
    from quiltline.operators.layout import sync_copy
    users, changes = _inputs(spark, data_dir)
    run = new_run_dir(spark, "copy-sync")
    source_v0 = f"{run}/source_v0"
    write_table(clean_users_core(users), source_v0)
    source = spark.read.parquet(source_v0).select(*USERS_COLUMNS)
    copy = f"{run}/copy"
    sync_copy(spark, source, copy, "user_id")
    changed = apply_feed_batches(spark, source, changes, SYNC_BATCHES, f"{run}/source")
    sync_copy(spark, changed, copy, "user_id")
    return spark.read.parquet(copy).select(*USERS_COLUMNS)


def users_changes_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id of the export or the feed, with presence and change counts."""
    users, changes = _inputs(spark, data_dir)
    left = (users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
            .withColumn("_in_users", F.lit(True)))
    right = (changes.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("changes"),
                  F.count_if(F.col("op") == "delete").alias("deletes"),
                  F.count_if(F.col("op") == "insert").alias("_inserts")))
    j = left.join(right, "user_id", "full")
    in_users = F.coalesce("_in_users", F.lit(False))
    n = F.coalesce("changes", F.lit(0)).cast("bigint")
    return j.select("user_id", in_users.alias("in_users"), n.alias("changes"),
                    F.coalesce("deletes", F.lit(0)).cast("bigint").alias("deletes"),
                    (~in_users & (n > 0) & (F.coalesce("_inserts", F.lit(0)) == 0))
                    .alias("unknown_update"))


def history_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users change history, versions 0 to 20. Each version's change rows
    land in their own ``_version`` partition of the history table, all
    versions computed in one pass; later versions (a restore) are appended
    as new partitions."""
    use_utc(spark)
    return _written_history(spark, data_dir, "history")[1]


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table as of version 10, rebuilt from the history."""
    use_utc(spark)
    history = history_table(spark, data_dir)
    return hist.as_of(history, "user_id", VALUE_COLUMNS, version=AS_OF_VERSION)


def users_changed_between(spark: SparkSession, data_dir: str, first: datetime = COMPARED[0],
                          second: datetime = COMPARED[1]) -> DataFrame:
    """Users who were added, removed or changed between two moments, with their
    e-mail at each."""
    use_utc(spark)
    rows = hist.changed_between(history_table(spark, data_dir), "user_id", VALUE_COLUMNS, first, second)
    return rows.select("user_id", "change", F.col("before.email").alias("email_before"),
                       F.col("after.email").alias("email_after"))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: time, inserted, updated, deleted and rows afterwards."""
    use_utc(spark)
    return hist.summary(history_table(spark, data_dir), spark,
                        range(0, FEED_BATCHES.stop), HISTORY_BASE)


def history_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to version 5 by appending version 21; returns its rows."""
    use_utc(spark)
    path, history = _written_history(spark, data_dir, "history-restore")
    new_version = FEED_BATCHES.stop
    rows = hist.restore_rows(history, "user_id", VALUE_COLUMNS, RESTORE_VERSION, new_version,
                             hist.version_time(HISTORY_BASE, new_version))
    staged = f"{path}_v{new_version}"
    write_table(rows, staged)
    staged_rows = spark.read.parquet(staged).select(*HISTORY_COLUMNS)
    write_table(staged_rows, path, mode="append", partition_by=["_version"])
    return (spark.read.parquet(path).filter(F.col("_version") == new_version)
            .select(*HISTORY_COLUMNS))


def history_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows left after pruning what was superseded before the cutoff.
    A dry run first counts the rows the prune drops; the pruned history is
    written next to the full one and returned."""
    use_utc(spark)
    path, history = _written_history(spark, data_dir, "history-prune")
    _, dropping = hist.prune(history, "user_id", PRUNE_NOW, PRUNE_RETAIN, dry_run=True)
    kept, _ = hist.prune(history, "user_id", PRUNE_NOW, PRUNE_RETAIN)
    pruned = f"{path}_pruned"
    write_table(kept.select(*HISTORY_COLUMNS), pruned, partition_by=["_version"])
    result = spark.read.parquet(pruned).select(*HISTORY_COLUMNS)
    if history.count() - result.count() != dropping:
        raise RuntimeError("the prune dropped a different number of rows than its dry run")
    return result


# ------------------------------------------------- reference SQL (DuckDB)

CLEAN_USERS_CTE_SQL = """
WITH clean AS (
  SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
  FROM shop_users WHERE user_id IS NOT NULL GROUP BY 1, 2
)"""

_LATEST_CHANGE = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_no, user_id ORDER BY change_id DESC) AS rn
    FROM user_changes WHERE user_id IS NOT NULL AND {where}) WHERE rn = 1"""

CLEAN_USERS_SQL = CLEAN_USERS_CTE_SQL + """
SELECT user_id, user_first_touch_timestamp, email, updated,
       make_timestamp(user_first_touch_timestamp) AS first_touch,
       CAST(make_timestamp(user_first_touch_timestamp) AS DATE) AS first_touch_date,
       strftime(make_timestamp(user_first_touch_timestamp), '%H:%M:%S.%f') AS first_touch_time,
       CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '^.*@(.*)$', 1) END AS email_domain
FROM clean
"""

USERS_DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, user_first_touch_timestamp, email, updated FROM shop_users"

EMAIL_DOMAINS_SQL = """
SELECT lower(CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '^.*@(.*)$', 1) END) AS domain,
       count(DISTINCT user_id) AS users
FROM shop_users WHERE user_id IS NOT NULL AND email IS NOT NULL GROUP BY 1
"""

CHECK_DEPENDENCY_SQL = """
SELECT user_id, count(DISTINCT email) AS emails FROM shop_users
WHERE user_id IS NOT NULL AND email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) > 1
"""

FILL_MISSING_EMAILS_SQL = """
SELECT user_id, user_first_touch_timestamp,
       CASE WHEN email IS NULL THEN 'unknown@none.invalid'
            WHEN email = 'crawler.ops@corp.example.com' THEN 'bot@none.invalid' ELSE email END AS email,
       updated
FROM shop_users
WHERE NOT (user_id IS NULL AND user_first_touch_timestamp IS NULL AND email IS NULL AND updated IS NULL)
"""

MERGE_UPSERT_USERS_SQL = CLEAN_USERS_CTE_SQL + ", src AS (" + _LATEST_CHANGE.format(
    where="batch_no = 1 AND op IN ('insert', 'update')") + """)
SELECT c.user_id, c.user_first_touch_timestamp,
       CASE WHEN s.user_id IS NOT NULL AND c.email IS NULL AND s.email IS NOT NULL
            THEN s.email ELSE c.email END AS email,
       CASE WHEN s.user_id IS NOT NULL AND c.email IS NULL AND s.email IS NOT NULL
            THEN s.changed_at ELSE c.updated END AS updated
FROM clean c LEFT JOIN src s ON c.user_id = s.user_id
UNION ALL
SELECT s.user_id, s.user_first_touch_timestamp, s.email, s.changed_at FROM src s
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = s.user_id)
"""

MERGE_INSERT_NEW_USERS_SQL = CLEAN_USERS_CTE_SQL + """
SELECT * FROM clean
UNION ALL
SELECT s.user_id, s.user_first_touch_timestamp, s.email, s.changed_at FROM user_changes s
WHERE s.op = 'insert' AND s.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = s.user_id)
"""

MERGE_USERS_NEW_COLUMN_SQL = CLEAN_USERS_CTE_SQL + ", src AS (" + _LATEST_CHANGE.format(
    where="batch_no = 2 AND op IN ('insert', 'update')") + """)
SELECT CASE WHEN s.user_id IS NOT NULL THEN s.user_id ELSE c.user_id END AS user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.user_first_touch_timestamp
            ELSE c.user_first_touch_timestamp END AS user_first_touch_timestamp,
       CASE WHEN s.user_id IS NOT NULL THEN s.email ELSE c.email END AS email,
       CASE WHEN s.user_id IS NOT NULL THEN s.changed_at ELSE c.updated END AS updated,
       s.batch_no AS batch_no
FROM clean c FULL OUTER JOIN src s ON c.user_id = s.user_id
"""

LOWERCASE_EMAILS_SQL = CLEAN_USERS_CTE_SQL + """
SELECT user_id, user_first_touch_timestamp,
       CASE WHEN email <> lower(email) THEN lower(email) ELSE email END AS email,
       CASE WHEN email <> lower(email) THEN TIMESTAMPTZ '2020-09-01 00:00:00+00' ELSE updated END AS updated
FROM clean
"""

DELETE_EARLY_USERS_SQL = CLEAN_USERS_CTE_SQL + """
SELECT * FROM clean WHERE NOT coalesce(user_first_touch_timestamp < 1580515200000000, false)
"""

USERS_CHANGES_FULL_JOIN_SQL = """
WITH l AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
r AS (SELECT user_id, count(*) AS changes, count(*) FILTER (WHERE op = 'delete') AS deletes,
             count(*) FILTER (WHERE op = 'insert') AS inserts
      FROM user_changes WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(l.user_id, r.user_id) AS user_id, l.user_id IS NOT NULL AS in_users,
       coalesce(r.changes, 0) AS changes, coalesce(r.deletes, 0) AS deletes,
       l.user_id IS NULL AND coalesce(r.changes, 0) > 0 AND coalesce(r.inserts, 0) = 0 AS unknown_update
FROM l FULL OUTER JOIN r ON l.user_id = r.user_id
"""
