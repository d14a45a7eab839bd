"""Change history of a keyed table, kept as plain data.

A history table holds the business columns plus ``_version``,
``_changed_at`` and ``_op`` (insert, update, delete): version 0 lists the
initial rows as inserts, and each later version lists the rows one change
batch inserted, altered (new values) or removed (last values). Replaying the
history up to a version reproduces that version's table.

Building the history does not replay batches one after another over the
whole table. Per key, a row's existence after a batch depends only on the
last insert or delete label so far, and its values only on the last change
that took effect; both are carried forward with window functions over the
key's own changes. All versions come out of one shuffle by key, and a key's
window holds one row per batch that touched it.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiltline.functions.columns import null_safe_differs

MIN_RETENTION = timedelta(days=7)


def version_time(base: datetime, version: int) -> datetime:
    return base + timedelta(days=version)


def _values(cols: list[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in cols])


def history_from_changes(initial: DataFrame, changes: DataFrame, key: str,
                         value_cols: list[str], base_time: datetime,
                         set_values: dict[str, Column], op_col: str = "op",
                         batch_col: str = "batch_no") -> DataFrame:
    """History rows for version 0 (``initial``, one row per key) and every
    change batch in ``changes`` (one row per batch and key, labelled insert,
    update or delete). ``set_values`` gives each value column's new value on
    an effective insert or update, as expressions over ``changes``.
    """
    cols = [key, *value_cols]
    v0 = initial.select(key, F.lit(True).alias("_v0_exists"),
                        _values(value_cols).alias("_v0_vals"))
    ch = (changes.select(key, F.col(batch_col).cast("int").alias("_version"),
                         F.col(op_col).alias("_label"),
                         F.struct(*[set_values[c].alias(c) for c in value_cols]).alias("_new"))
          .join(v0, key, "left")
          .withColumn("_v0_exists", F.coalesce("_v0_exists", F.lit(False))))

    upto = Window.partitionBy(key).orderBy("_version").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy(key).orderBy("_version")
    toggle = (F.when(F.col("_label") == "insert", F.lit(True))
              .when(F.col("_label") == "delete", F.lit(False)))
    ch = ch.withColumn("_exists_after",
                       F.coalesce(F.last(toggle, ignorenulls=True).over(upto), F.col("_v0_exists")))
    ch = ch.withColumn("_exists_before",
                       F.coalesce(F.lag("_exists_after").over(ordered), F.col("_v0_exists")))
    sets = (((F.col("_label") == "update") & F.col("_exists_before"))
            | ((F.col("_label") == "insert") & ~F.col("_exists_before")))
    ch = ch.withColumn("_sets", sets)
    ch = ch.withColumn("_vals_after",
                       F.coalesce(F.last(F.when(F.col("_sets"), F.col("_new")), ignorenulls=True)
                                  .over(upto), F.col("_v0_vals")))
    ch = ch.withColumn("_vals_before",
                       F.coalesce(F.lag("_vals_after").over(ordered), F.col("_v0_vals")))

    before = [F.col(f"_vals_before.{c}") for c in value_cols]
    after = [F.col(f"_new.{c}") for c in value_cols]
    op = (F.when(F.col("_sets") & (F.col("_label") == "insert"), F.lit("insert"))
          .when(F.col("_sets") & null_safe_differs(before, after), F.lit("update"))
          .when((F.col("_label") == "delete") & F.col("_exists_before"), F.lit("delete")))
    vals = F.when(op == "delete", F.col("_vals_before")).otherwise(F.col("_new"))
    changed = (ch.withColumn("_op", op).filter(F.col("_op").isNotNull())
               .select(key, vals.alias("_v"), "_version", "_op"))

    t0 = F.lit(base_time).cast("timestamp")
    first = initial.select(*cols, F.lit(0).alias("_version"), t0.alias("_changed_at"),
                           F.lit("insert").alias("_op"))
    later = changed.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols], "_version",
                           F.timestamp_add("DAY", F.col("_version"), t0).alias("_changed_at"),
                           "_op")
    return first.unionByName(later)


def whole_from(history: DataFrame) -> tuple[int, datetime | None]:
    """The first version that a history can still rebuild, and its time. A prune
    keeps them with the table, in the stored schema of ``_changed_at``."""
    kept = history.schema["_changed_at"].metadata.get("whole_from")
    return (kept[0], datetime.fromtimestamp(kept[1], timezone.utc)) if kept else (0, None)


def _refuse_pruned(history: DataFrame, *moments: datetime) -> None:
    since = whole_from(history)[1]
    for moment in moments:
        if since and moment < since:
            raise ValueError(f"{moment} is older than the retained history, which starts at {since}")


def as_of(history: DataFrame, key: str, value_cols: list[str], version: int | None = None,
          at: datetime | None = None) -> DataFrame:
    """The table as of ``version`` (or as of time ``at``: after the last changes
    made at or before it). What a prune has dropped is refused."""
    if at is not None:
        _refuse_pruned(history, at)
        known = history.filter(F.col("_changed_at") <= F.lit(at))
    elif version < whole_from(history)[0]:
        raise ValueError(f"version {version} is older than the retained history")
    else:
        known = history.filter(F.col("_version") <= version)
    latest = known.groupBy(key).agg(F.max_by(F.struct(*value_cols, "_op"), "_version").alias("_r"))
    return (latest.filter(F.col("_r._op") != "delete")
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in value_cols]))


def changed_between(history: DataFrame, key: str, value_cols: list[str], first: datetime,
                    second: datetime) -> DataFrame:
    """Keys whose row differs between two moments: ``(key, change, before,
    after)``, where ``change`` is added, removed or changed and the last two hold
    the values at each moment, null where the key is absent. Both states come out
    of one pass over the history."""
    _refuse_pruned(history, first, second)

    def state(moment: datetime) -> Column:
        seen = F.when(F.col("_changed_at") <= F.lit(moment), F.col("_version"))
        return F.max_by(F.struct("_op", _values(value_cols).alias("values")), seen)

    rows = history.groupBy(key).agg(state(first).alias("b"), state(second).alias("a")).select(
        key, *(F.when(F.col(f"{side}._op") != "delete", F.col(f"{side}.values")).alias(name)
               for side, name in (("b", "before"), ("a", "after"))))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return rows.filter(~F.col("before").eqNullSafe(F.col("after"))).select(key, change.alias("change"), "before", "after")


def diff_rows(before: DataFrame, after: DataFrame, key: str, value_cols: list[str],
              version: int, changed_at: datetime) -> DataFrame:
    """History rows of one change from ``before`` to ``after`` (one row per
    key each): insert, update (new values) or delete (old values)."""
    b = before.select(key, F.lit(True).alias("_b"), _values(value_cols).alias("_old"))
    a = after.select(key, F.lit(True).alias("_a"), _values(value_cols).alias("_new"))
    j = b.join(a, key, "full")
    old = [F.col(f"_old.{c}") for c in value_cols]
    new = [F.col(f"_new.{c}") for c in value_cols]
    op = (F.when(F.col("_b").isNull(), F.lit("insert"))
          .when(F.col("_a").isNull(), F.lit("delete"))
          .when(null_safe_differs(old, new), F.lit("update")))
    rows = j.withColumn("_op", op).filter(F.col("_op").isNotNull())
    vals = F.when(F.col("_op") == "delete", F.col("_old")).otherwise(F.col("_new"))
    return rows.select(key, *[vals[c].alias(c) for c in value_cols],
                       F.lit(version).cast("int").alias("_version"),
                       F.lit(changed_at).cast("timestamp").alias("_changed_at"), "_op")


def restore_rows(history: DataFrame, key: str, value_cols: list[str], to_version: int,
                 new_version: int, changed_at: datetime) -> DataFrame:
    """The rows a restore to ``to_version`` appends as ``new_version``."""
    current = as_of(history, key, value_cols, version=new_version - 1)
    target = as_of(history, key, value_cols, version=to_version)
    return diff_rows(current, target, key, value_cols, new_version, changed_at)


def summary(history: DataFrame, spark: SparkSession, versions: range, base_time: datetime) -> DataFrame:
    """Per version: time, counts per operation and the row count afterwards.
    Versions without changes still get a row."""
    counts = history.groupBy("_version").agg(
        F.count_if(F.col("_op") == "insert").alias("inserted"),
        F.count_if(F.col("_op") == "update").alias("updated"),
        F.count_if(F.col("_op") == "delete").alias("deleted"))
    grid = spark.range(versions.start, versions.stop).select(F.col("id").cast("int").alias("_version"))
    t0 = F.lit(base_time).cast("timestamp")
    rows = (grid.join(counts, "_version", "left")
            .select("_version", F.timestamp_add("DAY", F.col("_version"), t0).alias("_changed_at"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("inserted", "updated", "deleted")]))
    # The version list is tiny (one row per version), so one ordered window is fine.
    running = Window.orderBy("_version").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("rows_after",
                           F.sum(F.col("inserted") - F.col("deleted")).over(running).cast("bigint"))


def prunable(history: DataFrame, key: str, cutoff: datetime) -> Column:
    """True for rows a prune at ``cutoff`` drops: superseded by a later
    version of the same key changed at or before the cutoff, or deletes
    themselves changed at or before it."""
    cut = F.lit(cutoff).cast("timestamp")
    newest_before_cut = F.max(F.when(F.col("_changed_at") <= cut, F.col("_version"))) \
        .over(Window.partitionBy(key))
    superseded = F.coalesce(F.col("_version") < newest_before_cut, F.lit(False))
    return superseded | ((F.col("_op") == "delete") & (F.col("_changed_at") <= cut))


def prune(history: DataFrame, key: str, now: datetime, retain: timedelta,
          force: bool = False, dry_run: bool = False) -> tuple[DataFrame | None, int | None]:
    """Drop history rows superseded before ``now - retain``. Retention under
    seven days is refused unless forced. A dry run returns no rows, only the
    number that would be dropped. The kept rows carry the first version that they
    can still rebuild (see ``whole_from``)."""
    if retain < MIN_RETENTION and not force:
        raise ValueError(f"retention {retain} is under {MIN_RETENTION}; pass force=True")
    cutoff = now - retain
    flagged = history.withColumn("_drop", prunable(history, key, cutoff))
    if dry_run:
        return None, flagged.filter("_drop").count()
    kept = flagged.filter(~F.col("_drop")).drop("_drop")
    version, second = (history.filter(F.col("_changed_at") <= F.lit(cutoff))
                       .agg(F.max("_version"), F.unix_seconds(F.max("_changed_at"))).first())
    if version is not None and version >= whole_from(history)[0]:
        kept = kept.withMetadata("_changed_at", {"whole_from": [version, second]})
    return kept, None
