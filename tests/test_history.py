"""Change history against a brute-force replay of the change batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quiltline.operators import changes as ch
from quiltline.operators import history as hist

UTC = dt.timezone.utc
BASE = dt.datetime(2020, 8, 1, tzinfo=UTC)
VALUES = ["user_first_touch_timestamp", "email", "updated"]


def t(day, hour=0):
    return dt.datetime(2020, 7, day, hour, tzinfo=UTC)


# Made-up users and change feed for the test; they cover updates of unknown
# users, delete-then-insert, two changes of one key in one batch (the larger
# change id wins), a no-op update, a null key and a late change time.
USERS = [
    ("A", 1, "a@x.test", t(1)), ("B", 2, None, t(2)), ("C", 3, "c@x.test", t(3)),
    ("D", 4, "d@x.test", t(4)), ("E", 5, "E@x.test", t(5)),
]
CHANGES = [
    (1, 1, "A", "update", "a2@x.test", 10, t(10)),
    (2, 1, "X", "update", "x@x.test", 11, t(10)),
    (3, 1, "D", "delete", None, None, t(10)),
    (4, 1, None, "insert", "n@x.test", 12, t(10)),
    (5, 2, "A", "delete", None, None, t(11)),
    (6, 2, "X", "insert", "x@x.test", 13, t(11)),
    (7, 2, "D", "delete", None, None, t(11)),
    (8, 2, "C", "update", "c@x.test", 3, t(3)),
    (9, 3, "A", "insert", "a3@x.test", 14, t(12)),
    (10, 3, "A", "update", "a4@x.test", 15, t(1)),
    (11, 3, "B", "insert", "b@x.test", 16, t(12)),
    (12, 3, "E", "update", "e2@x.test", 17, t(12)),
    (13, 3, "E", "delete", None, None, t(12)),
]
USER_SCHEMA = "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp"
CHANGE_SCHEMA = ("change_id bigint, batch_no int, user_id string, op string, email string, "
                 "user_first_touch_timestamp bigint, changed_at timestamp")


def replay(users, changes, batches):
    """Apply batches one by one to a dict keyed by user (the definition)."""
    state = {u: (ts, e, up) for u, ts, e, up in users}
    versions = [dict(state)]
    for b in batches:
        latest = {}
        for cid, bn, u, op, e, ts, at in sorted(changes):
            if bn == b and u is not None:
                latest[u] = (op, ts, e, at)
        for u, (op, ts, e, at) in latest.items():
            if u in state and op == "update":
                state[u] = (ts, e, at)
            elif u in state and op == "delete":
                del state[u]
            elif u not in state and op == "insert":
                state[u] = (ts, e, at)
        versions.append(dict(state))
    return versions


def expected_history(versions):
    rows = {(u, 0, "insert") + v for u, v in versions[0].items()}
    for v in range(1, len(versions)):
        before, after = versions[v - 1], versions[v]
        for u in set(before) | set(after):
            if u not in before:
                rows.add((u, v, "insert") + after[u])
            elif u not in after:
                rows.add((u, v, "delete") + before[u])
            elif before[u] != after[u]:
                rows.add((u, v, "update") + after[u])
    return rows


def _as_utc(x):
    return x.replace(tzinfo=UTC) if isinstance(x, dt.datetime) and x.tzinfo is None else x


@pytest.fixture()
def frames(spark):
    return (spark.createDataFrame(USERS, USER_SCHEMA),
            spark.createDataFrame(CHANGES, CHANGE_SCHEMA))


def _history(spark, frames):
    users, changes = frames
    reduced = ch.latest_per_key(changes.filter(F.col("user_id").isNotNull()),
                                ["batch_no", "user_id"], "change_id")
    return hist.history_from_changes(
        users, reduced, "user_id", VALUES, BASE,
        {"user_first_touch_timestamp": F.col("user_first_touch_timestamp"),
         "email": F.col("email"), "updated": F.col("changed_at")})


def test_history_equals_brute_force_diffs(spark, frames):
    versions = replay(USERS, CHANGES, [1, 2, 3])
    got = {(r.user_id, r._version, r._op, r.user_first_touch_timestamp, r.email, _as_utc(r.updated))
           for r in _history(spark, frames).collect()}
    assert got == expected_history(versions)


def test_history_versions_carry_their_times(spark, frames):
    rows = _history(spark, frames).select("_version", "_changed_at").distinct().collect()
    for r in rows:
        assert _as_utc(r._changed_at) == BASE + dt.timedelta(days=r._version)


def test_replaying_history_reproduces_every_version(spark, frames):
    versions = replay(USERS, CHANGES, [1, 2, 3])
    history = _history(spark, frames).cache()
    for v, state in enumerate(versions):
        got = {r.user_id: (r.user_first_touch_timestamp, r.email, _as_utc(r.updated))
               for r in hist.as_of(history, "user_id", VALUES, version=v).collect()}
        assert got == state, v


def test_restore_appends_rows_that_undo_later_changes(spark, frames):
    versions = replay(USERS, CHANGES, [1, 2, 3])
    history = _history(spark, frames)
    rows = hist.restore_rows(history, "user_id", VALUES, 1, 4, BASE + dt.timedelta(days=4))
    restored = hist.as_of(history.unionByName(rows), "user_id", VALUES, version=4)
    got = {r.user_id: (r.user_first_touch_timestamp, r.email, _as_utc(r.updated))
           for r in restored.collect()}
    assert got == versions[1]


def test_prune_refuses_short_retention_and_counts_in_dry_run(spark, frames):
    history = _history(spark, frames)
    now = BASE + dt.timedelta(days=3)
    with pytest.raises(ValueError):
        hist.prune(history, "user_id", now, dt.timedelta(days=1))
    kept, _ = hist.prune(history, "user_id", now, dt.timedelta(days=1), force=True)
    _, would_drop = hist.prune(history, "user_id", now, dt.timedelta(days=1), force=True,
                               dry_run=True)
    assert history.count() - kept.count() == would_drop
    # Everything current at the cutoff survives: the latest state is unchanged.
    latest_before = hist.as_of(history, "user_id", VALUES, version=3).collect()
    latest_after = hist.as_of(kept, "user_id", VALUES, version=3).collect()
    assert sorted(latest_before) == sorted(latest_after)


def test_pruned_history_refuses_what_it_cannot_rebuild(spark, frames, tmp_path):
    history = _history(spark, frames)
    now = BASE + dt.timedelta(days=3)
    kept, _ = hist.prune(history, "user_id", now, dt.timedelta(days=1), force=True)
    kept.write.partitionBy("_version").parquet(str(tmp_path / "pruned"))
    stored = spark.read.parquet(str(tmp_path / "pruned"))
    for version in (2, 3):
        assert sorted(hist.as_of(stored, "user_id", VALUES, version=version).collect()) == sorted(
            hist.as_of(history, "user_id", VALUES, version=version).collect())
    at = BASE + dt.timedelta(days=2, hours=1)
    assert sorted(hist.as_of(stored, "user_id", VALUES, at=at).collect()) == sorted(
        hist.as_of(history, "user_id", VALUES, version=2).collect())
    with pytest.raises(ValueError, match="retained"):
        hist.as_of(stored, "user_id", VALUES, version=1)
    with pytest.raises(ValueError, match="retained"):
        hist.as_of(stored, "user_id", VALUES, at=at - dt.timedelta(days=1))
    with pytest.raises(ValueError, match="retained"):
        hist.changed_between(stored, "user_id", VALUES, BASE, at)


def test_changes_between_moments_mirror_when_swapped(spark, frames):
    history = _history(spark, frames)
    moments = [BASE - dt.timedelta(days=1), BASE, BASE + dt.timedelta(days=1, hours=5), BASE + dt.timedelta(days=9)]
    for first in moments:
        for second in moments:
            states = [{r[0]: tuple(r[1:]) for r in hist.as_of(history, "user_id", VALUES, at=m).collect()}
                      for m in (first, second)]
            expected = {k: (states[0].get(k), states[1].get(k)) for k in {*states[0], *states[1]}
                        if states[0].get(k) != states[1].get(k)}
            found = hist.changed_between(history, "user_id", VALUES, first, second).collect()
            assert {r.user_id: (r.before and tuple(r.before), r.after and tuple(r.after)) for r in found} == expected
            assert all(r.change == ("added" if not r.before else "changed" if r.after else "removed") for r in found)


@pytest.mark.parametrize("broadcast", [False, True])
def test_sequential_batches_match_brute_force_with_repeated_keys(spark, frames, tmp_path, broadcast):
    users, changes = frames
    # A made-up second row for user A: clean users may hold two rows per id.
    users = users.unionByName(spark.createDataFrame([("A", 9, "a9@x.test", t(9))], USER_SCHEMA))
    reduced = ch.latest_per_key(changes.filter(F.col("user_id").isNotNull()),
                                ["batch_no", "user_id"], "change_id")
    current = users
    for b in [1, 2, 3]:
        current = ch.apply_labelled_changes(
            current, reduced.filter(F.col("batch_no") == b), "user_id", "op",
            {"user_first_touch_timestamp": ch.src("user_first_touch_timestamp"),
             "email": ch.src("email"), "updated": ch.src("changed_at")}, broadcast=broadcast)
        path = str(tmp_path / f"v{b}")
        current.write.parquet(path)
        current = spark.read.parquet(path)
    got = sorted((r.user_id, r.user_first_touch_timestamp, r.email) for r in current.collect())
    # Both rows of A are updated in batch 1 and deleted in batch 2; in batch 3
    # A's insert is superseded by a larger-id update, which finds no row. B
    # exists, so its insert does nothing; E's later delete wins over its update.
    assert got == [("B", 2, None), ("C", 3, "c@x.test"), ("X", 13, "x@x.test")]


def brute_force_feed(users, changes, batches):
    """The change feed applied to a list of rows (several rows may share an id)."""
    rows = [tuple(r) for r in users]
    for b in batches:
        latest = {}
        for c in sorted(changes, key=lambda c: c["change_id"]):
            if c["batch_no"] == b and c["user_id"] is not None:
                latest[c["user_id"]] = c
        present = {r[0] for r in rows}
        nxt = []
        for r in rows:
            c = latest.get(r[0])
            if c is None or c["op"] == "insert":
                nxt.append(r)
            elif c["op"] == "update":
                nxt.append((r[0], c["user_first_touch_timestamp"], c["email"], c["changed_at"]))
        for u, c in latest.items():
            if u not in present and c["op"] == "insert":
                nxt.append((u, c["user_first_touch_timestamp"], c["email"], c["changed_at"]))
        rows = nxt
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_feed_job_matches_brute_force(spark, data_root, scale):
    from quiltline.plans import users as jobs
    folder = f"{data_root}/{scale}"
    got = jobs.apply_user_change_feed(spark, folder).collect()
    clean = jobs.clean_users_core(spark.read.parquet(f"{folder}/shop_users.parquet")).collect()
    changes = [r.asDict() for r in spark.read.parquet(f"{folder}/user_changes.parquet").collect()]
    want = brute_force_feed(clean, changes, range(1, 21))

    def norm(rows):
        return sorted((tuple(_as_utc(x) for x in r) for r in rows), key=repr)
    assert norm(map(tuple, got)) == norm(want)


def brute_force_prune(rows, cutoff):
    """Rows kept by a prune at ``cutoff``: a row goes when a later version of
    its key changed at or before the cutoff, or when it is a delete changed
    at or before the cutoff."""
    kept = []
    for r in rows:
        later = [x for x in rows if x["user_id"] == r["user_id"] and x["_version"] > r["_version"]
                 and _as_utc(x["_changed_at"]) <= cutoff]
        gone_delete = r["_op"] == "delete" and _as_utc(r["_changed_at"]) <= cutoff
        if not later and not gone_delete:
            kept.append(r)
    return kept


def test_prune_matches_brute_force_including_keys_born_after_cutoff(spark, frames):
    history = _history(spark, frames)
    rows = [r.asDict() for r in history.collect()]
    # Made-up key that only appears after the cutoff; it must survive.
    late = dict(rows[0], user_id="LATE", _version=9, _op="insert",
                _changed_at=BASE + dt.timedelta(days=9))
    rows.append(late)
    table = spark.createDataFrame(rows, history.schema)
    now = BASE + dt.timedelta(days=9)
    kept, _ = hist.prune(table, "user_id", now, dt.timedelta(days=7))
    want = brute_force_prune(rows, now - dt.timedelta(days=7))
    key = lambda r: (r["user_id"], r["_version"])
    assert sorted(map(key, (r.asDict() for r in kept.collect()))) == sorted(map(key, want))
    _, dropping = hist.prune(table, "user_id", now, dt.timedelta(days=7), dry_run=True)
    assert dropping == len(rows) - len(want)


def test_synced_copy_equals_changed_source(spark, data_root):
    from quiltline.plans import users as jobs
    folder = f"{data_root}/odd"
    got = jobs.copy_and_sync_users(spark, folder).collect()
    clean = jobs.clean_users_core(spark.read.parquet(f"{folder}/shop_users.parquet")).collect()
    changes = [r.asDict() for r in spark.read.parquet(f"{folder}/user_changes.parquet").collect()]
    want = brute_force_feed(clean, changes, range(1, 11))

    def norm(rows):
        return sorted((tuple(_as_utc(x) for x in r) for r in rows), key=repr)
    assert norm(map(tuple, got)) == norm(want)
