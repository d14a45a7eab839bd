"""Table-change operators on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from quiltline.operators import changes as ch
from quiltline.operators.cleaning import conform_names, consolidate_by_key, normalize_nulls

SCHEMA = "id int, name string, value double"
# Made-up rows; a null name makes one predicate null.
ROWS = [(12, "Ash", 4.0), (25, "Birch", 8.5), (31, "Beech", 6.25), (48, None, 7.0)]


def test_update_sees_old_row_and_skips_null_predicate(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = ch.update_where(df, F.col("name").startswith("B"),
                          {"value": F.col("value") + 1, "name": F.concat(F.col("name"), F.col("value"))})
    got = {r.id: (r.name, r.value) for r in out.collect()}
    assert got == {12: ("Ash", 4.0), 25: ("Birch8.5", 9.5), 31: ("Beech6.25", 7.25), 48: (None, 7.0)}


def test_delete_keeps_null_predicate_rows_and_empties_without_one(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(r.id for r in ch.delete_where(df, F.col("name") == "Birch").collect()) == [12, 31, 48]
    empty = ch.delete_where(df)
    assert empty.count() == 0 and empty.columns == df.columns


def test_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (None, "n", 0.0)], SCHEMA)
    source = spark.createDataFrame([(1, "b", 2.0), (None, "m", 9.0), (5, "e", 5.0)], SCHEMA)
    out = ch.merge_upsert(target, source, ["id"], None,
                          {"value": ch.src("value")},
                          {"id": ch.src("id"), "name": ch.src("name"), "value": ch.src("value")})
    got = sorted((r.id or -1, r.name, r.value) for r in out.collect())
    assert got == [(-1, "m", 9.0), (-1, "n", 0.0), (1, "a", 2.0), (5, "e", 5.0)]


def test_insert_only_keeps_source_repeats(spark):
    target = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 9.0), (2, "b", 2.0), (2, "b", 2.0)], SCHEMA)
    out = ch.merge_insert_only(target, source, ["id"],
                               {c: F.col(c) for c in ("id", "name", "value")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1.0), (2, "b", 2.0), (2, "b", 2.0)]


def test_schema_evolution_adds_column(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], SCHEMA)
    source = spark.createDataFrame([(2, "B", 20.0, 7), (3, "c", 3.0, 8)], SCHEMA + ", batch int")
    out = ch.merge_evolve_schema(target, source, "id")
    assert out.columns == ["id", "name", "value", "batch"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "a", 1.0, None), (2, "B", 20.0, 7), (3, "c", 3.0, 8)]


def test_generated_column_rejects_differing_supplied_value(spark):
    df = spark.createDataFrame([(1, 10), (2, 20)], "id int, x int")
    assert ch.generated_column(df, "y", F.col("x") * 2).columns == ["id", "x", "y"]
    good = df.withColumn("y", F.col("x") * 2)
    assert ch.generated_column(good, "y", F.col("x") * 2).count() == 2
    bad = df.withColumn("y", F.when(F.col("id") == 1, 0).otherwise(F.col("x") * 2))
    with pytest.raises(ValueError):
        ch.generated_column(bad, "y", F.col("x") * 2)


def test_constraints_count_null_results_as_violations(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    report = ch.constraint_violations(df, {"named": F.col("name").isNotNull(),
                                           "positive": F.col("value") > 0,
                                           "short": F.length("name") < 4})
    assert {r.rule: r.violations for r in report.collect()} == {"named": 1, "positive": 0, "short": 3}


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(" a ", "null", 1), ("", "b", None)], "SomeName string, other_col string, n int")
    assert [tuple(r) for r in normalize_nulls(df).collect()] == [("a", None, 1), (None, "b", None)]
    assert conform_names(df, ["some_name", "OtherCol"]).columns == ["some_name", "OtherCol", "n"]
    with pytest.raises(ValueError):
        conform_names(df.withColumn("some_name", F.lit(1)), ["somename"])
    users = spark.createDataFrame([("u", 1, "b@x", None), ("u", 1, "a@x", 5), (None, 2, "c", 1)],
                                  "user_id string, ts int, email string, n int")
    got = consolidate_by_key(users, ["user_id", "ts"], ["user_id"], ["email", "n"]).collect()
    assert [tuple(r) for r in got] == [("u", 1, "b@x", 5)]


def test_merge_join_forms_agree(spark):
    # Made-up rows: repeated and null keys on both sides, unmatched on both sides.
    target = spark.createDataFrame([(1, "a", 1.0), (1, "a2", 1.5), (2, "b", 2.0), (None, "n", 0.0)],
                                   SCHEMA)
    source = spark.createDataFrame([(1, "x", 9.0), (3, "c", 3.0), (None, "m", 7.0)], SCHEMA)

    def rows(max_rows):
        out = ch.merge_join(target, source, ["id"], max_broadcast_rows=max_rows)
        return sorted((tuple(r) for r in out.select(
            "id", "name", "value", "_src_id", "_src_name", "_src_value", "_in_target",
            "_in_source").collect()), key=repr)
    broadcast, shuffled = rows(100), rows(0)
    assert broadcast == shuffled
    assert sum(1 for r in broadcast if r[6] and r[7]) == 2
    assert sum(1 for r in broadcast if not r[6]) == 2
