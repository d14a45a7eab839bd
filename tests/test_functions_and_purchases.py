"""User-defined functions, purchase folds and sampling, checked against
brute-force versions computed in plain Python."""

import collections
import json
import math

import pytest
from pyspark.sql.functions import from_json
from pyspark.sql import functions as F

from quiltline.functions import udfs
from quiltline.plans import clickstream, shop_functions
from quiltline.session import read_input
from quiltline.sources.files import read_csv_strict
from quiltline.sources.json_schema import infer_json_leaves


def test_first_letter_variants_agree_on_odd_text(spark):
    # Made-up e-mails, including empty text, a null and non-ASCII first letters.
    texts = [("bob@x.test",), ("",), (None,), ("élise@x.test",), ("\U0001F600@x.test",)]
    df = spark.createDataFrame(texts, "email string")
    row = df.select(udfs.first_letter("email").alias("a"),
                    udfs.first_letter_vectorized("email").alias("b")).collect()
    assert [r.a for r in row] == ["b", None, None, "é", "\U0001F600"]
    assert [r.a for r in row] == [r.b for r in row]


def test_registered_sql_functions(spark, small_dir):
    labels = {r.item_id: r.size_label for r in shop_functions.item_size_label(spark, small_dir).collect()}
    assert labels["MT_DROW_K"] == "king mattress" and labels["PW_FEAT_S"] == "standard pillow"
    name = udfs.register_sql_function(spark, udfs.SALE_ANNOUNCEMENT_SQL, "test_sale_announcement")
    got = spark.sql(f"SELECT {name}('Hush King Mattress', 1999.99) AS a, {name}(NULL, 1.0) AS b").first()
    assert got.a == "The Hush King Mattress is on sale for $1599" and got.b is None


def test_random_column_is_uniform_and_repeatable(spark, medium_dir):
    first = clickstream.event_sample_random(spark, medium_dir)
    values = [r.r for r in first.collect()]
    assert len(values) >= 10_000
    assert abs(sum(values) / len(values) - 0.5) < 0.01
    tenths = collections.Counter(min(int(v * 10), 9) for v in values)
    assert all(0.08 <= tenths[k] / len(values) <= 0.12 for k in range(10))
    again = [r.r for r in clickstream.event_sample_random(spark, medium_dir).collect()]
    assert again == values


def test_approximate_users_within_bound(spark, medium_dir):
    approx = {r.traffic_source: r.approx_users
              for r in clickstream.approx_users_by_source(spark, medium_dir).collect()}
    exact = {r.traffic_source: r.n for r in read_input(spark, medium_dir, "web_events")
             .groupBy("traffic_source").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.15 * n


def test_json_leaves_infer_kinds(spark):
    # Made-up order documents: a fraction widens to double, mixed kinds give
    # string, an absent field is still listed.
    docs = spark.createDataFrame(
        [('{"id": "a", "n": 1, "p": [{"q": 2, "v": 1.5}], "flag": true}',),
         ('{"id": "b", "n": "x", "p": [{"q": 3}], "extra": {"deep": [1, 2]}}',)], "line string")
    leaves, ddl = infer_json_leaves(docs, "line")
    got = {r.field_path: r.type for r in leaves.collect()}
    assert got == {"id": "string", "n": "string", "p[].q": "bigint", "p[].v": "double",
                   "flag": "boolean", "extra.deep[]": "bigint"}
    assert "`p` array<struct<`q` bigint, `v` double>>" in ddl


def test_json_fields_named_like_types_keep_their_names(spark):
    # Made-up documents: one empty, one with a repeated key.
    text = '{"INT": {"OBJECT<": [{"a, b: `c`": 2}], "VOID": null}, "DECIMAL(3,1)": 2.5, "x.y": true, "ARRAY": [], "e": {}}'
    docs = spark.createDataFrame([(text,), ("{}",), ('{"twice": 1, "twice": 2}',)], "line string")
    leaves, ddl = infer_json_leaves(docs, "line")
    assert {r.field_path: r.type for r in leaves.collect()} == {
        "INT.OBJECT<[].a, b: `c`": "bigint", "INT.VOID": "string", "DECIMAL(3,1)": "double", "x.y": "boolean",
        "ARRAY[]": "string", "twice": "bigint"}
    parsed = docs.limit(1).selectExpr("*").select(from_json("line", ddl).alias("o")).first().o
    assert parsed["INT"]["OBJECT<"][0]["a, b: `c`"] == 2 and parsed["DECIMAL(3,1)"] == 2.5


def test_strict_csv_read_fails_on_a_malformed_line(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text('a,b\n1,"x, y"\n2, z \n,null\n"",""\n')
    schema = "a string, b string"
    assert [tuple(r) for r in read_csv_strict(spark, str(good), schema).collect()] == [
        ("1", "x, y"), ("2", " z "), ("", "null"), ("", "")]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "f.csv").write_text("a,b\n1,x\n2,y,extra\n")
    with pytest.raises(Exception):
        read_csv_strict(spark, str(bad), schema).collect()
