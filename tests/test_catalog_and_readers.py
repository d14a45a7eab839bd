"""Catalog tables, views and the generic readers on small hand-made files."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from quiltline.operators.cleaning import add_lineage, repair_and_flag
from quiltline.sinks import catalog
from quiltline.sources import files


@pytest.fixture()
def database(spark, tmp_path):
    name = f"qt_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, name, str(tmp_path / "db"))
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_managed_and_external_tables(spark, database, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    managed = catalog.write_managed_table(df, database, "m")
    assert spark.table(managed).count() == 2
    location = str(tmp_path / "ext")
    external = catalog.write_external_table(df, f"{database}.e", location, "made-up rows")
    spark.sql(f"DROP TABLE {external}")
    assert spark.read.parquet(location).count() == 2
    again = catalog.register_external_table(spark, f"{database}.e2", location)
    assert again.count() == 2


def test_ctas_append_and_checked_overwrite(spark, database):
    spark.createDataFrame([(1, "a", 1.0)], "id int, name string, v double") \
        .createOrReplaceTempView("src_rows")
    table = catalog.create_table_as(spark, f"{database}.c", "SELECT id, name AS label FROM src_rows")
    assert table.columns == ["id", "label"]
    rows = spark.createDataFrame([(2, "b")], "id int, label string")
    catalog.insert_append(rows, f"{database}.c")
    catalog.insert_append(rows, f"{database}.c")
    assert spark.table(f"{database}.c").count() == 3
    catalog.insert_overwrite(rows, f"{database}.c")
    assert spark.table(f"{database}.c").count() == 1
    with pytest.raises(ValueError):
        catalog.insert_overwrite(rows.withColumn("extra", F.lit(1)), f"{database}.c")


def test_views_and_refresh(spark, tmp_path):
    path = str(tmp_path / "appended")
    spark.range(3).write.parquet(path)
    catalog.name_query(spark.read.parquet(path), "appended_rows")
    assert spark.table("appended_rows").count() == 3
    spark.range(2).write.mode("append").parquet(path)
    catalog.refresh(spark, path)
    assert spark.read.parquet(path).count() == 5


def test_fixed_width_and_inferred_csv(spark, tmp_path):
    text = tmp_path / "fw.txt"
    text.write_text("ab  12\ncd    \n")
    rows = files.scan_fixed_width(spark, str(text), [("code", 1, 4), ("n", 5, 2)]).collect()
    assert [tuple(r) for r in rows] == [("ab", "12"), ("cd", None)]
    csv = tmp_path / "t.csv"
    csv.write_text("id|price\n1|2.5\n2|3.0\n")
    inferred = files.scan_csv_inferred(spark, str(csv), sep="|")
    assert dict(inferred.dtypes) == {"id": "int", "price": "double"}
    out = str(tmp_path / "out")
    files.write_csv(inferred, out, sep="|")
    files.write_csv(inferred, out, sep="|", mode="append")
    assert files.scan_csv(spark, out, "id int, price double", sep="|").count() == 4


def test_lineage_and_repair(spark, tmp_path):
    path = str(tmp_path / "p")
    # Made-up SSNs for the test.
    spark.createDataFrame([("123-45-6789",), ("987654321",), (None,)], "ssn string").write.parquet(path)
    stamped = add_lineage(spark.read.parquet(path), "2024-01-01 00:00:00")
    assert all(r.ingest_file_name.endswith(".parquet") for r in stamped.collect())
    fixed = repair_and_flag(stamped, "ssn", "-", "bigint", "_error_ssn_format").collect()
    assert sorted((r.ssn, r._error_ssn_format) for r in fixed if r.ssn is not None) == [
        (123456789, True), (987654321, False)]
    assert [r._error_ssn_format for r in fixed if r.ssn is None] == [None]
    assert os.path.isdir(path)


def test_only_a_whole_json_object_counts(spark):
    from quiltline.functions.columns import whole_json_object

    # Deliberately broken texts, made up for the test.
    texts = ['{"a":1}', ' {"a": {"b": [1]}} ', "{}", '{"a":1} junk', '{"a":1} {"b":2}', '{"a":1},{"b":2}',
             '{"a":1}]', "{'a':1}", '{"a":', "[1]", "3", "", None,
             '{"a":1,"a":{"b":2,"b":3}}', '{"a":1,"a":2} {', '{"a":NaN}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert sorted(r.i for r in rows.filter(whole_json_object("t")).collect()) == [0, 1, 2, 13]
