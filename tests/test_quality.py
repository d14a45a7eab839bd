"""Quality checks on hand-made rows."""

from quiltline.operators import quality

VALID = {"zip": (5,), "ssn": (9, 11)}


def test_bad_lengths_per_group_with_zero_rows_and_quarantine_flag(spark):
    # Made-up zips and SSNs, one of each too short, plus nulls (which pass).
    rows = spark.createDataFrame(
        [("f1", "12345", "123456789"), ("f1", "1234", "123-45-6789"), ("f2", None, None),
         ("f2", " 12345 ", "12345")], "file string, zip string, ssn string")
    report = {(r.file, r.column_name): r.bad_values
              for r in quality.bad_lengths(rows, VALID, "file").collect()}
    assert report == {("f1", "zip"): 1, ("f1", "ssn"): 0, ("f2", "zip"): 0, ("f2", "ssn"): 1}
    flagged = rows.filter(quality.any_bad_length(VALID)).collect()
    assert sorted(r.file for r in flagged) == ["f1", "f2"]


def test_value_ranges_and_schema_match(spark):
    df = spark.createDataFrame([(1.0, 0.95), (1.1, 0.9), (None, 1.05)], "a double, b double")
    got = {r.column_name: (r.observed_min, r.observed_max, r.in_range)
           for r in quality.value_ranges(df, {"a": (1.0, 1.1), "b": (0.9, 1.0)}).collect()}
    assert got == {"a": (1.0, 1.1, True), "b": (0.9, 1.05, False)}
    assert quality.schema_matches(df.select("b", "a").schema, df.schema)
    assert not quality.schema_matches(df.selectExpr("a", "CAST(b AS float) AS b").schema, df.schema)


def test_null_profile_and_string_hygiene(spark):
    # Made-up text values: padding, empty text and the word null in two cases.
    df = spark.createDataFrame([(" a", ""), ("null", None), ("NULL", "b"), (None, "c ")],
                               "x string, y string")
    profile = {r.column_name: (r.total_rows, r.non_null, r.nulls)
               for r in quality.null_profile(df).collect()}
    assert profile == {"x": (4, 3, 1), "y": (4, 3, 1)}
    hygiene = {r.column_name: (r.padded, r.empty, r.null_text)
               for r in quality.string_hygiene(df, ["x", "y"]).collect()}
    assert hygiene == {"x": (1, 0, 2), "y": (1, 1, 0)}


def test_every_order_line_is_usable_or_quarantined_once(spark, small_dir, tmp_path, monkeypatch):
    from quiltline.plans import order_checks
    from quiltline.session import read_input

    monkeypatch.setattr(order_checks, "new_run_dir", lambda *_: str(tmp_path))
    lines = read_input(spark, small_dir, "order_batch_lines")
    # Made-up lines of files in no known layout, and one without any field.
    odd = [("/landing/orders/2021/a.csv", 1, "a,b"), ("/landing/orders/2017/a.csv", 1, ""), ("/landing/orders/2017/b.txt", 1, "")]
    lines.unionAll(spark.createDataFrame(odd, lines.schema)).write.parquet(str(tmp_path / "order_batch_lines.parquet"))
    read_input(spark, small_dir, "catalog_xml").write.parquet(str(tmp_path / "catalog_xml.parquet"))
    found = {(r.file_name, r.line_no): r.reasons for r in order_checks.quarantine_order_lines(spark, str(tmp_path)).collect()}
    assert found[odd[0][:2]] == found[odd[1][:2]] == ["unknown_layout"]
    assert found[odd[2][:2]] == ["bad_price", "bad_quantity", "bad_time", "no_order", "no_rep", "unknown_product"]
    stored = spark.read.parquet(str(tmp_path / "order_lines"))
    key = lambda df, name: sorted((r[0], r[1], r[2]) for r in df.select(name, "line_no", "line").collect())
    headers = "line_no = 1 AND (file_name LIKE '%/2018/%' OR file_name LIKE '%/2019/%')"
    assert key(stored, "ingest_file_name") == sorted([*key(lines.filter(f"NOT ({headers})"), "file_name"), *odd])
