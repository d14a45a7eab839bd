"""Purchases and their report as catalog tables."""

import os

import pytest

from quiltline.plans.item_sales import load_purchases, publish_item_sales
from quiltline.session import read_input


def test_tables_keep_their_promises(spark, small_dir, tmp_path):
    database, location = "item_sales_test", tmp_path / "purchases"
    run = lambda: sorted(map(repr, publish_item_sales(spark, small_dir, database, str(location)).collect()))
    try:
        first = run()
        assert first and run() == first
        purchases, source = f"{database}.purchases", read_input(spark, small_dir, "web_purchases")
        assert spark.table(purchases).count() == source.count()
        for wrong in (source.drop("email"), source.withColumnRenamed("email", "mail"), source.selectExpr("*", "1 as more"),
                      source.withColumn("order_id", source.order_id.cast("int"))):
            for replace in (True, False):
                with pytest.raises(ValueError, match="do not match"):
                    load_purchases(wrong, purchases, database, replace)
        assert spark.table(purchases).count() == source.count()
        assert sorted(map(repr, spark.table(f"{database}.item_sales").collect())) == first
        report = spark.sql(f"DESCRIBE EXTENDED {database}.item_sales").filter("col_name = 'Location'").first()[1]
        report = report.removeprefix("file:")
        assert os.path.isdir(report)
        spark.sql(f"DROP TABLE {purchases}")
        spark.sql(f"DROP TABLE {database}.item_sales")
        assert spark.read.parquet(str(location)).count() == source.count() and not os.path.exists(report)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
