"""Parsing of raw order lines on hand-made lines, including broken ones."""

import datetime as dt

from quiltline.schemas import ORDER_LINE_FIELDS, ORDER_LINE_LAYOUT
from quiltline.sources.order_lines import parse_order_lines

AT = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def _fixed(values: dict) -> str:
    line = ""
    for name, start, width in ORDER_LINE_LAYOUT:
        line = line.ljust(start - 1) + str(values.get(name, "")).ljust(width)[:width]
    return line


def _parse(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return {(r["ingest_file_name"], r["order_id"]): r.asDict()
            for r in parse_order_lines(df, AT).collect()}


def test_fixed_width_slices_trims_and_nulls(spark):
    # Made-up order lines for the test.
    full = _fixed({"submitted_at": "1512082693", "order_id": "o-1", "sales_rep_ssn": "123-45-6789",
                   "shipping_address_state": "NC", "product_quantity": "4",
                   "product_sold_price": "939.65"})
    short = _fixed({"submitted_at": "1512082694", "order_id": "o-2"}).rstrip()
    nulltext = _fixed({"order_id": "o-3", "customer_id": "null"})
    got = _parse(spark, [("/landing/orders/2017/a.txt", 1, full),
                         ("/landing/orders/2017/a.txt", 2, short),
                         ("/landing/orders/2017/a.txt", 3, nulltext)])
    row = got[("/landing/orders/2017/a.txt", "o-1")]
    assert row["submitted_at"] == "1512082693"
    assert row["sales_rep_ssn"] == "123-45-6789"
    assert row["product_sold_price"] == "939.65"
    assert row["ingested_at"] == AT.replace(tzinfo=None)
    short_row = got[("/landing/orders/2017/a.txt", "o-2")]
    assert short_row["product_sold_price"] is None and short_row["customer_id"] is None
    assert got[("/landing/orders/2017/a.txt", "o-3")]["customer_id"] is None


def test_shifted_fixed_width_line_keeps_misaligned_values(spark):
    line = " " + _fixed({"submitted_at": "1512082693", "order_id": "o-9",
                         "sales_rep_state": "NC", "sales_rep_zip": "66749"})
    got = _parse(spark, [("/landing/orders/2017/b.txt", 1, line)])
    (row,) = got.values()
    # The shifted line is not repaired: adjacent fields without slack bleed.
    assert row["order_id"] == "o-9"
    assert row["sales_rep_state"] == "N"
    assert row["sales_rep_zip"] == "C6674"


def test_delimited_headers_match_ignoring_case_and_underscores(spark):
    header = "ORDER_ID,submittedAt," + ",".join(f for f in ORDER_LINE_FIELDS[2:])
    values = ['o-7', '1556649026'] + ["x"] * 17
    values[ORDER_LINE_FIELDS.index("shipping_address_address")] = '"12 Main St, Apt 4"'
    values[ORDER_LINE_FIELDS.index("customer_id")] = "null"
    values[ORDER_LINE_FIELDS.index("sales_rep_city")] = "  padded  "
    got = _parse(spark, [("/landing/orders/2019/c.csv", 1, header),
                         ("/landing/orders/2019/c.csv", 2, ",".join(values))])
    row = got[("/landing/orders/2019/c.csv", "o-7")]
    assert row["submitted_at"] == "1556649026"
    assert row["shipping_address_address"] == "12 Main St, Apt 4"
    assert row["customer_id"] is None
    assert row["sales_rep_city"] == "padded"


def test_order_fields_behind_many_others_are_found(spark):
    # Made-up order lines for the test.
    header = ",".join([f"extra_{n}" for n in range(60)] + ["order_id", "customer_id"])
    got = _parse(spark, [("/landing/orders/2019/wide.csv", 1, header),
                         ("/landing/orders/2019/wide.csv", 2, "x," * 60 + "o-60,c-61")])
    assert got[("/landing/orders/2019/wide.csv", "o-60")]["customer_id"] == "c-61"


def test_tab_files_skip_header_and_unrouted_files_are_ignored(spark):
    header = "\t".join(ORDER_LINE_FIELDS)
    line = "\t".join(["1523525677", "o-5"] + [""] * 17)
    got = _parse(spark, [("/landing/orders/2018/d.csv", 1, header),
                         ("/landing/orders/2018/d.csv", 2, line),
                         ("/landing/orders/2018/d.csv", 3, line),
                         ("/landing/other/e.txt", 1, line)])
    assert list(got) == [("/landing/orders/2018/d.csv", "o-5")]
    df = spark.createDataFrame([("/landing/orders/2018/d.csv", 1, header),
                                ("/landing/orders/2018/d.csv", 2, line),
                                ("/landing/orders/2018/d.csv", 3, line)],
                               "file_name string, line_no bigint, line string")
    assert parse_order_lines(df, AT).count() == 2
