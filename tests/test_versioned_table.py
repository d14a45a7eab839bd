"""The stock of a bedding warehouse over several weeks: every week's state is
rebuilt from the change history and equals a plain dictionary that went through
the same steps."""

import datetime as dt

from pyspark.sql import functions as F

from quiltline.operators import changes as ch
from quiltline.operators import history as hist
from quiltline.operators import layout

SCHEMA = "sku string, bay string, units int"
MONDAY = dt.datetime(2023, 3, 6, tzinfo=dt.timezone.utc)
COLUMNS = ["bay", "units"]


def test_every_week_is_rebuilt_from_the_history(spark, tmp_path):
    # Stock made up for the test.
    book = {f"quilt-{n:02d}": ("north" if n % 3 else "south", 40 - 7 * n % 31) for n in range(12)}
    table = spark.createDataFrame([(sku, *row) for sku, row in book.items()], SCHEMA)
    weeks, books = [spark.createDataFrame([], SCHEMA), table], [{}, dict(book)]

    def week_ends(stock):
        path = str(tmp_path / f"week-{len(weeks)}")
        layout.compact(stock, path, [], 1, ["sku"])
        weeks.append(spark.read.parquet(path).select("sku", *COLUMNS))
        return weeks[-1]

    # The south bay is stocked up.
    table = week_ends(ch.update_where(table, F.col("bay") == "south", {"units": F.col("units") * 2}))
    book |= {sku: (bay, units * 2) for sku, (bay, units) in book.items() if bay == "south"}
    books.append(dict(book))

    # A delivery note: one known and one new quilt, one sold out, two that nobody knows.
    note = [("quilt-01", "loft", 3, "update"), ("pillow-1", "loft", 90, "insert"), ("quilt-05", None, None, "delete"),
            ("pillow-8", "loft", 1, "update"), ("pillow-9", None, None, "delete")]
    table = week_ends(ch.apply_labelled_changes(
        table, spark.createDataFrame(note, SCHEMA + ", op string"), "sku", "op", {c: ch.src(c) for c in COLUMNS}))
    book |= {"quilt-01": ("loft", 3), "pillow-1": ("loft", 90)}
    del book["quilt-05"]
    books.append(dict(book))

    # Small remainders are cleared, then nothing happens for a week.
    table = week_ends(ch.delete_where(table, F.col("units") < 20))
    book = {sku: row for sku, row in book.items() if row[1] >= 20}
    books.append(dict(book))
    table = week_ends(table)
    books.append(dict(book))

    history = None
    for n in range(1, len(weeks)):
        rows = hist.diff_rows(weeks[n - 1], weeks[n], "sku", COLUMNS, n, MONDAY + dt.timedelta(weeks=n))
        history = rows if history is None else history.unionByName(rows)
    last = len(weeks)
    history.write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    # The clearance was a mistake: back to the week of the delivery note.
    history = history.unionByName(hist.restore_rows(history, "sku", COLUMNS, 3, last, MONDAY + dt.timedelta(weeks=last)))
    books.append(books[3])
    assert len(set(map(repr, books))) >= 5
    for n, expected in enumerate(books):
        found = hist.as_of(history, "sku", COLUMNS, version=n).collect()
        assert {r.sku: (r.bay, r.units) for r in found} == expected, n
    counts = {r._version: (r.inserted, r.updated, r.deleted, r.rows_after)
              for r in hist.summary(history, spark, range(1, last + 1), MONDAY).collect()}
    gone = len(books[3]) - len(books[4])
    assert counts[1] == (12, 0, 0, 12) and counts[3] == (1, 1, 1, 12) and gone > 2
    assert counts[4] == (0, 0, gone, 12 - gone) and counts[5] == (0, 0, 0, 12 - gone) and counts[last] == (gone, 0, 0, 12)
