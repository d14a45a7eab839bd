"""Data-quality checks that return a report DataFrame.

Every check is one aggregate over its input (all columns at once, via
``count_if``) followed by an unpivot, never one scan per column. Checks
report; the caller decides whether a non-zero count stops a pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiltline.functions.columns import epoch_seconds_to_timestamp, plain_decimal, strict_int


def _unpivot(row: DataFrame, names: list[str], measures: list[str]) -> DataFrame:
    """Turn one wide row of ``<name>__<measure>`` columns into one row per name."""
    parts = []
    for n in names:
        parts.append(f"'{n}'")
        parts += [f"`{n}__{m}`" for m in measures]
    out = ", ".join(["column_name", *measures])
    return row.selectExpr(f"stack({len(names)}, {', '.join(parts)}) AS ({out})")


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Total, non-null and null counts per column."""
    cols = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"{c}__non_null"))
    wide = df.agg(*aggs)
    for c in cols:
        wide = wide.withColumn(f"{c}__total_rows", F.col("_total")) \
                   .withColumn(f"{c}__nulls", F.col("_total") - F.col(f"{c}__non_null"))
    return _unpivot(wide, cols, ["total_rows", "non_null", "nulls"])


def string_hygiene(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: values padded with spaces, empty strings and the text
    ``null`` in any case."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [F.count_if(v != F.trim(v)).alias(f"{c}__padded"),
                 F.count_if(v == "").alias(f"{c}__empty"),
                 F.count_if(F.lower(v) == "null").alias(f"{c}__null_text")]
    return _unpivot(df.agg(*aggs), columns, ["padded", "empty", "null_text"])


def bad_lengths(df: DataFrame, valid: dict[str, tuple[int, ...]], group: str) -> DataFrame:
    """Per group and column: non-null values whose trimmed length is not valid
    (zero counts included)."""
    aggs = [F.count_if(F.col(c).isNotNull() & ~F.length(F.trim(c)).isin(*lengths))
            .alias(f"{c}__bad_values") for c, lengths in valid.items()]
    wide = df.groupBy(group).agg(*aggs)
    parts = []
    for c in valid:
        parts += [f"'{c}'", f"`{c}__bad_values`"]
    return wide.selectExpr(group, f"stack({len(valid)}, {', '.join(parts)}) AS (column_name, bad_values)")


def any_bad_length(valid: dict[str, tuple[int, ...]]) -> Column:
    """True for a row with any value of an invalid length."""
    cond = F.lit(False)
    for c, lengths in valid.items():
        cond = cond | (F.col(c).isNotNull() & ~F.length(F.trim(c)).isin(*lengths))
    return cond


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (null being a value) carried by more than one row, with the count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def value_ranges(df: DataFrame, expected: dict[str, tuple[float, float]]) -> DataFrame:
    """Observed extremes per column against inclusive expected bounds."""
    aggs = []
    for c in expected:
        aggs += [F.min(c).cast("double").alias(f"{c}__observed_min"),
                 F.max(c).cast("double").alias(f"{c}__observed_max")]
    wide = df.agg(*aggs)
    for c, (lo, hi) in expected.items():
        mn, mx = F.col(f"{c}__observed_min"), F.col(f"{c}__observed_max")
        wide = (wide.withColumn(f"{c}__expected_min", F.lit(float(lo)))
                .withColumn(f"{c}__expected_max", F.lit(float(hi)))
                .withColumn(f"{c}__in_range", (mn >= lo) & (mx <= hi)))
    return _unpivot(wide, list(expected),
                    ["observed_min", "observed_max", "expected_min", "expected_max", "in_range"])


def schema_matches(actual, expected) -> bool:
    """Column names and types equal, ignoring order and nullability."""
    def norm(schema):
        return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)
    return norm(actual) == norm(expected)


def order_line_faults(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with ``reasons``, the ascending list of everything that keeps a
    line out of the sales answers. ``lines`` are parsed with ``keep_lines``; a
    line in no known layout has that as its only reason."""
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    reasons = {
        "bad_price": plain_decimal("product_sold_price", 10, 2).isNull(),
        "bad_quantity": strict_int("product_quantity").isNull(),
        "bad_time": epoch_seconds_to_timestamp("submitted_at").isNull(),
        "no_order": F.col("order_id").isNull(),
        "no_rep": F.col("sales_rep_id").isNull(),
        "unknown_product": F.col("_known").isNull()}
    found = F.array_compact(F.array(*(F.when(holds, reason) for reason, holds in reasons.items())))
    return (lines.join(known, "product_id", "left")
            .withColumn("reasons", F.when(F.col("layout").isNull(), F.array(F.lit("unknown_layout"))).otherwise(found))
            .drop("_known"))
