"""Sales questions and dashboard datasets over the star tables.

All are DataFrame-in, DataFrame-out. Large joins are pre-aggregated where
the measure allows it: profit is summed per order before orders meet reps, so
the join that fans out over repeated rows runs on one row per order instead
of one per line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.operators.joins import join_lookup
from quiltline.operators.star import sales_lines


def orders_by_state(orders: DataFrame) -> DataFrame:
    """Orders per shipping state (null its own group), most first."""
    return (orders.groupBy("shipping_address_state").count()
            .orderBy(F.desc("count"), F.asc_nulls_last("shipping_address_state")))


def top_rep_by_profit(orders: DataFrame, sales_reps: DataFrame, line_items: DataFrame,
                      products: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` reps with the largest total profit: (sold price minus list
    price in cents) times quantity, summed over every matching combination of
    order rows, rep rows, line items and products.

    Equal to summing over the four-way join, computed as: profit per order
    (line items x products, products broadcast when small), times the number
    of order rows naming that order and rep, times the number of rep rows in
    the rep's (id, first name, last name) group.
    """
    price = products.select("product_id", F.col("price").cast("decimal(10,2)").alias("_list"))
    lines = join_lookup(line_items.select("order_id", "product_id", "product_quantity",
                                          "product_sold_price"), price, "product_id")
    per_order = (lines
                 .withColumn("_profit", (F.col("product_sold_price") - F.col("_list"))
                             * F.col("product_quantity"))
                 .groupBy("order_id").agg(F.sum("_profit").alias("_order_profit")))
    order_reps = (orders.filter(F.col("sales_rep_id").isNotNull() & F.col("order_id").isNotNull())
                  .groupBy("order_id", "sales_rep_id").agg(F.count(F.lit(1)).alias("_n")))
    per_rep = (order_reps.join(per_order, "order_id")
               .groupBy("sales_rep_id")
               .agg(F.sum(F.col("_order_profit") * F.col("_n")).alias("_rep_profit")))
    rep_groups = (sales_reps.groupBy("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name")
                  .agg(F.count(F.lit(1)).alias("_m")))
    # Both sides are per-rep aggregates; adaptive execution picks the join
    # strategy from their measured size, with no extra counting pass.
    totals = (per_rep.join(rep_groups, "sales_rep_id")
              .select("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name",
                      (F.col("_rep_profit") * F.col("_m")).cast("decimal(38,2)")
                      .alias("total_profit")))
    return (totals.orderBy(F.desc_nulls_last("total_profit"), "sales_rep_id",
                           "sales_rep_first_name", "sales_rep_last_name")
            .limit(k))


def segment_price_stats(orders: DataFrame, sales_reps: DataFrame, line_items: DataFrame,
                        products: DataFrame, color: str = "green", state: str = "NC",
                        flagged: bool = True) -> DataFrame:
    """Average, minimum and maximum sold price of line items of one product
    colour shipped to one state by reps with (or without) the SSN format
    flag; every matching star combination counts once, unweighted by quantity."""
    reps = (sales_reps.filter(F.col("_error_ssn_format") == F.lit(flagged))
            .groupBy("sales_rep_id").agg(F.count(F.lit(1)).alias("_m")))
    prods = products.filter(F.col("color") == color).select("product_id")
    o = (orders.filter(F.col("shipping_address_state") == state)
         .groupBy("order_id", "sales_rep_id").agg(F.count(F.lit(1)).alias("_n")))
    o = o.join(reps, "sales_rep_id")
    li = join_lookup(line_items.select("order_id", "product_id", "product_sold_price"),
                     prods, "product_id")
    joined = o.join(li, "order_id").withColumn("_w", F.col("_n") * F.col("_m"))
    price = F.col("product_sold_price")
    cents = (price * 100).cast("decimal(38,0)")
    priced = F.when(price.isNotNull(), F.col("_w"))
    return joined.agg(
        (F.sum(cents * F.col("_w")).cast("double") / (F.sum(priced) * F.lit(100.0)))
        .alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("lines"))


# ------------------------------------------------------------ dashboards

def monthly_sales(orders: DataFrame, line_items: DataFrame, start: date | str,
                  end: date | str) -> DataFrame:
    """Sales amount and line count per two-digit month, dates inclusive."""
    day = F.to_date("submitted_at")
    lines = (sales_lines(orders, line_items)
             .filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    return (lines.groupBy(F.date_format("submitted_at", "MM").alias("month"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_sales"),
                 F.count(F.lit(1)).alias("sales_count")))


def daily_sales(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Sales amount per UTC day (null day for lines without a time)."""
    return (sales_lines(orders, line_items)
            .groupBy(F.to_date("submitted_at").alias("order_date"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_sales")))


def category_average(orders: DataFrame, line_items: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Average line amount per product category (the model name)."""
    lines = join_lookup(sales_lines(orders, line_items),
                        products.select("product_id", "model_name"), "product_id")
    # Exact sum of the amounts in cents, divided once in double by
    # count x 100: no intermediate rounding of the decimal average.
    cents = (F.col("amount") * 100).cast("decimal(38,0)")
    return (lines.groupBy(F.col("model_name").alias("product_category"))
            .agg((F.sum(cents).cast("double") / (F.count("amount") * F.lit(100.0)))
                 .alias("avg_sales"),
                 F.count(F.lit(1)).alias("line_count")))


def sales_vs_goal(orders: DataFrame, line_items: DataFrame, goal: int) -> DataFrame:
    """Total sales against a goal, flagging a total at or below it."""
    total = F.sum("amount").cast("decimal(38,2)")
    return (sales_lines(orders, line_items)
            .agg(total.alias("total_sales"))
            .select("total_sales", F.lit(goal).cast("bigint").alias("sales_goal"),
                    (F.col("total_sales") <= F.lit(goal)).alias("at_or_below_goal")))


def customers_in_state(orders: DataFrame, state: str) -> DataFrame:
    """Distinct customers with orders shipped to one state."""
    return (orders.filter(F.col("shipping_address_state") == state)
            .agg(F.count_distinct("customer_id").alias("customers"))
            .select(F.lit(state).alias("state"), "customers"))


def filtered_datasets(orders: DataFrame, line_items: DataFrame, products: DataFrame,
                      state: str, start, end) -> DataFrame:
    """One shipping-state filter applied to orders before both the monthly
    and the category datasets aggregate; the two are returned together."""
    kept = orders.filter(F.col("shipping_address_state") == state)
    monthly = monthly_sales(kept, line_items, start, end).select(
        F.lit("monthly_sales").alias("dataset"), F.col("month").alias("label"),
        F.col("total_sales").cast("double").alias("value"), F.col("sales_count").alias("n"))
    category = category_average(kept, line_items, products).select(
        F.lit("category_average").alias("dataset"), F.col("product_category").alias("label"),
        F.col("avg_sales").alias("value"), F.col("line_count").alias("n"))
    return monthly.unionByName(category)


def month_range(first_year: int, last_year: int) -> list[str]:
    return [f"{y:04d}-{m:02d}" for y in range(first_year, last_year + 1) for m in range(1, 13)]


def state_month_grid(orders: DataFrame, months: list[str]) -> DataFrame:
    """Order counts for every state and every listed month, zero-filled.

    The grid is generated per state by exploding the month list (a generator,
    not a join), then the counts are joined onto it.
    """
    counted = (orders.filter(F.col("shipping_address_state").isNotNull()
                             & F.col("submitted_yyyy_mm").isin(months))
               .groupBy("shipping_address_state", "submitted_yyyy_mm")
               .agg(F.count(F.lit(1)).alias("orders")))
    grid = (orders.select("shipping_address_state").filter(F.col("shipping_address_state").isNotNull())
            .distinct()
            .select("shipping_address_state",
                    F.explode(F.array(*[F.lit(m) for m in months])).alias("submitted_yyyy_mm")))
    return (grid.join(counted, ["shipping_address_state", "submitted_yyyy_mm"], "left")
            .select("shipping_address_state", "submitted_yyyy_mm",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def order_due_dates(orders: DataFrame, due_days: int = 7, followup_months: int = 1) -> DataFrame:
    """Delivery due date and a follow-up date per order row."""
    due = F.date_add(F.to_date("submitted_at"), due_days)
    return orders.select("order_id", "submitted_at", due.alias("due_date"),
                         F.add_months(due, followup_months).alias("followup_date"))


def file_profile(orders: DataFrame) -> DataFrame:
    """Rows and submission-time range per source file of the orders table."""
    return orders.groupBy("ingest_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("submitted_at").alias("min_submitted_at"),
        F.max("submitted_at").alias("max_submitted_at"),
        F.count_if(F.col("submitted_at").isNull()).alias("null_submitted"))


def orphan_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per source file: line items, and those whose product is null or not in
    the catalogue (found by a left outer join)."""
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    joined = join_lookup(line_items.select("ingest_file_name", "product_id"), known,
                         "product_id", how="left")
    return joined.groupBy("ingest_file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_known").isNull()).alias("orphans"))


def distinct_order_customer_pairs(raw: DataFrame) -> DataFrame:
    """Lines, distinct (order, customer) pairs without and with nulls, and
    distinct orders. Pairs are collapsed first (map-side), then counted."""
    pairs = raw.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    both = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    return pairs.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"),
        F.count_if(both).alias("pairs"),
        F.count(F.lit(1)).alias("pairs_with_nulls"),
        F.count_distinct("order_id").alias("orders"))


def price_math(products: DataFrame) -> DataFrame:
    """Numeric measures of catalogue prices: half-up rounding, ceiling, square
    root, natural log (null at or below zero) and the cosine of the colour
    adjustment."""
    price = F.col("price")
    return products.select(
        "product_id", F.round(price, 0).alias("price_round"),
        F.ceil(price).cast("bigint").alias("price_ceil"), F.sqrt(price).alias("price_sqrt"),
        F.when(price > 0, F.log(price)).alias("price_ln"), F.cos("color_adj").alias("adj_cos"))
