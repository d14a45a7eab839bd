"""Runs of rows in time order: periods in which a key's details stayed the same,
and visits without a long pause.

A key can hold a large part of all rows, so its rows never meet in one task.
They are first cut into slices of time and joined to pieces within each slice;
then the few pieces of a key are joined across the borders by the same rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiltline.functions.columns import epoch_seconds_to_timestamp, strict_int, strict_long
from quiltline.schemas import SALES_REP_COLUMNS

HOUR = 3600


def join_pieces(pieces: DataFrame, by: list[str], goes_on: Callable[[Column], Column],
                measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Join pieces that follow each other within ``by`` in order of ``started``.
    ``goes_on`` takes the piece before and says whether this one continues it;
    ``measures`` says how each column of the pieces is summed up."""
    order = Window.partitionBy(*by).orderBy("started")
    before = F.lag(F.struct(*measures)).over(order)
    runs = (pieces.withColumn("_new", F.when(goes_on(before), 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy(*by, "_run").agg(*(how(c).alias(c) for c, how in measures.items())).drop("_run")


def join_runs(rows: DataFrame, key: str, goes_on, measures, slice_seconds: int = HOUR) -> DataFrame:
    """Runs of each ``key``, found slice by slice. ``started`` is a timestamp."""
    sliced = rows.withColumn("_slice", F.expr(f"unix_seconds(started) div {slice_seconds}"))
    pieces = join_pieces(sliced, [key, "_slice"], goes_on, measures).drop("_slice")
    return join_pieces(pieces, [key], goes_on, measures)


def rep_sightings(raw: DataFrame) -> DataFrame:
    """What raw order lines say about each sales rep at each second: the details,
    and whether a line with them has a hyphenated SSN. If lines of one second
    disagree, the greatest details count, column by column, nulls lowest. The
    sightings of several loads are summed up by the same rule, so it does not
    matter which load brought a line, or how often."""
    ssn = F.col("sales_rep_ssn")
    details = F.struct(
        strict_long(F.regexp_replace(ssn, "-", "")).alias("sales_rep_ssn"),
        *SALES_REP_COLUMNS[2:-1], strict_int("sales_rep_zip").alias("sales_rep_zip"))
    seen = raw.select("sales_rep_id", epoch_seconds_to_timestamp("submitted_at").alias("seen_at"),
                      F.struct(details.alias("details"),
                               F.coalesce(F.instr(ssn, "-") > 0, F.lit(False)).alias("hyphenated")).alias("seen"))
    return merge_sightings(seen.filter("sales_rep_id is not null and seen_at is not null"))


def merge_sightings(seen: DataFrame) -> DataFrame:
    return seen.groupBy("sales_rep_id", "seen_at").agg(F.max("seen").alias("seen"))


def rep_periods(sightings: DataFrame) -> DataFrame:
    """Sales reps with history: one row per rep and period of unchanged details,
    from its first sighting to the start of the next period."""
    seen = merge_sightings(sightings).select(
        "sales_rep_id", F.col("seen_at").alias("started"), "seen.details", "seen.hyphenated")
    periods = join_runs(seen, "sales_rep_id", lambda before: before["details"].eqNullSafe(F.col("details")),
                        {"started": F.min, "details": F.max, "hyphenated": F.max})
    later = F.lead("started").over(Window.partitionBy("sales_rep_id").orderBy("started"))
    return periods.select("sales_rep_id", "details.*", F.col("hyphenated").alias("_error_ssn_format"),
                          F.col("started").alias("valid_from"), later.alias("valid_to"))


def visits(events: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Visits of each user: events that follow each other within the pause.
    ``events`` has the columns of the clickstream, each event once."""
    bought = F.when(F.col("event_name") == "purchase", 1).otherwise(0).cast("long")
    source = F.col("traffic_source")
    rows = events.withColumn("started", F.timestamp_micros("event_timestamp")).select(
        "user_id", "started", F.col("started").alias("ended"), F.lit(1).cast("long").alias("events"),
        # the smallest entry is the earliest event's source; of several, a known one
        F.struct("started", source.isNull().alias("unknown"), source.alias("source")).alias("entry"),
        bought.alias("purchases"),
        F.when(F.col("event_name") == "purchase", F.col("ecommerce.purchase_revenue_in_usd")).alias("revenue"))
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    found = join_runs(rows, "user_id", lambda before: F.col("started") <= before["ended"] + pause,
                      {"started": F.min, "ended": F.max, "events": F.sum, "entry": F.min,
                       "purchases": F.sum, "revenue": F.sum})
    return found.select("user_id", F.col("started").alias("session_start"), F.col("ended").alias("session_end"),
                        "events", F.col("entry.source").alias("traffic_source"), "purchases", "revenue")
