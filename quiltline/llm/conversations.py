"""Chat formatting of logged conversations.

Chat logs are often cumulative: each request stores the conversation so far, so
one chat appears as many snapshots, each the beginning of the next. A rolling
hash over the turns names every beginning of every conversation. A conversation
whose full hash is a proper beginning of another one is a snapshot and goes;
the maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn markers of the ChatML format.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, place, prefix, last, role, text)`` per turn: its place from
    1, a 128-bit hash of the turns up to it, and whether it is the last.

    The hash of a beginning is the running exclusive-or of two 64-bit hashes of
    each turn with its place. Turns are ordered by turn number, then role and
    text; rows repeated in full count once. Null roles and texts count as
    empty. Rows without a conversation id belong to none and are left out.
    """
    rows = (turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
            .filter("conv_id is not null").distinct())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "last", F.lead("conv_id").over(order).isNull())
    return placed.select(
        "conv_id", "place", "last", "role", "text",
        F.struct(F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("a"),
                 F.bit_xor(F.xxhash64(F.lit("b"), "text", "place", "role")).over(so_far).alias("b")).alias("prefix"))


def maximal_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of the conversations that aren't the
    beginning of another. Of equal conversations the smallest id stays."""
    hashed = prefix_hashes(turns, **columns)
    whole = (hashed.filter("last").groupBy("prefix", F.col("place").alias("n_turns"))
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    begun = hashed.filter("not last").select("prefix").distinct()
    return whole.join(begun, "prefix", "left_anti").select("conv_id", "n_turns", "n_copies")


def format_chats(turns: DataFrame, **columns: str) -> DataFrame:
    """Collapse snapshots and render what stays: ``(conv_id, n_turns, n_copies,
    chat)``. Each turn becomes a start marker, its role, a line break, the text
    and an end marker. Markers inside a text lose their bars, so a text can't
    open a turn of its own. An empty table gives an empty result."""
    kept = maximal_conversations(turns, **columns)
    plain = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<$1>")
    rendered = F.concat(F.lit(TURN_START), "role", F.lit("\n"), plain, F.lit(TURN_END + "\n"))
    chats = (prefix_hashes(turns, **columns).join(kept.select("conv_id"), "conv_id", "left_semi")
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", rendered.alias("turn")))).alias("t"))
             .select("conv_id", F.array_join(F.col("t.turn"), "").alias("chat")))
    return kept.join(chats, "conv_id")
