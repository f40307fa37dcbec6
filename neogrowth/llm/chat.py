"""Logged conversations to training texts, without the snapshots that a longer log repeats.

Chat services often log a conversation anew after every reply, so most logs are a prefix of a
longer one.  A hash of each turn and its position, folded over the turns before it, names every
prefix; a conversation whose full hash is a shorter prefix of another one goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neogrowth.llm.tables import cut

# Each turn is written as START role newline text END newline.
START, END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns, length, h1, h2)``: the hash of the first ``turns`` turns of each conversation.

    ``length`` is the conversation's number of turns.  Turns are ordered by turn number (nulls
    first), role and text; exact repeats of a turn count once.
    """
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", content.alias("content"))
    fresh = rows.withColumn("last", F.lag(F.struct("turn", "content")).over(order)).filter(
        ~F.struct("turn", "content").eqNullSafe(F.col("last"))
    )
    placed = fresh.withColumn("turns", F.row_number().over(order))
    folded = (F.bit_xor(F.xxhash64(F.lit(seed), "turns", "content")).over(so_far).alias(f"h{seed}") for seed in (1, 2))
    return placed.select("conv_id", "turns", F.count("*").over(Window.partitionBy("conv_id")).alias("length"), *folded)


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of the conversations that no longer one starts with; of equal ones the smallest id stays."""
    prefixes = cut(turn_prefixes(turns))
    key = ["turns", "h1", "h2"]
    whole = prefixes.filter("turns = length").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.filter("turns < length").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id", "turns")


def render(role: Column, text: Column) -> Column:
    """One turn in the chat format; an opening ``<|`` inside the data becomes ``< |``, so it cannot pose as markup."""
    role, text = (F.replace(F.coalesce(c, F.lit(d)), F.lit("<|"), F.lit("< |")) for c, d in ((role, "unknown"), (text, "")))
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns, text)``: every maximal conversation rendered as one training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part.  Null roles
    are written ``unknown``, null texts are empty turns, rows without a ``conv_id`` belong to no
    conversation and are left out.  An empty table gives an empty result.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    lines = turns.select("conv_id", F.struct("turn", content.alias("content"), render(F.col("role"), F.col("text")).alias("line")).alias("said"))
    kept = lines.join(longest_conversations(turns), "conv_id")
    said = F.array_sort(F.array_distinct(F.collect_list("said")))
    return kept.groupBy("conv_id", "turns").agg(F.concat_ws("", F.transform(said, lambda s: s["line"])).alias("text"))
