"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """One turn as text: its role as a header line, then what was said."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id``.

    Returns ``conv_id``, ``prompt_turns``, ``prompt`` (the longest common beginning, rendered once), and
    ``chosen`` and ``rejected``: what follows in each, as an array of rendered turns with ``trained``, true for
    the assistant's turns. The loss covers only those.

    Turns are ordered by ``turn``, ties by role and text, and repeated turns count once each. NULL roles and
    texts render as empty. Equal conversations have empty completions. Conversations that only one table
    has, and turns without ``conv_id``, form no pair. One conversation becomes one row, as one example."""
    turns = chosen.select("conv_id", F.lit(True).alias("good"), "turn", "role", "text").unionByName(
        rejected.select("conv_id", F.lit(False).alias("good"), "turn", "role", "text"))
    turn = F.struct("turn", "role", "text")
    side = lambda good: F.array_sort(F.collect_list(F.when(F.col("good") == good, turn)))
    pairs = (turns.where("conv_id is not null").groupBy("conv_id").agg(side(True).alias("c"), side(False).alias("r"))
             .where((F.size("c") > 0) & (F.size("r") > 0)))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                      & a.isNotNull() & b.isNotNull())
    prefix = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size("c")).cast("int")
    completion = lambda turns: F.transform(
        F.slice(turns, F.col("prompt_turns") + 1, F.size(turns)),
        lambda t: F.struct(render(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))
    return pairs.withColumn("prompt_turns", prefix).select(
        "conv_id", "prompt_turns",
        F.array_join(F.transform(F.slice("c", 1, F.col("prompt_turns")), render), "").alias("prompt"),
        completion("c").alias("chosen"), completion("r").alias("rejected"))
