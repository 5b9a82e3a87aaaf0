"""Preference pairs for training: one prompt, and a chosen and a rejected completion.

The turns that both conversations begin with are the prompt.  What follows in each is its
completion, given as segments that are either learned (what the assistant says, with its end
mark) or masked (turn headers and everything others say).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """The turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit(TURN_END))), "")


def segments(turns: Column) -> Column:
    """Array of ``text, learn``; the texts joined are the rendered turns."""
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                part(header(t), F.lit(False)), part(F.concat(t["text"], F.lit(TURN_END)), t["role"] == "assistant")
            ),
        )
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows (pair_id, side, turn, role, text).

    ``side`` is ``chosen`` or ``rejected``; other rows are ignored, and so is a null pair_id.
    Turns are ordered by ``turn``, then role and text; exact repeats count once.  A null role
    is ``unknown``, a null text empty.  ``prompt_turns`` counts the common turns.  If the two
    conversations are equal, or one of them is missing, there is no preference in them and
    both completions are empty or one-sided; ``usable`` is true only if each side has
    something to learn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.transform(
        F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))), lambda t: F.struct(t["role"], t["text"])
    ).alias(name)
    both = turns.where("pair_id is not null").groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, False)
    after = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    learned = lambda name: F.exists(name, lambda s: s["learn"])
    return (
        both.withColumn("prompt_turns", F.when(first_difference == 0, F.size(same)).otherwise(first_difference - 1).cast("int"))
        .select(
            "pair_id",
            "prompt_turns",
            rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
            segments(after("chosen")).alias("chosen"),
            segments(after("rejected")).alias("rejected"),
        )
        .withColumn("usable", learned("chosen") & learned("rejected"))
    )
