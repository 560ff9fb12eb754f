"""Preference pairs for training, with DataFrame functions only.

A pair is a chosen and a rejected conversation that begin alike. Their common
turns are rendered once, as the prompt; what follows becomes two completions,
each with the character spans on which the model is to be trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def _rendered(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(CLOSE), t["text"], F.lit(END)))


def _spans(turns: Column, trained_role: str) -> Column:
    """Spans of the trained role's texts, each with its end mark, in the rendered turns."""
    before = lambda t: F.length(t["role"]) + len(OPEN) + len(CLOSE)
    step = lambda acc, t: F.struct(
        (acc["at"] + before(t) + F.length(t["text"]) + len(END)).alias("at"),
        F.when(
            t["role"] == trained_role,
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + before(t)).alias("start"),
                (acc["at"] + before(t) + F.length(t["text"]) + len(END)).alias("end"),
            ))),
        ).otherwise(acc["spans"]).alias("spans"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per pair: its prompt and two masked completions.

    `turns` has pair_id, side (`chosen` or `rejected`), turn, role and text.
    Columns: pair_id, prompt_turns, prompt, chosen, chosen_spans, rejected,
    rejected_spans. Spans count characters of their completion; all others are
    masked.

    Turns stand in order of their number, then role and text. Exact repeated
    rows count once. Null roles and texts are empty. A pair that lacks one side
    has an empty completion there; two equal sides leave both empty. Other
    columns are ignored, and rows of another side too.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn)))
    plain = lambda name: F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = (
        turns.where(F.col("side").isin("chosen", "rejected"))
        .groupBy("pair_id").agg(side("chosen").alias("c"), side("rejected").alias("r"))
        .select("pair_id", plain("c").alias("c"), plain("r").alias("r"))
    )
    alike = F.zip_with("c", "r", lambda c, r: c.eqNullSafe(r))
    first_unlike = F.array_position(alike, False)
    common = F.when(first_unlike > 0, first_unlike - 1).otherwise(F.size("c")).cast("int")
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    pairs = pairs.withColumn("prompt_turns", common)
    return pairs.select(
        "pair_id", "prompt_turns",
        F.array_join(_rendered(F.slice("c", F.lit(1), F.col("prompt_turns"))), "").alias("prompt"),
        F.array_join(_rendered(rest("c")), "").alias("chosen"),
        _spans(rest("c"), trained_role).alias("chosen_spans"),
        F.array_join(_rendered(rest("r")), "").alias("rejected"),
        _spans(rest("r"), trained_role).alias("rejected_spans"),
    )
