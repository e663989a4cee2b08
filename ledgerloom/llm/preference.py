"""Format pairs of a chosen and a rejected conversation for preference training.

Both conversations of a pair mostly begin alike. The turns that they share are rendered
once, as the prompt; what follows is rendered for each side as its completion. The spans of
a completion that a model should learn (assistant texts and the end mark) are returned
beside it as character offsets. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def _learned(turns: Column) -> Column:
    """Character spans of the assistant's words in the rendered turns."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["role"].eqNullSafe("assistant"), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, step, lambda s: s["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each pair: prompt, both completions, and the spans to learn.

    Both sides have ``pair_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. A turn that comes more than once counts once (of different versions, the least
    in the order of role and text). Null texts are empty; rows with a null pair_id or turn
    belong nowhere and go. Two equal conversations are all prompt; a pair with one side
    only has an empty prompt and an empty other completion.
    """
    sides = [
        side.select("pair_id", F.lit(name).alias("side"), "turn", F.struct("role", "text").alias("said")).where("pair_id is not null and turn is not null")
        for name, side in (("chosen", chosen), ("rejected", rejected))
    ]
    # Copies of a turn are merged before the shuffle, however many there are.
    turns = sides[0].unionByName(sides[1]).groupBy("pair_id", "side", "turn").agg(F.min("said").alias("said"))
    of = lambda name: F.transform(F.sort_array(F.collect_list(F.when(F.col("side") == name, F.struct("turn", "said")))), lambda x: x["said"])
    pairs = turns.groupBy("pair_id").agg(of("chosen").alias("chosen"), of("rejected").alias("rejected"))
    alike = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    differs = F.array_position(alike, False)
    pairs = pairs.withColumn("common_turns", F.when(differs > 0, differs - 1).otherwise(F.size(alike)).cast("int"))
    rest = {side: F.slice(side, F.col("common_turns") + 1, F.greatest(F.size(side) - F.col("common_turns"), F.lit(0))) for side in ("chosen", "rejected")}
    return pairs.select(
        "pair_id", "common_turns", _render(F.slice("chosen", F.lit(1), F.col("common_turns"))).alias("prompt"),
        *(f(turns).alias(f"{side}_{name}") for side, turns in rest.items() for name, f in (("completion", _render), ("learned", _learned))),
    )
