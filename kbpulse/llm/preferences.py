"""Preference pairs for training: a shared prompt and two masked completions.

The turns that a chosen and a rejected conversation have in common from the
start are rendered once as the prompt. What follows is rendered for each side,
with the character spans that a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered around its text.
HEAD, TAIL = "<|im_start|>{role}\n", "<|im_end|>\n"


def _rendered(turn: Column) -> Column:
    before, after = HEAD.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(TAIL))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _learned(turns: Column) -> Column:
    """Start and length, in characters, of the assistant's texts and their ends within the rendered turns."""
    head, tail = len(HEAD.replace("{role}", "")), len(TAIL)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + head + F.length(turn["role"])
        size = F.length(turn["text"]) + tail
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((begin + size).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, state, step, lambda done: done["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations: ``prompt``, ``chosen`` and ``rejected``, with what to learn.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn`` (a
    number that orders the turns), ``role`` and ``text``. A turn belongs to the
    prompt if both sides are equal up to it. ``chosen_spans`` and
    ``rejected_spans`` mark the assistant's turns of the completions; everything
    else is masked. Null roles and texts count as empty. Of rows that repeat a
    turn, the one with the smallest role and text counts. Rows without a pair,
    turn or side are ignored. Equal conversations give two empty completions.

    A pair is one training example, so it is one row however many turns it has.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = {side: F.min(F.when(F.col("side") == side, said)).alias(side) for side in ("chosen", "rejected")}
    usable = turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
    aligned = usable.groupBy("pair_id", F.col("turn").cast("long").alias("turn")).agg(*sides.values())
    parting = aligned.where("not chosen <=> rejected").groupBy("pair_id").agg(F.min("turn").alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    cells = F.struct("turn", shared.alias("shared"), "chosen", "rejected")
    rows = aligned.join(parting, "pair_id", "left").groupBy("pair_id").agg(F.sort_array(F.collect_list(cells)).alias("cells"))

    def of(side: str, common: bool) -> Column:
        mine = F.filter("cells", lambda x: (x["shared"] == common) & x[side].isNotNull())
        return F.transform(mine, lambda x: x[side])

    return rows.select(
        "pair_id",
        _text(of("chosen", True)).alias("prompt"),
        *[_text(of(side, False)).alias(side) for side in ("chosen", "rejected")],
        *[_learned(of(side, False)).alias(f"{side}_spans") for side in ("chosen", "rejected")],
    )
