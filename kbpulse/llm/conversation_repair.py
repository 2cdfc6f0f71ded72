"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of turn.

A repaired conversation has the roles ``(system)? (user assistant)*``; a system turn
needs an exchange after it. Turns are kept, given another role, deleted, or added
without text, each at a price.

A conversation may be far larger than a task's memory, so it is streamed. Rows are
brought together by conversation and sorted so that each conversation comes twice:

1. Last turn first, without texts. Dynamic programming carries, from one Arrow batch to
   the next, what the rest of the conversation costs from each state, and leaves one
   byte per turn that holds the best edit in each state.
2. First turn first, with texts. The bytes are read backwards and name the edits.

Python does one dictionary lookup per turn in the first pass: costs are kept relative
to each other, so they take few different values.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETAG, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACES = " \t\n\x0b\f\r"
#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)
#: Edits in the order that settles ties.
EDITS = "DIKR"
NEVER = 1 << 30
FAULTS = ["blank", "duplicate", "truncated"]


class Step(NamedTuple):
    """What a turn adds: ``paid`` in every state, the states' costs beyond that, and the best edits, two bits each."""

    paid: int
    costs: tuple[int, ...]
    edits: int


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):  # no state is more than two added turns away from a good one
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return costs


#: Costs after the last turn: a system turn or a question alone is no end.
END = tuple(_with_inserts([0, NEVER, NEVER, 0]))


@cache
def before(costs: tuple[int, ...], role: int, cut_off: bool, must_go: bool) -> Step:
    """The costs before a turn, from the costs after it. ``role`` is its state, or START for any other role."""
    ways = []
    for state in range(4):
        way = {"D": DELETE + costs[state]}
        if not must_go:
            price = CUT_OFF if cut_off else 0
            way["R"] = RETAG + price + costs[DUE[state]]
            if role and (role == DUE[state] or (role == SYSTEM and state == START)):
                way["K"] = price + costs[role]
        ways.append(way)
    best = _with_inserts([min(way.values()) for way in ways])
    edits = 0
    for state, way in enumerate(ways):
        way["I"] = INSERT + best[DUE[state]]
        edits |= EDITS.index(min(edit for edit, cost in way.items() if cost == best[state])) << 2 * state
    paid = min(best)
    return Step(paid, tuple(cost - paid for cost in best), edits)


class Stack:
    """Bytes that come back last in, first out. All but the newest block lie in the task's own spill file."""

    def __init__(self, block: int):
        self._block, self._newest, self._spilled = block, bytearray(), None

    def push(self, byte: int) -> None:
        if len(self._newest) == self._block:
            self._spilled = self._spilled or tempfile.TemporaryFile()
            self._spilled.write(self._newest)
            self._newest.clear()
        self._newest.append(byte)

    def pop(self) -> int:
        if not self._newest:
            self._spilled.seek(-self._block, 1)
            self._newest.extend(self._spilled.read(self._block))
            self._spilled.seek(-self._block, 1)
        return self._newest.pop()


def _streamed(turns: DataFrame, conversation: str) -> DataFrame:
    """Every turn twice, as the passes need it: ``_id, _back, _opens, role, text`` and the turn's properties."""
    key = F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit(""))  # text, so that no id is rounded in pandas
    rows = turns.select(
        key.alias("_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")],
    ).repartition("_id")
    within = Window.partitionBy("_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "copy")
    initial, last = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    number = F.row_number().over(within)
    gap = F.greatest(F.col("turn") - F.lag("turn").over(within) - 1, F.lit(0))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("_id", "role", "text").orderBy("turn")) > 1).select(
        "*",
        number.alias("_number"),
        F.coalesce(gap, F.lit(0)).alias("gap"),
        ((number > 1) & ~F.concat(F.lag(initial).over(within), initial).isin("su", "ua", "au")).alias("illegal"),
        F.when(last == "", 1).when(F.col("copy"), 2).when(~last.isin(".", "!", "?"), 3).otherwise(0).alias("fault"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START).alias("state"),
    )
    back = F.col("_back")
    texts = [F.when(~back, F.col(name)).alias(name) for name in ("role", "text")]
    return (
        rows.withColumn("_back", F.explode(F.array(F.lit(True), F.lit(False))))
        .select("_id", "_back", F.when(back, -F.col("_number")).otherwise(F.col("_number")).alias("_place"), "gap", "illegal", "fault", "state", *texts)
        .sortWithinPartitions("_id", F.desc("_back"), "_place")
    )


class Turn(NamedTuple):
    """An edit of the first-turn-first pass; ``turn`` is the row it concerns, if any."""

    conversation: str
    edit: str
    role: str | None
    text: str | None
    cost: int
    turn: tuple | None


def _edits(batches: Iterator[pd.DataFrame], block: int) -> Iterator[Turn]:
    """All edits, in order; each conversation ends with an edit called ``end``."""
    roles = {USER: "user", ASSISTANT: "assistant"}
    current, back, costs, cost, state, stack = None, False, END, 0, START, None

    def finish() -> Iterator[Turn]:
        place = state
        while place in (SYSTEM, USER):
            place = DUE[place]
            yield Turn(current, "I", roles[place], "", cost, None)
        yield Turn(current, "end", None, None, cost, None)

    for batch in batches:
        for name, to_front, gap, illegal, fault, role, said_by, text in zip(
            *[batch[c].tolist() for c in ("_id", "_back", "gap", "illegal", "fault", "state", "role", "text")], strict=True
        ):
            if to_front:
                if name != current:
                    if current is not None:
                        yield from finish()
                    current, costs, cost, stack = name, END, 0, Stack(block)
                step = before(costs, role, fault == 3, fault in (1, 2))
                cost, costs, back = cost + step.paid, step.costs, True
                stack.push(step.edits)
                continue
            if back:
                back, state, cost = False, START, cost + costs[START]
            edits = stack.pop()
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                state = DUE[state]
                yield Turn(name, edit, roles[state], "", cost, None)
            if edit == "K":
                state = role
            elif edit == "R":
                state = DUE[state]
                said_by = roles[state]
            yield Turn(name, edit, said_by, text, cost, (gap, illegal, fault))
    if current is not None:
        yield from finish()


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", block: int = 1 << 20, batch: int = 10_000) -> DataFrame:
    """The turns of all repaired conversations: ``conversation, place`` (from 0)``, role, text, edit``.

    ``turns`` has an id column named by ``conversation``, and ``turn``, ``role`` and ``text``;
    others play no role. ``edit`` is K (kept), R (given another role) or I (added). Turns are
    ordered by ``turn``, nulls first, then by role and text. A null role or text counts as a
    space. Blank turns, and turns that repeat an earlier role and text, are deleted; so are
    those whose text is cut off (does not end in ``. ! ?``), if that is cheaper. A null id is
    a conversation of its own. A conversation with nothing left has no rows.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, place = [], 0
        for edit in _edits(batches, block):
            if edit.edit == "end":
                place = 0
            elif edit.edit != "D":
                rows.append((edit.conversation, place, edit.role, edit.text, edit.edit))
                place += 1
            if len(rows) == batch:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = ["_id", "place", "role", "text", "edit"]
    found = _streamed(turns, conversation).mapInPandas(repair, "_id string, place long, role string, text string, edit string")
    return found.select(_named(turns, conversation), *columns[1:])


def repair_reports(turns: DataFrame, conversation: str = "conv_id", block: int = 1 << 20, batch: int = 10_000) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    ``gaps`` counts turn numbers that are missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours
    whose roles can't follow each other. ``cost`` is the repair's price, ``audit`` its edits
    in order (K, R, I, and D for deleted; of equally cheap ones the first in the alphabet),
    and ``repaired_sha256`` the hash of the repaired ``role:text`` lines. See
    ``repaired_turns`` for the input; without rows there are no conversations.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sums, audit, lines = [], [0] * 5, [], hashlib.sha256()
        filled = False
        for edit in _edits(batches, block):
            if edit.edit == "end":
                rows.append((edit.conversation, *sums, edit.cost, "".join(audit), lines.hexdigest()))
                sums, audit, lines, filled = [0] * 5, [], hashlib.sha256(), False
                if len(rows) == batch:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                continue
            audit.append(edit.edit)
            if edit.turn:
                gap, illegal, fault = edit.turn
                sums[0] += gap
                sums[4] += illegal
                if fault:
                    sums[fault] += 1
            if edit.edit != "D":
                lines.update(f"{chr(10) if filled else ''}{edit.role}:{edit.text}".encode())
                filled = True
        yield pd.DataFrame(rows, columns=columns)

    counts = ["gaps", *FAULTS, "illegal", "cost"]
    columns = ["_id", *counts, "audit", "repaired_sha256"]
    schema = ", ".join(["_id string", *[f"{name} long" for name in counts], "audit string", "repaired_sha256 string"])
    return _streamed(turns, conversation).mapInPandas(report, schema).select(_named(turns, conversation), *columns[1:])


def _named(turns: DataFrame, conversation: str):
    """The conversation's id in its own type again."""
    return F.when(F.col("_id") != "", F.substr("_id", F.lit(2))).cast(turns.schema[conversation].dataType).alias(conversation)
