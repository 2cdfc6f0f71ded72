"""Conversation repair against a search through all edits. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from kbpulse.llm.conversation_repair import repair_reports, repaired_turns

GOOD = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, clash string"


def faults(rows):
    found, seen = [], set()
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, edits and repaired lines of the best repair, by trying everything up to two added turns in a row."""
    found = faults(rows)
    best = [(10**9, "", ())]

    def go(k, cost, audit, kept, added):
        if (cost, audit) > best[0][:2] and cost >= best[0][0]:
            return
        if k == len(rows) and GOOD.fullmatch("".join(line[:1] for line in kept)):
            best[0] = min(best[0], (cost, audit, kept))
        if k < len(rows):
            (role, text), fault = rows[k], found[k]
            go(k + 1, cost + 2, audit + "D", kept, 0)
            if fault in ("", "truncated"):
                price = cost + 5 * (fault == "truncated")
                go(k + 1, price, audit + "K", (*kept, f"{role}:{text}"), 0)
                for other in ("user", "assistant"):
                    go(k + 1, price + 1, audit + "R", (*kept, f"{other}:{text}"), 0)
        if added < 2:
            for role in ("user", "assistant"):
                go(k, cost + 5, audit + "I", (*kept, f"{role}:"), added + 1)

    go(0, 0, "", (), 0)
    return best[0]


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    turns = {t for t, _, _ in rows if t is not None}
    said = [row[1:] for row in rows]
    kinds = faults(said)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:], strict=False)]
    cost, audit, kept = cheapest(said)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [kinds.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()), kept


def test_equals_the_best_of_all_edits(spark):
    draw = random.Random(7)
    conversations = {None: [(0, "user", "Hi."), (1, "assistant", "Yo.")]}
    for k in range(120):
        roles = ["system", "user", "assistant", "user", "assistant", None, "tool", ""]
        texts = ["Good.", "Fine!", "Cut off", "  ", None, "So? \n", "é.", "A: b."]
        length = draw.randrange(1, 7)
        conversations[2**60 + k] = [(draw.choice([None, *range(9)]), draw.choice(roles[: draw.choice([3, 5, 8])]), draw.choice(texts)) for _ in range(length)]
    rows = [(k, *turn, "x") for k, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    wanted = {k: expected(turns) for k, turns in conversations.items()}
    assert {r.conv_id: tuple(r[1:]) for r in repair_reports(frame, batch=7).collect()} == {k: report for k, (report, _) in wanted.items()}
    found = {}
    for r in sorted(repaired_turns(frame, batch=7).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        found.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert found == {k: list(kept) for k, (_, kept) in wanted.items() if kept}


def test_giant_conversation_over_many_batches(spark):
    size = 30_000
    rows = spark.range(size).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 1000 = 999, 'Cut', concat('Turn ', id, '.')) as text"
    )
    found = repair_reports(rows, block=100).first()
    # A cut-off reply goes, or is a copy of an earlier one and has to go, and its question with it.
    assert (found.truncated, found.duplicate, len(found.audit)) == (1, 29, size)
    assert found.audit.count("D") == 60 and found.cost == 120
    assert repaired_turns(rows, block=100).count() == size - 60


def test_no_rows(spark):
    assert repair_reports(spark.createDataFrame([], TURNS)).collect() == []
    assert repaired_turns(spark.createDataFrame([], TURNS)).collect() == []
