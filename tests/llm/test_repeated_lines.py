"""Removal of repeated passages against a plain search over all line runs."""

from __future__ import annotations

import random

from kbpulse.llm.repeated_lines import without_repeated_lines


def expected(rows, least):
    """Cut every run of lines that has enough words and starts and ends with some, if it stands further up too."""
    seen, result = set(), {}
    for doc, text in sorted(rows):
        lines = [x.strip() for x in text.split("\n")]
        gone = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if lines[a] and lines[b] and sum(len(x.split()) for x in lines[a : b + 1]) >= least:
                    if tuple(lines[a : b + 1]) in seen:
                        gone.update(range(a, b + 1))
                    seen.add(tuple(lines[a : b + 1]))
        for k in range(len(lines) if gone else 0):
            before = next((j for j in range(k, -1, -1) if lines[j]), None)
            after = next((j for j in range(k, len(lines)) if lines[j]), None)
            if not lines[k] and {before, after} <= gone | {None}:
                gone.add(k)
        result[doc] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    return result


def test_matches_plain_search(spark):
    # Lines made up for the test; passages recur whole, in part and within a text.
    draw = random.Random(3)
    pool = [" ".join(draw.choices("abcdefgh", k=draw.randrange(0, 7))) for _ in range(40)]
    rows = []
    for doc in range(80):
        lines = draw.choices(pool, k=draw.randrange(0, 12))
        if rows and draw.random() < 0.6:
            old = draw.choice(rows)[1].split("\n")
            a = draw.randrange(len(old))
            lines[3:3] = old[a : a + 5]
        rows.append((doc, "\n".join(lines)))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in without_repeated_lines(documents, least_words=8).collect()}
    assert got == expected(rows, 8)


def test_odd_rows_and_extra_columns(spark):
    long = " ".join(["word"] * 60)
    rows = [(1, long, "a"), (2, f"own\n{long}\nlast", "b"), (None, long, "c"), (4, None, "d"), (5, "", "e"), (6, "short", "f"), (7, "short", "g")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, first string")
    got = {r.first: (r.doc_id, r.text, r.removed_lines) for r in without_repeated_lines(documents).collect()}
    assert got == {
        "a": (1, long, 0), "b": (2, "own\nlast", 1), "c": (None, "", 1), "d": (4, None, 0), "e": (5, "", 0), "f": (6, "short", 0), "g": (7, "short", 0),
    }
    assert without_repeated_lines(documents.limit(0)).collect() == []


def test_short_ends_of_copies_go(spark):
    # Made-up passages: the first two share their long line, and the last two copy them whole.
    long = " ".join(["word"] * 60)
    texts = [f"{long}\none end", f"start\n{long}\n\nother end", f"{long}\none end", f"start\n{long}\n\nother end\n"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(documents).collect()}
    assert got == {0: (texts[0], 0), 1: ("start\n\nother end", 1), 2: ("", 2), 3: ("", 5)}
