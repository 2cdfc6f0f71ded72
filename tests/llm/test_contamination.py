"""Contamination against a word-by-word search of every benchmark window."""

from __future__ import annotations

import hashlib
import random
import re

from kbpulse.llm.contamination import contamination, matches

DOCUMENTS = "doc_id long, text string, matches_of string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    have, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        pieces = [other[k : k + window] for k in range(max(1, len(other) - window + 1))] if other else []
        for piece in pieces:
            for at in range(len(have) - len(piece) + 1):
                if have[at : at + len(piece)] == piece:
                    hit.update(range(at, at + len(piece)))
                    found.add(item)
    digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return len(have), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(have)


def test_matches_brute_force(spark):
    # Random words made up for the test, with copied benchmark passages.
    draw = random.Random(5)
    items = [(k, " ".join(draw.choices("abcdé", k=draw.choice([0, 1, 3, 6, 20])))) for k in range(12)] + [(40, None), (41, "  "), (3, "a b")]
    texts = [None, "", "...", "é"]
    for _ in range(60):
        text = draw.choices(["A", "b", "C,", "d.\n", "é", "x-y"], k=draw.randrange(1, 80))
        if draw.random() < 0.7:
            text.insert(draw.randrange(len(text)), draw.choice(items)[1] or "")
        texts.append(" ".join(text))
    texts += texts[-3:]
    documents = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], DOCUMENTS).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(documents, benchmark, window=5).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected(texts[r.doc_id], items, 5), texts[r.doc_id]
        assert r.matches_of == "kept"


def test_many_benchmark_blocks_give_the_same(spark):
    items = [(k, f"one two three w{k} five six") for k in range(9)]
    documents = spark.createDataFrame([(1, "zero one two three w4 five six seven w7 one two three w7 five six")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, cut = (contamination(documents, benchmark, 4, block_bytes=n) if n else contamination(documents, benchmark, 4) for n in (None, 10))
    assert [x.drop("matches").collect() for x in (whole,)] == [x.drop("matches").collect() for x in (cut,)]
    assert whole.first().n_items == 2


def test_longest_match_and_place(spark):
    documents = spark.createDataFrame([(1, "x a b c d e y a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "a b c d e")], "item_id long, text string")
    assert [(m.start, m.length, m.item) for m in matches(documents, benchmark, window=3).first().matches] == [(1, 5, "7"), (7, 3, "7")]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(documents, benchmark).collect()] == [(2, 0, False)]
    assert contamination(documents.limit(0), benchmark).collect() == []
