"""The byte model's probabilities, and the word model against a direct computation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kbpulse.llm.language_model import ORDER, Model, chunk_counts, in_chunks, strings, text_scores, word_scores

TEXTS = ["The cat sat.", "the  cat\tran", "", None, "a cat", "Über cat " * 5, "cat"]


def test_texts_are_read_as_words_with_single_spaces():
    numbers, starts = strings(pa.array([" A  b\n", None, "", "cd"]))
    assert (numbers & np.uint64(255)).astype(np.uint8).tobytes() == b"a b\n\n\ncd\n"
    assert starts.tolist() == [0, 4, 5, 6, 9]
    assert int(numbers[7]) == int.from_bytes(b"\n" * (ORDER - 1) + b"cd", "big")


def test_probabilities_after_any_context_sum_to_one():
    keys, counts = np.unique(strings(pa.array(TEXTS))[0], return_counts=True)
    model = Model(keys, counts)
    for context in (b"\n" * ORDER, b"\n\n\n\n\n\n\nthe ", b"the cat ", b"zzzzzzzcat", b"zzzzzzzzzz", b"\n\n\n\n\n\n\n\nt"):
        asked = np.array([int.from_bytes(context[-ORDER:] + bytes([k]), "big") for k in range(256)], np.uint64)
        assert (10 ** model.log10(asked)).sum() == pytest.approx(1)


def test_word_model_and_blocks(spark):
    documents = spark.createDataFrame([(k, t) for k, t in enumerate([*TEXTS, "new cat"])], "doc_id long, text string")
    chunks = in_chunks(documents, F.col("doc_id") < 7)
    counts = chunk_counts(chunks)
    tokens = [[*(t or "").replace("T", "t").split(), None] for t in [*TEXTS, "new cat"]]
    seen = Counter(x for t in tokens[:7] for x in t)
    learned, seen_ = np.unique(strings(pa.array(TEXTS))[0], return_counts=True)
    keys, starts = strings(pa.array([*TEXTS, "new cat"]))
    direct = dict(enumerate(np.add.reduceat(Model(learned, seen_).log10(keys), starts[:-1])))
    small = in_chunks(documents, F.col("doc_id") < 7, size=1)
    for pieces, block in ((chunks, 1000), (chunks, 5), (small, 5)):
        scores = text_scores(pieces, chunk_counts(pieces), block).collect()
        assert {r.doc_id: r.score for r in scores} == pytest.approx(direct)
    for frequent in (2, 1000):
        rows = word_scores(documents, counts, frequent).collect()
        assert len(rows) == 8
        for r in rows:
            mine = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(x in seen for x in mine), seen.total())
            assert r.base_score == pytest.approx(sum(math.log10((seen[x] + 1) / (seen.total() + len(seen) + 1)) for x in mine))


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    chunks = in_chunks(documents, F.lit(False))
    counts = chunk_counts(chunks)
    assert text_scores(chunks, counts).first().score == pytest.approx(-3 * math.log10(256))
    assert word_scores(documents, counts).first().base_score == pytest.approx(0)


def test_columns_named_like_results_are_replaced(spark):
    plain = spark.createDataFrame([(k, t) for k, t in enumerate([*TEXTS, "cat"])], "doc_id long, text string")
    clashing = plain.selectExpr("'x' score", "doc_id", "'y' n_tokens", "text", "'z' base_score", "7 train_tokens", "true n_known", "'kept' rare")
    found = []
    for documents in (plain, clashing):
        chunks = in_chunks(documents, F.lit(True))
        counts = chunk_counts(chunks)
        scored = word_scores(text_scores(chunks, counts), counts)
        found.append({r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in scored.collect()})
    assert found[0].keys() == found[1].keys()
    for doc_id, values in found[0].items():
        assert values == pytest.approx(found[1][doc_id])
    assert {r.rare for r in scored.collect()} == {"kept"}
