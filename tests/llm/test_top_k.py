"""Top-k search against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from kbpulse.llm.top_k import best_of_block, top_k


def expected(rows, best):
    usable = {k: [math.floor(256 * x) for x in v] for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in usable:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), k) for k, v in usable.items() if k != q)
            for rank, (score, k) in enumerate(scores[:best], 1):
                yield q, rank, k, -score


def test_matches_all_products(spark):
    draw = random.Random(1)
    rows = [(k, [draw.gauss(0, 1) for _ in range(6)]) for k in range(150)]
    rows += [(k, rows[3][1]) for k in range(150, 190)]  # ties
    rows += [(200, None), (210, [None] * 6), (220, [float("nan")] * 6), (230, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k(vectors, F.col("vec_id") % 10 == 0, block_rows=50, query_rows=7).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 5))
    assert top_k(vectors.limit(0), F.lit(True)).collect() == []
    assert top_k(vectors.limit(1), F.lit(True)).collect() == []


def test_reading_stops_early_on_a_clear_winner():
    draw = np.random.default_rng(0)
    candidates = draw.integers(0, 10, (500, 3))
    candidates[7] = 1000
    rows, scores = best_of_block(np.array([[1, 2, 3]]), candidates, np.arange(500), 1)[0]
    assert rows.tolist() == [7] and scores.tolist() == [6000]
