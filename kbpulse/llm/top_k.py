"""Exact top-k inner products by sorted lists without random access.

Each vector component has its own list of all candidates, sorted by value. The
lists are read in step from the end that a query's sign favours. What has been
read of a candidate, and the value where reading stands, bound its score from
below and above. A query stops as soon as no candidate outside the best k can
reach them, and only the remaining candidates' scores are resolved in full.

Candidates and queries are dealt to blocks of bounded size, and every block of
candidates meets every block of queries once. A block's bounds are computed for
all its queries together: reading all lists to one depth clips the candidates'
components at the value reached there, so both bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kbpulse.llm.store import saved, table

BEST = 5
SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
#: Shares of the lists after which the bounds are compared; at last all is read.
DEPTHS = (0.125, 0.5, 0.9, 0.97, 1)
#: Queries whose bounds are held in memory together.
TOGETHER = 128


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    result = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    result[np.arange(result.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return result


def bounds(queries: np.ndarray, candidates: np.ndarray, ordered: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible scores once ``depth`` entries of every list are read.

    ``ordered`` holds each component's list in rising order.
    """
    liked, disliked = np.maximum(queries, 0), np.minimum(queries, 0)
    high, low = ordered[-depth], ordered[depth - 1]
    lowest = liked @ np.where(candidates >= high, candidates, ordered[0]).T + disliked @ np.where(candidates <= low, candidates, ordered[-1]).T
    highest = liked @ np.maximum(candidates, high).T + disliked @ np.minimum(candidates, low).T
    return lowest, highest


def best_of_block(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, best: int, depths: tuple = DEPTHS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows and scores of its ``best`` candidates; equal scores go to smaller ids."""
    width = max(queries.shape[1], candidates.shape[1])
    queries, candidates = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, candidates))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(width, 1)
    if largest < 2**53:  # then floating-point products are exact, and fast
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    ordered = np.sort(candidates, axis=0)
    best_rows: list = [None] * len(queries)
    reading = np.arange(len(queries))
    count = min(best, len(candidates))
    for depth in depths:
        if not len(reading):
            break
        lowest, highest = bounds(queries[reading], candidates, ordered, max(1, int(depth * len(candidates))))
        reach = np.partition(lowest, -count, axis=1)[:, -count]
        possible = highest >= reach[:, None]
        # With everything read both bounds are the score, so only ties are left.
        done = (possible.sum(axis=1) <= 4 * best) | (depth == 1)
        for k in np.flatnonzero(done):
            rows = np.flatnonzero(possible[k])
            best_rows[reading[k]] = _first(rows, candidates[rows] @ queries[reading[k]], ids, best)
        reading = reading[~done]
    return best_rows


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids[rows], -scores))[:best]
    return rows[order], scores[order]


def _own(blocks: int) -> Column:
    """The block of a vector."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))


def _every(blocks: int) -> Column:
    """One row for each block."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, best: int = BEST, scale: int = SCALE, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``best`` highest scores of each query among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries.
    Components become ``floor(scale * x)`` and the score is their inner product.
    Equal scores rank by ``vec_id``. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id. Of rows that
    repeat an id, the smallest vector counts. Shorter vectors count as filled up
    with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(finite & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), whole.alias("vector"), is_query.alias("asks"))
    usable = saved(usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "top-k")
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-rows // block_rows) or 1, -(-asking // query_rows) or 1
    held = usable.select("vec_id", "vector", _own(blocks).alias("block"), _every(query_blocks).alias("query_block"))
    asked = usable.where("asks").select("vec_id", "vector", _own(query_blocks).alias("query_block"), _every(blocks).alias("block"))

    def meet(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, names = candidates.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        found: list[list] = [[], [], []]
        if len(ids) and len(names):
            values, wanted = _matrix(candidates.column("vector")), _matrix(queries.column("vector"))
            for start in range(0, len(names), TOGETHER):
                # One more than asked for, as the query itself may be among them.
                for name, (at, scores) in zip(names[start:], best_of_block(wanted[start : start + TOGETHER], values, ids, best + 1), strict=False):
                    other = ids[at] != name
                    found[0] += [name] * int(other.sum())
                    found[1] += ids[at][other].tolist()
                    found[2] += scores[other].astype(np.int64).tolist()
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), found, strict=True)})

    grouped = held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
    found = grouped.applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
