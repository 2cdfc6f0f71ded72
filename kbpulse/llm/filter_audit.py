"""How filters overlap: what each one removes, in every order they could run in.

1. Every row gets a mask of the filters that it fails. Rows are counted per part and
   mask first, so a part of any size comes down to at most ``2 ** filters`` counters.
2. A part's counters become a decision diagram: one level per filter, in each node a
   way on for rows that pass and one for rows that fail, and the counts of all rows
   that come by. Equal nodes are stored once.
3. Swapping two adjacent levels gives the diagram of another order. A fixed sequence
   of such swaps visits every order once.
4. The path of the rows that pass everything holds an order's steps: at each node, the
   failing side is what the filter removes there, the passing side what it leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.llm.store import saved, table

SPACES = r"[\x20\x09-\x0D]+"


class Node:
    """A point of a diagram: the counts of the rows that reach it, and where they go on."""

    __slots__ = ("counts", "failed", "passed")

    def __init__(self, counts: tuple[int, ...], passed: Node | None = None, failed: Node | None = None):
        self.counts, self.passed, self.failed = counts, passed, failed


class Diagram:
    """Decision diagram of failure masks with their counts; bit ``k`` of a mask stands for filter ``k``."""

    def __init__(self, masks: dict[int, tuple[int, ...]], filters: int):
        self._nodes: dict[tuple, Node] = {}
        self._none = (0,) * len(next(iter(masks.values())))
        self.order = list(range(filters))
        self.root = self._grown(masks, 0, 0)

    def _grown(self, masks: dict[int, tuple[int, ...]], level: int, mask: int) -> Node:
        if level == len(self.order):
            counts = masks.get(mask, self._none)
            return self._nodes.setdefault(counts, Node(counts))
        return self._node(self._grown(masks, level + 1, mask), self._grown(masks, level + 1, mask | 1 << level))

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self._nodes:
            self._nodes[key] = Node(tuple(a + b for a, b in zip(passed.counts, failed.counts, strict=True)), passed, failed)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        self.order[level : level + 2] = reversed(self.order[level : level + 2])
        self.root = self._swapped(self.root, level, {})

    def _swapped(self, node: Node, level: int, done: dict[int, Node]) -> Node:
        if id(node) not in done:
            a, b = node.passed, node.failed
            if level:
                done[id(node)] = self._node(self._swapped(a, level - 1, done), self._swapped(b, level - 1, done))
            else:
                done[id(node)] = self._node(self._node(a.passed, b.passed), self._node(a.failed, b.failed))
        return done[id(node)]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """For each filter in order: its number, and the counts that it keeps and removes."""
        node = self.root
        for number in self.order:
            yield number, node.passed.counts, node.failed.counts
            node = node.passed


def adjacent_swaps(things: int) -> Iterator[int]:
    """Places whose swap with the next place, one after another, leads through all orders of ``things``."""
    if things < 2:
        return
    first = False  # whether the last thing has wandered to the front
    for move in chain(adjacent_swaps(things - 1), [None]):
        yield from range(things - 1) if first else reversed(range(things - 1))
        first = not first
        if move is not None:
            yield move + first


def filter_interactions(rows: DataFrame, filters: Sequence[str], part: str, losses: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``filters`` names boolean columns that are true where a row fails; null counts as
    passing. ``losses`` names boolean columns of rows worth watching. All rows count,
    repeated ones too; a null part is a part of its own, and other columns play no role.
    One row per part, order and step, zeros included, with ``filter_order`` (names in a
    row), ``step`` (from 1), ``kept``, ``removed``, ``redundant`` (fail the step's filter
    but went earlier), ``unique_fails`` (fail this filter alone), ``<loss>_lost`` and
    ``shapley`` (the filter's removals summed over all orders). Without rows there are no
    parts. The number of orders is the factorial of the number of filters.
    """
    filters, losses = list(filters), list(losses)
    bits = [F.when(F.col(name), 1 << k).otherwise(0) for k, name in enumerate(filters)]
    counted = rows.select(F.col(part), sum(bits, F.lit(0)).alias("mask"), *losses).groupBy(part, "mask")
    counters = counted.agg(F.count("*").alias("rows"), *[F.count_if(name).alias(name) for name in losses])
    measures = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in losses], "shapley"]

    def orders(counts: pd.DataFrame) -> pd.DataFrame:
        masks = {row[0]: row[1:] for row in counts[["mask", "rows", *losses]].itertuples(index=False, name=None)}
        failing = [sum(n[0] for mask, n in masks.items() if mask >> k & 1) for k in range(len(filters))]
        alone = [masks[1 << k][0] if 1 << k in masks else 0 for k in range(len(filters))]
        diagram, found, removals = Diagram(masks, len(filters)), [], [0] * len(filters)
        for move in chain([None], adjacent_swaps(len(filters))):
            if move is not None:
                diagram.swap(move)
            order = "".join(filters[k] for k in diagram.order)
            for step, (k, kept, removed) in enumerate(diagram.steps(), 1):
                removals[k] += removed[0]
                found.append((k, order, step, kept[0], removed[0], failing[k] - removed[0], alone[k], *removed[1:]))
        result = pd.DataFrame(found, columns=["filter", "filter_order", "step", *measures[:-1]])
        result["shapley"] = [removals[k] for k in result["filter"]]
        result[part] = counts[part].iloc[0]
        return result[[part, "filter_order", "step", *measures]]

    columns = ", ".join(f"{name} long" for name in measures)
    schema = f"`{part}` {rows.schema[part].dataType.simpleString()}, filter_order string, step int, {columns}"
    return counters.groupBy(part).applyInPandas(orders, schema)


def text_failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, A, B, C, D, E``: which of five text filters each document fails.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3% of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``. E: a smaller ``doc_id`` has
    the same text. ``part`` is the language, empty where it is null; a null text is an
    empty one. Rows without an id are no copies and have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", SPACES), "")
    )
    judged = words.select(
        "doc_id",
        "part",
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")).cast("long") < 50 * F.size("words").cast("long")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 3 * F.length("text").cast("long")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    judged = saved(judged, "filter-failures")
    # One row per text, named by its smallest id: no group of copies ever meets in one task.
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", "A", "B", "C", "D", copy.alias("E"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five text filters over the ``documents`` table, per language, with the good and toxic documents lost.

    A document counts as good or toxic if any of its ``labels`` rows says so.
    """
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = text_failures(table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_interactions(rows, "ABCDE", "part", ["good", "toxic"])
