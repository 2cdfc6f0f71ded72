"""Packing of tokenised documents into near-equal windows by multiway differencing.

Every task packs its own documents in blocks of bounded size, without a shuffle:

1. A document is tokenised, ends with the separator id, and is cut into full
   windows; what is left over is a piece to be combined with others.
2. Karmarkar-Karp differencing deals the pieces of a block to as few windows as
   can hold them: partial partitions are merged, largest imbalance first, the
   fullest window of one with the emptiest of the other.
3. The windows then differ little. What one holds beyond the capacity is cut off
   and goes to windows with room; if there is none, a window is added.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.llm.store import table
from kbpulse.llm.text import runs
from kbpulse.llm.tokens import WordTokenizer

WINDOW = 2048
SEPARATOR = 1
BLOCK_PIECES = 4096

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` sets of near-equal sums; returns the items' numbers.

    Only the items' own sets are kept in a partial partition, fullest first; all
    its other sets are empty.
    """
    heap = []
    for number, size in enumerate(sizes):
        full = [(size, [number])]
        heapq.heappush(heap, (-size if windows > 1 else 0, number, full))
    serial = len(sizes)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(one) < len(other):
            one, other = other, one
        # The other's fullest set meets the emptiest one: an empty set, as long as there are any.
        empty = windows - len(one)
        fresh, meeting = other[-empty:] if empty else [], other[:-empty] if empty else other
        if len(other) <= empty:
            fresh, meeting = other, []
        merged = one[: len(one) - len(meeting)] + fresh
        for (a, items), (b, more) in zip(reversed(one), meeting, strict=False):
            merged.append((a + b, items + more))
        merged.sort(key=lambda x: -x[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], serial, merged))
        serial += 1
    found = [items for _, items in heap[0][2]] if heap else []
    return found + [[] for _ in range(windows - len(found))]


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(item, start, length)`` that hold all items, none beyond ``capacity``.

    Items have at most ``capacity`` tokens each.
    """
    count = max(1, -(-sum(sizes) // capacity)) if sizes else 0
    dealt = [[(k, 0, sizes[k]) for k in items] for items in difference(sizes, count)] if count else []
    spare: list[tuple[int, int, int]] = []
    room = []
    for number, window in enumerate(dealt):
        over = sum(n for _, _, n in window) - capacity
        if over < 0:
            room.append([-over, number])
        while over > 0:
            item, start, length = window.pop()
            cut = min(over, length)
            if length > cut:
                window.append((item, start, length - cut))
            spare.append((item, start + length - cut, cut))
            over -= cut
    room.sort()
    for item, start, length in sorted(spare, key=lambda x: x[2]):
        while length:
            if not room:
                dealt.append([])
                room.append([capacity, len(dealt) - 1])
            fits = next((x for x in room if x[0] >= length), room[-1])
            part = min(length, fits[0])
            dealt[fits[1]].append((item, start, part))
            fits[0] -= part
            if not fits[0]:
                room.remove(fits)
            start, length = start + part, length - part
    return [window for window in dealt if window]


def packed(documents: DataFrame, tokenizer: str, window: int = WINDOW, separator: int = SEPARATOR, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """All documents' token ids in sequences of at most ``window`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens`` (ids of the
    whole document, with ``separator`` at its end), ``sequence_id`` and ``offset``
    (place in the sequence). The pieces of a document cover it exactly once. Null
    and empty texts are a lone separator. Rows that repeat an id are packed like
    any others. ``tokenizer`` is the path of a tokenizer file that every executor
    can read.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer.load(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        pending: list[tuple] = []

        def sequences(ready: list[tuple], rows: list[tuple]) -> None:
            nonlocal sequence
            for content in pack([len(x[2]) for x in ready], window):
                offset = 0
                for item, start, length in content:
                    doc, before, ids, total = ready[item]
                    rows.append((doc, before + start, ids[start : start + length], total, sequence, offset))
                    offset += length
                sequence += 1

        for run in runs(batches, "text"):
            rows: list[tuple] = []
            for doc, ids in zip(run.column("doc_id").to_pylist(), encode(run.column("text"), separator), strict=True):
                full = len(ids) // window * window
                for start in range(0, full, window):
                    rows.append((doc, start, ids[start : start + window], len(ids), sequence, 0))
                    sequence += 1
                if full < len(ids):
                    pending.append((doc, full, ids[full:].copy(), len(ids)))
                if len(pending) >= block_pieces:
                    sequences(pending, rows)
                    pending = []
            yield _batch(rows)
        encode.forget()
        rows = []
        sequences(pending, rows)
        yield _batch(rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(deal, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*rows, strict=True) if rows else ((),) * 6
    long = pa.int64()
    columns = [pa.array(doc, long), pa.array(start, long), pa.array([len(x) for x in ids], long), pa.array([x.tobytes() for x in ids], pa.binary())]
    columns += [pa.array(total, long), pa.array(sequence, long), pa.array(offset, long)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
