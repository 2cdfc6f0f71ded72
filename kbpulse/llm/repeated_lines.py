"""Removal of passages that repeat earlier text, by winnowing over line hashes.

A window is the shortest run of whole lines that holds ``least_words`` words,
either from some line on or up to some line. The line with the smallest hash in a
window is its fingerprint. Every passage of that many words contains a whole
window, so two copies of a passage always share a fingerprint.

1. Every text yields its selected lines, each with the windows it stands for.
2. Fingerprints that occur once drop out. Occurrences of the others meet by the
   hash of their whole windows.
3. The earliest occurrence of a window stays and later ones are deleted. Each
   line of a repeated passage has ``least_words`` words of it from there on, or up
   to there, or lies in the window that ends the passage. So the windows of both
   directions cover the whole passage, whichever earlier text holds it.

Counts and earliest places are aggregated before they are shuffled, so a line
that a third of all documents share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.llm.membership import with_possible
from kbpulse.llm.store import saved, table
from kbpulse.llm.text import mix, runs

LEAST_WORDS = 50
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

MARKS = "doc_id long, content long, fingerprint long, windows array<struct<hash:long,first:int,last:int>>"


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(0, count - 1), base, np.uint64), dtype=np.uint64)])[:count]


def windows(lines: np.ndarray, words: np.ndarray, owners: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Every window of ``least`` words within one text, once: first line, last line, hash, and fingerprint line."""
    total = np.concatenate([[0], np.cumsum(words)])
    filled = np.flatnonzero(words > 0)
    first = np.concatenate([filled, np.searchsorted(total, total[filled + 1] - least, "right") - 1])
    last = np.concatenate([np.searchsorted(total, total[filled] + least) - 1, filled])
    inside = (first >= 0) & (last < len(lines))
    first, last = np.divmod(np.unique(first[inside] * len(lines) + last[inside]), max(1, len(lines)))
    inside = owners[first] == owners[last]
    first, last = first[inside], last[inside]
    if not len(first):
        return first, last, np.empty(0, np.uint64), first
    sums = np.concatenate([[np.uint64(0)], np.cumsum(lines * _powers(FACTOR, len(lines)), dtype=np.uint64)])
    hashes = mix((sums[last + 1] - sums[first]) * _powers(INVERSE, len(lines))[first])
    order = np.argsort(lines, kind="stable")
    rank = np.empty(len(lines) + 1, np.int64)
    rank[order], rank[-1] = np.arange(len(lines)), len(lines)
    least_rank = np.minimum.reduceat(rank, np.column_stack([first, last + 1]).ravel())[::2]
    return first, last, hashes, order[least_rank]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of words and text number of every line, and the first line of every text."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    coded = lines.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = pc.count_substring_regex(coded.dictionary, r"[^ \t\n\v\f\r]+").to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    return hashes[codes], words[codes], np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths


def _marker(least: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            lines, words, owners, starts = _lines(run.column("text"))
            first, last, hashes, chosen = windows(lines, words, owners, least)
            order = np.argsort(chosen, kind="stable")
            first, last, hashes, chosen = first[order], last[order], hashes[order], chosen[order]
            begin = np.flatnonzero(np.diff(chosen, prepend=-1))
            text, at = owners[first], starts[owners[first]]
            spans = pa.StructArray.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array((first - at).astype(np.int32)), pa.array((last - at).astype(np.int32))], ["hash", "first", "last"]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": run.column("doc_id").take(pa.array(text[begin])),
                    "content": run.column("content").take(pa.array(text[begin])),
                    "fingerprint": pa.array(lines[chosen[begin]].view(np.int64)),
                    "windows": pa.ListArray.from_arrays(pa.array(np.append(begin, len(chosen)), pa.int32()), spans),
                }
            )

    return mark


def repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, content, runs``: the line ranges of each text that repeat earlier text.

    Earlier means in a document with a smaller ``doc_id`` (rows without one come
    last), or further up in the same text. ``content`` is ``xxhash64`` of the
    text, which tells apart rows that share an id; rows that repeat both count as
    one document.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), F.col("text").cast("string"))
    marks = saved(keyed.mapInArrow(_marker(least_words), MARKS), "repeated-lines")
    shared = marks.groupBy("fingerprint").agg(F.count("*").alias("places")).where("places > 1")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content", "first")
    found = marks.join(shared, "fingerprint", "left_semi").select("doc_id", "content", F.inline("windows")).withColumn("place", place)
    earliest = found.groupBy("hash").agg(F.min("place").alias("earliest"), F.count("*").alias("places")).where("places > 1")
    later = found.join(earliest, "hash").where(~F.col("place").eqNullSafe(F.col("earliest")))
    return later.groupBy("doc_id", "content").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def _with_blank_lines(lines: list[str], gone: set[int]) -> set[int]:
    """``gone`` and the blank lines that have only lines of ``gone``, or an end of the text, on both sides."""
    found, blank, cut = set(gone), [], True
    for k, line in enumerate(lines):
        if k in gone:
            found.update(blank if cut else ())
            blank, cut = [], True
        elif line.strip(" \t\n\v\f\r"):
            blank, cut = [], False
        else:
            blank.append(k)
    return found.union(blank if cut else ())


def without_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with later copies of passages cut out of ``text``.

    A passage is a run of whole lines with ``least_words`` words or more; shorter
    repeated lines stay. Lines are compared without surrounding white space. Blank
    lines go where only cut lines, or an end of the text, are beside them. Adds
    ``removed_lines``, the number of lines cut from each text (0 for a null text,
    which stays null); a text that only repeats others becomes empty. All columns
    and rows stay, in any order.
    """
    documents = documents.drop("removed_lines")
    cuts = repeated_runs(documents, least_words).select(F.col("doc_id").alias("_doc"), F.col("content").alias("_content"), F.col("runs").alias("_runs"))
    cuts = saved(cuts, "repeated-lines")
    # Only texts that may have a cut are shuffled.
    asked = with_possible(documents, F.xxhash64("text"), cuts.select("_content"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_content"))
    joined = asked.where("_possible").drop("_possible").join(cuts, same, "left").drop("_doc", "_content")
    whole = asked.where("not _possible").drop("_possible").withColumn("removed_lines", F.lit(0).cast("long"))
    schema = whole.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("_runs"), strict=True):
                gone: set[int] = set()
                for span in spans.as_py() or ():
                    gone.update(range(span["first"], span["last"] + 1))
                text = text.as_py()
                if gone:
                    lines = text.split("\n")
                    gone = _with_blank_lines(lines, gone)
                    text = "\n".join(x for k, x in enumerate(lines) if k not in gone)
                texts.append(text)
                removed.append(len(gone))
            changed = {"text": pa.array(texts, batch.schema.field("text").type)}
            names = [x for x in batch.schema.names if x != "_runs"]
            yield pa.RecordBatch.from_arrays([*(changed.get(x, batch.column(x)) for x in names), pa.array(removed, pa.int64())], names=[*names, "removed_lines"])

    return whole.union(joined.mapInArrow(cut, schema))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that earlier text holds."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
