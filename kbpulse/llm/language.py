"""Language identification by cross-parsing.

For every language a suffix automaton of sample text accepts exactly the
sample's substrings. A text is parsed into phrases, each the longest match from
where the last one ended; the better a language fits, the fewer phrases it
needs. Counts are weighted by the logarithm of the sample's length, which makes
samples of different size comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kbpulse.llm.features import LETTERS, is_held_out
from kbpulse.llm.store import table
from kbpulse.llm.text import raw_bytes, runs

#: Sample: at most so many whole texts of a language, and of all languages together.
SAMPLE_TEXTS = 40
SAMPLE_TOTAL = 400
#: Texts up to this many characters are preferred for the sample; so many on average fill it.
SAMPLE_CHARACTERS = 4000
#: Texts are parsed in stretches of so many bytes side by side, which are joined afterwards.
STRETCH = 4096
UNKNOWN = "und"


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts with one space for whatever isn't a letter, and the texts' starts."""
    data, starts = raw_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(LETTERS), np.uint8)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def suffix_automaton(sample: bytes, symbols: np.ndarray) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings of ``sample``.

    ``symbols`` numbers the bytes. Where no longer match exists, the entry is the
    complement of the state that a new phrase starts in, so it is negative.
    """
    count = int(symbols.max()) + 1
    follow: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in symbols[np.frombuffer(sample, np.uint8)].tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    start = np.zeros(count, np.int32)
    start[list(follow[0])] = list(follow[0].values())
    table_ = np.tile(~start, (len(follow), 1))
    for state, edges in enumerate(follow):
        table_[state, list(edges)] = list(edges.values())
    return table_


@lru_cache(maxsize=2)
def _automata(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, list[tuple[str, np.ndarray, float]]]:
    """Built once in each worker process: the bytes' numbers, and each language's transitions and weight."""
    used = np.unique(np.frombuffer(b"".join(text for _, text in samples), np.uint8))
    symbols = np.zeros(256, np.int64)  # bytes that no sample holds share number 0
    symbols[used] = np.arange(1, len(used) + 1)
    return symbols, [(lang, suffix_automaton(text, symbols), float(np.log2(len(text) + 1))) for lang, text in samples]


def phrases(data: np.ndarray, starts: np.ndarray, symbols: np.ndarray, automata: list[np.ndarray], stretch: int = STRETCH) -> np.ndarray:
    """Number of phrases of every text under every automaton.

    Each stretch of a long text is first parsed as if a phrase began with it. Then
    the phrase that really runs into it is followed until it ends where one of the
    stretch's own phrases does; from there on both parses are the same.
    """
    texts = np.repeat(np.arange(len(starts) - 1), -(-np.diff(starts) // stretch))
    first = starts[texts] + stretch * (np.arange(len(texts)) - np.searchsorted(texts, texts))
    sizes = np.minimum(starts[texts + 1] - first, stretch)
    result = np.zeros((len(starts) - 1, len(automata)))
    if not len(texts):
        return result
    order = np.argsort(-sizes, kind="stable")
    begin, coded = first[order], symbols[data]
    reading = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")  # stretches longer than each step
    continued = (np.flatnonzero(texts[1:] == texts[:-1]) + 1).tolist()
    for column, automaton in enumerate(automata):
        flat, width = automaton.ravel(), automaton.shape[1]
        state, count = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        breaks = np.zeros(len(data), bool)
        for step, lanes in enumerate(reading.tolist()):
            at = begin[:lanes] + step
            found = flat[state[:lanes] * width + coded[at]]
            over = found < 0
            breaks[at] = over
            count[:lanes] += over
            state[:lanes] = np.where(over, ~found, found)
        last, ended = np.empty_like(state), np.empty_like(count)
        last[order], ended[order] = state, count
        for k in continued:
            ended[k], last[k] = _resumed(flat, width, coded, breaks, int(first[k]), int(first[k] + sizes[k]), int(last[k - 1]), int(last[k]))
        result[:, column] = np.bincount(texts, ended, minlength=len(result)) + (np.diff(starts) > 0)
    return result


def _resumed(flat: np.ndarray, width: int, coded: np.ndarray, breaks: np.ndarray, begin: int, end: int, state: int, last: int) -> tuple[int, int]:
    """Phrases that end within a stretch, and the state after it, when it is entered in ``state``."""
    ended = 0
    for at in range(begin, end):
        state = flat.item(state * width + coded.item(at))
        if state < 0:
            state, ended = ~state, ended + 1
            if at == begin or breaks.item(at):
                return ended + int(np.count_nonzero(breaks[at + 1 : end])), last
    return ended, state


def language_samples(documents: DataFrame, texts: int = SAMPLE_TEXTS, characters: int = SAMPLE_CHARACTERS, total: int = SAMPLE_TOTAL) -> tuple:
    """Sample text of each language in ``lang``: whole texts, chosen by a hash of their ids.

    A language has at most ``texts`` of them, fewer if there are so many languages
    that ``total`` would be exceeded. Texts of more than ``characters`` characters come
    last, shortest first, and are left out once the sample holds as much text as
    ``texts`` of that length; every language has at least one.
    """
    order = Window.partitionBy("lang").orderBy(F.greatest(F.length("text"), F.lit(characters)), F.xxhash64("doc_id"), "doc_id", "text")
    rows = (
        documents.where("text is not null and lang is not null")
        .select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts)
        .orderBy("lang", "place")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["text"])
    each = max(1, total // max(len(found), 1))
    samples = []
    for lang, chosen in sorted(found.items()):
        sizes = np.cumsum([len(x) for x in chosen[:each]])
        count = max(1, int(np.searchsorted(sizes, texts * characters, "right")))
        samples.append((lang, letters_only(pa.array([" ".join(chosen[:count])]))[0].tobytes()))
    return tuple(samples)


def language_scores(documents: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` for each whole text.

    ``score`` is the best language's share of all languages' closeness (inverse
    weighted phrase counts), 1 for a single language. Null texts, and texts without
    a letter, get ``und`` and 0. Columns with these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    schema = documents.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, automata = _automata(shared.value)
        names = np.array([lang for lang, _, _ in automata], object)
        weights = np.array([weight for _, _, weight in automata])
        for run in runs(batches, "text"):
            close = 1 / (np.maximum(phrases(*letters_only(run.column("text")), symbols, [x for _, x, _ in automata]), 1) * weights)
            best = close.argmax(axis=1)
            score = close[np.arange(len(best)), best] / close.sum(axis=1)
            columns = [*run.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*run.schema.names, "lang_pred", "score"])

    def settled(name: str, otherwise: object) -> Column:
        return F.when(F.col("text").rlike(r"\p{L}"), F.col(name)).otherwise(F.lit(otherwise)).alias(name)

    judged = documents.mapInArrow(judge, schema) if samples else documents.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return judged.select(*documents.columns, settled("lang_pred", UNKNOWN), settled("score", 0.0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", is_held_out(4, 2))
    samples = language_samples(documents.where("not held_out"))
    return language_scores(documents.select("doc_id", "text", "held_out"), samples).select("doc_id", "held_out", "lang_pred", "score")
