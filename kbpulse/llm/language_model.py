"""Text probability by prediction by partial matching over bytes.

A byte is predicted from the longest context of up to five bytes that was seen
in training. If the context never saw the byte, the model escapes to the next
shorter context and leaves out the symbols that it has already ruled out. The
escape probability follows the number of distinct symbols that a context saw.

Every training text counts, and no table has to fit into one place:

1. Texts are numbered in chunks of bounded size. Each chunk lists its distinct
   six-byte strings with their counts in training texts.
2. The summed counts are dealt by the three bytes before the predicted one.
   Longer contexts are thereby complete in one task; shorter ones come from the
   counts of three-byte strings, of which at most 256 ** 3 exist. Every string
   gets its probability once.
3. The probabilities go back to the chunks that hold the strings, and each text
   adds up its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.llm.features import is_held_out
from kbpulse.llm.store import saved, table
from kbpulse.llm.text import SPACED, raw_bytes, runs, split_words, word_hashes

ORDER = 5
#: Ends every text; as white space it can't be part of a word.
END = 10
#: Contexts of up to this many bytes are looked up in a table that every task holds.
SHORT = 2
CHUNK_BYTES = 32 << 20
BLOCK_STRINGS = 1_000_000
FREQUENT_WORDS = 1 << 18
COUNTED = 2_000_000


def strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts a number made of it and the five bytes before it, and the texts' starts.

    Texts are read as lower-case words with one space between them and an end;
    what comes before a text counts as ends.
    """
    data, starts = raw_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(SPACED), np.uint8)
    inner = data != 32
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    fresh = inner.copy()
    fresh[1:] &= ~inner[:-1] | (owner[1:] != owner[:-1])
    words = np.concatenate([[0], np.cumsum(fresh)])
    letters = np.concatenate([[0], np.cumsum(inner)])
    # Between the words of a text stands one space, after the last one the end.
    marks = np.maximum(words[starts[1:]] - words[starts[:-1]], 1)
    lengths = letters[starts[1:]] - letters[starts[:-1]] + marks
    ends = np.cumsum(lengths)
    stream = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    stream[ends - 1] = END
    kept = np.flatnonzero(inner)
    of = owner[kept]
    stream[np.arange(len(kept)) + (np.cumsum(marks) - marks)[of] + words[1:][kept] - words[starts[:-1]][of] - 1] = data[kept]
    numbers = stream.astype(np.uint64)
    place = np.arange(len(stream)) - np.repeat(ends - lengths, lengths)
    for back in range(1, ORDER + 1):
        past = np.full(len(stream), END, np.uint64)
        past[back:] = stream[:-back] if back < len(stream) else stream[:0]
        past[place < back] = END
        numbers |= past << np.uint64(8 * back)
    return numbers, np.concatenate([[0], ends])


def _mask(order: int) -> np.uint64:
    """Bits of the last ``order + 1`` bytes."""
    return np.uint64((1 << 8 * (order + 1)) - 1)


@dataclass
class Level:
    """Rising strings of one length and how often each was seen; the contexts they follow, with totals.

    ``kinds`` counts a context's distinct symbols; ``ruled_out`` is what the next
    shorter context counts for those symbols.
    """

    strings: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    ruled_out: np.ndarray


def level(keys: np.ndarray, counts: np.ndarray, order: int, shorter: Level | None) -> Level:
    """Counts after contexts of ``order`` bytes. ``shorter`` must know all strings of these contexts."""
    strings_, which = np.unique(keys & _mask(order), return_inverse=True)
    seen = np.bincount(which, counts, len(strings_)).astype(float)
    contexts, of = np.unique(strings_ >> np.uint64(8), return_inverse=True)
    known = shorter.seen[np.searchsorted(shorter.strings, strings_ & _mask(order - 1))] if shorter and len(strings_) else np.zeros(len(strings_))
    total, kinds, ruled_out = (np.bincount(of, x, len(contexts)).astype(float) for x in (seen, np.ones(len(of)), known))
    return Level(strings_, seen, contexts, total, kinds, ruled_out)


class Model:
    """Counts of strings for all context lengths, the predicted byte last."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, levels: tuple[Level, ...] = (), longest: int = ORDER):
        """``levels`` are those of the shortest contexts, if known already."""
        self.levels = list(levels)
        for order in range(len(levels), longest + 1):
            self.levels.append(level(keys, counts, order, self.levels[-1] if self.levels else None))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each string after the bytes before it."""
        result, open_ = np.zeros(len(keys)), np.arange(len(keys))
        out_count, out_kinds = np.zeros(len(keys)), np.zeros(len(keys))
        for order in range(ORDER, -1, -1):
            known = self.levels[order]
            strings_, seen, contexts, total, kinds, ruled_out = known.strings, known.seen, known.contexts, known.total, known.kinds, known.ruled_out
            if not len(open_) or not len(contexts):
                continue
            asked = keys[open_] & _mask(order)
            at = np.minimum(np.searchsorted(contexts, asked >> np.uint64(8)), len(contexts) - 1)
            met = contexts[at] == asked >> np.uint64(8)
            here = np.minimum(np.searchsorted(strings_, asked), len(strings_) - 1)
            hit = strings_[here] == asked
            count, other = total[at] - out_count[open_], kinds[at] - out_kinds[open_]
            result[open_[hit]] += np.log10((2 * seen[here[hit]] - 1) / (2 * count[hit]))
            escape = met & ~hit & (other > 0)
            result[open_[escape]] += np.log10(other[escape] / (2 * count[escape]))
            passed = met & ~hit
            out_count[open_[passed]], out_kinds[open_[passed]] = ruled_out[at[passed]], kinds[at[passed]]
            open_ = open_[~hit]
        result[open_] -= np.log10(np.maximum(256 - out_kinds[open_], 1))
        return result


def in_chunks(documents: DataFrame, learns: Column, size: int = CHUNK_BYTES) -> DataFrame:
    """``documents`` with ``_learns`` and ``_chunk``, a number that rows with about ``size`` bytes of text share."""
    marked = documents.withColumns({"_learns": F.coalesce(learns, F.lit(False)), "_chunk": F.lit(0).cast("long")})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 33, 0
        for run in runs(batches, "text"):
            if held >= size:
                chunk, held = chunk + 1, 0
            held += run.column("text").nbytes
            place = run.schema.get_field_index("_chunk")
            yield run.set_column(place, run.schema.field(place), pa.array(np.full(len(run), chunk)))

    return saved(marked.mapInArrow(number, marked.schema), "language-model")


def chunk_counts(chunks: DataFrame) -> DataFrame:
    """``word, _chunk, key, count``: the six-byte strings and word hashes of each chunk.

    ``count`` is how often each occurs in the texts to learn from: 0 for a string
    that only others hold; words of others alone are left out. A chunk may list a
    string several times, with a part of its count each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {False: [], True: []}
        chunk = None

        def merge(word: bool) -> None:
            which, keys = pd.factorize(np.concatenate([k for k, _ in held[word]]))
            held[word] = [(keys, np.bincount(which, np.concatenate([n for _, n in held[word]]), len(keys)).astype(np.int64))]

        def rows(word: bool) -> pa.RecordBatch:
            [(keys, counts)], held[word] = held[word], []
            order = np.argsort(keys)  # neighbours share their first bytes, which compresses well
            keys, counts = keys[order], counts[order]
            columns = [np.full(len(keys), word), np.full(len(keys), chunk, np.int64), keys.view(np.int64), counts]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["word", "_chunk", "key", "count"])

        for batch in runs(batches, "text"):
            numbers = batch.column("_chunk").to_numpy()
            for begin, end in zip(bounds := np.flatnonzero(np.diff(numbers, prepend=-1)), [*bounds[1:], len(numbers)], strict=True):
                if numbers[begin] != chunk:
                    yield from [rows(word) for word in held if held[word]]
                    chunk = numbers[begin]
                run = batch.slice(begin, end - begin)
                learns = run.column("_learns").to_numpy(zero_copy_only=False)
                words = split_words(run.column("text").filter(run.column("_learns")))
                held[True].append((word_hashes(words.vocabulary), np.bincount(words.codes, minlength=len(words.vocabulary))))
                keys, starts = strings(run.column("text"))
                which, keys = pd.factorize(keys)
                held[False].append((keys, np.bincount(which, np.repeat(learns, np.diff(starts)), len(keys))))
                for word in held:
                    merge(word)
                    if len(held[word][0][0]) > COUNTED:
                        yield rows(word)
        yield from [rows(word) for word in held if held[word]]

    return saved(chunks.select("text", "_learns", "_chunk").mapInArrow(count, "word boolean, _chunk long, key long, count long"), "language-model")


def string_scores(counts: DataFrame, block_strings: int = BLOCK_STRINGS) -> DataFrame:
    """``key, score``: the log10 probability of each string's last byte, from ``key, count`` of all strings; counts of a repeated string add up."""
    spark = counts.sparkSession
    counts = counts.select("key", "count")
    short = counts.where("count > 0").groupBy(F.col("key").bitwiseAND(F.lit(int(_mask(SHORT)))).alias("key")).agg(F.sum("count").alias("count"))
    short = short.toArrow()  # 256 ** 3 rows at most, far fewer in any real text
    levels = Model(short.column("key").to_numpy().view(np.uint64), short.column("count").to_numpy(), longest=SHORT).levels
    shared = spark.sparkContext.broadcast(tuple(levels))

    def rated(rows: pa.Table) -> pa.RecordBatch:
        keys, seen = rows.column("key").to_numpy().view(np.uint64), rows.column("count").to_numpy()
        model = Model(keys[seen > 0], seen[seen > 0], shared.value)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(model.log10(keys).astype(np.float32))], names=["key", "score"])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, goal = 0, block_strings
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= goal:
                rows = pa.Table.from_batches(held)
                # The last context may go on in the next batch.
                whole = int(np.searchsorted(rows.column("context").to_numpy(), rows.column("context")[-1].as_py()))
                if whole:
                    yield rated(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                size -= whole
                goal = size + block_strings
        if size:
            yield rated(pa.Table.from_batches(held))

    context = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(int(_mask(SHORT))))
    total = counts.groupBy("key").agg(F.sum("count").alias("count"))
    dealt = total.select(context.alias("context"), "key", "count").repartition("context").sortWithinPartitions("context")
    return dealt.mapInArrow(rate, "key long, score float")


def text_scores(chunks: DataFrame, counts: DataFrame, block_strings: int = BLOCK_STRINGS) -> DataFrame:
    """The documents of ``chunks`` with ``score``, the log10 probability of each whole text (a null text is empty).

    ``counts`` are those of ``chunk_counts``. Repeated rows are scored one by one.
    Other columns stay as they are, but for one that is named ``score``: it is replaced.
    """
    asked = counts.where("not word")
    answers = asked.select("_chunk", "key").join(string_scores(asked, block_strings), "key")
    schema = chunks.drop("_learns", "_chunk", "score").withColumn("score", F.lit(0.0)).schema
    names = schema.names[:-1]

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys, scores = known.column("key").to_numpy().view(np.uint64), known.column("score").to_numpy()
        order = np.argsort(keys)
        keys, scores = keys[order], scores[order]
        found = []
        for run in runs(iter(texts.to_batches()), "text"):
            asked, starts = strings(run.column("text"))
            which, distinct = pd.factorize(asked)
            total = np.concatenate([[0.0], np.cumsum(scores[np.searchsorted(keys, distinct)][which], dtype=np.float64)])
            found.append(total[starts[1:]] - total[starts[:-1]])
        return texts.select(names).append_column("score", pa.array(np.concatenate(found) if found else [], pa.float64()))

    return chunks.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(add_up, schema)


def word_scores(documents: DataFrame, counts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``documents`` without ``text``, with each text's score under a plain word model.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens`` and ``base_score``, the sum of log10 of add-one smoothed word
    frequencies. The most frequent words are looked up in the tasks; the others,
    none of which has many rows, meet their counts in a join. A null text is an empty
    one, repeated rows are scored one by one, and columns with the added names are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_tokens", "n_known", "train_tokens", "base_score")
    words = saved(counts.where("word").groupBy("key").agg(F.sum("count").alias("count")), "language-model")
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    texts = counts.where("not word").where(F.col("key").bitwiseAND(F.lit(255)) == END).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    total, kinds = total + texts, kinds + (texts > 0)
    top = words.orderBy(F.desc("count"), "key").limit(frequent_words).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((top.column("key").to_numpy(), top.column("count").to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = shared.value
        for run in runs(batches, "text"):
            found = split_words(run.column("text"))
            hashes = found.hashes().view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            sums = np.concatenate([[0.0], np.cumsum(np.where(known, np.log10((seen[at] if len(keys) else np.zeros(len(at))) + 1.0), 0))])
            counted, rare = np.concatenate([[0], np.cumsum(known)]), np.concatenate([[0], np.cumsum(~known)])
            begin, end = found.starts[:-1], found.starts[1:]
            columns = [x for name, x in zip(run.schema.names, run.columns, strict=True) if name != "text"]
            columns += [pa.array(end - begin + 1, pa.int64()), pa.array(counted[end] - counted[begin] + int(texts > 0), pa.int64())]
            columns += [pa.array(sums[end] - sums[begin] + np.log10(texts + 1.0))]
            columns += [pa.ListArray.from_arrays(pa.array(rare[found.starts], pa.int32()), pa.array(hashes[~known]))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = documents.drop("text").selectExpr("*", "0L n_tokens", "0L n_known", "0D base_score", "array(0L) _rare").schema
    rows = saved(documents.mapInArrow(look_up, schema).withColumn("_row", F.monotonically_increasing_id()), "language-model")
    asked = rows.select("_row", F.explode("_rare").alias("key"))
    found = asked.join(words, "key").groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("count") + 1)).alias("_score"))
    base = F.col("base_score") + F.coalesce("_score", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))
    added = {"n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)), "base_score": base, "train_tokens": F.lit(total).cast("long")}
    return rows.join(found, "_row", "left").withColumns(added).drop("_row", "_known", "_score", "_rare")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the byte model and a plain word model, both learned without the held-out seventh."""
    documents = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", is_held_out(7, 2))
    chunks = in_chunks(documents, ~F.col("held_out"))
    counts = chunk_counts(chunks)
    return word_scores(text_scores(chunks, counts), counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
