"""Benchmark contamination by suffix arrays over the training texts.

Every task builds suffix arrays over shards of whole training texts, one word
per symbol. Every suffix of the benchmark items is looked up in each shard's
array by binary search, which gives all verbatim occurrences of its first
words and the longest match. Words covered by an occurrence are marked.

The benchmark's windows are listed once, in blocks of bounded size that are sent to
the workers one by one. Each shard is sorted once and searched for every block, in
one pass over the documents and without a shuffle, so a passage that a third of all
documents share gathers no data in one place. The driver holds one block at a time,
a worker all of them: about a hundred bytes per benchmark word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.llm.store import table
from kbpulse.llm.text import ALPHANUMERIC, Words, runs, split_words

WINDOW_WORDS = 13
LEAST_PERCENT = 5
BLOCK_BYTES = 4 << 20

SPANS = "array<struct<start:int,length:int,item:string>>"


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes, sorted by their first ``depth`` words at least, and the words' ranks.

    Ranks of one word are joined to ranks of 3, 9, 27 words and so on, or of 2, 4, 8
    in a shard with too many words for three ranks in a 64-bit sort key. What
    follows the last word counts as smaller than any word.
    """
    ranks = np.unique(words, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
    parts = 3 if len(words) < (1 << 21) - 1 else 2
    rank, width, order = ranks, 1, np.argsort(ranks, kind="stable")
    while width < depth:
        after = np.concatenate([rank, np.zeros((parts - 1) * width, np.uint64)])
        key = rank
        for k in range(1, parts):
            key = (key << np.uint64(64 // parts)) | after[k * width : k * width + len(rank)]
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0).astype(np.uint64) + np.uint64(1)
        width *= parts
    return order, ranks


def search(words: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: how many suffixes sort before each pattern, or (``after``) before or with it.

    ``patterns`` holds a row of words for each pattern, of which ``lengths`` count;
    ``words`` ends with enough padding to read a whole pattern anywhere.
    """
    low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(suffixes), np.int64)
    steps = np.arange(patterns.shape[1])
    counts = steps < lengths[:, None]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        here = words[suffixes[middle][:, None] + steps]
        differs = (here != patterns[open_]) & counts[open_]
        at = differs.argmax(axis=1)
        rows = np.arange(len(open_))
        smaller = here[rows, at] < patterns[open_][rows, at]
        right = np.where(differs.any(axis=1), smaller, after)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


class Patterns:
    """The distinct windows of benchmark items, and which items hold each."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        found = split_words(texts, ALPHANUMERIC)
        hashes = found.hashes()
        sizes = np.diff(found.starts)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        owners = np.repeat(np.arange(len(sizes)), counts)
        begin = np.repeat(found.starts[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        lengths = np.minimum(window, sizes)[owners]
        steps = np.arange(window)
        table = np.append(hashes, np.zeros(window, np.uint64))[begin[:, None] + steps] * (steps < lengths[:, None])
        keys = np.column_stack([table, lengths.astype(np.uint64)])
        distinct, which = np.unique(keys, axis=0, return_inverse=True)
        self.words, self.lengths = np.ascontiguousarray(distinct[:, :window]), distinct[:, window].astype(np.int64)
        order = np.argsort(which.ravel(), kind="stable")
        self.owners = owners[order]
        self.first = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        self.ids = ids


class Shard:
    """The words of some texts in a row, and their suffixes in order."""

    def __init__(self, words: Words, window: int):
        self.starts = words.starts
        hashes = words.hashes()
        self.known = np.unique(hashes)
        self.suffixes, ranks = suffix_array(hashes, window)
        self.padded = np.concatenate([ranks, np.zeros(window, np.uint64)])

    def occurrences(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a pattern occurs within one text: positions and pattern numbers."""
        if not len(self.known) or not len(patterns.lengths):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places = np.searchsorted(self.known, patterns.words)
        present = self.known[np.minimum(places, len(self.known) - 1)] == patterns.words
        counted = np.arange(patterns.words.shape[1]) < patterns.lengths[:, None]
        asked = np.flatnonzero((present | ~counted).all(axis=1))  # a pattern with an unknown word can't occur
        rows = places[asked].astype(np.uint64) + np.uint64(1)
        low, high = (search(self.padded, self.suffixes, rows, patterns.lengths[asked], after=after) for after in (False, True))
        counts = high - low
        numbers = np.repeat(asked, counts)
        positions = self.suffixes[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        ends = self.starts[np.searchsorted(self.starts, positions, "right")]
        inside = positions + patterns.lengths[numbers] <= ends
        return positions[inside], numbers[inside]


class Search:
    """Finds benchmark passages in runs of texts. ``blocks`` are broadcast patterns."""

    def __init__(self, benchmark: DataFrame, window: int, block_bytes: int):
        context = benchmark.sparkSession.sparkContext
        self.window = window
        self.blocks = [context.broadcast(Patterns(ids, pa.array(texts, pa.string()), window)) for ids, texts in _blocks(benchmark, block_bytes)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """The number of words of each text, and its matches."""
        words = split_words(texts, ALPHANUMERIC)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        shard = Shard(words, self.window)
        for block in self.blocks:
            patterns = block.value
            positions, numbers = shard.occurrences(patterns)
            for text, start, length, item in _joined(positions, numbers, words.starts, patterns):
                spans[text].append({"start": start, "length": length, "item": patterns.ids[item]})
        return np.diff(words.starts), spans


def _judged(n_words: np.ndarray, spans: list[list[dict]], least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words of each text its matches cover, and whether that is too much."""
    hits = []
    for found in spans:
        covered = reached = 0
        for a, n in sorted((x["start"], x["length"]) for x in found):
            covered += max(0, a + n - max(a, reached))
            reached = max(reached, a + n)
        hits.append(covered)
    n_hit = np.array(hits, np.int64)
    return n_hit, (n_hit > 0) & (100 * n_hit >= least_percent * n_words)


def matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with ``n_words`` and ``matches``, the verbatim benchmark passages of each text.

    A match is the longest run of a text's words that overlapping windows of one
    item cover: ``start`` and ``length`` in words, and ``item``. A window is
    ``window`` consecutive words of an item, or a shorter item as a whole. A null
    text has no words; items without words match nothing. Columns of ``documents``
    with these names are replaced, all others stay.
    """
    columns = ["n_words", "matches"]
    return contamination(documents.drop(*columns), benchmark, window, block_bytes=block_bytes).select(*documents.drop(*columns).columns, *columns)


def _blocks(benchmark: DataFrame, size: int) -> Iterator[tuple[list, list]]:
    """The items in blocks of about ``size`` bytes; one empty block if there are none."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if held > size:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
    yield ids, texts


def _joined(positions: np.ndarray, numbers: np.ndarray, starts: np.ndarray, patterns: Patterns) -> Iterator[tuple[int, int, int, int]]:
    """Occurrences of one item in one text as runs: text, first word, words, item."""
    holders = patterns.first[numbers + 1] - patterns.first[numbers]
    place = np.repeat(patterns.first[numbers] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
    item, begin = patterns.owners[place], np.repeat(positions, holders)
    end = begin + np.repeat(patterns.lengths[numbers], holders)
    text = np.searchsorted(starts, begin, "right") - 1
    order = np.lexsort((begin, item, text))
    item, begin, end, text = item[order], begin[order], end[order], text[order]
    if len(text):
        # Windows of one item have one length, so ends rise with begins.
        fresh = (np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
        fresh[1:] |= begin[1:] > end[:-1]
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(text)) - 1
        yield from zip(
            text[first].tolist(), (begin[first] - starts[text[first]]).tolist(), (end[last] - begin[first]).tolist(), item[first].tolist(), strict=True
        )


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least_percent: int = LEAST_PERCENT, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``documents`` with the share of each text that is benchmark text.

    Adds the columns of :func:`matches`, and ``n_hit`` (words inside any match),
    ``n_items`` (items that match), ``items_sha256`` (digest of their ids, sorted
    as strings and joined by commas; of the empty string if there are none) and
    ``contaminated`` (at least ``least_percent`` % of the words are hit, and one at
    least). An item without an id hits words but isn't listed. Columns of
    ``documents`` with one of these names are replaced.
    """
    added = {"n_words": "long", "matches": SPANS, "n_hit": "long", "n_items": "long", "items_sha256": "string", "contaminated": "boolean"}
    documents = documents.drop(*added)
    schema = documents.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    find = Search(benchmark, window, block_bytes)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            n_words, spans = find(run.column("text"))
            n_hit, judged = _judged(n_words, spans, least_percent)
            items = [sorted({x["item"] for x in found if x["item"] is not None}) for found in spans]
            digests = [hashlib.sha256(",".join(names).encode()).hexdigest() for names in items]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item", pa.string())]))
            columns = [pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(n_hit), pa.array([len(x) for x in items], pa.int64()), pa.array(digests, pa.string()), pa.array(judged)]
            yield pa.RecordBatch.from_arrays([*run.columns, *columns], names=[*run.schema.names, *added])

    return documents.mapInArrow(judge, schema)


def without_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least_percent: int = LEAST_PERCENT, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``documents``, with the same columns, without the contaminated ones. Null and empty texts stay, and so do repeated rows."""
    find = Search(benchmark, window, block_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            yield run.filter(pa.array(~_judged(*find(run.column("text")), least_percent)[1]))

    return documents.mapInArrow(clean, documents.schema)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is verbatim benchmark text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return contamination(documents, table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
