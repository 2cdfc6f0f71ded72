"""Hashed indicator features of whole texts, and bounded labelled samples to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbpulse.llm.text import SPACED, Words, byte_table, mix, runs, split_words, word_hashes

BITS = 20
#: Words as written, split at ASCII white space.
WRITTEN = bytes(32 if SPACED[b] == 32 else b for b in range(256))
#: Words of letters, whatever stands between them.
LETTERS = byte_table(lambda b: b < 0x41 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F)


@dataclass
class Indicators:
    """Distinct features of some texts: text ``i`` has ``ids[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's features."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.ids], dtype=np.float64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def only(self, used: np.ndarray) -> Indicators:
        """The same texts with the features that ``used`` marks."""
        keep = used[self.ids]
        return Indicators(self.ids[keep], np.concatenate([[0], np.cumsum(keep)])[self.starts])

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


Extract = Callable[[pa.Array], Indicators]


def indicators(texts: pa.Array, extract: Extract) -> Indicators:
    """The features of many texts, a few at a time to bound the memory it takes."""
    parts = [extract(run.column("text")) for run in runs(iter([pa.record_batch([texts], ["text"])]), "text", 1 << 20)]
    sizes = np.concatenate([part.sizes() for part in parts]) if parts else np.empty(0, np.int64)
    return Indicators(np.concatenate([part.ids for part in parts]) if parts else sizes, np.concatenate([[0], np.cumsum(sizes)]))


def distinct(owners: np.ndarray, ids: np.ndarray, texts: int) -> Indicators:
    """Each text's features once. ``ids`` are below ``2 ** BITS``."""
    keys = np.unique((owners.astype(np.uint64) << np.uint64(BITS)) | ids.astype(np.uint64))
    return Indicators((keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(keys >> np.uint64(BITS), np.arange(texts + 1)))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def word_indicators(texts: pa.Array) -> Indicators:
    """Which lower-case words of letters a text holds."""
    words = split_words(texts, LETTERS)
    return distinct(words.owners(), _slots(word_hashes(words.vocabulary))[words.codes], len(texts))


def _shapes(words: Words) -> np.ndarray:
    """A number for how each word is written: case, first and last sign, and whether it repeats the word before."""
    found = words.vocabulary
    upper, title = (f(found).to_numpy(zero_copy_only=False).astype(np.int64) for f in (pc.utf8_is_upper, pc.utf8_is_title))
    data = np.frombuffer(found.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(found.buffers()[1], np.int64 if pa.types.is_large_string(found.type) else np.int32)[found.offset : found.offset + len(found) + 1]
    sign = np.arange(256)
    for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        sign[low : high + 1] = low  # digits, letters and other characters count as one sign each
    sign[[0x41, 0x80]] = sign[0x61]
    sign[0x42:0x5B] = sign[0x81:] = sign[0x61]
    shape = ((upper * 2 + title) << 16) | (sign[data[ends[:-1]]] << 8) | sign[data[ends[1:] - 1]] if len(found) else np.empty(0, np.int64)
    shape = shape[words.codes]
    shape[1:] |= (words.codes[1:] == words.codes[:-1]).astype(np.int64) << 20
    return shape


def style_indicators(texts: pa.Array) -> Indicators:
    """Which runs of one to three word shapes, and which written words, a text holds."""
    words = split_words(texts, WRITTEN)
    owners, shapes = words.owners(), _shapes(words).astype(np.uint64)
    ids, of = [_slots(word_hashes(words.vocabulary))[words.codes]], [owners]
    for width in (1, 2, 3):
        count = max(0, len(shapes) - width + 1)
        gram = np.full(count, width, np.uint64)
        for k in range(width):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + shapes[k : k + count]
        within = owners[:count] == owners[width - 1 :][:count]
        ids.append(_slots(gram)[within])
        of.append(owners[:count][within])
    return distinct(np.concatenate(of), np.concatenate(ids), len(texts))


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, label`` of at most ``per_class`` documents of each class 0 and 1, chosen by a hash of the id.

    Documents with contradicting labels, or none, take no part.
    """
    clean = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .drop("most")
    )
    chosen = [clean.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return chosen[0].union(chosen[1])


def sample_texts(documents: DataFrame, sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The sampled documents' texts and labels. The sample is bounded, so it may be broadcast and collected."""
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    rows = found.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows.column("text").combine_chunks(), rows.column("label").to_numpy().astype(np.float64)


def score_texts(documents: DataFrame, extract: Extract, score: Callable[[Indicators], np.ndarray], threshold: float) -> DataFrame:
    """``documents`` with ``score`` and ``predicted`` (1 from ``threshold`` on) for each whole text.

    Columns with these names are replaced; all others stay.
    """
    documents = documents.drop("score", "predicted")
    schema = documents.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            scores = score(extract(run.column("text")))
            columns = [*run.columns, pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*run.schema.names, "score", "predicted"])

    return documents.mapInArrow(judge, schema)


def accepted_texts(documents: DataFrame, extract: Extract, score: Callable[[Indicators], np.ndarray], threshold: float) -> DataFrame:
    """The rows of ``documents`` whose whole text scores ``threshold`` or more, with the same columns."""

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "text"):
            yield run.filter(pa.array(score(extract(run.column("text"))) >= threshold))

    return documents.mapInArrow(accept, documents.schema)


def is_held_out(folds: int, fold: int):
    """Whether ``doc_id`` belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
