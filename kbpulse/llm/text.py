"""Words of whole texts as integer arrays, for operators that run on Arrow batches.

A batch is cut into runs of rows that hold a bounded number of bytes, so the
arrays made for a run stay small whatever the batch size. Words are found on
the UTF-8 bytes: a byte table lower-cases A-Z and turns separators into
spaces, and Arrow splits at the spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 2 << 20


def byte_table(is_separator) -> bytes:
    """Translation table: separators become a space, A-Z become a-z."""
    return bytes(32 if is_separator(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, ASCII digits and all non-ASCII characters.
ALPHANUMERIC = byte_table(lambda b: b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F)


@dataclass
class Words:
    """The words of some texts: text ``i`` holds words ``starts[i]:starts[i + 1]``.

    ``codes`` numbers the words by ``vocabulary``, which lists each distinct word once.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal in every process."""
        return word_hashes(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


def from_bytes(data: bytes, starts: np.ndarray) -> pa.Array:
    """Texts from their bytes in a row."""
    return pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, table: bytes = SPACED) -> Words:
    """All words of all texts; a null text has none."""
    data, starts = raw_bytes(texts)
    pieces = pc.split_pattern(from_bytes(data.tobytes().translate(table), starts), " ")
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    lists = pieces.offsets.to_numpy() - (pieces.offsets[0].as_py() if len(pieces) else 0)
    encoded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), before[lists], encoded.dictionary)


def runs(batches: Iterator[pa.RecordBatch], column: str, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``size`` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(ends):
            base = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
        pa.default_memory_pool().release_unused()  # workers live on between tasks


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring hashes; order counts."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total)
