"""Token ids of many texts by a tokenizer that treats white-space separated words apart.

A worker tokenises each distinct word once and remembers its ids. Words of plain
letters skip the tokenizer's text handling and go straight to its merge model.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kbpulse.llm.features import WRITTEN
from kbpulse.llm.text import split_words

#: Latin letters that have a single lower-case form and never combine with one another.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
REMEMBERED = 400_000


class WordTokenizer:
    """Encodes Arrow texts; only for tokenizers that drop white space and never join words across it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters = str.maketrans({x: self._pieces(x)[0] for x in LETTERS})
        self.plain = re.compile(rf"([{LETTERS}]*)([.,;:!?|$%&#*()]*)")
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words; worker processes live on between tasks."""
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(1 << 20, np.uint32), np.zeros(REMEMBERED + 1, np.int64)

    @staticmethod
    @cache
    def load(path: str) -> WordTokenizer:
        """One tokenizer for each worker process."""
        return WordTokenizer(path)

    def _pieces(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode(self, word: str) -> list[int]:
        match = self.plain.fullmatch(word)
        if not match:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        pieces = [match[1].translate(self.letters), match[2]]
        return [token.id for piece in pieces if piece for token in self.model.tokenize(piece)]

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The remembered numbers of these words."""
        fresh = [word for word in words if word not in self.known]
        if len(self.known) + len(fresh) >= REMEMBERED:
            self.known, fresh = {}, words
        if len(self.known) + len(fresh) >= len(self.starts):
            self.starts = np.zeros(len(fresh) + 1, np.int64)
        number = len(self.known)
        pool: list[int] = []
        ends = []
        for word in fresh:
            pool += self._encode(word)
            ends.append(len(pool))
        at = int(self.starts[number])
        if at + len(pool) > len(self.ids):
            self.ids = np.concatenate([self.ids[:at], np.empty(at + len(pool), np.uint32)])
        self.ids[at : at + len(pool)] = pool
        self.starts[number + 1 : number + 1 + len(fresh)] = at + np.array(ends, np.int64)
        self.known.update(zip(fresh, range(number, number + len(fresh)), strict=True))
        return np.fromiter((self.known[word] for word in words), np.int64, len(words))

    def __call__(self, texts: pa.Array, separator: int) -> list[np.ndarray]:
        """Token ids of each text with ``separator`` at its end."""
        words = split_words(texts, WRITTEN)
        numbers = self._numbers(words.vocabulary.to_pylist())[words.codes]
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(lengths)
        flat = self.ids[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[words.starts]
        return [np.append(flat[a:b], np.uint32(separator)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
