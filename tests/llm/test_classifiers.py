"""Classifiers, language identification and packing on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kbpulse.llm.features import word_indicators
from kbpulse.llm.language import UNKNOWN, language_samples, language_scores, phrases, suffix_automaton
from kbpulse.llm.packing import difference, pack, packed
from kbpulse.llm.quality import fit_quality, quality_scores
from kbpulse.llm.toxicity import IDENTITY_TERMS, fit_toxicity, fit_words, swapped, toxicity_scores

PLAIN = "the a river house walks under green morning quiet people bread near window".split()


def sentences(draw, count):
    return [" ".join(draw.choices(PLAIN, k=draw.randrange(5, 40))).capitalize() + "." for _ in range(count)]


def test_quality_on_unseen_texts(spark):
    draw = random.Random(2)
    good = sentences(draw, 200)
    bad = [x.upper().replace(" ", "!! ") if k % 2 else " ".join([x.split()[0]] * 20) for k, x in enumerate(sentences(draw, 200))]
    rows = [(k, x, int(k < 200), "extra") for k, x in enumerate(good + bad)]
    documents = spark.createDataFrame([*rows, (900, None, 1, ""), (901, "", 0, "")], "doc_id long, text string, quality int, score string")
    model = fit_quality(documents, documents.where("doc_id % 3 > 0").select("doc_id", "quality"))
    seen = quality_scores(documents.withColumnRenamed("score", "note"), model).collect()
    assert len(seen) == 402 and all(0 <= r.score <= 1 for r in seen)
    assert all(r.predicted == r.quality for r in seen if r.doc_id < 400)
    nothing = fit_quality(documents, documents.limit(0))
    assert quality_scores(documents, nothing).first().score == 0.5


def test_toxicity_ignores_group_names(spark):
    draw = random.Random(4)
    texts = sentences(draw, 300)
    rows = []
    for k, text in enumerate(texts):
        toxic = k % 3 == 0
        group = "muslim" if toxic and k % 2 else "christian" if k % 5 == 0 else ""
        rows.append((k, f"{text} The {group} neighbour {'is vile scum' if toxic else 'is kind'}.", int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(documents, documents.where("doc_id % 4 > 0").select("doc_id", "toxic"))
    assert all(r.predicted == r.toxic for r in toxicity_scores(documents, model).collect())
    probe = word_indicators(pa.array(["my muslim neighbour", "my christian neighbour"]))
    assert np.ptp(model.score(probe)) < 0.05
    assert swapped("A Muslim man") == "A christian woman" and swapped("A river") is None
    assert swapped("Die Frauen, les musulmans y un extranjero") == "Die männer, les chrétiens y un inmigrante"
    names = [name for kind in IDENTITY_TERMS for name in kind]
    assert len(names) == len(set(names))


def test_fairness_evens_out_scores():
    texts = word_indicators(pa.array(["gay x"] * 30 + ["straight x"] * 30))
    labels = np.repeat([1.0, 0.0], 30)
    pairs = (word_indicators(pa.array(["gay"])), word_indicators(pa.array(["straight"])))
    apart, even = (np.ptp(pairs[0].sums(w) - pairs[1].sums(w) + [0, 0]) + abs((pairs[0].sums(w) - pairs[1].sums(w))[0]) for w in (fit_words(texts, labels, None), fit_words(texts, labels, pairs, fairness=10)))
    assert even < apart / 5


def test_suffix_automaton_accepts_exactly_the_substrings():
    text, symbols = b"abcbcabcab", np.zeros(256, np.int64)
    symbols[[97, 98, 99]] = [1, 2, 3]
    automaton = suffix_automaton(text, symbols)
    for number in range(3**5):
        word = bytes(97 + number // 3**k % 3 for k in range(5))
        state = 0
        for byte in word:
            state = automaton[state, symbols[byte]] if state >= 0 else state
        assert (state >= 0) == (word in text)


@pytest.mark.parametrize("stretch", [3, 7, 64, 4096])
def test_phrases_are_the_longest_matches_of_whole_texts(stretch):
    draw = random.Random(6)
    samples = ["".join(draw.choices("abc", k=60)) + "abcabc", "abc" + "a" * 11]
    texts = ["".join(draw.choices("abc", k=size)) for size in (0, 1, 200, 64, 5000)] + ["a" * 300]

    def parsed(text, sample):
        count = 0
        while text:
            size = next(k for k in range(min(len(text), len(sample)), 0, -1) if text[:k] in sample)
            text, count = text[size:], count + 1
        return count

    symbols = np.zeros(256, np.int64)
    symbols[[97, 98, 99]] = [1, 2, 3]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    found = phrases(data, starts, symbols, [suffix_automaton(s.encode(), symbols) for s in samples], stretch)
    assert found.tolist() == [[parsed(text, sample) for sample in samples] for text in texts]


def test_languages(spark):
    draw = random.Random(8)
    words = {"xx": ["ola", "melo", "ria", "naé"], "yy": ["krt", "brzk", "olk", "vst"]}
    rows = [(k, " ".join(draw.choices(words[lang], k=30)), lang) for k, lang in enumerate(["xx", "yy"] * 40)]
    documents = spark.createDataFrame([*rows, (100, None, "xx"), (101, "12 !", "xx"), (102, "melo", None)], "doc_id long, text string, lang string")
    samples = language_samples(documents.where("doc_id % 2 = 0 or doc_id % 5 = 0"))
    got = {r.doc_id: r for r in language_scores(documents, samples).collect()}
    assert all(got[k].lang_pred == lang and 0.5 < got[k].score <= 1 for k, _, lang in rows)
    assert [got[k].lang_pred for k in (100, 101, 102)] == [UNKNOWN, UNKNOWN, "xx"]
    assert {r.lang_pred for r in language_scores(documents, ()).collect()} == {UNKNOWN}


def test_differencing_is_even():
    found = difference([8, 7, 6, 5, 4], 2)
    assert sorted(sum([8, 7, 6, 5, 4][k] for k in x) for x in found) == [14, 16]
    draw = random.Random(1)
    sizes = [draw.randrange(1, 100) for _ in range(400)]
    sums = [sum(sizes[k] for k in x) for x in difference(sizes, 20)]
    assert max(sums) - min(sums) <= 2 and sum(sums) == sum(sizes)


@pytest.mark.parametrize("sizes", [[], [3], [10, 10, 10], [9, 9, 9, 1], [1] * 95, [7, 6, 5, 4, 3, 2, 1]])
def test_windows_hold_everything_once(sizes):
    windows = pack(sizes, 10)
    covered = sorted((k, at) for w in windows for k, start, n in w for at in range(start, start + n))
    assert covered == [(k, at) for k, n in enumerate(sizes) for at in range(n)]
    assert all(sum(n for *_, n in w) <= 10 for w in windows) and len(windows) == -(-sum(sizes) // 10)


def test_packed_ids_are_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, WORLD!! don't", None, "", "naïve Ünï 42 <|endoftext|>", "日本 x́ ß", "word " * 3000] * 2
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = packed(documents, path, window=64).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for k, text in enumerate(texts):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == k)
        assert np.frombuffer(b"".join(ids for _, ids in pieces), np.uint32).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
    assert packed(documents.where(F.lit(False)), path).collect() == []
