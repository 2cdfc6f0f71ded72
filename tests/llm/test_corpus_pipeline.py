"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(name, count):
    return " ".join(f"{name}{k}" for k in range(count))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words("exam", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, len(t or ""), "kept") for k, t in texts], COLUMNS)


def left(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return {r.doc_id: (r.text, r.n_chars) for r in found.collect()}


def test_rejected_documents_go(spark, folder):
    texts = [(k, f"This is sentence {k}, and it is fine." if k % 2 else f"$$$ {k} !!! ### BUY NOW") for k in range(50)]
    assert set(left(corpus_pipeline.good_quality, spark, documents(spark, texts), folder)) == set(range(1, 50, 2))


def test_repeats_are_cut(spark, folder):
    passage = f"{words('p', 30)}\n{words('q', 30)}\nend"
    found = left(corpus_pipeline.without_repeats, spark, documents(spark, [(1, passage), (2, passage), (3, f"Mine\n{passage}"), (4, None), (5, "")]), folder)
    assert found == {1: (passage, len(passage)), 3: ("Mine", 4), 4: (None, 0), 5: ("", 0)}


def test_one_document_of_a_group_stays(spark, folder):
    found = left(corpus_pipeline.one_of_each, spark, documents(spark, [(3, words("a", 90)), (2, words("a", 91)), (1, words("b", 90)), (4, None), (5, None)]), folder)
    assert set(found) == {1, 2, 4, 5}


def test_benchmark_text_goes(spark, folder):
    texts = [(1, words("exam", 20)), (2, f"{words('x', 900)} {words('exam', 20)}"), (3, "clean"), (4, None)]
    assert set(left(corpus_pipeline.uncontaminated, spark, documents(spark, texts), folder)) == {2, 3, 4}


def test_all_stages_together(spark, folder):
    good = [(k, f"This is sentence {k}, and it is fine. {words(f'w{k}x', 20)}") for k in range(1, 50, 2)]
    bad = [(k, f"$$$ {k} !!! ### BUY NOW") for k in range(0, 50, 2)]
    documents(spark, [*good, *bad, (101, good[0][1]), (103, f"This is it. {words('exam', 20)}")]).write.parquet(f"{folder}/documents.parquet")
    pieces = sorted((r.doc_id, r.start, bytes(r.ids)) for r in corpus_pipeline.run(spark, folder).collect())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {k for k, _, _ in pieces} == {k for k, _ in good}
    for k, text in good:
        ids = np.frombuffer(b"".join(ids for doc, _, ids in pieces if doc == k), np.uint32)
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
