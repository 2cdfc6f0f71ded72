"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the data folder, and returns a DataFrame; all but
the last return documents with the columns of the input table. ``run`` applies
them to the ``documents`` table and writes every step's result to shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.llm.contamination import without_contaminated
from kbpulse.llm.near_duplicates import without_near_duplicates
from kbpulse.llm.packing import packed
from kbpulse.llm.quality import fit_quality, without_rejected
from kbpulse.llm.repeated_lines import without_repeated_lines
from kbpulse.llm.store import saved, table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from those of ``docs`` that have labels. Null texts are judged as
    empty ones, repeated rows alike; without labels of both kinds all stay.
    """
    return without_rejected(docs, fit_quality(docs, table(spark, sf_dir, "labels")))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text; documents with nothing left go.

    ``n_chars``, if there is one, follows the text. Documents that were null or
    blank before stay as they are; of exact repeats the earliest is left.
    """
    cut = without_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Null and blank texts resemble nothing and stay, as do rows without an id.
    """
    return without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a twentieth or more. Null and empty texts stay."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences. A null or empty text is a lone separator."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("repeated lines", without_repeats),
    ("near duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
