"""Telling apart rows that a join can't concern, before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 2 ** WORD_BITS words of 64 bits: 4 MB, however many keys there are.
WORD_BITS = 19


def _place(key: Column) -> tuple[Column, Column]:
    """Word number of a key, and the word with the key's bit alone."""
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    return F.shiftrightunsigned(hashed, 64 - WORD_BITS), F.call_function("shiftleft", one, hashed.bitwiseAND(F.lit(63)).cast("int"))


def with_possible(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_possible``: whether ``key`` may be among ``wanted``, a table of one column of the same type.

    False is certain. True may be wrong, the more often the more keys are wanted
    (about 5% of the other rows at two million), so an exact join of the true rows
    has to follow. Only the bit table is broadcast; its size doesn't depend on the data.
    """
    word, bit = _place(F.col(wanted.columns[0]))
    words = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    word, bit = _place(key)
    joined = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    return joined.withColumn("_possible", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits")
