"""The filter before joins never loses a wanted row."""

from __future__ import annotations

from pyspark.sql import functions as F

from kbpulse.llm.membership import with_possible


def test_wanted_rows_are_possible_and_most_others_are_not(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "doc_id").union(spark.sql("select cast(null as bigint)"))
    wanted = rows.where("doc_id % 10 = 0").select("doc_id")
    found = with_possible(rows, F.col("doc_id"), wanted)
    assert found.columns == ["doc_id", "_possible"]
    assert found.count() == rows.count()
    assert found.where("doc_id % 10 = 0 and not _possible").count() == 0
    assert found.where("doc_id % 10 != 0 and _possible").count() < 20
    assert with_possible(rows, F.col("doc_id"), wanted.limit(0)).where("_possible").count() == 0
