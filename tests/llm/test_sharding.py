"""Sharding along a Hilbert curve: neighbours, equal counts, round trips and pruning."""

from __future__ import annotations

import datetime
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from kbpulse.llm.sharding import curve_places, document_shards, sharded, write_shards


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dimensions, bits in [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]:
        cells = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1)
        places = curve_places(cells.copy(), bits)
        assert sorted(places) == list(range(cells.shape[1]))
        steps = np.abs(np.diff(cells[:, np.argsort(places)], axis=1)).sum(axis=0)
        assert (steps == 1).all()


def test_every_document_has_its_slot(spark, sf001):
    found = document_shards(spark, sf001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = Counter(len(s) for s in slots.values())
    assert max(counts) - min(counts) <= 1


def test_filters_skip_most_files(spark, sf001, tmp_path):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    write_shards(documents, f"{tmp_path}/shards", ["lang", "source", "n_chars"], 64, ["doc_id"])
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, stored.select(documents.columns).collect()), key=str) == sorted(map(tuple, documents.collect()), key=str)
    ranges = (
        stored.selectExpr("*", "_metadata.file_path as file")
        .groupBy("file")
        .agg(F.min("lang").alias("first"), F.max("lang").alias("last"), F.min("n_chars").alias("least"))
        .collect()
    )
    short = documents.approxQuantile("n_chars", [0.1], 0.0)[0]
    assert sum(r["first"] <= "de" <= r["last"] for r in ranges) <= len(ranges) / 2
    assert sum(r["least"] <= short for r in ranges) <= len(ranges) * 0.75


def test_odd_values(spark):
    day = datetime.date(2025, 1, 1)
    rows = [(k % 3 or None, [None, "", "é", "common-a", "common-b"][k % 5], float("nan") if k % 7 == 0 else k / 2, day if k % 2 else None, 9) for k in range(50)]
    frame = spark.createDataFrame([*rows, rows[0], rows[0]], "id long, name string, x double, day date, slot int")
    found = sharded(frame, ["name", "x", "day"], 5, ["id"])
    assert found.columns == ["id", "name", "x", "day", "shard", "slot"]
    assert sorted(Counter(r.shard for r in found.collect()).values()) == [10, 10, 10, 11, 11]
    few = sharded(frame.limit(2), ["name"], 5).collect()
    assert len(few) == 2 and {r.slot for r in few} == {0}
    assert sharded(frame.limit(0), ["name", "x"], 5).collect() == []
