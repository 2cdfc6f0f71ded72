"""Keyed tables that micro-batches merge into: one row per key, the
highest-ranked one ever seen.

Rows are spread over hash buckets. A batch reads, merges and writes only the
buckets that it touches, into a folder of its own (``version=<batch id>``); the
current table is each bucket's newest version. A replayed batch starts from
the versions before it and replaces its own folder, so replays, late rows and
batch boundaries don't change the result.

A batch that fills the buckets beyond their size rewrites the table with twice
as many. A batch of a few keys so rewrites a small part of a table of any size,
and all rewrites for growth together write about twice the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from kbpulse.operators.readings import top_per_group


class Held(NamedTuple):
    """What a table consists of: the number of buckets, and of each filled one its newest version and rows."""

    buckets: int
    newest: dict[int, int]
    rows: int
    replaced: list[tuple[int, int]]


class MergedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Callable[[], list[Column]],
        schema: T.StructType,
        bucket_by: Sequence[str] | None = None,
        buckets: int = 64,
        bucket_rows: int = 100_000,
    ):
        """``bucket_by`` names the key columns that spread the rows; reading the
        rows of a few of their values scans only the buckets of those. A table
        starts with ``buckets``, a power of two, always the same for one table,
        and gets more when they would hold over ``bucket_rows`` on average."""
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.order = order
        self.schema = schema
        self.bucket_by = list(bucket_by or keys)
        self.buckets = buckets
        self.bucket_rows = bucket_rows
        self._written: set[int] = set()

    def _bucket(self, buckets: int) -> Column:
        """A row's bucket. Numbers tell how many buckets there are: after growth to ``n`` they run from ``n`` to ``2n - 1``."""
        first = buckets if buckets > self.buckets else 0
        return (F.pmod(F.xxhash64(*self.bucket_by), F.lit(buckets)) + first).cast("int").alias("_bucket")

    def _touched(self, rows: DataFrame, buckets: int) -> set[int]:
        """Buckets of ``rows``: at most ``buckets`` small numbers reach the driver."""
        return {r[0] for r in rows.select(self._bucket(buckets)).distinct().collect()}

    def _stored(self) -> DataFrame | None:
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.LongType()), T.StructField("_bucket", T.IntegerType())])
        try:
            return self.spark.read.schema(stored).parquet(self.root)
        except AnalysisException:
            return None

    def _held(self, stored: DataFrame | None, before: int | None = None) -> Held:
        """The table as it is, or as it was ``before`` a batch."""
        if stored is None:
            return Held(self.buckets, {}, 0, [])
        if before is not None:
            stored = stored.where(F.col("version") < before)
        parts = {(version, bucket): rows for version, bucket, rows in stored.groupBy("version", "_bucket").count().collect()}
        last = max((bucket for _, bucket in parts), default=0)
        buckets = self.buckets if last < self.buckets else 1 << (last.bit_length() - 1)
        newest = {bucket: version for version, bucket in sorted(parts) if buckets == self.buckets or bucket >= buckets}
        rows = sum(parts[version, bucket] for bucket, version in newest.items())
        return Held(buckets, newest, rows, [(v, b) for v, b in parts if newest.get(b) != v])

    def _read(self, stored: DataFrame | None, held: Held, only: set[int] | None = None) -> DataFrame | None:
        """The newest version of each bucket, or of ``only`` some."""
        versions: dict[int, list[int]] = {}
        for bucket, version in held.newest.items():
            if only is None or bucket in only:
                versions.setdefault(version, []).append(bucket)
        if not versions:
            return None
        newest = [(F.col("version") == version) & F.col("_bucket").isin(ids) for version, ids in versions.items()]
        return stored.where(reduce(or_, newest)).select(*self.schema.names)

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Merge a micro-batch's rows (any number per key) into the table.

        Buckets that this object wrote and that were already replaced before this
        batch are removed afterwards; neither a replay nor a reader that opened the
        table since the last batch needs them. Those of earlier runs stay.
        """
        rows = rows.select(*self.schema.names).persist()
        stored = self._stored()
        held = self._held(stored, before=batch_id)
        buckets, expected = held.buckets, held.rows + rows.count()
        while expected > buckets * self.bucket_rows:
            buckets *= 2
        previous = self._read(stored, held, self._touched(rows, buckets) if buckets == held.buckets else None)
        merged = top_per_group(rows if previous is None else previous.unionByName(rows), self.keys, self.order())
        # Adaptive execution joins small buckets in one task and splits a large one over several.
        spread = merged.withColumn("_bucket", self._bucket(buckets)).hint("rebalance", "_bucket")
        spread.write.mode("overwrite").partitionBy("_bucket").parquet(os.path.join(self.root, f"version={batch_id}"))
        rows.unpersist()
        self._remove([(version, bucket) for version, bucket in held.replaced if version in self._written])
        self._written.add(batch_id)

    def _remove(self, parts: list[tuple[int, int]]) -> None:
        for version, bucket in parts:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, f"version={version}", f"_bucket={bucket}"))
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    def current(self, restrict: DataFrame | None = None) -> DataFrame | None:
        """The table; with ``restrict`` (rows of the ``bucket_by`` columns) only
        the rows of those values. None if nothing was ever merged."""
        stored = self._stored()
        held = self._held(stored)
        if restrict is None:
            return self._read(stored, held)
        wanted = restrict.select(*self.bucket_by).distinct()
        rows = self._read(stored, held, self._touched(wanted, held.buckets))
        return None if rows is None else rows.join(wanted, self.bucket_by, "left_semi").select(*self.schema.names)
