"""Versioned result tables written by micro-batches.

Each micro-batch writes complete new versions of its tables under
``<root>/versions/<batch id>/<table>`` and then records the batch id in
``<root>/_commits``. Readers take the newest committed version, so a batch
that stops half way is never seen, and earlier versions stay readable. A
replayed batch whose id is already committed is skipped, which makes the
foreachBatch sink idempotent (Spark replays a batch after a failure with the
same id).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch_id long"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = os.path.join(root, "_commits")

    def committed(self) -> int | None:
        """Id of the newest committed batch (one aggregated row)."""
        try:
            row = self.spark.read.schema(COMMIT_SCHEMA).json(self.commits).agg(F.max("batch_id")).first()
        except AnalysisException:
            return None
        return row[0]

    def _folder(self, batch_id: int, table: str) -> str:
        return os.path.join(self.root, "versions", f"{batch_id:012d}", table)

    def read(self, table: str, batch_id: int | None = None) -> DataFrame | None:
        batch_id = self.committed() if batch_id is None else batch_id
        if batch_id is None:
            return None
        return self.spark.read.parquet(self._folder(batch_id, table))

    def is_done(self, batch_id: int) -> bool:
        done = self.committed()
        return done is not None and batch_id <= done

    def put(self, batch_id: int, table: str, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted version and return it read back."""
        folder = self._folder(batch_id, table)
        df.write.mode("overwrite").parquet(folder)
        return self.spark.read.parquet(folder)

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.commits)

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write a new version of ``tables`` for ``batch_id`` and commit it.
        Returns False (and writes nothing) if the batch is already committed."""
        if self.is_done(batch_id):
            return False
        for name, df in tables.items():
            self.put(batch_id, name, df)
        self.commit(batch_id)
        return True
