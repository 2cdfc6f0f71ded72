"""Materialised dashboard results with a refresh stamp and a time to live.

A refresh computes the account summary of a region, and the portfolio KPIs
and facet options from it, stamps them with the caller's clock, writes them to
a new folder of a shared store and then appends an entry to the store's
manifest (query, source, arguments, refresh time, folder). A later request
with the same query, source and arguments reuses the newest entry younger
than the time to live; older results are recomputed. Earlier folders are never
touched, so lazy readers of a previous refresh keep working.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kbpulse.plans import explore, summary
from kbpulse.sources.tables import Tables, region_table

MANIFEST_SCHEMA = "key string, refreshed_at string, folder string, committed_at string"
TTL_SECONDS = 3600


class ResultStore:
    """A folder of materialised results and their manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.manifest = os.path.join(root, "_manifest")

    @staticmethod
    def key(query: str, source: str, args: dict) -> str:
        return json.dumps({"query": query, "source": source, "args": args}, sort_keys=True, default=str)

    def _entries(self, key: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest).where(F.col("key") == key)
        except AnalysisException:
            return None

    def newest(self, key: str) -> dict | None:
        """The entry for ``key`` that was committed last."""
        entries = self._entries(key)
        row = None if entries is None else entries.orderBy(F.desc_nulls_last("committed_at")).first()
        return row.asDict() if row else None

    def lookup(self, key: str, now: dt.datetime, ttl_seconds: float) -> dict | None:
        """Newest entry for ``key`` refreshed less than ``ttl_seconds`` before
        ``now`` (a manifest of small rows; one row is collected)."""
        entries = self._entries(key)
        if entries is None:
            return None
        low = (now - dt.timedelta(seconds=ttl_seconds)).isoformat(sep=" ")
        fresh = entries.where((F.col("refreshed_at") > F.lit(low)) & (F.col("refreshed_at") <= F.lit(now.isoformat(sep=" "))))
        row = fresh.orderBy(F.col("refreshed_at").desc()).first()
        return row.asDict() if row else None

    def new_folder(self) -> str:
        return os.path.join(self.root, uuid.uuid4().hex)

    def commit(self, key: str, now: dt.datetime, folder: str) -> dict:
        """Record a fully written folder in the manifest (written last, so a
        refresh that stops half way is never reused)."""
        committed = dt.datetime.now(dt.timezone.utc).isoformat()
        entry = {"key": key, "refreshed_at": now.isoformat(sep=" "), "folder": folder, "committed_at": committed}
        self.spark.createDataFrame([entry], MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(self.manifest)
        return entry

    def read(self, entry: dict, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(entry["folder"], name))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    region: str = "AMER",
    now: dt.datetime | None = None,
    ttl_seconds: float = TTL_SECONDS,
) -> DataFrame:
    """Account summary of ``region`` with ``region`` and ``refreshed_at``
    columns, from the store when fresh, else recomputed and stored (with the
    portfolio KPIs and facet options of the same refresh)."""
    table = region_table(region)
    now = now or dt.datetime.now()
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, store_root)
    key = store.key("account_summary", tables.path(table), {"region": region})
    entry = store.lookup(key, now, ttl_seconds)
    if entry is None:
        stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
        rows = summary.account_summary(tables.metrics(region), tables.account_snapshot(), sort=False)
        folder = store.new_folder()
        rows.withColumns({"region": F.lit(region), "refreshed_at": stamp}).write.mode("error").parquet(os.path.join(folder, "summary"))
        saved = spark.read.parquet(os.path.join(folder, "summary"))
        explore.portfolio_kpis(saved).withColumn("refreshed_at", stamp).write.mode("error").parquet(os.path.join(folder, "kpis"))
        explore.facet_options(saved).withColumn("refreshed_at", stamp).write.mode("error").parquet(os.path.join(folder, "facets"))
        entry = store.commit(key, now, folder)
    return store.read(entry, "summary").orderBy("account_id")
