"""Streaming and incremental jobs over the metric history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from kbpulse.functions.columns import rank_order, rank_struct
from kbpulse.model import ACCOUNT_SUMMARY_COLUMNS, CATALOGUE_IDS, METRICS_SCHEMA, SERIES_KEYS
from kbpulse.operators.readings import clean_readings, daily_close, latest_per_series
from kbpulse.operators.rollups import account_rollup, attach_customers
from kbpulse.operators.snapshots import current_customers
from kbpulse.streaming.merged import MergedTable
from kbpulse.streaming.store import VersionedStore

READING_COLUMNS = ["account_id", "brand_id", "metric_id", "value_amount", "trend_change_amount", "created_at"]
DAILY_CLOSE_SCHEMA = T.StructType([*METRICS_SCHEMA.fields, T.StructField("metric_date", T.DateType())])


def metric_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The metric history at ``source`` (a Parquet folder, or one Parquet
    file) read as a stream in file order, one or more files per micro-batch.
    Files count whatever their age, so backfills and old files are read too."""
    reader = spark.readStream.schema(METRICS_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = source.rstrip("/")
    # Only a path pattern may name a single file as well as a folder.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _flatten_rank(df: DataFrame, keys) -> DataFrame:
    return df.select(*keys, F.col("_r.value_amount").alias("value_amount"), F.col("_r.trend_change_amount").alias("trend_change_amount"), F.col("_r.created_at").alias("created_at"))


def latest_table(spark: SparkSession, root: str, bucket_by: list[str] | None = None) -> MergedTable:
    """Newest reading per series."""
    return MergedTable(spark, root, SERIES_KEYS, rank_order, METRICS_SCHEMA, bucket_by=bucket_by)


def daily_close_table(spark: SparkSession, root: str) -> MergedTable:
    """Daily close per series and day."""
    return MergedTable(spark, root, [*SERIES_KEYS, "metric_date"], rank_order, DAILY_CLOSE_SCHEMA, bucket_by=["metric_date"])


def stream_latest_metrics(stream: DataFrame, table: MergedTable, checkpoint: str) -> None:
    """Latest reading per series kept in Spark's state store (a streaming
    aggregation keeping the greatest reading under the ranking order, partially
    aggregated before its shuffle); each micro-batch merges the series it
    changed into the ``latest`` table. No reading is dropped for lateness: a late
    reading replaces the state only if it ranks higher."""
    agg = clean_readings(stream).groupBy(*SERIES_KEYS).agg(F.max(rank_struct()).alias("_r"))

    def sink(updates: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, _flatten_rank(updates, SERIES_KEYS).select(*READING_COLUMNS))

    q = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def stream_daily_close(stream: DataFrame, table: MergedTable, checkpoint: str) -> None:
    """Daily close per series and day, with ``table`` as the state: each
    micro-batch merges its own closes into the days that it touches, so a late
    reading updates an already emitted day when it ranks higher. Kept once, the
    closes of a long history need no room in executors. Progress is Spark's
    checkpoint."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, daily_close(clean_readings(batch)).select(*READING_COLUMNS, "metric_date"))

    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _normal_double(c: str) -> F.Column:
    # One NaN and one zero, so that equal readings compare equal bit for bit.
    v = F.col(c)
    return F.when(F.isnan(v), F.lit(float("nan"))).when(v == 0, F.lit(0.0)).otherwise(v).alias(c)


def stream_quality_counts(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Copies of every distinct reading, counted in Spark's state store. Each
    micro-batch writes the readings it saw with their copies so far to a folder
    of its own under ``root``."""
    doubles = ("value_amount", "trend_change_amount")
    reading = [_normal_double(c) if c in doubles else F.col(c) for c in READING_COLUMNS]
    copies = stream.groupBy(*reading).agg(F.count(F.lit(1)).alias("copies"))

    def sink(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))

    _run(copies.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def quality_counts_result(spark: SparkSession, root: str) -> DataFrame:
    """Per-day counters of the readings that :func:`stream_quality_counts` counted."""
    schema = T.StructType([*METRICS_SCHEMA.fields, T.StructField("copies", T.LongType())])
    try:
        counted = spark.read.schema(schema).parquet(root)
    except AnalysisException:
        counted = spark.createDataFrame([], schema)
    copies = counted.groupBy(*READING_COLUMNS).agg(F.max("copies").alias("copies"))
    v = F.col("value_amount")

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(F.lit(0).cast("long")))

    return copies.groupBy(F.to_date("created_at").alias("metric_date")).agg(
        F.sum("copies").alias("rows"),
        rows_where(v.isNull()).alias("null_values"),
        rows_where(F.isnan(v) | (v < 0) | (v > 100)).alias("bad_values"),
        rows_where(~F.col("metric_id").isin(*CATALOGUE_IDS)).alias("other_metric"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )


def merge_batches(stream: DataFrame, table: MergedTable, checkpoint: str) -> None:
    """Merge each micro-batch of readings into the stored latest-state table
    (no Spark state: the table is the state). A batch contributes its newest
    reading per series; a stored reading is replaced only by a higher-ranked
    one, so late and replayed batches change nothing they should not.
    Progress is Spark's checkpoint."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, latest_per_series(clean_readings(batch)).select(*READING_COLUMNS))

    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def stream_account_summary(
    stream: DataFrame, account_snapshot: DataFrame, latest: MergedTable, store: VersionedStore, checkpoint: str
) -> None:
    """Account summary kept current: each micro-batch merges its newest
    reading per series into the ``latest`` table, recomputes the rows of the
    accounts it touched from the current newest readings (joined to the
    static current customer snapshot) and rewrites just those accounts' rows
    in the ``summary`` table."""
    customers = current_customers(account_snapshot)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if store.is_done(batch_id) or batch.isEmpty():
            return  # a batch without readings leaves both tables as they are
        batch = batch.persist()
        latest.merge(batch_id, latest_per_series(clean_readings(batch)).select(*READING_COLUMNS))
        touched = batch.select("account_id").distinct()
        rollup = account_rollup(latest.current(restrict=touched))
        rows = attach_customers(rollup, customers).select(*ACCOUNT_SUMMARY_COLUMNS)
        previous = store.read("summary")
        summary = rows if previous is None else previous.join(touched, "account_id", "left_anti").unionByName(rows)
        store.put(batch_id, "summary", summary)
        store.commit(batch_id)
        batch.unpersist()

    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
