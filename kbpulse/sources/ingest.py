"""Ingest jobs: read raw inputs with their declared schema, validate,
quarantine bad rows with a reason, and write clean tables.

Every job checks the schema before it writes anything, writes its outputs
with overwrite semantics (a rerun writes the same rows), and returns the
written table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA, BRAND_SNAPSHOT_SCHEMA, METRICS_SCHEMA, REGION_TABLES
from kbpulse.operators.readings import clean_readings
from kbpulse.sources.tables import read_checked, region_table

FILES_PER_DAY = 8
#: Readings for each further file of the clean table, and task that sorts them.
READINGS_PER_FILE = 500_000
METRIC_KEY_COLUMNS = ("account_id", "brand_id", "metric_id", "created_at")


class DuplicateSnapshotRows(ValueError):
    """A (brand, date) of the brand snapshot holds two different rows."""


def _null_reason(columns) -> F.Column:
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in columns]
    return F.concat_ws("; ", *reasons)


def ingest_metrics(spark: SparkSession, data_dir: str, region: str, out_dir: str) -> DataFrame:
    """Clean reading table of one data region.

    NaN scores and trends become NULL; rows with a NULL key column go to
    ``<out_dir>/quarantine/region=<region>`` with a reason; the distinct valid
    rows go to ``<out_dir>/readings``, one table for all regions partitioned
    by ``region``. A run replaces its own region's partitions as a whole, also by
    empty ones, so regions can be ingested independently and rerun. Each file
    holds a range of accounts in order, so that filters on accounts skip files.
    """
    table = region_table(region, REGION_TABLES)
    raw = read_checked(spark, os.path.join(data_dir, f"{table}.parquet"), METRICS_SCHEMA)
    rows = clean_readings(raw).withColumn("_reason", _null_reason(METRIC_KEY_COLUMNS))
    valid = (
        rows.where(F.col("_reason") == "")
        .drop("_reason")
        .repartitionByRange(16 + raw.count() // READINGS_PER_FILE, *METRIC_KEY_COLUMNS)
        .distinct()
        .sortWithinPartitions("account_id", "brand_id", "metric_id", "created_at")
    )
    quarantine = rows.where(F.col("_reason") != "").withColumnRenamed("_reason", "reason").distinct()
    readings_path = os.path.join(out_dir, "readings")
    for table_rows, path in ((quarantine, os.path.join(out_dir, "quarantine")), (valid, readings_path)):
        table_rows.write.mode("overwrite").parquet(os.path.join(path, f"region={region}"))
    schema = T.StructType([*METRICS_SCHEMA.fields, T.StructField("region", T.StringType())])
    return spark.read.schema(schema).parquet(readings_path).where(F.col("region") == F.lit(region))


def _write_by_day(df: DataFrame, path: str, key: str) -> None:
    # Dynamic overwrite: days present in ``df`` are replaced, others kept. A day's
    # rows are spread over a few tasks, not over all, to keep its files few.
    spread = F.pmod(F.xxhash64(key), F.lit(FILES_PER_DAY))
    rows = df.repartition("snapshot_date", spread)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)


def ingest_account_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Daily customer snapshot, distinct rows, partitioned by snapshot date;
    rows without a snapshot date are quarantined with a reason."""
    raw = read_checked(spark, os.path.join(data_dir, "account_snapshot.parquet"), ACCOUNT_SNAPSHOT_SCHEMA)
    quarantine = raw.where(F.col("snapshot_date").isNull()).withColumn("reason", F.lit("null snapshot_date"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    path = os.path.join(out_dir, "account_snapshot")
    _write_by_day(raw.where(F.col("snapshot_date").isNotNull()).distinct(), path, "account_id")
    return spark.read.schema(ACCOUNT_SNAPSHOT_SCHEMA).parquet(path).select(*[f.name for f in ACCOUNT_SNAPSHOT_SCHEMA.fields])


def ingest_brand_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Daily brand snapshot, one row per (brand, date), partitioned by
    snapshot date. Two different rows for one brand and date fail the job
    before anything is written."""
    raw = read_checked(spark, os.path.join(data_dir, "brand_snapshot.parquet"), BRAND_SNAPSHOT_SCHEMA)
    rows = raw.distinct()
    clashes = (
        rows.groupBy("brand_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(5).collect()
    )
    if clashes:
        named = ", ".join(f"brand {r.brand_id} on {r.snapshot_date}" for r in clashes)
        raise DuplicateSnapshotRows(f"brand snapshot holds different rows for one brand and date: {named}")
    path = os.path.join(out_dir, "brand_snapshot")
    _write_by_day(rows, path, "brand_id")
    return spark.read.schema(BRAND_SNAPSHOT_SCHEMA).parquet(path).select(*[f.name for f in BRAND_SNAPSHOT_SCHEMA.fields])
