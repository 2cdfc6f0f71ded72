"""Input tables of a data folder, and intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kbpulse.workspace import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs no recomputation of earlier steps.
    """
    spark = frame.sparkSession
    path = run_folder(spark, purpose)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)
