"""Shared folders for results that jobs write (materialised results,
exports, ingested tables, streaming checkpoints).

The folder comes from the session's ``spark.checkpoint.dir``, the shared
storage location the cluster names; jobs never fall back to a machine-local
folder. Each run takes a fresh sub-folder so that concurrent runs and lazy
readers of earlier results never collide.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no ``spark.checkpoint.dir``."""


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by the cluster, or pass an explicit path")
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of ``purpose``."""
    return os.path.join(shared_root(spark), "kbpulse", purpose, uuid.uuid4().hex)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new shared folder and read back, so that later
    steps see the same rows in the same place and a lost executor costs no
    recomputation of earlier ones."""
    path = run_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
