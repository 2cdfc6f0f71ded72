"""Gaps-and-islands over a per-key sequence of dated versions.

Consecutive entries (by a dense date index) holding equal versions merge into
one validity interval. The window is per key (an account or a brand), whose
size is bounded by the number of snapshot dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_index(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Dense position of each distinct date of ``df`` (1 = oldest). The date
    set has one row per calendar day, so the single-partition window and the
    broadcast of the result are bounded by the number of days."""
    dates = df.select(date_col).distinct()
    return F.broadcast(dates.withColumn("_date_idx", F.row_number().over(Window.orderBy(date_col))))


def merge_runs(entries: DataFrame, key: str, idx: str, version: str, breaks: str) -> DataFrame:
    """Assign ``_run`` ids: a new run starts at the key's first entry, after a
    gap in ``idx``, when ``version`` differs from the previous entry's (NULL
    fields compare equal) or when this or the previous entry has ``breaks``."""
    w = Window.partitionBy(key).orderBy(idx)
    prev_idx, prev_version, prev_break = F.lag(idx).over(w), F.lag(version).over(w), F.lag(breaks).over(w)
    starts = (
        prev_idx.isNull()
        | (prev_idx != F.col(idx) - 1)
        | F.col(breaks)
        | prev_break
        | ~F.col(version).eqNullSafe(prev_version)
    )
    flagged = entries.withColumn("_start", starts.cast("int"))
    running = Window.partitionBy(key).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("_run", F.sum("_start").over(running)).drop("_start")
