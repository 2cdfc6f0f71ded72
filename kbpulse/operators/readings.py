"""Operators on the metric history: newest reading per series, daily close,
time windows.

Top-1 per group is ``row_number() = 1`` over a window. Spark plans it with a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at
most one row per group and partition: the shuffle carries series, not history.
The shuffle is hashed on all group keys, so an account that holds a large share
of the rows is spread over its brands and metrics rather than landing in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kbpulse.functions.columns import nan_to_null, rank_order
from kbpulse.model import SERIES_KEYS


def clean_readings(metrics: DataFrame) -> DataFrame:
    """NaN scores and trends become NULL, so they rank and average as missing."""
    return metrics.withColumns(
        {
            "value_amount": nan_to_null("value_amount"),
            "trend_change_amount": nan_to_null("trend_change_amount"),
        }
    )


def top_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order`` (NULL keys form groups).

    The window is partitioned by a 64-bit hash of the keys followed by the keys
    themselves: the same groups, but the sort behind the window compares the
    well-spread hash first, so a group-heavy key (one account holding many
    series) does not force full-row comparisons.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(F.xxhash64(*cols), *cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_series(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Newest reading of every series, kept whole even when its value is NULL.

    Ties on ``created_at`` go to the greater value, then the greater trend, NULL
    lowest. ``readings`` must already have NaN turned into NULL.
    """
    return top_per_group(readings, list(keys), rank_order())


def daily_close(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Closing reading of each calendar day of each series, with ``metric_date``
    (the date of ``created_at``, no zone shift)."""
    with_day = readings.withColumn("metric_date", F.to_date("created_at"))
    return top_per_group(with_day, [*keys, "metric_date"], rank_order())


def _midnight(day: dt.date | str) -> Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime.combine(day, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")


def window_start(as_of: dt.date | str | None, days: int) -> Column:
    """Midnight starting ``as_of`` minus ``days`` days; ``as_of`` defaults to
    the current date."""
    if as_of is None:
        return F.date_sub(F.current_date(), days).cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return _midnight(as_of - dt.timedelta(days=days))


def trailing_window(readings: DataFrame, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """Readings from midnight ``days`` days before ``as_of`` onward. There is no
    upper bound, so readings dated after ``as_of`` stay in."""
    return readings.where(F.col("created_at") >= window_start(as_of, days))


def readings_as_of(readings: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Readings made at or before the moment ``at``."""
    if isinstance(at, dt.datetime):
        at = at.isoformat(sep=" ")
    return readings.where(F.col("created_at") <= F.lit(at).cast("timestamp_ntz"))
