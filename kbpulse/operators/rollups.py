"""Account and brand rollups of the newest readings.

The six measures are conditional aggregates generated from the metric
catalogue, so one pass over the latest rows pivots all three metrics (partial
aggregation before the shuffle, final after it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbpulse.model import CATALOGUE_IDS, CUSTOMER_ATTRIBUTES, trend_column, value_column
from kbpulse.operators.snapshots import customer_attributes


def _measures(agg, catalogue: Sequence[str]):
    cols = []
    for m in catalogue:
        is_m = F.col("metric_id") == F.lit(m)
        cols.append(agg(F.when(is_m, F.col("value_amount"))).alias(value_column(m)))
        cols.append(agg(F.when(is_m, F.col("trend_change_amount"))).alias(trend_column(m)))
    return cols


def account_rollup(latest: DataFrame, catalogue: Sequence[str] = CATALOGUE_IDS, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per account: distinct non-NULL brands, the plain mean over its
    series of each catalogue metric's value and trend (NULLs skipped), and the
    newest reading time. Metric ids outside the catalogue count only for the
    brand count and the last update. ``extra`` aggregates are added."""
    return latest.groupBy("account_id").agg(
        F.count_distinct("brand_id").alias("brand_count"),
        *_measures(F.avg, catalogue),
        F.max("created_at").alias("last_updated"),
        *extra,
    )


def brand_rollup(latest: DataFrame, catalogue: Sequence[str] = CATALOGUE_IDS) -> DataFrame:
    """One row per (account, brand): the latest value and trend of each
    catalogue metric (each has at most one candidate) and the newest reading
    time over all metric ids."""
    return latest.groupBy("account_id", "brand_id").agg(
        *_measures(F.max, catalogue),
        F.max("created_at").alias("last_updated"),
    )


def attach_customers(rollup: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of account rollups to current customer rows. Accounts without
    one keep their row with NULL attributes; several differing current rows
    each give one output row."""
    attrs = customer_attributes(customers)
    return rollup.join(attrs, on="account_id", how="left").select(*rollup.columns, *CUSTOMER_ATTRIBUTES)
