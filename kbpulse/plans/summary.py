"""Account-level state: newest reading per series and the account summary.

``account_summary`` is the flagship: newest reading of every series, averaged
over the brands of each account, with the current customer attributes. Its
plan is scan -> top-1 per series (partial top-1 before the shuffle) -> partial
and final aggregation per account (series-sized data) -> left join to the
current customers -> sort by account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbpulse.functions.columns import rank_struct
from kbpulse.model import ACCOUNT_SUMMARY_COLUMNS, REGION_TABLES, SERIES_KEYS
from kbpulse.operators.readings import clean_readings, latest_per_series, readings_as_of
from kbpulse.operators.rollups import account_rollup, attach_customers
from kbpulse.operators.snapshots import current_customers
from kbpulse.plans import sqltext
from kbpulse.sources.tables import region_table


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Newest reading of every (account, brand, metric) series over the whole
    history; NaN is output as NULL."""
    return latest_per_series(clean_readings(metrics))


def account_summary(metrics: DataFrame, account_snapshot: DataFrame, sort: bool = True) -> DataFrame:
    """One row per account with a reading, per current customer row."""
    rollup = account_rollup(latest_metrics(metrics))
    out = attach_customers(rollup, current_customers(account_snapshot)).select(*ACCOUNT_SUMMARY_COLUMNS)
    return out.orderBy("account_id") if sort else out


def regional_account_summary(
    region: str, region_metrics: dict[str, DataFrame], account_snapshot: DataFrame, sort: bool = True
) -> DataFrame:
    """Account summary of one data region: the region picks the metric source
    (the customer snapshot is shared) and is added as a column."""
    region_table(region, {k: k for k in region_metrics})
    out = account_summary(region_metrics[region], account_snapshot, sort=False).withColumn("region", F.lit(region))
    return out.orderBy("account_id") if sort else out


def cross_region_summary(region_metrics: dict[str, DataFrame], account_snapshot: DataFrame, sort: bool = True) -> DataFrame:
    """Account summary over the union of all regional histories: a series read
    in several regions takes its single newest reading across them. ``regions``
    lists, comma-separated and sorted, the regions holding any reading."""
    tagged = None
    for region, df in sorted(region_metrics.items()):
        part = df.withColumn("_region", F.lit(region))
        tagged = part if tagged is None else tagged.unionByName(part)
    # One reading per region and series holds all that is asked, so the histories are read once.
    newest = latest_per_series(clean_readings(tagged), ["_region", *SERIES_KEYS])
    series = newest.groupBy(*SERIES_KEYS).agg(F.max(rank_struct()).alias("_newest"), F.collect_set("_region").alias("_regions"))
    regions = F.array_join(F.sort_array(F.array_distinct(F.flatten(F.collect_set("_regions")))), ",").alias("regions")
    rollup = account_rollup(series.select(*SERIES_KEYS, "_newest.*", "_regions"), extra=[regions])
    out = attach_customers(rollup, current_customers(account_snapshot)).select(*ACCOUNT_SUMMARY_COLUMNS, "regions")
    return out.orderBy("account_id") if sort else out


def point_in_time_summary(metrics: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Account-level scores as they stood at ``at``, from readings made up to
    then (no customer columns)."""
    return account_rollup(latest_per_series(clean_readings(readings_as_of(metrics, at))))


LATEST_METRICS_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')})
{sqltext.latest_sql('readings')}"""

ACCOUNT_SUMMARY_SQL = sqltext.account_summary_sql("metrics_amer")

REGIONAL_ACCOUNT_SUMMARY_EMEA_SQL = f"""SELECT *, 'EMEA' AS region FROM ({sqltext.account_summary_sql(REGION_TABLES['EMEA'])})"""

CROSS_REGION_SUMMARY_SQL = f"""WITH metrics_all AS (SELECT * FROM metrics_amer UNION ALL SELECT * FROM metrics_emea),
s AS ({sqltext.account_summary_sql('metrics_all')}),
r AS (SELECT account_id, string_agg(DISTINCT region, ',' ORDER BY region) AS regions FROM (
        SELECT account_id, 'AMER' AS region FROM metrics_amer
        UNION ALL SELECT account_id, 'EMEA' FROM metrics_emea) GROUP BY account_id)
SELECT s.*, r.regions FROM s LEFT JOIN r ON s.account_id = r.account_id"""

POINT_IN_TIME_SUMMARY_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}
  WHERE created_at <= TIMESTAMP '2025-11-15 00:00:00'),
latest AS ({sqltext.latest_sql('readings')})
{sqltext.account_rollup_sql('latest')}"""

CURRENT_CUSTOMERS_SQL = "SELECT DISTINCT * FROM account_snapshot WHERE is_latest"

CURRENT_BRANDS_SQL = sqltext.current_brands_sql()

METRICS_INGEST_SQL = f"""SELECT DISTINCT *, 'AMER' AS region FROM ({sqltext.clean_readings_sql('metrics_amer')})
WHERE account_id IS NOT NULL AND brand_id IS NOT NULL AND metric_id IS NOT NULL AND created_at IS NOT NULL"""

ACCOUNT_SNAPSHOT_INGEST_SQL = "SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date IS NOT NULL"

BRAND_SNAPSHOT_INGEST_SQL = "SELECT DISTINCT * FROM brand_snapshot"

DASHBOARD_REFRESH_SQL = f"""SELECT *, 'AMER' AS region, TIMESTAMP '2026-01-01 00:00:00' AS refreshed_at FROM ({ACCOUNT_SUMMARY_SQL})"""

STREAMING_LATEST_METRICS_SQL = LATEST_METRICS_SQL
LATEST_STATE_MERGE_SQL = LATEST_METRICS_SQL
STREAMING_ACCOUNT_SUMMARY_SQL = ACCOUNT_SUMMARY_SQL

STREAMING_QUALITY_COUNTS_SQL = """SELECT CAST(created_at AS DATE) AS metric_date, count(*) AS rows,
       count(*) FILTER (WHERE value_amount IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value_amount) OR value_amount < 0 OR value_amount > 100) AS bad_values,
       count(*) FILTER (WHERE metric_id NOT IN ('article_ai_readiness', 'content_coverage', 'article_freshness')) AS other_metric,
       count(*) - count(DISTINCT (account_id, brand_id, metric_id, value_amount, trend_change_amount, created_at)) AS repeats
FROM metrics_amer GROUP BY 1"""
