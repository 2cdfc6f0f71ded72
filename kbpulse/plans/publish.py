"""Nightly publication of the whole dashboard, for all data regions at once.

Every table of a publication comes from one run: each region's history is read
once for its newest readings and once for its recent daily closes, and all
tables are made from these. They are written to a new folder, which becomes the
current publication only when everything is there. So readers see all old
tables or all new ones, and a run that stops half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbpulse.plans import drilldown, explore, reports
from kbpulse.plans.refresh import ResultStore
from kbpulse.plans.summary import account_summary, latest_metrics

PUBLICATION = "regional dashboards"


def _of_region(rows: DataFrame, region: str) -> DataFrame:
    return rows.where(F.col("region") == region).drop("region", "refreshed_at")


def publish_dashboards(
    region_metrics: dict[str, DataFrame],
    account_snapshot: DataFrame,
    brand_snapshot: DataFrame,
    root: str,
    as_of: dt.date | str,
    now: dt.datetime,
    days: int = 90,
) -> None:
    """Publish every dashboard table of every region under ``root``. All tables
    carry ``region``, by which they are partitioned, and ``refreshed_at``."""
    store = ResultStore(account_snapshot.sparkSession, root)
    folder = store.new_folder()

    def write(name: str, make: Callable[[str], DataFrame]) -> DataFrame:
        parts = [make(region).withColumn("refreshed_at", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")) for region in region_metrics]
        for region, rows in zip(region_metrics, parts, strict=True):
            rows.write.parquet(os.path.join(folder, name, f"region={region}"))
        return _read(store, folder, name)

    latest = write("latest_metrics", lambda region: latest_metrics(region_metrics[region]))
    summaries = write("account_summary", lambda region: account_summary(_of_region(latest, region), account_snapshot, sort=False))
    trends = write("brand_trends_all", lambda region: drilldown.brand_trends_all(region_metrics[region], brand_snapshot, as_of, days, sort=False))
    tables = {
        "portfolio_kpis": (summaries, explore.portfolio_kpis),
        "kpis_by_facet": (summaries, explore.kpis_by_facet),
        "facet_options": (summaries, explore.facet_options),
        "account_options": (summaries, explore.account_options),
        "account_profile": (summaries, explore.account_profiles),
        "account_report": (summaries, reports.account_report),
        "account_daily_average": (trends, drilldown.account_daily_average),
        "brand_report_all": (latest, lambda rows: reports.brand_report_all(drilldown.brand_detail_all(rows, brand_snapshot, sort=False))),
    }
    for name, (source, make) in tables.items():
        write(name, lambda region, source=source, make=make: make(_of_region(source, region)))
    write("metric_availability", lambda region: drilldown.metric_availability(_of_region(latest, region), _of_region(trends, region)))
    store.commit(PUBLICATION, now, folder)


def _read(store: ResultStore, folder: str, table: str) -> DataFrame:
    rows = store.spark.read.parquet(os.path.join(folder, table))
    return rows.withColumn("region", F.col("region").cast("string"))


def published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the current publication under ``root``. Rows read earlier stay
    readable after the next publication."""
    store = ResultStore(spark, root)
    entry = store.newest(PUBLICATION)
    if entry is None:
        raise LookupError(f"nothing is published under {root}")
    return _read(store, entry["folder"], table)
