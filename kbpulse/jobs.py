"""Ready-to-run queries: each function takes a SparkSession and the folder
holding the input tables, and returns the result DataFrame (lazy unless the
query writes a table, in which case it returns the written table read back).

Keyword arguments carry each report's parameters; their defaults are the
dashboard's standard report settings (reporting date, drill-down account,
search and facet choices).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kbpulse.model import ACCOUNT_SUMMARY_COLUMNS, METRICS_SCHEMA, REGION_TABLES
from kbpulse.operators import snapshots
from kbpulse.operators.readings import clean_readings, latest_per_series
from kbpulse.operators.rollups import account_rollup
from kbpulse.plans import delivery, drilldown, estimates, explore, history, peers, publish, quality, refresh, reports, series, summary, sync, upkeep
from kbpulse.sources import ingest
from kbpulse.sources.tables import Tables, region_table
from kbpulse.streaming import jobs as streaming
from kbpulse.streaming.store import VersionedStore
from kbpulse.workspace import run_folder

# Standard report settings.
REPORT_DATE = dt.date(2025, 12, 31)
TREND_DAYS = 90
DRILLDOWN_ACCOUNT = 4200017


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _regional(t: Tables) -> dict[str, DataFrame]:
    return {region: t.metrics(region) for region in REGION_TABLES}


def latest_metrics(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Newest reading of every (account, brand, metric) series of a region's history."""
    return summary.latest_metrics(_tables(spark, data_dir).metrics(region))


def account_summary(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """One row per account (per current customer row): brand count, mean
    latest scores and trends, last update and customer attributes, sorted by
    account."""
    t = _tables(spark, data_dir)
    return summary.account_summary(t.metrics(region), t.account_snapshot())


def regional_account_summary(spark: SparkSession, data_dir: str, region: str = "EMEA") -> DataFrame:
    """Account summary of the region's own history, with the region as a column; unknown regions are rejected."""
    t = _tables(spark, data_dir)
    region_table(region)
    return summary.regional_account_summary(region, {region: t.metrics(region)}, t.account_snapshot())


def cross_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account summary over both regional histories together, with the regions each account has readings in."""
    t = _tables(spark, data_dir)
    return summary.cross_region_summary(_regional(t), t.account_snapshot())


def point_in_time_summary(spark: SparkSession, data_dir: str, at: str = "2025-11-15 00:00:00") -> DataFrame:
    """Account-level scores as they stood at the moment ``at``, from readings made up to then."""
    return summary.point_in_time_summary(_tables(spark, data_dir).metrics("AMER"), at)


# --- brand drill-down -------------------------------------------------------




def brand_detail(spark: SparkSession, data_dir: str, account_id: int = DRILLDOWN_ACCOUNT, region: str = "AMER") -> DataFrame:
    """Drill-down of one account: newest value and trend of each catalogue metric per brand, with current brand names."""
    t = _tables(spark, data_dir)
    return drilldown.brand_detail(t.metrics(region), t.brand_snapshot(), account_id)


def brand_detail_all(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Brand drill-down of every account at once."""
    t = _tables(spark, data_dir)
    return drilldown.brand_detail_all(t.metrics(region), t.brand_snapshot())


def brand_detail_emea(spark: SparkSession, data_dir: str, account_id: int | None = None) -> DataFrame:
    """Drill-down of one account in the EMEA history; by default the account with the smallest id."""
    history = _tables(spark, data_dir).metrics("EMEA")
    first = history.agg({"account_id": "min"}).first()[0] if account_id is None else account_id
    return brand_detail(spark, data_dir, -1 if first is None else first, "EMEA")


def brand_trends_all_emea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-window daily closes of every account, brand and metric of the EMEA history."""
    return brand_trends_all(spark, data_dir, region="EMEA")


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing reading of each calendar day of every series over the whole history."""
    return drilldown.daily_close_history(_tables(spark, data_dir).metrics("AMER"))


def brand_trends(
    spark: SparkSession,
    data_dir: str,
    account_id: int = DRILLDOWN_ACCOUNT,
    as_of=REPORT_DATE,
    days: int = TREND_DAYS,
    region: str = "AMER",
) -> DataFrame:
    """Daily closes of one account's brands over the trailing window ending on the reporting date."""
    t = _tables(spark, data_dir)
    return drilldown.brand_trends(t.metrics(region), t.brand_snapshot(), account_id, as_of, days)


def _trends_all(t: Tables, as_of=REPORT_DATE, days: int = TREND_DAYS, sort: bool = True, region: str = "AMER") -> DataFrame:
    return drilldown.brand_trends_all(t.metrics(region), t.brand_snapshot(), as_of, days, sort=sort)


def brand_trends_all(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, region: str = "AMER") -> DataFrame:
    """Trailing-window daily closes of every account, brand and metric."""
    return _trends_all(_tables(spark, data_dir), as_of, days, region=region)


def date_range_trends(spark: SparkSession, data_dir: str, start: str = "2025-11-01", end: str = "2025-11-30") -> DataFrame:
    """Daily closes of every account for an explicit range of dates."""
    t = _tables(spark, data_dir)
    return drilldown.date_range_trends(t.metrics("AMER"), t.brand_snapshot(), start, end)


def account_daily_average(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, region: str = "AMER") -> DataFrame:
    """Cross-brand daily average of each catalogue metric per account over the trailing window."""
    return drilldown.account_daily_average(_trends_all(_tables(spark, data_dir), as_of, days, sort=False, region=region))


def portfolio_daily_trend(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, region: str = "AMER") -> DataFrame:
    """Daily portfolio mean of the account-level daily averages."""
    daily = drilldown.account_daily_average(_trends_all(_tables(spark, data_dir), as_of, days, sort=False, region=region))
    return drilldown.portfolio_daily_trend(daily)


def metric_availability(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, region: str = "AMER") -> DataFrame:
    """For every account and catalogue metric, whether the trailing window holds any trend row."""
    t = _tables(spark, data_dir)
    accounts = t.metrics(region).select("account_id")
    return drilldown.metric_availability(accounts, _trends_all(t, as_of, days, sort=False, region=region))


def brand_name_map(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Per account, a map from brand id to current brand name."""
    t = _tables(spark, data_dir)
    return drilldown.brand_name_map(drilldown.brand_detail_all(t.metrics(region), t.brand_snapshot(), sort=False))


def trend_matrix_labels(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, region: str = "AMER") -> DataFrame:
    """Column label of each brand in each account's trend matrix, with colliding names disambiguated."""
    return drilldown.trend_matrix_labels(_trends_all(_tables(spark, data_dir), as_of, days, sort=False, region=region))


def trend_matrix_long(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, region: str = "AMER") -> DataFrame:
    """The trend matrix of every account in long form, one row per filled cell."""
    return drilldown.trend_matrix_long(_trends_all(_tables(spark, data_dir), as_of, days, sort=False, region=region))


def trend_matrix(
    spark: SparkSession,
    data_dir: str,
    account_id: int = DRILLDOWN_ACCOUNT,
    as_of=REPORT_DATE,
    days: int = TREND_DAYS,
    region: str = "AMER",
) -> DataFrame:
    """Date-by-brand matrix of one account's daily closes per metric, with an Account Average column."""
    t = _tables(spark, data_dir)
    recent = drilldown.brand_trends_all(t.metrics(region), t.brand_snapshot(), as_of, days, account_id=account_id, sort=False)
    return drilldown.trend_matrix(recent, account_id)


# --- portfolio, search and breakdowns ---------------------------------------

# Standard choices of the account search.
FILTER_CHOICES = {"term": "", "arr_band": "$100K-$500K", "segment": "Enterprise", "industry": "All"}


def _summary(t: Tables, region: str = "AMER") -> DataFrame:
    return summary.account_summary(t.metrics(region), t.account_snapshot(), sort=False)


def portfolio_kpis(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Headline numbers: summary rows and mean account-level score of each catalogue metric."""
    return explore.portfolio_kpis(_summary(_tables(spark, data_dir), region))


def portfolio_kpi_text(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """The headline numbers as display text ('1,234', '56.7%')."""
    return explore.portfolio_kpi_text(explore.portfolio_kpis(_summary(_tables(spark, data_dir), region)))


def facet_options(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Filter options: 'All' then the sorted distinct ARR bands, segments and industries of summarised accounts."""
    return explore.facet_options(_summary(_tables(spark, data_dir), region))


def account_search(spark: SparkSession, data_dir: str, term: str = "zen|^42000", region: str = "AMER") -> DataFrame:
    """Summary rows whose id, name or subdomain match a case-insensitive regular expression."""
    return explore.search_accounts(_summary(_tables(spark, data_dir), region), term)


def account_search_literal(spark: SparkSession, data_dir: str, term: str = "s.a.", region: str = "AMER") -> DataFrame:
    """Summary rows whose id, name or subdomain contain a literal text, ignoring case."""
    return explore.search_accounts(_summary(_tables(spark, data_dir), region), term, literal=True)


def _filtered(t: Tables, choices: dict, region: str = "AMER") -> DataFrame:
    return explore.filter_accounts(_summary(t, region), **choices)


def filtered_accounts(spark: SparkSession, data_dir: str, region: str = "AMER", **choices) -> DataFrame:
    """Summary rows passing the search and the facet choices."""
    return _filtered(_tables(spark, data_dir), {**FILTER_CHOICES, **choices}, region)


def account_options(spark: SparkSession, data_dir: str, region: str = "AMER", **choices) -> DataFrame:
    """Drill-down choices: 'Account <id> (<n> brands)' per filtered account."""
    return explore.account_options(_filtered(_tables(spark, data_dir), {**FILTER_CHOICES, **choices}, region))


def account_profile(spark: SparkSession, data_dir: str, account_id: int = DRILLDOWN_ACCOUNT, region: str = "AMER") -> DataFrame:
    """Header of one account: title, subdomain, industry and revenue text."""
    return explore.account_profile(_filtered(_tables(spark, data_dir), {"term": ""}, region), account_id)


def facet_value_counts(
    spark: SparkSession, data_dir: str, term: str = "zen", arr_band: str = "$500K+", segment: str = "All", industry: str = "All", region: str = "AMER"
) -> DataFrame:
    """For each facet value, the accounts that would remain if it were chosen under the other current choices."""
    return explore.facet_value_counts(_summary(_tables(spark, data_dir), region), term, arr_band, segment, industry)


def kpis_by_facet(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Summary rows and mean scores per value of each facet."""
    return explore.kpis_by_facet(_summary(_tables(spark, data_dir), region))


def kpis_by_crm_region(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Summary rows and mean scores per sales region and country, with subtotals and a total."""
    return explore.kpis_by_crm_region(_summary(_tables(spark, data_dir), region))


def region_kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of each data region side by side."""
    t = _tables(spark, data_dir)
    return explore.region_kpi_comparison({r: _summary(t, r) for r in REGION_TABLES})


def threshold_alerts(spark: SparkSession, data_dir: str, threshold: float = 50.0, region: str = "AMER") -> DataFrame:
    """Accounts whose account-level score of a catalogue metric is below the threshold."""
    rollup = account_rollup(latest_per_series(clean_readings(_tables(spark, data_dir).metrics(region))))
    return explore.threshold_alerts(rollup, threshold)


def lowest_readiness_accounts(spark: SparkSession, data_dir: str, k: int = 20, region: str = "AMER") -> DataFrame:
    """The k live accounts with the lowest AI readiness."""
    return explore.lowest_readiness_accounts(_summary(_tables(spark, data_dir), region), k)


def brand_ranking_within_account(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Brands of every account ranked by newest AI readiness."""
    t = _tables(spark, data_dir)
    return explore.brand_ranking_within_account(drilldown.brand_detail_all(t.metrics(region), t.brand_snapshot(), sort=False))


def brand_count_distribution(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Accounts per number of brands with readings."""
    return explore.brand_count_distribution(_summary(_tables(spark, data_dir), region))


def seat_utilization_vs_scores(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Mean scores of accounts per seat utilisation band."""
    return explore.seat_utilization_vs_scores(_summary(_tables(spark, data_dir), region))


def score_arr_correlation(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Correlation of revenue with each catalogue score across accounts."""
    return explore.score_arr_correlation(_summary(_tables(spark, data_dir), region))


def peer_standing(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Where each account's scores stand among the accounts of its ARR band, segment and industry."""
    return peers.peer_standing(_summary(_tables(spark, data_dir), region))


def improvement_plan(spark: SparkSession, data_dir: str, threshold: float = 50.0, region: str = "AMER") -> DataFrame:
    """For accounts that score below the threshold, the fewest brands to improve so that they reach it."""
    t = _tables(spark, data_dir)
    plan = peers.improvement_plan(summary.latest_metrics(t.metrics(region)), threshold)
    named = snapshots.with_brand_names(plan, t.brand_snapshot())
    return named.select("account_id", "metric_id", "step", "brand_id", "brand_name", "value", "score_after")


# --- reports ------------------------------------------------------------------


def account_report(spark: SparkSession, data_dir: str, region: str = "AMER", **choices) -> DataFrame:
    """Report table of the filtered accounts: sixteen labelled, rounded columns."""
    return reports.account_report(_filtered(_tables(spark, data_dir), {**FILTER_CHOICES, **choices}, region))


def brand_report(spark: SparkSession, data_dir: str, account_id: int = DRILLDOWN_ACCOUNT, region: str = "AMER") -> DataFrame:
    """Report table of one account's brands: labelled columns, scores to one decimal and trends to two."""
    t = _tables(spark, data_dir)
    return reports.brand_report(drilldown.brand_detail_all(t.metrics(region), t.brand_snapshot(), account_id=account_id, sort=False))


def brand_report_all(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Brand report of every account in one table."""
    t = _tables(spark, data_dir)
    return reports.brand_report_all(drilldown.brand_detail_all(t.metrics(region), t.brand_snapshot(), sort=False))


def account_report_export(spark: SparkSession, data_dir: str, folder: str | None = None, region: str = "AMER") -> DataFrame:
    """Export the unfiltered account report as CSV and return the rows read
    back from the written folder."""
    report = reports.account_report(_filtered(_tables(spark, data_dir), {"term": ""}, region))
    folder = folder or run_folder(spark, "account_report_export")
    reports.export_report(report, folder)
    return reports.read_exported_report(spark, folder, report)


# --- data quality -------------------------------------------------------------


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated readings with their number of copies."""
    return quality.duplicate_readings(_tables(spark, data_dir).metrics("AMER"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented keys carrying more than one distinct reading."""
    return quality.key_conflicts(_tables(spark, data_dir).metrics("AMER"))


def out_of_catalogue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric ids outside the catalogue, their volume and the catalogue id they resemble."""
    return quality.out_of_catalogue_metrics(_tables(spark, data_dir).metrics("AMER"))


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose score or trend is NaN or out of range, one row per problem."""
    return quality.invalid_values(_tables(spark, data_dir).metrics("AMER"))


def unmatched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with readings but no current customer row, and their snapshot history."""
    t = _tables(spark, data_dir)
    return quality.unmatched_accounts(t.metrics("AMER"), t.account_snapshot())


def duplicate_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with several differing current customer rows."""
    return quality.duplicate_current_customers(_tables(spark, data_dir).account_snapshot())


def brands_missing_from_newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands with readings found in older brand snapshots but not the newest."""
    t = _tables(spark, data_dir)
    return quality.brands_missing_from_newest_snapshot(t.metrics("AMER"), t.brand_snapshot())


def unknown_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand ids in readings that never occur in the brand snapshot."""
    t = _tables(spark, data_dir)
    return quality.unknown_brands(t.metrics("AMER"), t.brand_snapshot())


def brand_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands whose readings name another account than the snapshot's owners."""
    t = _tables(spark, data_dir)
    return quality.brand_owner_mismatches(t.metrics("AMER"), t.brand_snapshot())


def brand_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current brand names shared by several brands of one account, ignoring case."""
    return quality.brand_name_collisions(_tables(spark, data_dir).brand_snapshot())


def incomplete_brands(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Brands whose newest state lacks a catalogue metric or holds a NULL newest value."""
    return quality.incomplete_brands(_tables(spark, data_dir).metrics(region))


def future_dated_readings(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Accounts with readings stamped after the reporting date."""
    return quality.future_dated_readings(_tables(spark, data_dir).metrics("AMER"), as_of)


def latest_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer snapshot rows whose latest flag disagrees with the newest snapshot date."""
    return quality.latest_flag_mismatches(_tables(spark, data_dir).account_snapshot())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, readings loaded after a newer reading of the same series and their greatest lateness."""
    return quality.late_arrivals(_tables(spark, data_dir).metrics("AMER"))


def restated_closes(spark: SparkSession, data_dir: str, region: str = "AMER") -> DataFrame:
    """Daily closes that late readings changed after trend charts had shown them."""
    return delivery.restated_closes(_tables(spark, data_dir).metrics(region))


def scoring_outages(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS) -> DataFrame:
    """Periods in which accounts got no scores, and how much of their region was affected."""
    return delivery.scoring_outages(_regional(_tables(spark, data_dir)), as_of, days)


def accounts_in_both_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with readings in both regional histories."""
    t = _tables(spark, data_dir)
    return quality.accounts_in_both_regions(t.metrics("AMER"), t.metrics("EMEA"))


def stale_series(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = 30) -> DataFrame:
    """Series whose newest reading is older than the freshness limit."""
    return quality.stale_series(_tables(spark, data_dir).metrics("AMER"), as_of, days)


# --- snapshot history and series analytics -----------------------------------

# Standard period of the daily score views: the trend window ending on the
# reporting date.
PERIOD_START = REPORT_DATE - dt.timedelta(days=TREND_DAYS)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each account's customer attribute versions."""
    return history.customer_history(_tables(spark, data_dir).account_snapshot())


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer attributes that changed between the two newest snapshot dates."""
    return history.customer_changes(_tables(spark, data_dir).account_snapshot())


def brand_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands whose name changed between consecutive snapshot dates."""
    return history.brand_renames(_tables(spark, data_dir).brand_snapshot())


def forward_filled_daily_scores(spark: SparkSession, data_dir: str, start=PERIOD_START, end=REPORT_DATE) -> DataFrame:
    """Account-level daily scores with each brand's last reading carried forward."""
    return series.forward_filled_daily_scores(_tables(spark, data_dir).metrics("AMER"), start, end)


def threshold_notifications(spark: SparkSession, data_dir: str, threshold: float = 50.0, start=PERIOD_START, end=REPORT_DATE) -> DataFrame:
    """Days on which an account's score fell below the alert threshold or recovered."""
    return series.threshold_notifications(forward_filled_daily_scores(spark, data_dir, start, end), threshold)


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current run of daily score declines per series."""
    return series.decline_streaks(_tables(spark, data_dir).metrics("AMER"))


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where a series' score moved far more than its usual daily change."""
    return series.score_anomalies(_tables(spark, data_dir).metrics("AMER"))


def score_change_between_dates(
    spark: SparkSession, data_dir: str, start: str = "2025-12-01 00:00:00", end: str = "2025-12-31 23:59:59.999999"
) -> DataFrame:
    """Change of each account's scores between two moments."""
    return series.score_change_between_dates(_tables(spark, data_dir).metrics("AMER"), start, end)


def score_change_by_brand(
    spark: SparkSession, data_dir: str, start: str = "2025-12-01 00:00:00", end: str = "2025-12-31 23:59:59.999999", region: str = "AMER"
) -> DataFrame:
    """What each brand contributed to the change of its account's scores between two moments."""
    t = _tables(spark, data_dir)
    named = snapshots.with_brand_names(series.score_change_by_brand(t.metrics(region), start, end), t.brand_snapshot())
    return named.select("account_id", "metric_id", "brand_id", "brand_name", "value_start", "value_end", "contribution", "status")


# --- distributions, sketches and models --------------------------------------


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per ten-point bin of their newest score, per catalogue metric."""
    return estimates.score_histogram(_tables(spark, data_dir).metrics("AMER"))


def approx_distinct_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts and brands per metric id and month."""
    return estimates.approx_distinct_brands(_tables(spark, data_dir).metrics("AMER"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of newest scores per catalogue metric."""
    return estimates.approx_score_quantiles(_tables(spark, data_dir).metrics("AMER"))


def account_clustering(spark: SparkSession, data_dir: str, k: int = 4, region: str = "AMER") -> DataFrame:
    """Account segments by newest scores and revenue (k-means)."""
    return estimates.account_clustering(_summary(_tables(spark, data_dir), region), k=k)


def score_forecast(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Next-week forecast of each brand's catalogue scores from its recent daily closes."""
    return estimates.score_forecast(_tables(spark, data_dir).metrics("AMER"), as_of)


def score_forecast_backtest(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Error of the next-week forecast over the last twelve weeks, per metric."""
    return estimates.score_forecast_backtest(_tables(spark, data_dir).metrics("AMER"), as_of)


# --- snapshots, ingest and materialised results -------------------------------


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer snapshot rows flagged as latest."""
    return snapshots.current_customers(_tables(spark, data_dir).account_snapshot())


def current_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand snapshot rows at the table-wide newest snapshot date."""
    return snapshots.current_brands(_tables(spark, data_dir).brand_snapshot())


def metrics_ingest(spark: SparkSession, data_dir: str, region: str = "AMER", out_dir: str | None = None) -> DataFrame:
    """Validate a region's raw history, quarantine rows with missing keys and write the clean reading table."""
    return ingest.ingest_metrics(spark, data_dir, region, out_dir or run_folder(spark, "metrics_ingest"))


def account_snapshot_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the customer snapshot and write it partitioned by snapshot date."""
    return ingest.ingest_account_snapshot(spark, data_dir, out_dir or run_folder(spark, "account_snapshot_ingest"))


def brand_snapshot_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the brand snapshot, reject conflicting rows and write it partitioned by snapshot date."""
    return ingest.ingest_brand_snapshot(spark, data_dir, out_dir or run_folder(spark, "brand_snapshot_ingest"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    region: str = "AMER",
    now: dt.datetime = dt.datetime(2026, 1, 1),
    store_root: str | None = None,
    ttl_seconds: float = refresh.TTL_SECONDS,
) -> DataFrame:
    """Materialised account summary; without ``store_root`` a new, empty
    store is used, so the summary is computed and stored."""
    root = store_root or run_folder(spark, "dashboard_store")
    return refresh.dashboard_refresh(spark, data_dir, root, region, now, ttl_seconds)


def publish_regional_dashboards(
    spark: SparkSession, data_dir: str, as_of=REPORT_DATE, now: dt.datetime = dt.datetime(2026, 1, 1), root: str | None = None
) -> DataFrame:
    """Publish every dashboard table of both data regions from one run, and return the published account report."""
    t = _tables(spark, data_dir)
    root = root or run_folder(spark, "regional_dashboards")
    publish.publish_dashboards(_regional(t), t.account_snapshot(), t.brand_snapshot(), root, as_of, now, TREND_DAYS)
    report = publish.published(spark, root, "account_report")
    return report.select("region", *[name for name, _, _ in reports.ACCOUNT_REPORT_COLUMNS], "refreshed_at")


def consolidate_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge both regional histories into one reading per documented key; conflicts and incomplete rows are set aside."""
    return upkeep.consolidate_histories(_regional(_tables(spark, data_dir)), out_dir or run_folder(spark, "consolidated"))


def compact_history(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = TREND_DAYS, out_dir: str | None = None) -> DataFrame:
    """Reduce each regional history to the readings that the dashboard shows, and archive the rest."""
    return upkeep.compact_history(_regional(_tables(spark, data_dir)), out_dir or run_folder(spark, "compacted"), as_of, days)


def rehome_accounts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, root: str | None = None) -> DataFrame:
    """Bring the whole history of every account together in its home region, after accounts moved between regions."""
    return upkeep.rehome_accounts(_regional(_tables(spark, data_dir)), root or run_folder(spark, "rehomed"), as_of)


def crm_score_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What changed in the customers' scores since the previous snapshot date, for the CRM; a new ``root`` starts without stored states."""
    t = _tables(spark, data_dir)
    return sync.crm_score_sync(list(_regional(t).values()), t.account_snapshot(), root or run_folder(spark, "crm_scores"))


# --- streaming and incremental maintenance ------------------------------------


def _or_empty(spark: SparkSession, df, schema):
    return df if df is not None else spark.createDataFrame([], schema)


def _merged_work(spark: SparkSession, name: str, work_dir: str | None):
    work = work_dir or run_folder(spark, name)
    return os.path.join(work, "table"), os.path.join(work, "checkpoint")


def streaming_latest_metrics(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Newest reading per series maintained from the history read as a stream."""
    t = _tables(spark, data_dir)
    root, checkpoint = _merged_work(spark, "streaming_latest_metrics", work_dir)
    table = streaming.latest_table(spark, root)
    streaming.stream_latest_metrics(streaming.metric_stream(spark, t.path("metrics_amer"), max_files_per_trigger), table, checkpoint)
    return _or_empty(spark, table.current(), METRICS_SCHEMA)


def streaming_daily_close(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Daily closes maintained from the stream, correcting days when late readings arrive."""
    t = _tables(spark, data_dir)
    root, checkpoint = _merged_work(spark, "streaming_daily_close", work_dir)
    table = streaming.daily_close_table(spark, root)
    streaming.stream_daily_close(streaming.metric_stream(spark, t.path("metrics_amer"), max_files_per_trigger), table, checkpoint)
    schema = T.StructType([*METRICS_SCHEMA.fields, T.StructField("metric_date", T.DateType())])
    return _or_empty(spark, table.current(), schema)


def streaming_quality_counts(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Per-day data-quality counters maintained from the stream."""
    t = _tables(spark, data_dir)
    root, checkpoint = _merged_work(spark, "streaming_quality_counts", work_dir)
    streaming.stream_quality_counts(streaming.metric_stream(spark, t.path("metrics_amer"), max_files_per_trigger), root, checkpoint)
    return streaming.quality_counts_result(spark, root)


def latest_state_merge(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Incremental merge of reading batches into a stored latest-state table."""
    t = _tables(spark, data_dir)
    root, checkpoint = _merged_work(spark, "latest_state_merge", work_dir)
    table = streaming.latest_table(spark, root)
    streaming.merge_batches(streaming.metric_stream(spark, t.path("metrics_amer"), max_files_per_trigger), table, checkpoint)
    return _or_empty(spark, table.current(), METRICS_SCHEMA)


def streaming_account_summary(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """Account summary kept current while readings stream in."""
    t = _tables(spark, data_dir)
    work = work_dir or run_folder(spark, "streaming_account_summary")
    store = VersionedStore(spark, os.path.join(work, "tables"))
    latest = streaming.latest_table(spark, os.path.join(work, "latest"), bucket_by=["account_id"])
    stream = streaming.metric_stream(spark, t.path("metrics_amer"), max_files_per_trigger)
    streaming.stream_account_summary(stream, t.account_snapshot(), latest, store, os.path.join(work, "checkpoint"))
    out = store.read("summary")
    if out is None:
        return summary.account_summary(t.metrics("AMER").limit(0), t.account_snapshot())
    return out.select(*ACCOUNT_SUMMARY_COLUMNS).orderBy("account_id")
