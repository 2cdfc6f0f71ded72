"""Hand-checked results on a few made-up rows that hit the awkward cases:
NULL newest values, ids outside the catalogue, stale and missing snapshot
rows, the 90-day boundary, future-dated readings and rounding ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA, BRAND_SNAPSHOT_SCHEMA, METRICS_SCHEMA
from kbpulse.plans import drilldown, explore, reports, summary

T = dt.datetime
D = dt.date

METRICS = [
    (1, 10, "article_ai_readiness", 10.0, 1.0, T(2024, 1, 10, 23, 59, 59)),
    (1, 10, "article_ai_readiness", 20.0, 1.0, T(2024, 1, 11)),
    (1, 10, "article_ai_readiness", 95.0, 1.0, T(2024, 2, 1, 8)),
    (1, 10, "article_ai_readiness", 40.5, 0.125, T(2024, 2, 1, 20)),
    (1, 11, "article_ai_readiness", 60.0, 0.375, T(2024, 2, 1, 9)),
    (1, 10, "content_coverage", 70.0, 2.0, T(2024, 2, 1)),
    (1, 10, "content_coverage", None, 3.0, T(2024, 2, 2)),
    (1, 12, "other_metric", 5.0, 0.0, T(2024, 3, 1)),
    (2, 20, "article_ai_readiness", 90.0, -1.0, T(2023, 6, 1)),
    (0, 1, "article_freshness", 80.0, 0.0, T(2024, 5, 1)),
]


def _customer(account_id, is_latest, subdomain, name, arr, band, segment, industry):
    row = dict.fromkeys(ACCOUNT_SNAPSHOT_SCHEMA.fieldNames())
    row.update(
        account_id=account_id, snapshot_date=D(2024, 3, 2) if is_latest else D(2024, 3, 1), is_latest=is_latest,
        subdomain=subdomain, account_name=name, arr_usd=arr, arr_band=band, segment=segment, industry=industry,
    )
    return tuple(row[k] for k in ACCOUNT_SNAPSHOT_SCHEMA.fieldNames())


# Made-up customers and brands.
CUSTOMERS = [
    _customer(1, True, "acme", "Acme Inc.", 1234.5, "large", "SMB", "Retail"),
    _customer(1, False, "acme", "STALE Acme", 1.0, "medium", "SMB", "Mining"),
    _customer(2, False, "gone", "STALE Gone", 1.0, "medium", "SMB", "Mining"),
    _customer(0, True, "cpp", "C++ Shop", 1235.5, "small", "SMB", None),
]
BRANDS = [
    (10, 1, "Alpha", D(2024, 3, 2)),
    (10, 1, "STALE Alpha", D(2024, 3, 1)),
    (11, 1, "STALE Beta", D(2024, 3, 1)),
    (12, 1, None, D(2024, 3, 2)),
]
AS_OF = D(2024, 4, 10)


@pytest.fixture(scope="module")
def frames(spark):
    return (
        spark.createDataFrame(METRICS, METRICS_SCHEMA),
        spark.createDataFrame(CUSTOMERS, ACCOUNT_SNAPSHOT_SCHEMA),
        spark.createDataFrame(BRANDS, BRAND_SNAPSHOT_SCHEMA),
    )


def _by_id(df, key="account_id"):
    return {r[key]: r for r in df.collect()}


def test_summary(frames):
    m, c, _ = frames
    s = _by_id(summary.account_summary(m, c))
    a1 = s[1]
    assert a1.brand_count == 3
    assert a1.article_ai_readiness_value == 50.25 and a1.article_ai_readiness_trend == 0.25
    assert a1.content_coverage_value is None and a1.content_coverage_trend == 3.0
    assert a1.last_updated == T(2024, 3, 1)
    assert a1.account_name == "Acme Inc."
    assert s[2].article_ai_readiness_value == 90.0 and s[2].account_name is None
    assert sorted(s) == [0, 1, 2]


def test_brand_detail_names(frames):
    m, _, b = frames
    d = _by_id(drilldown.brand_detail(m, b, 1), "brand_id")
    assert {k: r.brand_name for k, r in d.items()} == {10: "Alpha", 11: "Brand 11", 12: "Brand 12"}
    assert d[12].article_ai_readiness_value is None and d[12].content_coverage_value is None


def test_trends_window(frames):
    m, _, b = frames
    t = drilldown.brand_trends(m, b, 1, AS_OF).collect()
    assert len(t) == 6
    dates = {r.metric_date for r in t}
    assert D(2024, 1, 11) in dates and D(2024, 1, 10) not in dates
    close = [r for r in t if r.brand_id == 10 and r.metric_id == "article_ai_readiness" and r.metric_date == D(2024, 2, 1)]
    assert close[0].value_amount == 40.5
    assert drilldown.brand_trends(m, b, 0, AS_OF).count() == 1
    assert drilldown.brand_trends(m, b, 2, AS_OF).count() == 0


def test_kpis_and_text(frames):
    m, c, _ = frames
    k = explore.portfolio_kpis(summary.account_summary(m, c, sort=False))
    row = k.first()
    assert row.total_accounts == 3 and row.article_ai_readiness_avg == 70.125
    assert row.content_coverage_avg is None and row.article_freshness_avg == 80.0
    text = explore.portfolio_kpi_text(k).first()
    assert text.article_ai_readiness_text == "70.1%" and text.content_coverage_text is None


def test_facets(frames):
    m, c, _ = frames
    opts = explore.facet_options(summary.account_summary(m, c, sort=False)).collect()
    by = {}
    for r in sorted(opts, key=lambda r: (r.facet, r.position)):
        by.setdefault(r.facet, []).append(r.value)
    assert by == {"arr_band": ["All", "large", "small"], "segment": ["All", "SMB"], "industry": ["All", "Retail"]}


def test_search(frames):
    m, c, _ = frames
    s = summary.account_summary(m, c, sort=False)
    def ids(d):
        return sorted(r.account_id for r in d.collect())

    assert ids(explore.search_accounts(s, "ACME")) == [1]
    assert ids(explore.search_accounts(s, "a.me")) == [1]
    assert ids(explore.search_accounts(s, "none")) == []
    assert ids(explore.search_accounts(s, "c++", literal=True)) == [0]


def test_reports_rounding(frames):
    m, c, b = frames
    r = _by_id(reports.account_report(summary.account_summary(m, c, sort=False)))
    assert r[1].article_ai_readiness_value == 50.2 and r[1].arr_usd == 1234.0 and r[0].arr_usd == 1236.0
    br = _by_id(reports.brand_report(drilldown.brand_detail(m, b, 1)), "brand_id")
    assert br[10].article_ai_readiness_trend == 0.12 and br[11].article_ai_readiness_trend == 0.38


def test_options_and_profile(frames):
    m, c, _ = frames
    s = summary.account_summary(m, c, sort=False)
    labels = {r.account_id: r.label for r in explore.account_options(s).collect()}
    assert labels[0] == "Account 0 (1 brands)"
    p = explore.account_profile(s, 1).first()
    assert (p.title, p.arr_text) == ("Acme Inc. (Account 1)", "$1,234")


def test_daily_average_has_gaps(frames):
    m, _, b = frames
    avg = drilldown.account_daily_average(drilldown.brand_trends_all(m, b, AS_OF, sort=False))
    rows = {r.metric_date: r.account_average for r in avg.where("account_id = 1 and metric_id = 'article_ai_readiness'").collect()}
    assert rows == {D(2024, 1, 11): 20.0, D(2024, 2, 1): 50.25}


def test_variations(spark, frames):
    m, c, b = frames
    # A second reading of account 2 at the same time: the greater value wins under any partitioning.
    extra = spark.createDataFrame([(2, 20, "article_ai_readiness", 91.0, -1.0, T(2023, 6, 1))], METRICS_SCHEMA)
    for parts in (1, 3, 7):
        s = _by_id(summary.account_summary(m.unionByName(extra).repartition(parts), c))
        assert s[2].article_ai_readiness_value == 91.0
    # NaN behaves as missing.
    nan = m.withColumn("value_amount", F.when(F.col("brand_id") == 11, F.lit(float("nan"))).otherwise(F.col("value_amount")))
    assert _by_id(summary.account_summary(nan, c))[1].article_ai_readiness_value == 40.5
    # A duplicated current customer row multiplies the summary rows.
    dup = spark.createDataFrame([_customer(1, True, "acme", "Acme Two", 1.0, "large", "SMB", "Retail")], ACCOUNT_SNAPSHOT_SCHEMA)
    s = summary.account_summary(m, c.unionByName(dup), sort=False)
    assert s.count() == 4 and explore.portfolio_kpis(s).first().total_accounts == 4
    # Without brand snapshot rows every name is generic.
    names = {r.brand_name for r in drilldown.brand_detail(m, b.limit(0), 1).collect()}
    assert names == {"Brand 10", "Brand 11", "Brand 12"}
    # Without readings: no summary rows, zero KPIs, only the 'All' facets.
    empty = summary.account_summary(m.limit(0), c, sort=False)
    assert empty.count() == 0
    k = explore.portfolio_kpis(empty).first()
    assert k.total_accounts == 0 and k.article_ai_readiness_avg is None
    assert [r.value for r in explore.facet_options(empty).collect()] == ["All", "All", "All"]
    # Colliding names get the brand id appended.
    renamed = b.unionByName(spark.createDataFrame([(11, 1, "alpha", D(2024, 3, 2))], BRAND_SNAPSHOT_SCHEMA))
    labels = {r.brand_id: r.column_label for r in drilldown.trend_matrix_labels(drilldown.brand_trends_all(m, renamed, AS_OF, sort=False)).collect()}
    assert labels[10] == "Alpha (10)" and labels[11] == "alpha (11)"
