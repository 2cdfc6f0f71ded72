import datetime as dt

import pytest

from kbpulse import jobs
from kbpulse.plans import drilldown
from tests.compare import assert_same, duck

CASES = [
    ("brand_detail", drilldown.BRAND_DETAIL_SQL),
    ("brand_detail_all", drilldown.BRAND_DETAIL_ALL_SQL),
    ("daily_close", drilldown.DAILY_CLOSE_SQL),
    ("brand_trends", drilldown.BRAND_TRENDS_SQL),
    ("brand_trends_all", drilldown.BRAND_TRENDS_ALL_SQL),
    ("date_range_trends", drilldown.DATE_RANGE_TRENDS_SQL),
    ("account_daily_average", drilldown.ACCOUNT_DAILY_AVERAGE_SQL),
    ("portfolio_daily_trend", drilldown.PORTFOLIO_DAILY_TREND_SQL),
    ("metric_availability", drilldown.METRIC_AVAILABILITY_SQL),
    ("trend_matrix_labels", drilldown.TREND_MATRIX_LABELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))


def test_brand_detail_all_filtered_equals_brand_detail(spark, sf001):
    one = jobs.brand_detail(spark, sf001, account_id=4200017)
    allrows = jobs.brand_detail_all(spark, sf001).where("account_id = 4200017")
    assert sorted(map(repr, one.collect())) == sorted(map(repr, allrows.collect()))


def test_trends_sorted(spark, sf001):
    rows = jobs.brand_trends(spark, sf001).collect()
    keys = [(r.metric_date, r.brand_id if r.brand_id is not None else -1, r.metric_id) for r in rows]
    assert keys == sorted(keys)


def test_brand_name_map_has_each_brand(spark, sf001):
    maps = {r.account_id: r.brand_names for r in jobs.brand_name_map(spark, sf001).collect()}
    detail = jobs.brand_detail_all(spark, sf001).collect()
    for r in detail:
        if r.brand_id is not None:
            assert maps[r.account_id][r.brand_id] == r.brand_name


def test_trend_matrix_average_column(spark, sf001):
    m = jobs.trend_matrix(spark, sf001)
    assert m.columns[:4] == ["account_id", "metric_id", "metric_label", "metric_date"]
    assert m.columns[-1] == "Account Average"
    daily = {
        (r.metric_id, r.metric_date): r.account_average
        for r in jobs.account_daily_average(spark, sf001).where("account_id = 4200017").collect()
    }
    for r in m.collect():
        want = daily[(r.metric_id, r.metric_date)]
        got = r["Account Average"]
        assert (got is None and want is None) or abs(got - want) < 1e-9


def test_trend_matrix_cells_equal_daily_closes(spark, sf001):
    m = jobs.trend_matrix(spark, sf001)
    labels = {r.brand_id: r.column_label for r in jobs.trend_matrix_labels(spark, sf001).where("account_id = 4200017").collect()}
    labels[None] = "No brand"
    closes = jobs.brand_trends(spark, sf001).where("metric_id in ('article_ai_readiness','content_coverage','article_freshness')").collect()
    want = {(r.metric_id, r.metric_date, labels[r.brand_id]): r.value_amount for r in closes}
    assert set(m.columns[4:-1]) == {label for _, _, label in want}
    got = {(r.metric_id, r.metric_date, c): r[c] for r in m.collect() for c in m.columns[4:-1]}
    assert {k: v for k, v in got.items() if k in want or v is not None} == want


# Readings of made-up brands: two share a name, and a third is called what that makes of one of them.
TRENDS = "account_id long, brand_id long, metric_id string, metric_date date, value_amount double, brand_name string"
DAY = dt.date(2025, 12, 1)
NAMED = [
    (1, 5, "content_coverage", DAY, 10.0, "Help"),
    (1, 6, "content_coverage", DAY, 20.0, "help"),
    (1, 7, "content_coverage", DAY, None, "Help (5)"),
    (1, 8, "signup", DAY, 1.0, "Account average"),
    (1, None, "content_coverage", DAY, 30.0, None),
    (2, 9, "content_coverage", DAY, 40.0, ""),
]


def test_labels_stay_apart(spark):
    labels = {(r.account_id, r.brand_id): r.column_label for r in drilldown.trend_matrix_labels(spark.createDataFrame(NAMED, TRENDS)).collect()}
    assert labels == {
        (1, 5): "Help (5)",
        (1, 6): "help (6)",
        (1, 7): "Help (5) (7)",
        (1, 8): "Account average (8)",
        (1, None): None,
        (2, 9): " (9)",
    }


def test_long_matrix(spark):
    cells = {tuple(r) for r in drilldown.trend_matrix_long(spark.createDataFrame(NAMED, TRENDS)).collect()}
    assert cells == {
        (1, "content_coverage", DAY, "Help (5)", 10.0),
        (1, "content_coverage", DAY, "help (6)", 20.0),
        (1, "content_coverage", DAY, "Help (5) (7)", None),
        (1, "content_coverage", DAY, None, 30.0),
        (1, "content_coverage", DAY, "Account Average", 20.0),
        (2, "content_coverage", DAY, " (9)", 40.0),
        (2, "content_coverage", DAY, "Account Average", 40.0),
    }


def test_drilldown_follows_the_region(spark, sf001):
    emea = jobs.brand_detail_all(spark, sf001, region="EMEA")
    accounts = {r.account_id for r in jobs.latest_metrics(spark, sf001, region="EMEA").select("account_id").distinct().collect()}
    assert {r.account_id for r in emea.select("account_id").distinct().collect()} == accounts


@pytest.mark.parametrize("name,sql", [("daily_close", drilldown.DAILY_CLOSE_SQL), ("brand_trends_all", drilldown.BRAND_TRENDS_ALL_SQL)])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
