import pytest

from kbpulse import jobs
from kbpulse.plans import explore
from tests.compare import assert_same, duck

CASES = [
    ("portfolio_kpis", explore.PORTFOLIO_KPIS_SQL),
    ("facet_options", explore.FACET_OPTIONS_SQL),
    ("account_search", explore.ACCOUNT_SEARCH_SQL),
    ("account_search_literal", explore.ACCOUNT_SEARCH_LITERAL_SQL),
    ("filtered_accounts", explore.FILTERED_ACCOUNTS_SQL),
    ("account_options", explore.ACCOUNT_OPTIONS_SQL),
    ("kpis_by_facet", explore.KPIS_BY_FACET_SQL),
    ("kpis_by_crm_region", explore.KPIS_BY_CRM_REGION_SQL),
    ("region_kpi_comparison", explore.REGION_KPI_COMPARISON_SQL),
    ("facet_value_counts", explore.FACET_VALUE_COUNTS_SQL),
    ("lowest_readiness_accounts", explore.LOWEST_READINESS_ACCOUNTS_SQL),
    ("brand_count_distribution", explore.BRAND_COUNT_DISTRIBUTION_SQL),
    ("seat_utilization_vs_scores", explore.SEAT_UTILIZATION_VS_SCORES_SQL),
    ("threshold_alerts", explore.THRESHOLD_ALERTS_SQL),
    ("score_arr_correlation", explore.SCORE_ARR_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))


def test_kpi_text_format(spark):
    df = spark.createDataFrame(
        [(1234567, 70.125, 5.0, None)],
        "total_accounts long, article_ai_readiness_avg double, content_coverage_avg double, article_freshness_avg double",
    )
    row = explore.portfolio_kpi_text(df).collect()[0]
    assert tuple(row) == ("1,234,567", "70.1%", "5.0%", None)


def test_profile_title_and_revenue(spark):
    # Made-up accounts.
    df = spark.createDataFrame(
        [(1, "Acme Inc.", "acme", "Retail", 1234.5), (0, None, None, None, 1235.5), (2, "X", "x", None, None)],
        "account_id long, account_name string, subdomain string, industry string, arr_usd double",
    )
    one = explore.account_profile(df, 1).collect()[0]
    assert (one.title, one.arr_text) == ("Acme Inc. (Account 1)", "$1,234")
    zero = explore.account_profile(df, 0).collect()[0]
    assert (zero.title, zero.arr_text) == ("Account 0", "$1,236")
    assert explore.account_profile(df, 2).collect()[0].arr_text is None
    assert explore.account_profile(df, 9).count() == 0


def test_search_rules(spark):
    # Made-up account rows for the search rules.
    df = spark.createDataFrame(
        [(1, "Acme Inc.", "acme"), (0, "C++ Shop", None), (7, None, "ÉCOLE")],
        "account_id long, account_name string, subdomain string",
    )
    def ids(d):
        return sorted(r.account_id for r in d.collect())

    assert ids(explore.search_accounts(df, "ACME")) == [1]
    assert ids(explore.search_accounts(df, "a.me")) == [1]
    assert ids(explore.search_accounts(df, "none")) == []
    assert ids(explore.search_accounts(df, "c++", literal=True)) == [0]
    assert ids(explore.search_accounts(df, "école")) == [7]
    assert ids(explore.search_accounts(df, "")) == [0, 1, 7]


def test_filters_commute(spark, sf001):
    s = jobs.account_summary(spark, sf001)
    a = explore.filter_accounts(explore.filter_accounts(s, arr_band="$500K+"), term="a")
    b = explore.filter_accounts(s, term="a", arr_band="$500K+")
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


MORE = [
    ("portfolio_kpi_text", explore.PORTFOLIO_KPI_TEXT_SQL),
    ("account_profile", explore.ACCOUNT_PROFILE_SQL),
    ("brand_ranking_within_account", explore.BRAND_RANKING_WITHIN_ACCOUNT_SQL),
    ("brand_name_map", explore.BRAND_NAME_MAP_SQL),
]


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_more_match_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_more_match_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))
