"""Laws of the newest-state queries on generated readings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA, METRICS_SCHEMA
from kbpulse.plans import drilldown, summary

METRIC_IDS = ["article_ai_readiness", "content_coverage", "article_freshness", "signup"]
BASE = dt.datetime(2025, 1, 1)

reading = st.tuples(
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(0, 4)),
    st.sampled_from(METRIC_IDS),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 105, allow_nan=False).map(lambda v: round(v, 2))),
    st.one_of(st.none(), st.floats(-5, 5, allow_nan=False).map(lambda v: round(v, 2))),
    st.integers(0, 6).map(lambda h: BASE + dt.timedelta(hours=h)),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40), st.integers(1, 5))
def test_latest_is_idempotent_and_order_free(spark, rows, parts):
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    once = summary.latest_metrics(df)
    assert _rows(summary.latest_metrics(once)) == _rows(once)
    assert _rows(summary.latest_metrics(df.repartition(parts))) == _rows(once)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=30))
def test_older_reading_changes_nothing(spark, rows):
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    older = [(a, b, m, 1.0, 1.0, BASE - dt.timedelta(days=1)) for a, b, m, *_ in rows]
    grown = df.unionByName(spark.createDataFrame(older, METRICS_SCHEMA))
    assert _rows(summary.latest_metrics(grown)) == _rows(summary.latest_metrics(df))


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40))
def test_summary_agrees_with_brand_detail(spark, rows):
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    customers = spark.createDataFrame([], ACCOUNT_SNAPSHOT_SCHEMA)
    brands = spark.createDataFrame([], "brand_id long, account_id long, brand_name string, snapshot_date date")
    s = {r.account_id: r for r in summary.account_summary(df, customers).collect()}
    detail = drilldown.brand_detail_all(df, brands).collect()
    per = {}
    for r in detail:
        per.setdefault(r.account_id, []).append(r)
    assert set(s) == set(per)
    for acct, rs in per.items():
        non_null = [r for r in rs if r.brand_id is not None]
        assert s[acct].brand_count == len(non_null)
        vals = [r.article_ai_readiness_value for r in rs if r.article_ai_readiness_value is not None]
        got = s[acct].article_ai_readiness_value
        if vals:
            assert abs(got - sum(vals) / len(vals)) < 1e-9
        else:
            assert got is None
