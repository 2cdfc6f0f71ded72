from kbpulse import jobs
from kbpulse.plans import summary
from tests.compare import assert_same, duck


def test_latest_metrics_matches_sql(spark, sf001):
    assert_same(jobs.latest_metrics(spark, sf001), duck(sf001, summary.LATEST_METRICS_SQL))


def test_account_summary_matches_sql(spark, sf001):
    assert_same(jobs.account_summary(spark, sf001), duck(sf001, summary.ACCOUNT_SUMMARY_SQL))


def test_account_summary_on_odd_rows(spark, odd):
    assert_same(jobs.account_summary(spark, odd), duck(odd, summary.ACCOUNT_SUMMARY_SQL))


def test_account_summary_sorted(spark, sf001):
    ids = [r.account_id for r in jobs.account_summary(spark, sf001).select("account_id").collect()]
    assert ids == sorted(ids)
