"""Plan shape: filters reach the Parquet scan, top-1 per series is reduced
before the shuffle, and no query runs Python code in its hot path."""

import re

import pytest

from kbpulse import jobs
from kbpulse.plans import delivery, series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top1_is_reduced_before_the_shuffle(spark, sf001):
    p = plan(jobs.account_summary(spark, sf001))
    assert "WindowGroupLimit" in p
    assert p.index("Partial") > 0


def test_account_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.brand_detail(spark, sf001, account_id=4200017))
    assert "EqualTo(account_id,4200017)" in p


def test_time_window_reaches_the_scan(spark, sf001):
    p = plan(jobs.brand_trends_all(spark, sf001))
    assert "GreaterThanOrEqual(created_at," in p


def test_current_customers_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.account_summary(spark, sf001))
    assert "EqualTo(is_latest,true)" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(jobs.out_of_catalogue_metrics(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "value_amount" not in scan and "created_at" not in scan


PYTHON_ALLOWED = {"customer_changes"}


@pytest.mark.parametrize(
    "name",
    [
        "latest_metrics",
        "account_summary",
        "brand_detail_all",
        "brand_trends_all",
        "daily_close",
        "filtered_accounts",
        "account_report",
        "portfolio_kpi_text",
        "late_arrivals",
        "forward_filled_daily_scores",
        "customer_history",
        "score_forecast",
        "account_search",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("name", ["forward_filled_daily_scores", "threshold_notifications"])
def test_scores_are_not_shuffled_once_spread_over_days(spark, sf001, capsys, name):
    getattr(jobs, name)(spark, sf001).explain()
    plan = capsys.readouterr().out  # from the result down to the scan
    assert "Generate" in plan.split("Exchange ")[0]


@pytest.mark.parametrize("name,module", [("threshold_notifications", series), ("restated_closes", delivery)])
def test_every_shuffle_has_more_tasks_for_a_longer_history(spark, sf001, capsys, monkeypatch, name, module):
    monkeypatch.setattr(module, "READINGS_PER_TASK", 1000)
    readings = jobs._tables(spark, sf001).metrics("AMER").count()
    getattr(jobs, name)(spark, sf001).explain()
    shuffles = re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    assert set(shuffles) == {str(16 + readings // 1000)}
