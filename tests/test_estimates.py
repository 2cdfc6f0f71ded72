import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from kbpulse import jobs


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data):
    d = os.path.join(os.environ["TEST_DATA_DIR"], data)
    path = os.path.join(d, "metrics_amer.parquet")
    exact = {
        (m, mo): (a, b)
        for m, mo, a, b in duckdb.sql(
            f"SELECT metric_id, date_trunc('month', created_at)::DATE, count(DISTINCT account_id), count(DISTINCT brand_id) FROM read_parquet('{path}') GROUP BY ALL"
        ).fetchall()
    }
    got = {(r.metric_id, r.month): (r.accounts_est, r.brands_est) for r in jobs.approx_distinct_brands(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (a, b) in exact.items():
        ea, eb = got[k]
        assert abs(ea - a) <= 0.05 * a and abs(eb - b) <= 0.05 * b


def test_approx_quantiles_rank_bound(spark, sf001):
    latest = jobs.latest_metrics(spark, sf001).where("metric_id in ('article_ai_readiness','content_coverage','article_freshness') and value_amount is not null")
    values = {}
    for r in latest.collect():
        values.setdefault(r.metric_id, []).append(r.value_amount)
    got = jobs.approx_score_quantiles(spark, sf001).collect()
    assert len(got) == 4 * len(values)
    for r in got:
        v = sorted(values[r.metric_id])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks)


def test_backtest_beats_the_last_close(spark, sf001):
    for r in jobs.score_forecast_backtest(spark, sf001).collect():
        assert r.pairs < 500 or r.forecast_mae <= 0.9 * r.naive_mae


def test_backtest_gathers_each_series_once(spark, sf001, capsys):
    jobs.score_forecast_backtest(spark, sf001).explain()
    plan = capsys.readouterr().out
    # One shuffle for the closes, one for the series, one for the result.
    assert plan.count("Exchange ") == 3 and "Join" not in plan
