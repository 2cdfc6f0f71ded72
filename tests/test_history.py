import datetime as dt
import os

import duckdb
import pytest

from kbpulse import jobs
from kbpulse.model import CUSTOMER_ATTRIBUTES
from kbpulse.plans import history, series
from tests.compare import assert_same, duck

CASES = [
    ("brand_renames", history.BRAND_RENAMES_SQL),
    ("customer_changes", history.CUSTOMER_CHANGES_SQL),
    ("decline_streaks", series.DECLINE_STREAKS_SQL),
    ("score_anomalies", series.SCORE_ANOMALIES_SQL),
    ("score_change_between_dates", series.SCORE_CHANGE_BETWEEN_DATES_SQL),
    ("forward_filled_daily_scores", series.FORWARD_FILLED_DAILY_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))


def _history_brute_force(data_dir):
    path = os.path.join(data_dir, "account_snapshot.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{path}')").fetchall()
    cols = [d[0] for d in duckdb.sql(f"SELECT * FROM read_parquet('{path}') LIMIT 0").description]
    dates = sorted({r[cols.index("snapshot_date")] for r in rows})
    pos = {d: i for i, d in enumerate(dates)}
    by = {}
    for r in rows:
        rec = dict(zip(cols, r))
        by.setdefault(rec["account_id"], {}).setdefault(rec["snapshot_date"], []).append(tuple(rec[a] for a in CUSTOMER_ATTRIBUTES))
    out = []
    for acct, days in by.items():
        cur = None
        for d in sorted(days):
            versions = days[d]
            if len(versions) > 1:
                if cur:
                    out.append(cur)
                    cur = None
                for v in versions:
                    out.append((acct, d, d, *v, True))
                continue
            v = versions[0]
            if cur and cur[3:-1] == v and pos[cur[2]] == pos[d] - 1:
                cur = (acct, cur[1], d, *v, False)
            else:
                if cur:
                    out.append(cur)
                cur = (acct, d, d, *v, False)
        if cur:
            out.append(cur)
    newest = dates[-1]
    return [(*r, r[2] == newest) for r in out]


def test_customer_history_brute_force(spark, odd):
    got = [tuple(r) for r in jobs.customer_history(spark, odd).collect()]
    want = _history_brute_force(odd)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_shortest_text():
    import pandas as pd

    got = list(history._shortest_text(pd.Series([1e7, 0.1, 1234.5, None, 1e-5, 2.0])))
    assert got == ["10000000.0", "0.1", "1234.5", None, "0.00001", "2.0"]


def test_forward_fill_law(spark, sf001):
    # On the last day the score equals the point-in-time summary at the end of that day.
    ff = {
        (r.account_id, r.metric_id): r.score
        for r in jobs.forward_filled_daily_scores(spark, sf001).where(f"metric_date = DATE'{jobs.REPORT_DATE}'").collect()
    }
    pit = jobs.point_in_time_summary(spark, sf001, at="2025-12-31 23:59:59.999999").collect()
    for r in pit:
        for m in ("article_ai_readiness", "content_coverage", "article_freshness"):
            v = r[f"{m}_value"]
            if (r.account_id, m) in ff:
                w = ff[(r.account_id, m)]
                assert (v is None and w is None) or abs(v - w) < 1e-9
    assert dt.date(2025, 12, 31) == jobs.REPORT_DATE


def test_customer_history_matches_sql(spark, sf001):
    assert_same(jobs.customer_history(spark, sf001), duck(sf001, history.CUSTOMER_HISTORY_SQL))


def test_customer_history_matches_sql_on_odd_rows(spark, odd):
    assert_same(jobs.customer_history(spark, odd), duck(odd, history.CUSTOMER_HISTORY_SQL))
