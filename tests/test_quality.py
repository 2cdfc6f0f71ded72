import os

import duckdb
import pytest

from kbpulse import jobs
from kbpulse.plans import quality
from tests.compare import assert_same, duck

CASES = [
    ("duplicate_readings", quality.DUPLICATE_READINGS_SQL),
    ("key_conflicts", quality.KEY_CONFLICTS_SQL),
    ("out_of_catalogue_metrics", quality.OUT_OF_CATALOGUE_METRICS_SQL),
    ("invalid_values", quality.INVALID_VALUES_SQL),
    ("unmatched_accounts", quality.UNMATCHED_ACCOUNTS_SQL),
    ("duplicate_current_customers", quality.DUPLICATE_CURRENT_CUSTOMERS_SQL),
    ("brands_missing_from_newest_snapshot", quality.BRANDS_MISSING_FROM_NEWEST_SNAPSHOT_SQL),
    ("unknown_brands", quality.UNKNOWN_BRANDS_SQL),
    ("brand_owner_mismatches", quality.BRAND_OWNER_MISMATCHES_SQL),
    ("brand_name_collisions", quality.BRAND_NAME_COLLISIONS_SQL),
    ("future_dated_readings", quality.FUTURE_DATED_READINGS_SQL),
    ("latest_flag_mismatches", quality.LATEST_FLAG_MISMATCHES_SQL),
    ("accounts_in_both_regions", quality.ACCOUNTS_IN_BOTH_REGIONS_SQL),
    ("stale_series", quality.STALE_SERIES_SQL),
    ("incomplete_brands", quality.INCOMPLETE_BRANDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))


def _late_brute_force(data_dir):
    # Row-by-row scan in load order: the greatest earlier created_at of each series.
    path = os.path.join(data_dir, "metrics_amer.parquet")
    rows = duckdb.sql(f"SELECT account_id, brand_id, metric_id, created_at FROM read_parquet('{path}', file_row_number=true) ORDER BY file_row_number").fetchall()
    seen, out = {}, {}
    for a, b, m, ts in rows:
        key = (a, b, m)
        prior = seen.get(key)
        if prior is not None and prior > ts:
            late = int((prior - ts).total_seconds() // 1) if (prior - ts).total_seconds() >= 0 else 0
            secs = (prior - ts).days * 86400 + (prior - ts).seconds
            n, mx = out.get(a, (0, 0))
            out[a] = (n + 1, max(mx, secs))
            del late
        if prior is None or ts > prior:
            seen[key] = ts
    return out


@pytest.mark.parametrize("chunk_rows", [1 << 20, 97])
def test_late_arrivals_brute_force(spark, odd, chunk_rows):
    got = {
        r.account_id: (r.late_rows, r.max_lateness_s)
        for r in quality.late_arrivals(jobs._tables(spark, odd).metrics("AMER"), chunk_rows=chunk_rows).collect()
    }
    assert got == _late_brute_force(odd)
