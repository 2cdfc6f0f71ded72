"""Every query runs on tables that exist with their schema but hold no rows."""

import os
import tempfile

import pytest

from kbpulse.__main__ import available
from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA, BRAND_SNAPSHOT_SCHEMA, METRICS_SCHEMA

# Queries that return rows even without readings: fixed grids and global aggregates.
ALWAYS_ROWS = {"facet_options", "kpis_by_crm_region", "portfolio_kpis", "portfolio_kpi_text", "region_kpi_comparison", "score_arr_correlation", "score_histogram"}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in [
        ("metrics_amer", METRICS_SCHEMA),
        ("metrics_emea", METRICS_SCHEMA),
        ("account_snapshot", ACCOUNT_SNAPSHOT_SCHEMA),
        ("brand_snapshot", BRAND_SNAPSHOT_SCHEMA),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(available()))
def test_runs_without_rows(spark, empty_dir, name):
    rows = available()[name](spark, empty_dir).count()
    if name not in ALWAYS_ROWS:
        assert rows == 0
