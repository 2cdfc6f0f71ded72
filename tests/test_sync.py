"""Daily score changes for the CRM."""

from __future__ import annotations

import datetime as dt

from kbpulse import jobs
from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA, METRICS_SCHEMA
from kbpulse.plans import sync
from tests.compare import assert_same, duck


def test_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.crm_score_sync(spark, folder), duck(folder, sync.CRM_SCORE_SYNC_SQL))


def customers(spark, *rows):
    empty = [None] * (len(ACCOUNT_SNAPSHOT_SCHEMA) - 2)
    return spark.createDataFrame([(account, dt.date(2025, 12, day), *empty) for account, day in rows], ACCOUNT_SNAPSHOT_SCHEMA)


def readings(spark, *rows):
    return spark.createDataFrame([(a, 1, "content_coverage", v, None, dt.datetime(2025, 12, day, 23)) for a, v, day in rows], METRICS_SCHEMA)


def changes(found):
    return {(r.account_id, r.operation, r.content_coverage_value) for r in found.collect()}


def test_days_follow_each_other(spark, tmp_path):
    root = str(tmp_path)
    history = readings(spark, (1, 10.0, 1), (2, 20.0, 1), (3, 30.0, 1), (1, 11.0, 2), (4, 40.0, 2))
    snapshot = customers(spark, (1, 1), (2, 1), (3, 1), (3, 1))
    assert changes(sync.crm_score_sync([history], snapshot, root)) == {(1, "insert", 10.0), (2, "insert", 20.0), (3, "insert", 30.0)}
    snapshot = snapshot.union(customers(spark, (1, 2), (3, 2), (4, 2), (5, 2)))
    second = {(1, "update", 11.0), (2, "delete", None), (4, "insert", 40.0)}
    assert changes(sync.crm_score_sync([history], snapshot, f"{root}/new")) >= second
    assert changes(sync.crm_score_sync([history], snapshot, root)) == second

    # A reading of a day already sent comes late: that day's changes stay, and the next day's make up for it.
    history = history.union(readings(spark, (3, 33.0, 2)))
    assert changes(sync.crm_score_sync([history], snapshot, root)) == second
    snapshot = snapshot.union(customers(spark, (1, 3), (3, 3), (4, 3)))
    assert changes(sync.crm_score_sync([history], snapshot, root)) == {(3, "update", 33.0)}
    assert changes(sync.crm_score_sync([history], snapshot, f"{root}/other")) == set()
