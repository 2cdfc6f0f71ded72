"""Outages of scoring, and closes that late readings changed."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from kbpulse import jobs
from kbpulse.model import METRICS_SCHEMA
from kbpulse.plans import delivery
from tests.compare import assert_same, duck

DAY = dt.datetime(2025, 12, 1, 6)


def test_outages_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.scoring_outages(spark, folder), duck(folder, delivery.SCORING_OUTAGES_SQL))


def test_outages_of_a_small_history(spark):
    def readings(account, *days, metric="content_coverage"):
        return [(account, 1, metric, None, None, dt.datetime(2025, 12, day)) for day in days]

    rows = readings(1, 1, 2, 5, 5, 9) + readings(2, 4, 9, 10) + readings(2, 6, metric="other") + readings(3, 20)
    found = delivery.scoring_outages({"AMER": spark.createDataFrame(rows, METRICS_SCHEMA)}, "2025-12-10", days=7)

    def date(day):
        return dt.date(2025, 12, day)

    assert {tuple(r) for r in found.collect()} == {
        ("AMER", 1, date(3), date(4), 2, False, 1, 1),
        ("AMER", 1, date(6), date(8), 3, False, 2, 2),
        ("AMER", 2, date(5), date(8), 4, False, 1, 2),
        ("AMER", 1, date(10), date(10), 1, True, 1, 2),
    }


def closes_row_by_row(folder):
    """The same closes, kept by playing the readings in order of arrival."""
    path = os.path.join(folder, "metrics_amer.parquet")
    names = ", ".join(f.name for f in METRICS_SCHEMA.fields)
    rows = duckdb.sql(f"SELECT {names} FROM read_parquet('{path}', file_row_number=true) ORDER BY file_row_number").fetchall()

    def low(value):
        return -math.inf if value is None or math.isnan(value) else value

    series, shown = {}, {}
    for account, brand, metric, value, trend, at in rows:
        key, day = (account, brand, metric), at.date()
        closes = series.setdefault(key, {})
        reading = (at, low(value), low(trend))
        if day not in closes:
            # Every earlier date that no later one had followed so far is shown now.
            for earlier in [d for d in closes if d < day]:
                shown.setdefault((*key, earlier), closes[earlier][1])
            if any(d > day for d in closes):
                shown[(*key, day)] = "missing"
        closes[day] = max(closes.get(day, reading), reading)
    out = set()
    for (*key, day), value in shown.items():
        final = series[tuple(key)][day][1]
        if value != final:
            texts = [None if v in ("missing", -math.inf) else v for v in (value, final)]
            out.add((*key, day, value == "missing", *texts))
    return out


def test_restated_closes_match_a_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        found = [tuple(r) for r in jobs.restated_closes(spark, folder).collect()]
        assert len(found) == len(set(found))
        assert set(found) == closes_row_by_row(folder)
        assert found


def test_readings_in_order_restate_nothing(spark, tmp_path):
    def restated(*readings):
        rows = [(1, None, "content_coverage", value, None, DAY + dt.timedelta(hours=hours)) for value, hours in readings]
        path = str(tmp_path / str(len(os.listdir(tmp_path))))
        spark.createDataFrame(rows, METRICS_SCHEMA).coalesce(1).write.parquet(path)
        return [tuple(r)[3:] for r in delivery.restated_closes(spark.read.parquet(path)).collect()]

    assert restated((1.0, 0), (2.0, 1), (3.0, 24), (math.nan, 48)) == []
    assert restated((1.0, 0), (3.0, 24), (2.0, 1)) == [(DAY.date(), False, 1.0, 2.0)]
    assert restated((1.0, 1), (3.0, 24), (2.0, 0)) == []
    assert restated((3.0, 24), (None, 0)) == [(DAY.date(), True, None, None)]
