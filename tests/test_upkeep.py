"""Laws of the consolidated and the compacted history, and of publications."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kbpulse import jobs
from kbpulse.model import METRICS_SCHEMA
from kbpulse.plans import drilldown, publish, series, summary, upkeep
from kbpulse.sources.tables import Tables
from tests.compare import assert_same, duck, norm_rows

COLUMNS = [f.name for f in METRICS_SCHEMA.fields]


def rows(frame):
    """All rows in a fixed order; means may differ in their last digits."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in norm_rows(map(tuple, frame.collect()))), key=str)


def histories(spark, folder):
    t = Tables(spark, folder)
    return {region: t.metrics(region) for region in ("AMER", "EMEA")}


@pytest.mark.parametrize(
    "name,sql",
    [
        ("consolidate_histories", upkeep.CONSOLIDATE_HISTORIES_SQL),
        ("compact_history", upkeep.COMPACT_HISTORY_SQL),
        ("rehome_accounts", upkeep.REHOME_ACCOUNTS_SQL),
    ],
)
def test_matches_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, folder), duck(folder, sql))


def test_every_delivery_is_accounted_for(spark, odd, tmp_path):
    out = str(tmp_path)
    clean = upkeep.consolidate_histories(histories(spark, odd), out)
    delivered = clean.agg({"deliveries": "sum"}).first()[0]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert delivered + quarantined.count() == sum(h.count() for h in histories(spark, odd).values())
    assert quarantined.where("reason = '' or reason is null").count() == 0
    key = ["account_id", "brand_id", "metric_id", "created_at"]
    assert clean.select(key).distinct().count() == clean.count()
    conflicts = spark.read.parquet(f"{out}/conflicts")
    versions = {tuple(r[:4]): r[4] for r in conflicts.groupBy(*key).count().collect()}
    assert versions == {tuple(r[c] for c in key): r.versions for r in clean.where("versions > 1").collect()}
    assert conflicts.where("chosen").count() == len(versions)
    before = [rows(clean), rows(quarantined), rows(conflicts)]
    again = upkeep.consolidate_histories(histories(spark, odd), out)
    assert [rows(again), rows(spark.read.parquet(f"{out}/quarantine")), rows(spark.read.parquet(f"{out}/conflicts"))] == before


def test_dashboard_reads_the_same_from_a_compact_history(spark, odd, tmp_path):
    t = Tables(spark, odd)
    full = histories(spark, odd)
    compact = upkeep.compact_history(full, f"{tmp_path}/once", "2025-12-31")
    parts = {region: compact.where(f"region = '{region}'").select(*COLUMNS) for region in full}
    for region in full:
        for query in (
            lambda history: summary.account_summary(history, t.account_snapshot()),
            lambda history: drilldown.brand_detail_all(history, t.brand_snapshot()),
            lambda history: drilldown.brand_trends_all(history, t.brand_snapshot(), "2025-12-31"),
        ):
            assert rows(query(parts[region])) == rows(query(full[region]))
    assert rows(upkeep.compact_history(parts, f"{tmp_path}/twice", "2025-12-31")) == rows(compact)
    everything = spark.read.parquet(f"{tmp_path}/once").select("region", *COLUMNS)
    assert rows(everything) == rows(upkeep.tagged_histories(full).select("region", *COLUMNS).distinct())


def test_every_account_gets_one_home(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path)
    repaired = upkeep.rehome_accounts(histories(spark, odd), root, "2025-12-31")
    assert repaired.where("moved").count() > 0
    assert repaired.select("account_id", "region").distinct().count() == repaired.select("account_id").distinct().count()
    parts = {region: upkeep.rehomed_history(spark, root, region).select(*COLUMNS) for region in ("AMER", "EMEA")}
    regional = [summary.regional_account_summary(region, parts, t.account_snapshot()).drop("region") for region in parts]
    whole = summary.cross_region_summary(histories(spark, odd), t.account_snapshot()).drop("regions")
    assert rows(regional[0].union(regional[1])) == rows(whole)
    again = upkeep.rehome_accounts(parts, root, "2025-12-31")
    assert again.where("moved").count() == 0
    assert rows(again.drop("moved")) == rows(repaired.drop("moved"))


def test_change_by_brand_adds_up(spark, sf001):
    sql = duck(sf001, series.SCORE_CHANGE_BY_BRAND_SQL)
    by_brand = jobs.score_change_by_brand(spark, sf001)
    assert_same(by_brand, sql)
    changes = {(r.account_id, r.metric_id): r.change for r in jobs.score_change_between_dates(spark, sf001).collect() if r.change is not None}
    sums = {(r[0], r[1]): r[2] for r in by_brand.groupBy("account_id", "metric_id").sum("contribution").collect()}
    assert set(sums) == set(changes)
    assert all(abs(sums[k] - changes[k]) < 1e-6 for k in sums)


def test_publication_appears_as_a_whole(spark, sf0001, tmp_path, monkeypatch):
    root, now = str(tmp_path), dt.datetime(2026, 1, 1)
    with pytest.raises(LookupError):
        publish.published(spark, root, "account_report")
    report = jobs.publish_regional_dashboards(spark, sf0001, root=root, now=now)
    amer = report.where("region = 'AMER'").drop("region", "refreshed_at")
    assert rows(amer) == rows(jobs.account_report_export(spark, sf0001))
    accounts = {r["region"]: r["count"] for r in report.groupBy("region").count().collect()}
    assert accounts == {r.region: r.total_accounts for r in publish.published(spark, root, "portfolio_kpis").collect()}
    for region in ("AMER", "EMEA"):
        for table in ("kpis_by_facet", "facet_options", "brand_report_all", "brand_trends_all", "account_daily_average", "metric_availability"):
            found = publish.published(spark, root, table).where(f"region = '{region}'").drop("region", "refreshed_at")
            assert rows(found) == rows(getattr(jobs, table)(spark, sf0001, region=region)), table
    profiles = publish.published(spark, root, "account_profile")
    assert profiles.count() == publish.published(spark, root, "account_options").count() == publish.published(spark, root, "account_summary").select("region", "account_id").distinct().count()

    def fail(*_, **__):
        raise OSError("storage is gone")

    monkeypatch.setattr(drilldown, "metric_availability", fail)
    with pytest.raises(OSError):
        jobs.publish_regional_dashboards(spark, sf0001, root=root, now=now + dt.timedelta(days=1))
    assert {r[0] for r in publish.published(spark, root, "account_report").select("refreshed_at").distinct().collect()} == {now}
    monkeypatch.undo()
    jobs.publish_regional_dashboards(spark, sf0001, root=root, now=now)
    assert publish.published(spark, root, "account_report").count() == report.count()
    assert len(os.listdir(root)) == 4  # the manifest, two publications and the one that failed
