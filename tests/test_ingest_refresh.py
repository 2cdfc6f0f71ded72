import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kbpulse import jobs
from kbpulse.plans import refresh, summary
from kbpulse.sources import ingest
from kbpulse.sources.tables import SchemaMismatch, UnknownRegion
from tests.compare import assert_same, duck


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), "out")


@pytest.mark.parametrize(
    "name,sql",
    [
        ("current_customers", summary.CURRENT_CUSTOMERS_SQL),
        ("current_brands", summary.CURRENT_BRANDS_SQL),
        ("metrics_ingest", summary.METRICS_INGEST_SQL),
        ("account_snapshot_ingest", summary.ACCOUNT_SNAPSHOT_INGEST_SQL),
        ("brand_snapshot_ingest", summary.BRAND_SNAPSHOT_INGEST_SQL),
        ("dashboard_refresh", summary.DASHBOARD_REFRESH_SQL),
    ],
)
def test_matches_sql(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))


def test_metrics_ingest_accounts_for_every_row(spark, odd):
    out = _tmp("ingest")
    clean = jobs.metrics_ingest(spark, odd, out_dir=out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.where("reason = ''").count() == 0
    raw = jobs._tables(spark, odd).metrics("AMER")
    from kbpulse.operators.readings import clean_readings

    distinct_in = clean_readings(raw).distinct().count()
    assert clean.count() + quarantine.drop("reason").distinct().count() == distinct_in
    # A rerun writes the same rows.
    before = sorted(map(repr, clean.collect()))
    again = jobs.metrics_ingest(spark, odd, out_dir=out)
    assert sorted(map(repr, again.collect())) == before


def test_unknown_region_rejected(spark, odd):
    for bad in ("amer", " AMER", "APAC"):
        with pytest.raises(UnknownRegion, match="AMER, EMEA"):
            jobs.metrics_ingest(spark, odd, region=bad, out_dir=_tmp("bad"))
        with pytest.raises(UnknownRegion, match="AMER, EMEA"):
            jobs.regional_account_summary(spark, odd, region=bad)


def test_schema_mismatch_fails_before_writing(spark):
    folder = tempfile.mkdtemp(prefix="badschema-")
    spark.createDataFrame([(1, "x")], "account_id long, brand_id string").write.parquet(os.path.join(folder, "metrics_amer.parquet"))
    out = _tmp("never")
    with pytest.raises(SchemaMismatch):
        jobs.metrics_ingest(spark, folder, out_dir=out)
    assert not os.path.exists(out)


def test_brand_snapshot_conflict_fails(spark):
    folder = tempfile.mkdtemp(prefix="conflict-")
    rows = [(1, 10, "a", dt.date(2025, 1, 1)), (1, 10, "b", dt.date(2025, 1, 1))]
    spark.createDataFrame(rows, "brand_id long, account_id long, brand_name string, snapshot_date date").write.parquet(
        os.path.join(folder, "brand_snapshot.parquet")
    )
    with pytest.raises(ingest.DuplicateSnapshotRows, match="brand 1"):
        jobs.brand_snapshot_ingest(spark, folder, out_dir=_tmp("never"))


def test_snapshot_day_is_replaced_not_appended(spark, odd):
    out = _tmp("snap")
    first = jobs.account_snapshot_ingest(spark, odd, out_dir=out).count()
    second = jobs.account_snapshot_ingest(spark, odd, out_dir=out).count()
    assert first == second


def test_refresh_reuses_then_recomputes(spark, sf0001):
    root = _tmp("store")
    t0 = dt.datetime(2026, 1, 1)
    first = jobs.dashboard_refresh(spark, sf0001, now=t0, store_root=root)
    stamp = first.select(F.max("refreshed_at")).first()[0]
    assert stamp == t0
    reused = jobs.dashboard_refresh(spark, sf0001, now=t0 + dt.timedelta(seconds=3599), store_root=root)
    assert reused.select(F.max("refreshed_at")).first()[0] == t0
    redone = jobs.dashboard_refresh(spark, sf0001, now=t0 + dt.timedelta(seconds=3600), store_root=root)
    assert redone.select(F.max("refreshed_at")).first()[0] == t0 + dt.timedelta(seconds=3600)
    # The earlier refresh stays readable, with KPIs and facets of the same stamp.
    assert first.count() == redone.count()
    store = refresh.ResultStore(spark, root)
    entries = spark.read.schema(refresh.MANIFEST_SCHEMA).json(store.manifest).collect()
    assert len(entries) == 2
    for e in entries:
        kpis = spark.read.parquet(os.path.join(e.folder, "kpis")).first()
        assert str(kpis.refreshed_at) == e.refreshed_at
    other_region = jobs.dashboard_refresh(spark, sf0001, region="EMEA", now=t0 + dt.timedelta(seconds=10), store_root=root)
    assert other_region.select(F.max("region")).first()[0] == "EMEA"


def test_regions_share_one_clean_table(spark, odd):
    out = _tmp("regions")
    amer = jobs.metrics_ingest(spark, odd, region="AMER", out_dir=out).count()
    emea = jobs.metrics_ingest(spark, odd, region="EMEA", out_dir=out).count()
    again = jobs.metrics_ingest(spark, odd, region="AMER", out_dir=out).count()
    table = spark.read.parquet(os.path.join(out, "readings"))
    counts = {r.region: r["count"] for r in table.groupBy("region").count().collect()}
    assert counts == {"AMER": amer, "EMEA": emea} and again == amer


def test_snapshot_rows_without_date_are_quarantined(spark):
    from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA

    folder = tempfile.mkdtemp(prefix="nodate-")
    names = ACCOUNT_SNAPSHOT_SCHEMA.fieldNames()

    def row(account_id, day, name):
        r = dict.fromkeys(names)
        r.update(account_id=account_id, snapshot_date=day, is_latest=day is not None, account_name=name)
        return tuple(r[n] for n in names)

    # Made-up customer rows, one without a snapshot date and one repeated.
    rows = [row(1, dt.date(2025, 1, 2), "A"), row(1, dt.date(2025, 1, 2), "A"), row(2, None, "B"), row(3, dt.date(2025, 1, 1), "C")]
    spark.createDataFrame(rows, ACCOUNT_SNAPSHOT_SCHEMA).write.parquet(os.path.join(folder, "account_snapshot.parquet"))
    out = _tmp("nodate")
    written = jobs.account_snapshot_ingest(spark, folder, out_dir=out)
    assert sorted(r.account_id for r in written.collect()) == [1, 3]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.account_id, r.reason) for r in quarantined] == [(2, "null snapshot_date")]
    days = sorted(f for f in os.listdir(os.path.join(out, "account_snapshot")) if f.startswith("snapshot_date="))
    assert days == ["snapshot_date=2025-01-01", "snapshot_date=2025-01-02"]


def test_longer_histories_are_ingested_in_more_files(spark, sf001, monkeypatch):
    monkeypatch.setattr(ingest, "READINGS_PER_FILE", 1000)
    assert len(jobs.metrics_ingest(spark, sf001, out_dir=_tmp("files")).inputFiles()) > 40
