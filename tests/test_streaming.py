import datetime as dt
import os
import tempfile
import time

import pytest

from kbpulse import jobs
from kbpulse.functions.columns import rank_order
from kbpulse.model import METRICS_SCHEMA, SERIES_KEYS
from kbpulse.plans import drilldown, summary
from kbpulse.streaming import jobs as streaming
from kbpulse.streaming.merged import MergedTable
from kbpulse.streaming.store import VersionedStore
from tests.compare import assert_same, duck


METRICS_SCHEMA_TEXT = "account_id long, brand_id long, metric_id string, value_amount double, trend_change_amount double, created_at timestamp_ntz"


def _split_copy(spark, data_dir, parts):
    """The tables of ``data_dir`` with metrics_amer split, in row order, into
    ``parts`` files of a folder (so a stream sees several micro-batches)."""
    folder = tempfile.mkdtemp(prefix="split-")
    src = spark.read.parquet(os.path.join(data_dir, "metrics_amer.parquet"))
    rows = src.collect()
    size = (len(rows) + parts - 1) // parts
    out = os.path.join(folder, "metrics_amer.parquet")
    os.makedirs(out)
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, src.schema).coalesce(1).write.parquet(os.path.join(folder, f"_part{i:03d}"))
            (f,) = [x for x in os.listdir(os.path.join(folder, f"_part{i:03d}")) if x.endswith(".parquet")]
            os.rename(os.path.join(folder, f"_part{i:03d}", f), os.path.join(out, f"part-{i:05d}.parquet"))
    for t in ("account_snapshot", "brand_snapshot", "metrics_emea"):
        os.symlink(os.path.join(data_dir, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize(
    "name,sql",
    [
        ("streaming_latest_metrics", summary.STREAMING_LATEST_METRICS_SQL),
        ("latest_state_merge", summary.LATEST_STATE_MERGE_SQL),
        ("streaming_daily_close", drilldown.STREAMING_DAILY_CLOSE_SQL),
        ("streaming_account_summary", summary.STREAMING_ACCOUNT_SUMMARY_SQL),
        ("streaming_quality_counts", summary.STREAMING_QUALITY_COUNTS_SQL),
    ],
)
def test_single_batch_matches_sql(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql))


@pytest.mark.parametrize(
    "name,sql",
    [
        ("streaming_latest_metrics", summary.STREAMING_LATEST_METRICS_SQL),
        ("latest_state_merge", summary.LATEST_STATE_MERGE_SQL),
        ("streaming_daily_close", drilldown.STREAMING_DAILY_CLOSE_SQL),
        ("streaming_account_summary", summary.STREAMING_ACCOUNT_SUMMARY_SQL),
        ("streaming_quality_counts", summary.STREAMING_QUALITY_COUNTS_SQL),
    ],
)
def test_many_batches_and_restart(spark, odd, name, sql):
    folder = _split_copy(spark, odd, 4)
    work = tempfile.mkdtemp(prefix="work-")
    # First run sees only part of the files: move the rest aside, then back.
    metrics = os.path.join(folder, "metrics_amer.parquet")
    later = sorted(os.listdir(metrics))[2:]
    aside = tempfile.mkdtemp(prefix="aside-")
    for f in later:
        os.rename(os.path.join(metrics, f), os.path.join(aside, f))
    getattr(jobs, name)(spark, folder, max_files_per_trigger=1, work_dir=work)
    for f in later:
        os.rename(os.path.join(aside, f), os.path.join(metrics, f))
    result = getattr(jobs, name)(spark, folder, max_files_per_trigger=1, work_dir=work)
    if name == "streaming_account_summary":
        assert VersionedStore(spark, os.path.join(work, "tables")).committed() is not None
    assert_same(result, duck(odd, sql))


def _newest(batch):
    return streaming.latest_per_series(streaming.clean_readings(batch))


def test_replayed_batch_changes_nothing(spark, odd):
    table = streaming.latest_table(spark, os.path.join(tempfile.mkdtemp(prefix="merged-"), "t"))
    batch = jobs._tables(spark, odd).metrics("AMER")
    table.merge(0, _newest(batch.limit(3000)))
    want = sorted(map(repr, jobs.latest_metrics(spark, odd).collect()))
    for _ in range(2):
        table.merge(1, _newest(batch))
        assert sorted(map(repr, table.current().collect())) == want


def test_late_reading_never_replaces_newer(spark):
    table = streaming.latest_table(spark, os.path.join(tempfile.mkdtemp(prefix="merged-"), "t"))
    assert table.current() is None
    rows = [[(1, 2, "m", 50.0, 1.0, dt.datetime(2025, 1, 2))], [(1, 2, "m", 99.0, 1.0, dt.datetime(2025, 1, 1)), (1, None, "m", 7.0, None, dt.datetime(2025, 1, 1))]]
    for batch_id, batch in enumerate(rows):
        table.merge(batch_id, spark.createDataFrame(batch, METRICS_SCHEMA_TEXT))
    assert {(r.brand_id, r.value_amount) for r in table.current().collect()} == {(2, 50.0), (None, 7.0)}


def test_merged_table_reads_requested_keys(spark, odd):
    table = streaming.latest_table(spark, os.path.join(tempfile.mkdtemp(prefix="bucketed-"), "t"), bucket_by=["account_id"])
    table.merge(0, _newest(jobs._tables(spark, odd).metrics("AMER")))
    want = jobs.latest_metrics(spark, odd)
    ids = [r.account_id for r in want.select("account_id").distinct().limit(3).collect()]
    got = table.current(restrict=spark.createDataFrame([(i,) for i in ids], "account_id long")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want.where(want.account_id.isin(ids)).collect()))


def _bucket_folders(root):
    return {(v, b) for v in os.listdir(root) if v.startswith("version=") for b in os.listdir(os.path.join(root, v)) if b.startswith("_bucket=")}


def _readings(ids, value, day):
    return [(i, 1, "m", value, None, dt.datetime(2025, 1, day)) for i in ids]


def test_buckets_grow_with_the_table(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="merged-"), "t")
    table = MergedTable(spark, root, SERIES_KEYS, rank_order, METRICS_SCHEMA, bucket_by=["account_id"], buckets=2, bucket_rows=50)
    want = {}
    for batch_id, (ids, value) in enumerate([(range(40), 1.0), (range(20, 900), 2.0), ([5, 6], 3.0), ([5], 4.0), (range(850, 1000), 5.0)]):
        rows = spark.createDataFrame(_readings(ids, value, batch_id + 1), METRICS_SCHEMA_TEXT)
        want |= dict.fromkeys(ids, value)
        for _ in range(2):  # a batch may be run again
            table.merge(batch_id, rows)
            assert {r.account_id: r.value_amount for r in table.current().collect()} == want
    few = table.current(restrict=spark.createDataFrame([(5,), (999,), (5000,)], "account_id long"))
    assert {(r.account_id, r.value_amount) for r in few.collect()} == {(5, 4.0), (999, 5.0)}
    folders = _bucket_folders(root)
    assert len({b for v, b in folders if v == "version=3"}) <= 1 and len({b for _, b in folders}) > 16


def test_replaced_buckets_are_removed_one_batch_later(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="merged-"), "t")
    table = streaming.latest_table(spark, root)
    rows = [spark.createDataFrame(_readings([1], float(day), day), METRICS_SCHEMA_TEXT) for day in range(1, 6)]
    table.merge(0, rows[0])
    table.merge(1, rows[1])
    assert {v for v, _ in _bucket_folders(root)} == {"version=0", "version=1"}
    table.merge(2, rows[2])
    assert {v for v, _ in _bucket_folders(root)} == {"version=1", "version=2"}
    # Another run leaves what it did not write.
    restarted = streaming.latest_table(spark, root)
    restarted.merge(3, rows[3])
    restarted.merge(4, rows[4])
    assert {v for v, _ in _bucket_folders(root)} == {"version=1", "version=2", "version=3", "version=4"}
    assert [r.value_amount for r in restarted.current().collect()] == [5.0]


def test_old_files_are_read_after_a_restart(spark, odd):
    names = ["streaming_latest_metrics", "latest_state_merge", "streaming_daily_close", "streaming_account_summary", "streaming_quality_counts"]
    sql = [summary.STREAMING_LATEST_METRICS_SQL, summary.LATEST_STATE_MERGE_SQL, drilldown.STREAMING_DAILY_CLOSE_SQL, summary.STREAMING_ACCOUNT_SUMMARY_SQL, summary.STREAMING_QUALITY_COUNTS_SQL]
    for name, text in zip(names, sql, strict=True):
        folder, work, aside = _split_copy(spark, odd, 2), tempfile.mkdtemp(prefix="work-"), tempfile.mkdtemp(prefix="aside-")
        metrics = os.path.join(folder, "metrics_amer.parquet")
        late = sorted(os.listdir(metrics))[1]
        os.rename(os.path.join(metrics, late), os.path.join(aside, late))
        getattr(jobs, name)(spark, folder, work_dir=work)
        month = 30 * 24 * 3600
        os.utime(os.path.join(aside, late), (time.time() - month, time.time() - month))
        os.rename(os.path.join(aside, late), os.path.join(metrics, late))
        assert_same(getattr(jobs, name)(spark, folder, work_dir=work), duck(odd, text))


def test_daily_closes_are_kept_once(spark, odd, tmp_path):
    jobs.streaming_daily_close(spark, odd, work_dir=str(tmp_path)).collect()
    assert {"offsets", "commits"} <= set(os.listdir(tmp_path / "checkpoint"))
    assert "state" not in os.listdir(tmp_path / "checkpoint")
