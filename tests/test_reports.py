import csv
import glob
import os
import tempfile

import pytest

from kbpulse import jobs
from kbpulse.plans import reports
from tests.compare import assert_same, duck

CASES = [
    ("account_report", reports.ACCOUNT_REPORT_SQL),
    ("brand_report", reports.BRAND_REPORT_SQL),
    ("brand_report_all", reports.BRAND_REPORT_ALL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


def test_report_labels(spark, sf001):
    df = jobs.brand_report(spark, sf001)
    assert reports.display_labels(df)[:3] == ["Brand Name", "Brand ID", "AI Readiness %"]


def test_rounding_ties(spark):
    df = spark.createDataFrame([(0.125, 0.375, 40.25, 1234.5)], "a double, b double, c double, d double")
    from kbpulse.functions.columns import round_half_even

    row = df.select(round_half_even("a", 2), round_half_even("b", 2), round_half_even("c", 1), round_half_even("d", 0)).first()
    assert tuple(row) == (0.12, 0.38, 40.2, 1234.0)


def test_export_round_trip(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    back = jobs.account_report_export(spark, sf001, folder=folder)
    direct = reports.account_report(jobs._filtered(jobs._tables(spark, sf001), {"term": ""}))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, direct.collect()))
    files = glob.glob(os.path.join(folder, "part-*"))
    with open(files[0], encoding="utf-8", newline="") as fh:
        header = next(csv.reader(fh))
    assert header[0] == "Account ID" and header[-1] == "Live"
    # A rerun replaces the folder as a whole.
    jobs.account_report_export(spark, sf001, folder=folder)
    assert sum(1 for f in os.listdir(folder) if f.startswith("part-")) == len(files)


def test_export_quotes_awkward_text(spark):
    # Made-up names with commas, quotes, line breaks and padding.
    rows = [(1, 'Acme, "Inc."', " pad "), (2, "two\nlines", ""), (3, None, None)]
    df = spark.createDataFrame(rows, "account_id long, account_name string, subdomain string")
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    reports.export_report(df, folder)
    back = reports.read_exported_report(spark, folder, df)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == (1, 'Acme, "Inc."', " pad ")
    assert got[1][1] == "two\nlines"
    assert got[2] == (3, None, None)


def test_export_matches_sql(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    assert_same(jobs.account_report_export(spark, sf001, folder=folder), duck(sf001, reports.ACCOUNT_REPORT_EXPORT_SQL))
