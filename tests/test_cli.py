import os
import tempfile

from kbpulse import __main__ as cli


def test_lists_every_query(capsys):
    assert cli.main(["--list"]) == 0
    names = {line.split(" ")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"account_summary", "brand_trends", "late_arrivals", "streaming_latest_metrics"} <= names


def test_parameters_are_typed():
    assert cli.parse_param("account_id=42") == ("account_id", 42)
    assert cli.parse_param("as_of=2025-12-31") == ("as_of", "2025-12-31")
    assert cli.parse_param("term=a=b") == ("term", "a=b")


def test_runs_a_query(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    assert cli.main(["brand_detail", sf0001, out, "--param", "account_id=4200017"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and written.columns[:2] == ["account_id", "brand_id"]
