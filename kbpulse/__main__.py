"""Command line: run one query over a data folder and write its result.

    spark-submit --py-files kbpulse.zip -m kbpulse account_summary /data/kb /out/summary
    python -m kbpulse brand_trends /data/kb /out/trends --param account_id=42 --param as_of=2025-12-31
    python -m kbpulse --list

The result is written as Parquet (or CSV with a header, ``--format csv``);
an existing output folder is replaced.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from kbpulse import jobs


def available() -> dict:
    """Query name -> job function (public functions of ``kbpulse.jobs``)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def parse_param(text: str) -> tuple[str, object]:
    """``key=value``; the value is read as a Python literal when it is one
    (numbers, None, True), else kept as text."""
    if "=" not in text:
        raise argparse.ArgumentTypeError(f"expected key=value, got {text!r}")
    key, raw = text.split("=", 1)
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return key, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kbpulse", description="Run a knowledge-base health query on Spark.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to")
    parser.add_argument("--param", action="append", type=parse_param, default=[], help="query parameter key=value")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the queries and their parameters")
    args = parser.parse_args(argv)
    queries = available()
    if args.list:
        for name, fn in sorted(queries.items()):
            params = [p for p in inspect.signature(fn).parameters if p not in ("spark", "data_dir")]
            print(name + (" (" + ", ".join(params) + ")" if params else ""))
        return 0
    if not (args.query and args.data_dir and args.out_dir):
        parser.error("query, data_dir and out_dir are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"kbpulse-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.data_dir, **dict(args.param))
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
