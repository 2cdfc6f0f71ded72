"""Comparison of a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("metrics_amer", "metrics_emea", "account_snapshot", "brand_snapshot")


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    return x


def _key(t):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in t)


def _same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, expected: Result, ordered: bool = False):
    cols = list(spark_df.columns)
    assert expected.columns == cols, f"columns differ: {expected.columns} vs {cols}"
    a = norm_rows(tuple(r) for r in spark_df.collect())
    b = norm_rows(expected.rows)
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _same(x, y), f"row {i} differs:\n spark {x}\n sql   {y}"
