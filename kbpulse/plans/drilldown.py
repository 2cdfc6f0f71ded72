"""Brand drill-down: per-brand newest state, daily closing trends, the trend
matrix and its long-form average, and brand name lookups.

Every query has an all-accounts form; the one-account form is the same plan
with an account filter that Catalyst pushes into the Parquet scan (the account
is a window partition key, so the filter may pass below the window).
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbpulse.functions.columns import metric_label
from kbpulse.model import CATALOGUE_IDS
from kbpulse.operators.readings import clean_readings, daily_close, latest_per_series, trailing_window
from kbpulse.operators.rollups import brand_rollup
from kbpulse.operators.snapshots import with_brand_names
from kbpulse.plans import sqltext

TREND_COLUMNS = ["account_id", "brand_id", "metric_id", "metric_date", "value_amount", "brand_name"]
AVERAGE_COLUMN = "Account Average"


def _for_account(metrics: DataFrame, account_id: int | None) -> DataFrame:
    if account_id is None:
        return metrics
    return metrics.where(F.col("account_id") == F.lit(account_id))


def brand_detail_all(metrics: DataFrame, brand_snapshot: DataFrame, account_id: int | None = None, sort: bool = True) -> DataFrame:
    """Latest value and trend of each catalogue metric per (account, brand),
    newest reading time and current brand name."""
    latest = latest_per_series(clean_readings(_for_account(metrics, account_id)))
    out = with_brand_names(brand_rollup(latest), brand_snapshot)
    return out.orderBy("account_id", "brand_id") if sort else out


def brand_detail(metrics: DataFrame, brand_snapshot: DataFrame, account_id: int) -> DataFrame:
    """Drill-down of one account (0 is a valid id)."""
    if account_id is None:
        raise ValueError("brand_detail needs an account id")
    return brand_detail_all(metrics, brand_snapshot, account_id=account_id)


def daily_close_history(metrics: DataFrame) -> DataFrame:
    """Closing reading of each calendar day per series over the whole history."""
    return daily_close(clean_readings(metrics)).select(
        "account_id", "brand_id", "metric_id", "value_amount", "trend_change_amount", "created_at", "metric_date"
    )


def brand_trends_all(
    metrics: DataFrame,
    brand_snapshot: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = 90,
    account_id: int | None = None,
    sort: bool = True,
) -> DataFrame:
    """Daily closing value per (account, brand, metric) from midnight ``days``
    days before ``as_of`` onward (no upper bound), with current brand names.
    ``as_of`` defaults to the current date."""
    recent = trailing_window(_for_account(metrics, account_id), as_of, days)
    closes = daily_close(clean_readings(recent)).select("account_id", "brand_id", "metric_id", "metric_date", "value_amount")
    out = with_brand_names(closes, brand_snapshot).select(*TREND_COLUMNS)
    return out.orderBy("account_id", "metric_date", "brand_id", "metric_id") if sort else out


def brand_trends(
    metrics: DataFrame, brand_snapshot: DataFrame, account_id: int, as_of: dt.date | str | None = None, days: int = 90
) -> DataFrame:
    """Trailing daily closes of one account, sorted by date, brand and metric."""
    if account_id is None:
        raise ValueError("brand_trends needs an account id")
    out = brand_trends_all(metrics, brand_snapshot, as_of, days, account_id=account_id, sort=False)
    return out.orderBy("metric_date", "brand_id", "metric_id")


def date_range_trends(metrics: DataFrame, brand_snapshot: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily closes of every account for metric dates ``start``..``end``
    (both included), with current brand names. The range is also applied to
    ``created_at`` so that the Parquet scan skips other row groups."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    lo = F.lit(dt.datetime.combine(start_d, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end_d + dt.timedelta(days=1), dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    in_range = metrics.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    closes = daily_close(clean_readings(in_range)).select("account_id", "brand_id", "metric_id", "metric_date", "value_amount")
    return with_brand_names(closes, brand_snapshot).select(*TREND_COLUMNS)


def account_daily_average(trends: DataFrame) -> DataFrame:
    """Cross-brand daily average of each catalogue metric per account: mean
    over brands with a value that day; days without readings are absent."""
    return (
        trends.where(F.col("metric_id").isin(*CATALOGUE_IDS))
        .groupBy("account_id", "metric_id", "metric_date")
        .agg(F.avg("value_amount").alias("account_average"), F.count("value_amount").alias("brand_values"))
        .select(
            "account_id",
            "metric_id",
            metric_label().alias("metric_label"),
            "metric_date",
            "account_average",
            "brand_values",
        )
    )


def portfolio_daily_trend(daily_average: DataFrame) -> DataFrame:
    """Daily portfolio mean of account-level daily averages (each account
    weighs the same)."""
    return daily_average.groupBy("metric_id", "metric_date").agg(
        F.count("account_average").alias("accounts"), F.avg("account_average").alias("portfolio_average")
    )


def metric_availability(account_ids: DataFrame, trends: DataFrame) -> DataFrame:
    """For every account and catalogue metric: trend rows in the window and
    whether there are any. The account x catalogue grid is an explode of the
    fixed catalogue, not a join."""
    grid = account_ids.select("account_id").distinct().select(
        "account_id", F.explode(F.array(*[F.lit(m) for m in CATALOGUE_IDS])).alias("metric_id")
    )
    counts = (
        trends.where(F.col("metric_id").isin(*CATALOGUE_IDS))
        .groupBy("account_id", "metric_id")
        .agg(F.count(F.lit(1)).alias("trend_rows"))
    )
    joined = grid.join(counts, on=["account_id", "metric_id"], how="left")
    rows = F.coalesce(F.col("trend_rows"), F.lit(0).cast("long"))
    return joined.select(
        "account_id",
        "metric_id",
        metric_label().alias("metric_label"),
        (rows > 0).alias("has_history"),
        rows.alias("trend_rows"),
    )


def brand_name_map(detail: DataFrame) -> DataFrame:
    """Per account, a map from each non-NULL brand id to its display name."""
    entry = F.when(F.col("brand_id").isNotNull(), F.struct("brand_id", "brand_name"))
    return detail.groupBy("account_id").agg(F.map_from_entries(F.collect_list(entry)).alias("brand_names"))


def distinct_labels(brands: list[tuple[int | str | None, str | None]], taken: tuple[str, ...] = (AVERAGE_COLUMN,)) -> list[str | None]:
    """A label for each (id, name) of one account's brands, all different
    ignoring case and different from ``taken``: the name, with the id appended
    where needed. A brand without an id keeps its name."""
    named = [name for _, name in brands]
    appended = [False] * len(brands)
    while True:
        uses = Counter(label.lower() for label in [*taken, *(x for x in named if x is not None)])
        clash = [
            k for k, label in enumerate(named) if label is not None and brands[k][0] is not None and not appended[k] and (not label or uses[label.lower()] > 1)
        ]
        if not clash:
            return named
        for k in clash:
            named[k], appended[k] = f"{named[k]} ({brands[k][0]})", True


def trend_matrix_labels(trends: DataFrame) -> DataFrame:
    """Column label of each brand of each account's trend matrix: the brand
    name, with ' (<id>)' appended where it is empty, equals the average column's
    label or another label of the account, ignoring case. Readings without a
    brand have no label.

    A label depends on all others of its account, so one account's brand names
    have to meet in one place; they are the only rows that do.
    """

    def label(brands: pd.DataFrame) -> pd.DataFrame:
        ids, names = ([None if pd.isna(x) else x for x in brands[c]] for c in ("brand", "brand_name"))
        return brands[["account", "brand"]].assign(column_label=distinct_labels(list(zip(ids, names, strict=True))))

    # Ids travel as text: pandas would turn a column with a missing id into rounded numbers.
    names = trends.select(F.col("account_id").cast("string").alias("account"), F.col("brand_id").cast("string").alias("brand"), "brand_name")
    labels = names.distinct().groupBy("account").applyInPandas(label, "account string, brand string, column_label string")
    return labels.select(F.col("account").cast("long").alias("account_id"), F.col("brand").cast("long").alias("brand_id"), "column_label")


def trend_matrix_long(trends: DataFrame) -> DataFrame:
    """The filled cells of every account's trend matrix: one row per daily
    close of a catalogue metric under its brand's label, and the ``Account
    Average`` rows."""
    rows = trends.where(F.col("metric_id").isin(*CATALOGUE_IDS))
    labels = trend_matrix_labels(trends).where("brand_id is not null")
    cells = rows.join(labels, ["account_id", "brand_id"], "left").select(
        "account_id", "metric_id", "metric_date", "column_label", F.col("value_amount").alias("value")
    )
    average = rows.groupBy("account_id", "metric_id", "metric_date").agg(F.avg("value_amount").alias("value"))
    return cells.unionByName(average.withColumn("column_label", F.lit(AVERAGE_COLUMN)))


def trend_matrix(trends: DataFrame, account_id: int, metric_id: str | None = None) -> DataFrame:
    """Date-by-brand matrix of one account's daily closes with a cross-brand
    ``Account Average`` column, one block of rows per catalogue metric.

    Columns: account_id, metric_id, metric_label, metric_date, one column per
    brand in the order of their labels, then Account Average. Labels are those
    of :func:`trend_matrix_labels`, made from all brands in ``trends``; brands
    without a catalogue reading have no column. Readings without a brand have the
    column ``No brand``. The account's brands are brought to the driver, as they
    name the columns; use :func:`trend_matrix_long` for accounts with very many.
    """
    rows = trends.where(F.col("account_id") == F.lit(account_id)).select("metric_id", "metric_date", "brand_id", "brand_name", "value_amount").persist()
    shown = F.col("metric_id").isin(*CATALOGUE_IDS) if metric_id is None else F.col("metric_id") == F.lit(metric_id)
    brands = rows.groupBy("brand_id", "brand_name").agg(F.bool_or(shown).alias("shown")).collect()
    fixed = ["account_id", "metric_id", "metric_label", "metric_date"]
    labels = distinct_labels([(r.brand_id, r.brand_name) for r in brands], (*fixed, AVERAGE_COLUMN, "No brand"))
    columns = sorted(("No brand" if r.brand_id is None else label, r.brand_id) for label, r in zip(labels, brands, strict=True) if r.shown)
    cells = [F.max(F.when(F.col("brand_id").eqNullSafe(F.lit(brand)), F.col("value_amount"))).alias(f"_{k}") for k, (_, brand) in enumerate(columns)]
    matrix = rows.where(shown).groupBy("metric_id", "metric_date").agg(*cells, F.avg("value_amount").alias("_average"))
    ordered = matrix.select(
        F.lit(account_id).cast("long"), "metric_id", metric_label(), "metric_date", *[f"_{k}" for k in range(len(columns))], "_average"
    ).orderBy("metric_id", "metric_date")
    return ordered.toDF(*fixed, *[label for label, _ in columns], AVERAGE_COLUMN)


_BRAND_DETAIL_BODY = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}{{where}}),
latest AS ({sqltext.latest_sql('readings')}),
b AS ({sqltext.brand_rollup_sql('latest')}),
cur AS ({sqltext.current_brands_sql()})
SELECT b.*, {sqltext.brand_name_sql('b', 'cur')} AS brand_name
FROM b LEFT JOIN cur ON b.brand_id = cur.brand_id"""

BRAND_DETAIL_ALL_SQL = _BRAND_DETAIL_BODY.format(where="")
BRAND_DETAIL_SQL = _BRAND_DETAIL_BODY.format(where=" WHERE account_id = 4200017")

DAILY_CLOSE_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')})
SELECT account_id, brand_id, metric_id, value_amount, trend_change_amount, created_at, CAST(created_at AS DATE) AS metric_date
FROM readings
QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id, CAST(created_at AS DATE) ORDER BY {sqltext.RANK_ORDER_SQL}) = 1"""

_TRENDS_BODY = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}
  WHERE created_at >= {{start}}{{where}}{{end}}),
t AS (SELECT account_id, brand_id, metric_id, CAST(created_at AS DATE) AS metric_date, value_amount FROM readings
      QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id, CAST(created_at AS DATE) ORDER BY {sqltext.RANK_ORDER_SQL}) = 1),
cur AS ({sqltext.current_brands_sql()})
SELECT t.account_id, t.brand_id, t.metric_id, t.metric_date, t.value_amount, {sqltext.brand_name_sql('t', 'cur')} AS brand_name
FROM t LEFT JOIN cur ON t.brand_id = cur.brand_id"""

BRAND_TRENDS_ALL_SQL = _TRENDS_BODY.format(start="TIMESTAMP '2025-10-02 00:00:00'", where="", end="")
BRAND_TRENDS_SQL = _TRENDS_BODY.format(start="TIMESTAMP '2025-10-02 00:00:00'", where=" AND account_id = 4200017", end="")
DATE_RANGE_TRENDS_SQL = _TRENDS_BODY.format(
    start="TIMESTAMP '2025-11-01 00:00:00'", where="", end=" AND created_at < TIMESTAMP '2025-12-01 00:00:00'"
)

ACCOUNT_DAILY_AVERAGE_SQL = f"""WITH t AS ({BRAND_TRENDS_ALL_SQL}),
labels(metric_id, metric_label) AS (VALUES ('article_ai_readiness', 'AI Readiness'), ('content_coverage', 'Content Coverage'), ('article_freshness', 'Article Freshness'))
SELECT t.account_id, t.metric_id, l.metric_label, t.metric_date, avg(t.value_amount) AS account_average, count(t.value_amount) AS brand_values
FROM t JOIN labels l ON t.metric_id = l.metric_id
GROUP BY t.account_id, t.metric_id, l.metric_label, t.metric_date"""

PORTFOLIO_DAILY_TREND_SQL = f"""WITH a AS ({ACCOUNT_DAILY_AVERAGE_SQL})
SELECT metric_id, metric_date, count(account_average) AS accounts, avg(account_average) AS portfolio_average
FROM a GROUP BY metric_id, metric_date"""

METRIC_AVAILABILITY_SQL = f"""WITH t AS ({BRAND_TRENDS_ALL_SQL}),
accts AS (SELECT DISTINCT account_id FROM metrics_amer),
labels(metric_id, metric_label) AS (VALUES ('article_ai_readiness', 'AI Readiness'), ('content_coverage', 'Content Coverage'), ('article_freshness', 'Article Freshness')),
c AS (SELECT account_id, metric_id, count(*) AS n FROM t GROUP BY account_id, metric_id)
SELECT a.account_id, l.metric_id, l.metric_label, coalesce(c.n, 0) > 0 AS has_history, coalesce(c.n, 0) AS trend_rows
FROM accts a CROSS JOIN labels l LEFT JOIN c ON c.account_id = a.account_id AND c.metric_id = l.metric_id"""

TREND_MATRIX_LABELS_SQL = f"""WITH t AS ({BRAND_TRENDS_ALL_SQL}),
b AS (SELECT DISTINCT account_id, brand_id, brand_name, {sqltext.unicode_lower_sql('brand_name')} AS key FROM t),
k AS (SELECT account_id, key, count(DISTINCT brand_id) AS n FROM b GROUP BY account_id, key)
SELECT b.account_id, b.brand_id,
       CASE WHEN b.brand_id IS NOT NULL AND (b.brand_name = '' OR b.key = 'account average' OR k.n > 1)
            THEN b.brand_name || ' (' || CAST(b.brand_id AS VARCHAR) || ')' ELSE b.brand_name END AS column_label
FROM b LEFT JOIN k ON b.account_id = k.account_id AND b.key = k.key"""

STREAMING_DAILY_CLOSE_SQL = DAILY_CLOSE_SQL
