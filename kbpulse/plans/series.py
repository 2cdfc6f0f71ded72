"""Per-series analytics over daily closes and point-in-time states: forward
filled daily scores, decline streaks, score anomalies and score change
between two moments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbpulse.functions.columns import rank_order, rank_struct
from kbpulse.model import CATALOGUE_IDS, SERIES_KEYS
from kbpulse.operators.readings import clean_readings, daily_close, readings_as_of, top_per_group, window_start
from kbpulse.plans import sqltext

#: Readings of the history for each further task that spreads scores over days.
READINGS_PER_TASK = 100_000


def _date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def catalogue_closes(metrics: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Daily closes of catalogue series (NaN as NULL), optionally of readings
    made before the day after ``until``."""
    rows = metrics.where(F.col("metric_id").isin(*CATALOGUE_IDS))
    if until is not None:
        rows = rows.where(F.col("created_at") < window_start(until + dt.timedelta(days=1), 0))
    return daily_close(clean_readings(rows))


def forward_filled_daily_scores(metrics: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Account-level daily score of each catalogue metric for ``start``..``end``,
    each series carrying its last known reading forward (no age limit).

    Readings before ``start`` count for ``start``, so one choice of the newest
    reading per series and day leaves the days on which a series changes. Each
    lasts until the next one. The changes of an account's metric are brought
    together before they are spread over the days, so that each task holds the
    days of its own accounts only. There are more tasks for a longer history.
    """
    start, end = _date(start), _date(end)
    rows = metrics.where(F.col("metric_id").isin(*CATALOGUE_IDS) & (F.col("created_at") < window_start(end + dt.timedelta(days=1), 0)))
    parts = 16 + metrics.count() // READINGS_PER_TASK
    days = clean_readings(rows).withColumn("metric_date", F.greatest(F.to_date("created_at"), F.lit(start)))
    changes = top_per_group(days.repartition(parts, *SERIES_KEYS), [*SERIES_KEYS, "metric_date"], rank_order())
    points = changes.repartition(parts, "account_id", "metric_id")
    following = F.lead("metric_date").over(Window.partitionBy(*SERIES_KEYS).orderBy("metric_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(end))
    carried = points.withColumn("_until", until).select(
        "account_id", "metric_id", "value_amount", F.explode(F.sequence("metric_date", "_until")).alias("metric_date")
    )
    return carried.groupBy("account_id", "metric_id", "metric_date").agg(
        F.avg("value_amount").alias("score"), F.count("value_amount").alias("brands_with_value")
    )


def threshold_notifications(scores: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Days on which a score in ``scores`` (forward-filled daily scores) is on
    the other side of ``threshold`` than on the previous day with a score.
    Scores within 1e-9 of the threshold aren't below it."""
    days = Window.partitionBy("account_id", "metric_id").orderBy("metric_date")
    known = scores.where("score is not null").withColumn("previous_score", F.lag("score").over(days))
    low, was_low = (F.col(c) <= F.lit(threshold) - 1e-9 for c in ("score", "previous_score"))
    event = F.when(low, "fell").otherwise("recovered")
    return known.where(low != was_low).select("account_id", "metric_id", "metric_date", event.alias("event"), "previous_score", "score")


def decline_streaks(metrics: DataFrame) -> DataFrame:
    """Longest and current run of consecutive daily declines per catalogue
    series (days without a non-NULL close are skipped, not breaks)."""
    closes = catalogue_closes(metrics).where(F.col("value_amount").isNotNull())
    w = Window.partitionBy(*SERIES_KEYS).orderBy("metric_date")
    step = closes.withColumn("_down", F.coalesce(F.col("value_amount") < F.lag("value_amount").over(w), F.lit(False)))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    runs = step.withColumn("_run", F.sum((~F.col("_down")).cast("int")).over(running))
    per_run = runs.groupBy(*SERIES_KEYS, "_run").agg(
        F.sum(F.col("_down").cast("int")).alias("_len"), F.max("metric_date").alias("_end")
    )
    longest = F.max("_len")
    return per_run.groupBy(*SERIES_KEYS).agg(
        longest.cast("int").alias("longest_streak"),
        F.max(F.struct("_len", "_end"))["_end"].alias("_longest_end"),
        F.max_by("_len", "_run").cast("int").alias("current_streak"),
    ).select(
        *SERIES_KEYS,
        "longest_streak",
        F.when(F.col("longest_streak") > 0, F.col("_longest_end")).alias("longest_end"),
        "current_streak",
    )


def score_anomalies(metrics: DataFrame, min_changes: int = 10, threshold_sd: float = 3.0) -> DataFrame:
    """Days whose change from the previous close exceeds ``threshold_sd``
    population standard deviations of the series' changes."""
    closes = catalogue_closes(metrics).where(F.col("value_amount").isNotNull())
    w = Window.partitionBy(*SERIES_KEYS).orderBy("metric_date")
    changes = closes.select(*SERIES_KEYS, "metric_date", "value_amount", (F.col("value_amount") - F.lag("value_amount").over(w)).alias("change"))
    whole = Window.partitionBy(*SERIES_KEYS)
    stats = changes.withColumns({"sd": F.stddev_pop("change").over(whole), "_n": F.count("change").over(whole)})
    return stats.where(
        (F.col("_n") >= min_changes) & (F.col("sd") > 0) & (F.abs("change") > F.lit(threshold_sd) * F.col("sd"))
    ).select(*SERIES_KEYS, "metric_date", "value_amount", "change", "sd")


def _standing_values(metrics: DataFrame, start: str, end: str) -> DataFrame:
    """Each catalogue series with ``_at_start`` and ``_at_end``: its newest
    reading made by then, as a struct, NULL where there was none. One pass over
    the history, reduced to one row per series before the shuffle."""
    readings = clean_readings(readings_as_of(metrics.where(F.col("metric_id").isin(*CATALOGUE_IDS)), end))
    by_start = F.col("created_at") <= F.lit(start).cast("timestamp_ntz")
    return readings.groupBy(*SERIES_KEYS).agg(
        F.max(F.when(by_start, rank_struct())).alias("_at_start"), F.max(rank_struct()).alias("_at_end")
    )


def score_change_between_dates(metrics: DataFrame, start: str, end: str) -> DataFrame:
    """Each account's catalogue scores at ``start`` and ``end`` (as in the
    point-in-time summary) and their difference."""
    scores = _standing_values(metrics, start, end).groupBy("account_id", "metric_id").agg(
        F.avg("_at_start.value_amount").alias("value_start"), F.avg("_at_end.value_amount").alias("value_end")
    )
    return scores.withColumn("change", F.col("value_end") - F.col("value_start"))


def score_change_by_brand(metrics: DataFrame, start: str, end: str) -> DataFrame:
    """What each brand contributed to its account's score change: one row per
    series with a value at either moment, for accounts and metrics scored at both.

    Every brand is set against the account's score at ``start``, so a brand that
    joined or dropped out counts by how far it lies from that score, and the
    contributions add up to the change.
    """
    series = _standing_values(metrics, start, end).select(
        *SERIES_KEYS, F.col("_at_start.value_amount").alias("value_start"), F.col("_at_end.value_amount").alias("value_end")
    )
    key = ["account_id", "metric_id"]
    accounts = series.groupBy(*key).agg(
        F.count("value_start").alias("_n_start"), F.count("value_end").alias("_n_end"), F.avg("value_start").alias("_score")
    )
    both = series.where("value_start is not null or value_end is not null").join(accounts.where("_n_start > 0 and _n_end > 0"), key)
    ended, started = ((F.col(f"value_{m}") - F.col("_score")) / F.col(f"_n_{m}") for m in ("end", "start"))
    contribution = F.coalesce(ended, F.lit(0.0)) - F.coalesce(started, F.lit(0.0))
    status = F.when(F.col("value_start").isNull(), "joined").when(F.col("value_end").isNull(), "dropped").otherwise("stayed")
    return both.select(
        *key, "brand_id", "value_start", "value_end", F.round(contribution, 9).alias("contribution"), status.alias("status")
    )


_CLOSES = f"""readings AS ({sqltext.clean_readings_sql('metrics_amer')}),
closes AS (SELECT account_id, brand_id, metric_id, CAST(created_at AS DATE) AS metric_date, value_amount FROM readings
           WHERE metric_id IN ('article_ai_readiness', 'content_coverage', 'article_freshness')
           QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id, CAST(created_at AS DATE) ORDER BY {sqltext.RANK_ORDER_SQL}) = 1)"""

SCORE_ANOMALIES_SQL = f"""WITH {_CLOSES},
c AS (SELECT *, value_amount - lag(value_amount) OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY metric_date) AS change
      FROM closes WHERE value_amount IS NOT NULL),
s AS (SELECT *, stddev_pop(change) OVER (PARTITION BY account_id, brand_id, metric_id) AS sd,
             count(change) OVER (PARTITION BY account_id, brand_id, metric_id) AS n FROM c)
SELECT account_id, brand_id, metric_id, metric_date, value_amount, change, sd FROM s WHERE n >= 10 AND sd > 0 AND abs(change) > 3 * sd"""

DECLINE_STREAKS_SQL = f"""WITH {_CLOSES},
c AS (SELECT *, coalesce(value_amount < lag(value_amount) OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY metric_date), false) AS down
      FROM closes WHERE value_amount IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN down THEN 0 ELSE 1 END) OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY metric_date ROWS UNBOUNDED PRECEDING) AS run FROM c),
g AS (SELECT account_id, brand_id, metric_id, run, sum(CASE WHEN down THEN 1 ELSE 0 END) AS len, max(metric_date) AS run_end FROM r GROUP BY ALL),
m AS (SELECT account_id, brand_id, metric_id, max(len) AS longest, max(run) AS last_run FROM g GROUP BY ALL)
SELECT m.account_id, m.brand_id, m.metric_id, CAST(m.longest AS INTEGER) AS longest_streak,
       CASE WHEN m.longest > 0 THEN (SELECT max(g2.run_end) FROM g g2 WHERE g2.account_id = m.account_id AND g2.brand_id IS NOT DISTINCT FROM m.brand_id AND g2.metric_id = m.metric_id AND g2.len = m.longest) END AS longest_end,
       CAST((SELECT g3.len FROM g g3 WHERE g3.account_id = m.account_id AND g3.brand_id IS NOT DISTINCT FROM m.brand_id AND g3.metric_id = m.metric_id AND g3.run = m.last_run) AS INTEGER) AS current_streak
FROM m"""


def _values_at_sql(at: str) -> str:
    return f"""SELECT account_id, metric_id, avg(value_amount) AS value FROM (
  SELECT * FROM ({sqltext.clean_readings_sql('metrics_amer')} WHERE created_at <= TIMESTAMP '{at}')
  QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY {sqltext.RANK_ORDER_SQL}) = 1)
WHERE metric_id IN ('article_ai_readiness', 'content_coverage', 'article_freshness') GROUP BY account_id, metric_id"""


SCORE_CHANGE_BETWEEN_DATES_SQL = f"""WITH e AS ({_values_at_sql('2025-12-31 23:59:59.999999')}), s AS ({_values_at_sql('2025-12-01 00:00:00')})
SELECT e.account_id, e.metric_id, s.value AS value_start, e.value AS value_end, e.value - s.value AS change
FROM e LEFT JOIN s ON e.account_id = s.account_id AND e.metric_id = s.metric_id"""

FORWARD_FILLED_DAILY_SCORES_SQL = f"""WITH {_CLOSES},
days AS (SELECT CAST(d AS DATE) AS metric_date FROM generate_series(DATE '2025-10-02', DATE '2025-12-31', INTERVAL 1 DAY) g(d)),
series AS (SELECT DISTINCT account_id, brand_id, metric_id FROM closes WHERE metric_date <= DATE '2025-12-31'),
state AS (SELECT s.account_id, s.brand_id, s.metric_id, d.metric_date,
                 (SELECT c.value_amount FROM closes c WHERE c.account_id = s.account_id AND c.brand_id IS NOT DISTINCT FROM s.brand_id
                    AND c.metric_id = s.metric_id AND c.metric_date <= d.metric_date ORDER BY c.metric_date DESC LIMIT 1) AS v,
                 (SELECT min(c.metric_date) FROM closes c WHERE c.account_id = s.account_id AND c.brand_id IS NOT DISTINCT FROM s.brand_id
                    AND c.metric_id = s.metric_id) AS first_date
          FROM series s CROSS JOIN days d)
SELECT account_id, metric_id, metric_date, avg(v) AS score, count(v) AS brands_with_value
FROM state WHERE first_date <= metric_date GROUP BY account_id, metric_id, metric_date"""

SCORE_CHANGE_BY_BRAND_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}
  WHERE metric_id IN ('article_ai_readiness', 'content_coverage', 'article_freshness')),
a AS (SELECT * FROM (SELECT * FROM readings WHERE created_at <= TIMESTAMP '2025-12-01 00:00:00')
      QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY {sqltext.RANK_ORDER_SQL}) = 1),
b AS (SELECT * FROM (SELECT * FROM readings WHERE created_at <= TIMESTAMP '2025-12-31 23:59:59.999999')
      QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY {sqltext.RANK_ORDER_SQL}) = 1),
v AS (SELECT b.account_id, b.metric_id, b.brand_id, a.value_amount AS value_start, b.value_amount AS value_end
      FROM b LEFT JOIN a ON a.account_id = b.account_id AND a.metric_id = b.metric_id AND a.brand_id IS NOT DISTINCT FROM b.brand_id),
s AS (SELECT account_id, metric_id, count(value_start) AS n_start, count(value_end) AS n_end, avg(value_start) AS score
      FROM v GROUP BY ALL HAVING count(value_start) > 0 AND count(value_end) > 0),
cur AS ({sqltext.current_brands_sql()})
SELECT v.account_id, metric_id, v.brand_id, {sqltext.brand_name_sql('v', 'cur')} AS brand_name, value_start, value_end,
       round(coalesce((value_end - score) / n_end, 0) - coalesce((value_start - score) / n_start, 0), 9) AS contribution,
       CASE WHEN value_start IS NULL THEN 'joined' WHEN value_end IS NULL THEN 'dropped' ELSE 'stayed' END AS status
FROM v JOIN s USING (account_id, metric_id) LEFT JOIN cur ON v.brand_id = cur.brand_id
WHERE value_start IS NOT NULL OR value_end IS NOT NULL"""
