"""How scores reached the dashboard: periods without any, and daily closes that
late readings changed after they had been shown."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbpulse.functions.columns import rank_struct
from kbpulse.model import CATALOGUE_IDS, SERIES_KEYS
from kbpulse.operators.readings import clean_readings
from kbpulse.plans.quality import reading_order

CLOSE_KEYS = [*SERIES_KEYS, "metric_date"]
#: Readings of the history for each further task that replays their arrival.
READINGS_PER_TASK = 500_000


def scoring_outages(region_metrics: dict[str, DataFrame], as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Unbroken runs of dates on which an account got no catalogue score, per
    region, with how many of the region's accounts were out on the first day.

    Scores are expected daily from an account's first scored date on, within the
    ``days`` days up to ``as_of``. The history shrinks to one row per account and
    scored date before any shuffle; all earlier dates count as the day before the
    window, which marks the account as known by then. An outage is then a gap
    between two neighbouring rows, so no calendar is built for every account.
    """
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    eve = end - dt.timedelta(days=days + 1)
    scored = None
    for region, metrics in sorted(region_metrics.items()):
        rows = metrics.where(F.col("metric_id").isin(*CATALOGUE_IDS) & (F.to_date("created_at") <= F.lit(end)))
        dates = rows.select(F.lit(region).alias("region"), "account_id", F.greatest(F.to_date("created_at"), F.lit(eve)).alias("day"))
        scored = dates if scored is None else scored.union(dates)
    account = Window.partitionBy("region", "account_id").orderBy("day")
    following = F.coalesce(F.lead("day").over(account), F.lit(end + dt.timedelta(days=1)))
    placed = scored.distinct().withColumns({"_next": following, "_new": (F.row_number().over(account) == 1).cast("long")})

    # One row per region and date of the window, so small enough to broadcast whatever the number of accounts.
    calendar = F.explode(F.sequence(F.lit(eve), F.lit(end))).alias("day")
    counts = placed.groupBy("region", "day").agg(F.count("*").alias("_scored"), F.sum("_new").alias("_joined"))
    grid = counts.select("region").distinct().select("region", calendar).join(counts, ["region", "day"], "left").na.fill(0)
    so_far = Window.partitionBy("region").orderBy("day")
    daily = grid.withColumn("accounts_expected", F.sum("_joined").over(so_far)).select(
        "region", F.col("day").alias("first_day"), (F.col("accounts_expected") - F.col("_scored")).alias("accounts_out"), "accounts_expected"
    )

    gaps = placed.where(F.datediff("_next", "day") > 1).select(
        "region", "account_id", F.date_add("day", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day")
    )
    length = (F.datediff("last_day", "first_day") + 1).alias("days")
    return gaps.join(F.broadcast(daily), ["region", "first_day"]).select(
        "region", "account_id", "first_day", "last_day", length, (F.col("last_day") == F.lit(end)).alias("ongoing"), "accounts_out", "accounts_expected"
    )


def restated_closes(metrics: DataFrame) -> DataFrame:
    """Daily closes that readings changed after the close had been shown.

    A close counts as shown once its series gets a reading of a later date.
    ``metrics`` must be a direct file scan, whose file and row positions give the
    order of arrival.

    The readings of a series are brought together once, in more tasks for a longer
    history. There each reading meets the moment at which its date was shown: the
    first arrival of any later date. The close among the readings that came before
    it is the value shown at the time.
    """
    parts = 16 + metrics.count() // READINGS_PER_TASK
    arrived = clean_readings(reading_order(metrics)).repartition(parts, *SERIES_KEYS)
    dated = arrived.withColumns({"metric_date": F.to_date("created_at"), "_at": F.struct("_file", "_row")})
    later = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("metric_date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    shown = dated.withColumn("_shown_at", F.min("_at").over(later)).where(F.col("_shown_at").isNotNull())
    in_time = F.when(F.col("_at") < F.col("_shown_at"), rank_struct())
    closes = shown.groupBy(*CLOSE_KEYS).agg(F.max(in_time).alias("_shown"), F.max(rank_struct()).alias("_final"))
    values = closes.select(
        *CLOSE_KEYS,
        F.col("_shown").isNull().alias("was_missing"),
        F.col("_shown.value_amount").alias("shown_value"),
        F.col("_final.value_amount").alias("final_value"),
    )
    return values.where(F.col("was_missing") | ~F.col("shown_value").eqNullSafe(F.col("final_value")))


_SCORED = " UNION ".join(
    f"SELECT '{region}' AS region, account_id, CAST(created_at AS DATE) AS day FROM {table} WHERE metric_id IN {CATALOGUE_IDS}"
    for region, table in (("AMER", "metrics_amer"), ("EMEA", "metrics_emea"))
)

SCORING_OUTAGES_SQL = f"""WITH d AS ({_SCORED}),
f AS (SELECT region, account_id, greatest(min(day), DATE '2025-10-02') AS since FROM d GROUP BY ALL),
e AS (SELECT region, account_id, CAST(unnest(generate_series(since, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM f),
o AS (SELECT e.*, d.day IS NULL AS missed FROM e LEFT JOIN d ON e.region = d.region AND e.account_id = d.account_id AND e.day = d.day),
c AS (SELECT region, day, count(*) FILTER (WHERE missed) AS accounts_out, count(*) AS accounts_expected FROM o GROUP BY ALL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY region, account_id ORDER BY day) AS INTEGER) AS run FROM o WHERE missed),
g AS (SELECT region, account_id, min(day) AS first_day, max(day) AS last_day FROM r GROUP BY region, account_id, run)
SELECT g.region, account_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days, last_day = DATE '2025-12-31' AS ongoing,
       accounts_out, accounts_expected
FROM g JOIN c ON g.region = c.region AND g.first_day = c.day"""
