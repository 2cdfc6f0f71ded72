"""Upkeep of the regional histories: one clean history with its conflicts on
record, a compact history that still answers every dashboard query, and
histories in which every account lies in one region."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbpulse.functions.columns import rank_order
from kbpulse.model import METRICS_SCHEMA, SERIES_KEYS
from kbpulse.operators.readings import clean_readings, window_start
from kbpulse.plans import sqltext
from kbpulse.plans.refresh import ResultStore

READING_KEY = ("account_id", "brand_id", "metric_id", "created_at")
MEASURES = ("value_amount", "trend_change_amount")
REHOMED = "rehomed histories"
REHOMED_SCHEMA = T.StructType([*METRICS_SCHEMA.fields, T.StructField("region", T.StringType()), T.StructField("moved", T.BooleanType())])
#: Parts that the readings of an account found in several regions are dealt over.
ACCOUNT_PARTS = 32


def tagged_histories(region_metrics: dict[str, DataFrame]) -> DataFrame:
    """All regional histories in one table with ``region``; NaN as NULL."""
    tagged = [clean_readings(rows).withColumn("region", F.lit(region)) for region, rows in sorted(region_metrics.items())]
    out = tagged[0]
    for rows in tagged[1:]:
        out = out.unionByName(rows)
    return out


def consolidate_histories(region_metrics: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Merge the histories into one reading per documented key and write, under
    ``out_dir``:

    * ``versions``: every differing reading. Its part ``chosen=true`` is the clean
      history, which is returned: one row per (account, brand, metric, time), with the
      regions that hold it, the ``deliveries`` it came in and the number of versions
      among them. Value and trend come from one delivered row: the greater value,
      then the greater trend, NULL lowest;
    * ``conflicts``: every version of keys with two or more, and its deliveries;
    * ``quarantine``: each row that lacks part of the key, with the reason.

    Deliveries and quarantined rows add up to the input. A rerun writes the same
    tables. Equal deliveries are counted before they are shuffled, so a reading
    that was sent very often does no harm.
    """
    rows = tagged_histories(region_metrics)
    spark = rows.sparkSession
    missing = F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in READING_KEY])
    lacking = " or ".join(f"{c} is null" for c in READING_KEY)
    quarantine = rows.where(lacking).withColumn("reason", missing)
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))

    held = [F.bool_or(F.col("region") == region).alias(f"_in_{region}") for region in sorted(region_metrics)]
    versions = rows.where(f"not ({lacking})").groupBy(*READING_KEY, *MEASURES).agg(F.count("*").alias("_copies"), *held)
    key = Window.partitionBy(*READING_KEY)
    order = key.orderBy(*[F.col(c).desc_nulls_last() for c in MEASURES])
    regions = [F.when(F.bool_or(f"_in_{region}").over(key), F.lit(region)) for region in sorted(region_metrics)]
    judged = versions.select(
        *READING_KEY,
        *MEASURES,
        F.concat_ws(",", *regions).alias("regions"),
        F.sum("_copies").over(key).alias("deliveries"),
        F.count("*").over(key).alias("versions"),
        F.col("_copies").alias("copies"),
        (F.row_number().over(order) == 1).alias("chosen"),
    )
    # One pass writes every version; the chosen ones lie in a folder of their own.
    path = os.path.join(out_dir, "versions")
    judged.write.mode("overwrite").partitionBy("chosen").parquet(path)
    written = spark.read.schema(judged.schema).parquet(path)
    conflicts = written.where("versions > 1").select(*READING_KEY, *MEASURES, F.col("copies").alias("deliveries"), "chosen")
    conflicts.write.mode("overwrite").parquet(os.path.join(out_dir, "conflicts"))
    return written.where("chosen").drop("chosen", "copies")


def compact_history(region_metrics: dict[str, DataFrame], out_dir: str, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Split each region's distinct readings into those that the dashboard shows
    and an archive, and return the former.

    Kept are the newest reading of every series, whatever its age, and each daily
    close from ``days`` days before ``as_of`` on. Both parts lie under ``out_dir``, in
    ``shown=true`` and ``shown=false``, partitioned by region. Compacting the result
    again changes nothing.

    A series in the order that ranks its readings tells everything: the first
    row is the newest reading, the first row of a date that day's close, and
    repeated rows are neighbours. So the history is shuffled and sorted once.
    """
    rows = tagged_histories(region_metrics)
    series = Window.partitionBy("region", *SERIES_KEYS).orderBy(*rank_order())
    reading = F.struct("created_at", *MEASURES)
    before = F.lag(reading).over(series)
    ranked = rows.withColumns({"_before": before, "_first": F.row_number().over(series) == 1})
    distinct = ranked.where(F.col("_first") | ~F.col("_before").eqNullSafe(reading))
    closes = ~F.to_date("_before.created_at").eqNullSafe(F.to_date("created_at")) & (F.col("created_at") >= window_start(as_of, days))
    judged = distinct.withColumn("shown", F.col("_first") | F.coalesce(closes, F.lit(False)))
    judged = judged.select("region", *[f.name for f in METRICS_SCHEMA.fields], "shown")
    judged.write.mode("overwrite").partitionBy("shown", "region").parquet(out_dir)
    return rows.sparkSession.read.schema(judged.schema).parquet(out_dir).where("shown").select(
        "region", *READING_KEY, *MEASURES
    )


def rehome_accounts(region_metrics: dict[str, DataFrame], root: str, as_of: dt.date | str) -> DataFrame:
    """Bring each account's distinct readings together in its home region and
    return them, with whether the reading ``moved`` there.

    Home is the region that holds the account's newest reading made by the end of
    ``as_of``, or, for accounts without one, its newest reading; the first region by
    name wins a tie. All regions are written in one run under ``root`` and take the
    place of the earlier ones at once, so readers of ``rehomed_history`` find every
    account in exactly one region.
    """
    rows = tagged_histories(region_metrics)
    regions = sorted(region_metrics)
    spark = rows.sparkSession
    names = [f.name for f in METRICS_SCHEMA.fields]
    held = rows.groupBy(*names).agg(F.sort_array(F.collect_set("region")).alias("_held"))

    # Only accounts found in several regions need a home; the others stay where they are.
    in_time = F.coalesce(F.col("created_at") < window_start(as_of, -1), F.lit(False))
    preference = F.lit(len(regions)) - F.array_position(F.array(*[F.lit(r) for r in regions]), F.col("region"))
    newest = F.max(F.struct(in_time.alias("in_time"), "created_at", preference.alias("preference"), "region"))
    spread = rows.groupBy("account_id").agg(newest.alias("_newest"), (F.min("region") != F.max("region")).alias("_spread")).where("_spread")
    parts = F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_PARTS - 1))).alias("_part")
    homes = spread.select(F.col("account_id").alias("_account"), F.col("_newest.region").alias("_home"), parts)

    dealt = held.withColumn("_of", F.pmod(F.xxhash64(*names), F.lit(ACCOUNT_PARTS)).cast("int"))
    placed = dealt.join(homes, F.col("account_id").eqNullSafe(F.col("_account")) & (F.col("_of") == F.col("_part")), "left")
    region = F.coalesce("_home", F.element_at("_held", 1))
    repaired = placed.select(*names, region.alias("region"), (~F.array_contains("_held", region)).alias("moved"))

    store = ResultStore(spark, root)
    folder = store.new_folder()
    repaired.write.partitionBy("region").parquet(folder)
    store.commit(REHOMED, dt.datetime.now(), folder)
    return rehomed_history(spark, root)


def rehomed_history(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """The repaired readings that ``rehome_accounts`` wrote last, of all regions or of one."""
    entry = ResultStore(spark, root).newest(REHOMED)
    if entry is None:
        raise LookupError(f"no repaired histories under {root}")
    rows = spark.read.schema(REHOMED_SCHEMA).parquet(entry["folder"]).select(*REHOMED_SCHEMA.names)
    return rows if region is None else rows.where(F.col("region") == region)


_TAGGED = f"""SELECT *, 'AMER' AS region FROM ({sqltext.clean_readings_sql('metrics_amer')})
UNION ALL SELECT *, 'EMEA' AS region FROM ({sqltext.clean_readings_sql('metrics_emea')})"""

CONSOLIDATE_HISTORIES_SQL = f"""WITH t AS ({_TAGGED}),
k AS (SELECT * FROM t WHERE account_id IS NOT NULL AND brand_id IS NOT NULL AND metric_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT account_id, brand_id, metric_id, created_at, string_agg(DISTINCT region, ',' ORDER BY region) AS regions,
             count(*) AS deliveries, count(DISTINCT coalesce(CAST(value_amount AS VARCHAR), '') || '/' || coalesce(CAST(trend_change_amount AS VARCHAR), '')) AS versions
      FROM k GROUP BY ALL),
b AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id, created_at
      ORDER BY value_amount DESC NULLS LAST, trend_change_amount DESC NULLS LAST) = 1)
SELECT account_id, brand_id, metric_id, created_at, value_amount, trend_change_amount, c.regions, deliveries, versions
FROM b JOIN c USING (account_id, brand_id, metric_id, created_at)"""

COMPACT_HISTORY_SQL = f"""WITH t AS (SELECT DISTINCT * FROM ({_TAGGED})),
r AS (SELECT *, row_number() OVER (PARTITION BY region, account_id, brand_id, metric_id ORDER BY {sqltext.RANK_ORDER_SQL}) AS newest,
             row_number() OVER (PARTITION BY region, account_id, brand_id, metric_id, CAST(created_at AS DATE) ORDER BY {sqltext.RANK_ORDER_SQL}) AS of_day FROM t)
SELECT region, account_id, brand_id, metric_id, created_at, value_amount, trend_change_amount FROM r
WHERE newest = 1 OR (of_day = 1 AND created_at >= TIMESTAMP '2025-10-02 00:00:00')"""

REHOME_ACCOUNTS_SQL = f"""WITH t AS ({_TAGGED}),
h AS (SELECT account_id, region AS home FROM t QUALIFY row_number() OVER (PARTITION BY account_id
      ORDER BY created_at < TIMESTAMP '2026-01-01 00:00:00' DESC, created_at DESC, region) = 1),
d AS (SELECT account_id, brand_id, metric_id, value_amount, trend_change_amount, created_at, list(region) AS held FROM t GROUP BY ALL)
SELECT d.* EXCLUDE (held), home AS region, NOT list_contains(held, home) AS moved FROM d JOIN h ON d.account_id = h.account_id"""
