"""Daily score changes for the CRM, so that its copy stays right without a full reload."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbpulse.functions.columns import rank_struct
from kbpulse.model import CATALOGUE_IDS, SERIES_KEYS, value_column
from kbpulse.operators.readings import clean_readings
from kbpulse.operators.rollups import account_rollup
from kbpulse.plans import sqltext
from kbpulse.plans.refresh import ResultStore

SCORES = [value_column(m) for m in CATALOGUE_IDS]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("brand_count", T.LongType()),
        *[T.StructField(score, T.DoubleType()) for score in SCORES],
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)
CHANGES_SCHEMA = T.StructType([STATE_SCHEMA[0], T.StructField("operation", T.StringType()), *STATE_SCHEMA[1:]])
#: Scores closer than this are equal: means differ in their last digits with the order of summation.
TOLERANCE = 1e-9


def score_states(histories: list[DataFrame], account_snapshot: DataFrame, dates: list[dt.date]) -> list[DataFrame]:
    """For each date the scores of every account that has a customer row of that
    date, from the readings of all ``histories`` made by the end of it.

    The histories are read once: the newest reading of every series by the end of
    each date comes from a single aggregation."""
    rows = clean_readings(reduce(DataFrame.unionByName, histories))
    ends = [F.lit((date + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz") for date in dates]
    newest = [F.max(F.when(F.col("created_at") < end, rank_struct())).alias(f"_by_{k}") for k, end in enumerate(ends)]
    series = rows.where(F.col("created_at") < ends[dates.index(max(dates))]).groupBy(*SERIES_KEYS).agg(*newest)
    states = []
    for k, date in enumerate(dates):
        latest = series.where(F.col(f"_by_{k}").isNotNull()).select(*SERIES_KEYS, f"_by_{k}.*")
        customers = account_snapshot.where(F.col("snapshot_date") == F.lit(date)).select("account_id")
        states.append(account_rollup(latest).join(customers, "account_id", "left_semi").select(*STATE_SCHEMA.names))
    return states


def state_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """The rows that turn the ``older`` state into the ``newer`` one, each with its ``operation``."""

    def same(column: str) -> Column:
        old, new = F.col(f"_old.{column}"), F.col(f"_new.{column}")
        equal = old.eqNullSafe(new)
        return equal | F.coalesce(F.abs(old - new) < TOLERANCE, F.lit(False)) if column in SCORES else equal

    old = older.select("account_id", F.struct(*older.columns).alias("_old"))
    new = newer.select("account_id", F.struct(*newer.columns).alias("_new"))
    operation = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
    operation = operation.when(~reduce(and_, [same(c) for c in STATE_SCHEMA.names[1:]]), "update")
    pairs = old.join(new, "account_id", "full").withColumn("operation", operation)
    return pairs.where("operation is not null").select("account_id", "operation", *[f"_new.{c}" for c in STATE_SCHEMA.names[1:]])


def crm_score_sync(histories: list[DataFrame], account_snapshot: DataFrame, root: str) -> DataFrame:
    """Write what changed in the customers' scores between the two newest snapshot
    dates, and return it.

    Each run stores the newer state and its changes under ``root``. The next run
    compares with the state stored for the date before, which is what the CRM holds,
    even if readings of that date came in later; without one it works the state out
    from the readings. A date that is already done gives its stored changes again.
    """
    spark = account_snapshot.sparkSession
    store = ResultStore(spark, root)
    dates = account_snapshot.select("snapshot_date").where("snapshot_date is not null").distinct()
    newest = [r[0] for r in dates.orderBy(F.desc("snapshot_date")).limit(2).collect()]
    if not newest:
        return spark.createDataFrame([], CHANGES_SCHEMA)

    def read(entry: dict, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(os.path.join(entry["folder"], name))

    keys = [f"crm scores of {date}" for date in newest]
    done = store.newest(keys[0])
    if done is None:
        held = store.newest(keys[1]) if len(keys) == 2 else None
        states = score_states(histories, account_snapshot, newest[:1] if held else newest)
        folder = store.new_folder()
        states[0].write.parquet(os.path.join(folder, "state"))
        newer = read({"folder": folder}, "state", STATE_SCHEMA)
        if held:
            older = read(held, "state", STATE_SCHEMA)
        else:
            older = states[1] if len(states) == 2 else spark.createDataFrame([], STATE_SCHEMA)
        state_changes(older, newer).write.parquet(os.path.join(folder, "changes"))
        done = store.commit(keys[0], dt.datetime.combine(newest[0], dt.time()), folder)
    return read(done, "changes", CHANGES_SCHEMA)


def _state_sql(day: str) -> str:
    made = f"SELECT * FROM readings WHERE created_at < (SELECT d FROM {day}) + INTERVAL 1 DAY"
    return f"""SELECT account_id, brand_count, {', '.join(SCORES)}, last_updated
FROM ({sqltext.account_rollup_sql('(' + sqltext.latest_sql('(' + made + ')') + ')')})
WHERE account_id IN (SELECT account_id FROM account_snapshot WHERE snapshot_date = (SELECT d FROM {day}))"""


_DIFFERS = " OR ".join(f"(o.{s} IS NULL) <> (n.{s} IS NULL) OR (o.{s} <> n.{s} AND abs(o.{s} - n.{s}) >= 1e-9)" for s in SCORES)

CRM_SCORE_SYNC_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')} UNION ALL {sqltext.clean_readings_sql('metrics_emea')}),
day_new AS (SELECT max(snapshot_date) AS d FROM account_snapshot),
day_old AS (SELECT max(snapshot_date) AS d FROM account_snapshot WHERE snapshot_date < (SELECT d FROM day_new)),
n AS ({_state_sql('day_new')}),
o AS ({_state_sql('day_old')})
SELECT coalesce(n.account_id, o.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'insert' WHEN n.account_id IS NULL THEN 'delete' ELSE 'update' END AS operation,
       n.brand_count, {', '.join('n.' + s for s in SCORES)}, n.last_updated
FROM o FULL JOIN n ON o.account_id = n.account_id
WHERE o.account_id IS NULL OR n.account_id IS NULL OR o.brand_count <> n.brand_count OR o.last_updated <> n.last_updated OR {_DIFFERS}"""
