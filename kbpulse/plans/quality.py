"""Data-quality diagnostics of the metric history and the snapshots:
repeated and conflicting readings, unusable values, unknown ids, broken
snapshot flags, late and future-dated readings, stale series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbpulse.model import CATALOGUE_IDS, SERIES_KEYS
from kbpulse.operators.prefix import max_of_earlier_rows
from kbpulse.operators.readings import clean_readings, latest_per_series, window_start
from kbpulse.operators.snapshots import current_brands, current_customers, newest_date
from kbpulse.plans import sqltext

READING_COLUMNS = ["account_id", "brand_id", "metric_id", "value_amount", "trend_change_amount", "created_at"]


def duplicate_readings(metrics: DataFrame) -> DataFrame:
    """Every fully repeated reading with its number of copies (NULL equals
    NULL and NaN equals NaN; NaN is kept)."""
    return metrics.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def key_conflicts(metrics: DataFrame) -> DataFrame:
    """Documented keys (account, brand, metric, time) carrying two or more
    distinct readings."""
    key = ["account_id", "brand_id", "metric_id", "created_at"]
    # Equal readings have equal keys: dealt by key, the history moves once for both steps.
    distinct = metrics.select(*READING_COLUMNS).repartition(*key).distinct()
    v = F.col("value_amount")
    usable = F.when(~F.isnan(v), v)
    return (
        distinct.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min(usable).alias("min_value"),
            F.max(usable).alias("max_value"),
            F.max(v.isNull() | F.isnan(v)).alias("has_null_value"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def out_of_catalogue_metrics(metrics: DataFrame) -> DataFrame:
    """Metric ids outside the catalogue, their volume, and the catalogue id
    they equal after trimming spaces and lower-casing."""
    norm = F.lower(F.trim(F.col("metric_id")))
    return (
        metrics.where(~F.col("metric_id").isin(*CATALOGUE_IDS))
        .groupBy("metric_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts"))
        .select("metric_id", "rows", "accounts", F.when(norm.isin(*CATALOGUE_IDS), norm).alias("looks_like"))
    )


def invalid_values(metrics: DataFrame) -> DataFrame:
    """One row per reading and problem: NaN value, value below 0 or above 100,
    NaN trend. NULL is not a problem."""
    v, t = F.col("value_amount"), F.col("trend_change_amount")
    problems = F.array(
        F.when(F.isnan(v), F.lit("value_nan")),
        F.when(~F.isnan(v) & (v < 0), F.lit("below_0")),
        F.when(~F.isnan(v) & (v > 100), F.lit("above_100")),
        F.when(F.isnan(t), F.lit("trend_nan")),
    )
    flagged = metrics.select(*READING_COLUMNS, F.filter(problems, lambda p: p.isNotNull()).alias("_p"))
    return flagged.where(F.size("_p") > 0).select(*READING_COLUMNS, F.explode("_p").alias("problem"))


def unmatched_accounts(metrics: DataFrame, account_snapshot: DataFrame) -> DataFrame:
    """Accounts with readings but no current customer row, with their
    snapshot history."""
    accounts = metrics.select("account_id").distinct()
    current = current_customers(account_snapshot).select("account_id")
    history = account_snapshot.groupBy("account_id").agg(F.max("snapshot_date").alias("last_snapshot_date"))
    missing = accounts.join(current, "account_id", "left_anti")
    out = missing.join(history, "account_id", "left")
    return out.select("account_id", F.col("last_snapshot_date").isNotNull().alias("has_snapshot"), "last_snapshot_date")


def duplicate_current_customers(account_snapshot: DataFrame) -> DataFrame:
    """Accounts with two or more differing current customer rows."""
    return (
        current_customers(account_snapshot)
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("current_rows"), F.count_distinct("account_name").alias("distinct_names"))
        .where(F.col("current_rows") >= 2)
    )


def _reading_pairs(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("brand_id").isNotNull()).groupBy("account_id", "brand_id").agg(F.count(F.lit(1)).alias("rows"))


def brands_missing_from_newest_snapshot(metrics: DataFrame, brand_snapshot: DataFrame) -> DataFrame:
    """Brands with readings that are in older snapshots but not the newest."""
    per_brand = (
        brand_snapshot.distinct()
        .groupBy("brand_id")
        .agg(
            F.max("snapshot_date").alias("last_snapshot_date"),
            F.max_by("brand_name", "snapshot_date").alias("last_name"),
        )
        .where(F.col("last_snapshot_date") < newest_date(brand_snapshot))
    )
    pairs = _reading_pairs(metrics).select("account_id", "brand_id")
    return pairs.join(per_brand, "brand_id", "inner").select("account_id", "brand_id", "last_snapshot_date", "last_name")


def unknown_brands(metrics: DataFrame, brand_snapshot: DataFrame) -> DataFrame:
    """Brand ids of readings that never occur in the brand snapshot."""
    known = brand_snapshot.select("brand_id").distinct()
    return _reading_pairs(metrics).join(known, "brand_id", "left_anti").select("account_id", "brand_id", "rows")


def brand_owner_mismatches(metrics: DataFrame, brand_snapshot: DataFrame) -> DataFrame:
    """(brand, account) pairs of readings whose brand is owned by other
    accounts in the brand snapshot."""
    owners = brand_snapshot.groupBy("brand_id").agg(F.sort_array(F.collect_set("account_id")).alias("snapshot_owners"))
    pairs = _reading_pairs(metrics)
    joined = pairs.join(owners, "brand_id", "inner")
    return joined.where(~F.array_contains("snapshot_owners", F.col("account_id"))).select(
        "brand_id", "account_id", "snapshot_owners", "rows"
    )


def brand_name_collisions(brand_snapshot: DataFrame) -> DataFrame:
    """Current names shared, ignoring case, by several brands of an account."""
    named = current_brands(brand_snapshot).where(F.col("brand_name").isNotNull())
    return (
        named.groupBy("account_id", F.lower("brand_name").alias("name_key"))
        .agg(F.sort_array(F.collect_set("brand_id")).alias("brand_ids"))
        .where(F.size("brand_ids") >= 2)
        .select("account_id", "name_key", F.size("brand_ids").cast("long").alias("brands"), "brand_ids")
    )


def incomplete_brands(metrics: DataFrame) -> DataFrame:
    """Brands whose newest state lacks one or more catalogue metrics, or
    holds only NULL values for some: such brands pull account means toward
    the brands that are fully scored. ``missing`` lists the catalogue ids
    with no series, ``null_latest`` those whose newest reading has no value
    (both in catalogue order)."""
    latest = latest_per_series(clean_readings(metrics))
    known = F.col("metric_id").isin(*CATALOGUE_IDS)
    per_brand = latest.groupBy("account_id", "brand_id").agg(
        F.collect_set(F.when(known, F.col("metric_id"))).alias("_present"),
        F.collect_set(F.when(known & F.col("value_amount").isNull(), F.col("metric_id"))).alias("_null"),
    )
    catalogue = F.array(*[F.lit(m) for m in CATALOGUE_IDS])
    missing = F.filter(catalogue, lambda m: ~F.array_contains(F.col("_present"), m))
    null_latest = F.filter(catalogue, lambda m: F.array_contains(F.col("_null"), m))
    out = per_brand.select("account_id", "brand_id", missing.alias("missing"), null_latest.alias("null_latest"))
    return out.where((F.size("missing") > 0) | (F.size("null_latest") > 0))


def future_dated_readings(metrics: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Accounts with readings stamped on or after the day after ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    cutoff = window_start(as_of + dt.timedelta(days=1), 0)
    return (
        metrics.where(F.col("created_at") >= cutoff)
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("earliest"), F.max("created_at").alias("latest"))
    )


def latest_flag_mismatches(account_snapshot: DataFrame) -> DataFrame:
    """Snapshot rows whose latest flag disagrees with the newest date."""
    newest = newest_date(account_snapshot)
    flagged = F.coalesce(F.col("is_latest"), F.lit(False))
    issue = F.when(flagged & (F.col("snapshot_date") != newest), "flag_on_old_date").when(
        ~flagged & (F.col("snapshot_date") == newest), "flag_missing_on_newest"
    )
    return (
        account_snapshot.select("account_id", "snapshot_date", "is_latest", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .distinct()
    )


def reading_order(metrics: DataFrame) -> DataFrame:
    """Add the load order of each reading: the file it came from and its row
    number in that file (files in path order)."""
    return metrics.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def late_arrivals(metrics: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Per account: readings that arrived after a newer reading of the same
    series, and the greatest lateness in whole seconds. ``metrics`` must be a
    direct file scan, whose file and row positions give the load order."""
    ordered = reading_order(metrics).select(*SERIES_KEYS, "created_at", "_file", "_row")
    with_prior = max_of_earlier_rows(ordered, SERIES_KEYS, "_file", "_row", "created_at", "_prior", chunk_rows)
    late = with_prior.where(F.col("_prior") > F.col("created_at"))
    lateness = F.timestamp_diff("SECOND", F.col("created_at"), F.col("_prior"))
    return late.groupBy("account_id").agg(F.count(F.lit(1)).alias("late_rows"), F.max(lateness).alias("max_lateness_s"))


def accounts_in_both_regions(amer: DataFrame, emea: DataFrame) -> DataFrame:
    """Accounts with readings in both regional histories."""

    def per_account(df, prefix):
        return df.groupBy("account_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.max("created_at").alias(f"{prefix}_last")
        )

    both = per_account(amer, "amer").join(per_account(emea, "emea"), "account_id", "inner")
    newer = (
        F.when(F.col("amer_last") > F.col("emea_last"), "AMER").when(F.col("emea_last") > F.col("amer_last"), "EMEA").otherwise("BOTH")
    )
    return both.select("account_id", "amer_rows", "emea_rows", "amer_last", "emea_last", newer.alias("newer_region"))


def stale_series(metrics: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Series whose newest reading is older than midnight ``days`` days
    before ``as_of``, with whole days since that reading's date."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    latest = latest_per_series(clean_readings(metrics))
    stale = latest.where(F.col("created_at") < window_start(as_of, days))
    return stale.select(
        *SERIES_KEYS,
        F.col("created_at").alias("last_reading_at"),
        F.datediff(F.lit(as_of), F.to_date("created_at")).alias("days_since"),
    )


# NaN tests stay out of WHERE clauses: DuckDB may prune Parquet row groups by
# statistics that leave NaN out.
_COLS = ", ".join(READING_COLUMNS)
_CAT = ", ".join(f"'{m}'" for m in CATALOGUE_IDS)

DUPLICATE_READINGS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM metrics_amer GROUP BY ALL HAVING count(*) >= 2"

KEY_CONFLICTS_SQL = f"""SELECT account_id, brand_id, metric_id, created_at, count(*) AS distinct_rows,
       min(CASE WHEN NOT isnan(value_amount) THEN value_amount END) AS min_value,
       max(CASE WHEN NOT isnan(value_amount) THEN value_amount END) AS max_value,
       bool_or(value_amount IS NULL OR isnan(value_amount)) AS has_null_value
FROM (SELECT DISTINCT {_COLS} FROM metrics_amer) GROUP BY account_id, brand_id, metric_id, created_at HAVING count(*) >= 2"""

OUT_OF_CATALOGUE_METRICS_SQL = f"""SELECT metric_id, count(*) AS rows, count(DISTINCT account_id) AS accounts,
       CASE WHEN lower(trim(metric_id)) IN ({_CAT}) THEN lower(trim(metric_id)) END AS looks_like
FROM metrics_amer WHERE metric_id NOT IN ({_CAT}) GROUP BY metric_id"""

INVALID_VALUES_SQL = f"""WITH c AS (
  SELECT {_COLS},
         CASE WHEN isnan(value_amount) THEN 'value_nan' WHEN value_amount < 0 THEN 'below_0'
              WHEN value_amount > 100 THEN 'above_100' END AS p1,
         CASE WHEN isnan(trend_change_amount) THEN 'trend_nan' END AS p2
  FROM metrics_amer)
SELECT {_COLS}, p1 AS problem FROM c WHERE p1 IS NOT NULL
UNION ALL SELECT {_COLS}, p2 FROM c WHERE p2 IS NOT NULL"""

UNMATCHED_ACCOUNTS_SQL = """WITH a AS (SELECT DISTINCT account_id FROM metrics_amer),
h AS (SELECT account_id, max(snapshot_date) AS d FROM account_snapshot GROUP BY account_id)
SELECT a.account_id, h.d IS NOT NULL AS has_snapshot, h.d AS last_snapshot_date
FROM a LEFT JOIN h ON a.account_id = h.account_id
WHERE a.account_id NOT IN (SELECT account_id FROM account_snapshot WHERE is_latest)"""

DUPLICATE_CURRENT_CUSTOMERS_SQL = """SELECT account_id, count(*) AS current_rows, count(DISTINCT account_name) AS distinct_names
FROM (SELECT DISTINCT * FROM account_snapshot WHERE is_latest) GROUP BY account_id HAVING count(*) >= 2"""

BRANDS_MISSING_FROM_NEWEST_SNAPSHOT_SQL = """WITH b AS (SELECT brand_id, max(snapshot_date) AS d FROM brand_snapshot GROUP BY brand_id),
n AS (SELECT DISTINCT brand_id, snapshot_date, brand_name FROM brand_snapshot),
p AS (SELECT DISTINCT account_id, brand_id FROM metrics_amer WHERE brand_id IS NOT NULL)
SELECT p.account_id, p.brand_id, b.d AS last_snapshot_date, n.brand_name AS last_name
FROM p JOIN b ON p.brand_id = b.brand_id JOIN n ON n.brand_id = b.brand_id AND n.snapshot_date = b.d
WHERE b.d < (SELECT max(snapshot_date) FROM brand_snapshot)"""

UNKNOWN_BRANDS_SQL = """SELECT account_id, brand_id, count(*) AS rows FROM metrics_amer
WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brand_snapshot) GROUP BY account_id, brand_id"""

BRAND_OWNER_MISMATCHES_SQL = """WITH o AS (SELECT brand_id, list_sort(list(DISTINCT account_id)) AS owners FROM brand_snapshot GROUP BY brand_id),
p AS (SELECT account_id, brand_id, count(*) AS rows FROM metrics_amer WHERE brand_id IS NOT NULL GROUP BY account_id, brand_id)
SELECT p.brand_id, p.account_id, o.owners AS snapshot_owners, p.rows FROM p JOIN o ON p.brand_id = o.brand_id
WHERE NOT list_contains(o.owners, p.account_id)"""

BRAND_NAME_COLLISIONS_SQL = f"""SELECT account_id, {sqltext.unicode_lower_sql('brand_name')} AS name_key, count(DISTINCT brand_id) AS brands,
       list_sort(list(DISTINCT brand_id)) AS brand_ids
FROM ({sqltext.current_brands_sql()}) WHERE brand_name IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT brand_id) >= 2"""

FUTURE_DATED_READINGS_SQL = """SELECT account_id, count(*) AS rows, min(created_at) AS earliest, max(created_at) AS latest
FROM metrics_amer WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY account_id"""

LATEST_FLAG_MISMATCHES_SQL = """WITH n AS (SELECT max(snapshot_date) AS d FROM account_snapshot)
SELECT DISTINCT account_id, snapshot_date, is_latest,
       CASE WHEN coalesce(is_latest, false) AND snapshot_date <> n.d THEN 'flag_on_old_date' ELSE 'flag_missing_on_newest' END AS issue
FROM account_snapshot, n
WHERE (coalesce(is_latest, false) AND snapshot_date <> n.d) OR (NOT coalesce(is_latest, false) AND snapshot_date = n.d)"""

ACCOUNTS_IN_BOTH_REGIONS_SQL = """WITH a AS (SELECT account_id, count(*) AS amer_rows, max(created_at) AS amer_last FROM metrics_amer GROUP BY account_id),
e AS (SELECT account_id, count(*) AS emea_rows, max(created_at) AS emea_last FROM metrics_emea GROUP BY account_id)
SELECT a.account_id, amer_rows, emea_rows, amer_last, emea_last,
       CASE WHEN amer_last > emea_last THEN 'AMER' WHEN emea_last > amer_last THEN 'EMEA' ELSE 'BOTH' END AS newer_region
FROM a JOIN e ON a.account_id = e.account_id"""

STALE_SERIES_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}),
latest AS ({sqltext.latest_sql('readings')})
SELECT account_id, brand_id, metric_id, created_at AS last_reading_at,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2025-12-31') AS INTEGER) AS days_since
FROM latest WHERE created_at < TIMESTAMP '2025-12-01 00:00:00'"""

INCOMPLETE_BRANDS_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}),
latest AS ({sqltext.latest_sql('readings')}),
b AS (SELECT account_id, brand_id, list(metric_id) AS present, list(metric_id) FILTER (WHERE value_amount IS NULL) AS nulls
      FROM latest GROUP BY account_id, brand_id),
o AS (SELECT account_id, brand_id,
             list_filter([{_CAT}], lambda x: NOT list_contains(present, x)) AS missing,
             list_filter([{_CAT}], lambda x: list_contains(coalesce(nulls, []), x)) AS null_latest FROM b)
SELECT * FROM o WHERE len(missing) > 0 OR len(null_latest) > 0"""
