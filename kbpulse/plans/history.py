"""History of the snapshot dimensions: validity intervals of customer
attribute versions, attribute changes between the two newest snapshots and
brand renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbpulse.model import ACCOUNT_SNAPSHOT_SCHEMA, CUSTOMER_ATTRIBUTES
from kbpulse.operators.intervals import date_index, merge_runs
from kbpulse.operators.snapshots import newest_date


def customer_history(account_snapshot: DataFrame) -> DataFrame:
    """Validity intervals per account and attribute version.

    Each snapshot date with exactly one distinct row of an account gives a
    version; consecutive dates (in the table's set of dates) with equal
    versions merge. Dates where an account has several distinct rows give one
    row each with ``conflict`` true.
    """
    rows = account_snapshot.distinct()
    idx = date_index(rows)
    per_day = (
        rows.groupBy("account_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*CUSTOMER_ATTRIBUTES)).alias("_version"))
        .join(idx, "snapshot_date")
        .withColumn("_conflict", F.col("_n") > 1)
    )
    runs = merge_runs(per_day, "account_id", "_date_idx", "_version", "_conflict")
    merged = (
        runs.where(~F.col("_conflict"))
        .groupBy("account_id", "_run")
        .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.first("_version").alias("_v"))
        .select("account_id", "valid_from", "valid_to", *[F.col(f"_v.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES], F.lit(False).alias("conflict"))
    )
    conflict_days = per_day.where(F.col("_conflict")).select("account_id", "snapshot_date")
    conflicts = rows.join(conflict_days, ["account_id", "snapshot_date"], "left_semi").select(
        "account_id",
        F.col("snapshot_date").alias("valid_from"),
        F.col("snapshot_date").alias("valid_to"),
        *CUSTOMER_ATTRIBUTES,
        F.lit(True).alias("conflict"),
    )
    out = merged.unionByName(conflicts)
    return out.withColumn("is_current", F.col("valid_to") == newest_date(account_snapshot))


def _shortest_text(values):
    import decimal

    import pandas as pd

    def one(v):
        if v is None or pd.isna(v):
            return None
        r = repr(float(v))
        if "e" in r or "E" in r:
            r = format(decimal.Decimal(r), "f")
            if "." not in r:
                r += ".0"
        return r

    return values.map(one)


def _double_text(c):
    """Shortest round-trip decimal text of a double, without exponent (a
    vectorised helper; Spark's own cast switches to exponent form at 1e7)."""
    from pyspark.sql.functions import pandas_udf

    return pandas_udf(_shortest_text, T.StringType())(c)


def customer_changes(account_snapshot: DataFrame) -> DataFrame:
    """Attributes that differ between the two newest snapshot dates, for
    accounts with exactly one distinct row on each."""
    rows = account_snapshot.distinct()
    d2 = newest_date(rows)
    d1 = rows.where(F.col("snapshot_date") < d2).select(F.max("snapshot_date")).scalar()
    two = rows.where((F.col("snapshot_date") == d1) | (F.col("snapshot_date") == d2))
    single = two.groupBy("account_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    both = single.groupBy("account_id").agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") == 2).select("account_id")
    kept = two.join(both, "account_id", "left_semi")
    old = kept.where(F.col("snapshot_date") == d1).select("account_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("o"))
    new = kept.where(F.col("snapshot_date") == d2).select("account_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("n"))
    pair = old.join(new, "account_id")
    types = {f.name: f.dataType for f in ACCOUNT_SNAPSHOT_SCHEMA.fields}
    diffs = F.array(*[F.when(~F.col(f"o.{a}").eqNullSafe(F.col(f"n.{a}")), F.lit(a)) for a in CUSTOMER_ATTRIBUTES])
    long = pair.select("account_id", "o", "n", F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("attribute"))
    old_text = F.lit(None).cast("string")
    new_text = F.lit(None).cast("string")
    for a in CUSTOMER_ATTRIBUTES:
        is_a = F.col("attribute") == F.lit(a)
        dtype = types[a]
        if isinstance(dtype, T.DoubleType):
            o, n = _double_text(F.col(f"o.{a}")), _double_text(F.col(f"n.{a}"))
        elif isinstance(dtype, T.BooleanType):
            o = F.when(F.col(f"o.{a}"), "true").when(~F.col(f"o.{a}"), "false")
            n = F.when(F.col(f"n.{a}"), "true").when(~F.col(f"n.{a}"), "false")
        else:
            o, n = F.col(f"o.{a}"), F.col(f"n.{a}")
        old_text = F.when(is_a, o).otherwise(old_text)
        new_text = F.when(is_a, n).otherwise(new_text)
    return long.select("account_id", "attribute", old_text.alias("old_value"), new_text.alias("new_value"))


def brand_renames(brand_snapshot: DataFrame) -> DataFrame:
    """Pairs of consecutive snapshot dates of a brand whose name differs
    (NULL differs from a name)."""
    rows = brand_snapshot.distinct()
    w = Window.partitionBy("brand_id").orderBy("snapshot_date")
    with_prev = rows.select(
        "brand_id",
        "account_id",
        F.lag("snapshot_date").over(w).alias("from_date"),
        F.col("snapshot_date").alias("to_date"),
        F.lag("brand_name").over(w).alias("old_name"),
        F.col("brand_name").alias("new_name"),
    )
    return with_prev.where(F.col("from_date").isNotNull() & ~F.col("old_name").eqNullSafe(F.col("new_name")))


_ATTRS = ", ".join(CUSTOMER_ATTRIBUTES)

BRAND_RENAMES_SQL = """WITH r AS (SELECT DISTINCT * FROM brand_snapshot),
p AS (SELECT brand_id, account_id, lag(snapshot_date) OVER w AS from_date, snapshot_date AS to_date,
             lag(brand_name) OVER w AS old_name, brand_name AS new_name
      FROM r WINDOW w AS (PARTITION BY brand_id ORDER BY snapshot_date))
SELECT * FROM p WHERE from_date IS NOT NULL AND old_name IS DISTINCT FROM new_name"""

_TEXT = {
    a: (
        f"CASE WHEN {{t}}.{a} THEN 'true' WHEN NOT {{t}}.{a} THEN 'false' END"
        if isinstance(dict((f.name, f.dataType) for f in ACCOUNT_SNAPSHOT_SCHEMA.fields)[a], T.BooleanType)
        else f"CAST({{t}}.{a} AS VARCHAR)"
    )
    for a in CUSTOMER_ATTRIBUTES
}

CUSTOMER_CHANGES_SQL = (
    f"""WITH r AS (SELECT DISTINCT * FROM account_snapshot),
d2 AS (SELECT max(snapshot_date) AS d FROM r),
d1 AS (SELECT max(snapshot_date) AS d FROM r WHERE snapshot_date < (SELECT d FROM d2)),
t AS (SELECT * FROM r WHERE snapshot_date IN ((SELECT d FROM d1), (SELECT d FROM d2))),
ok AS (SELECT account_id FROM t GROUP BY account_id HAVING count(*) = 2 AND count(DISTINCT snapshot_date) = 2),
o AS (SELECT * FROM t WHERE snapshot_date = (SELECT d FROM d1) AND account_id IN (SELECT account_id FROM ok)),
n AS (SELECT * FROM t WHERE snapshot_date = (SELECT d FROM d2) AND account_id IN (SELECT account_id FROM ok))
"""
    + "\nUNION ALL\n".join(
        f"SELECT o.account_id, '{a}' AS attribute, {_TEXT[a].format(t='o')} AS old_value, {_TEXT[a].format(t='n')} AS new_value "
        f"FROM o JOIN n ON o.account_id = n.account_id WHERE o.{a} IS DISTINCT FROM n.{a}"
        for a in CUSTOMER_ATTRIBUTES
    )
)

CUSTOMER_HISTORY_SQL = f"""WITH r AS (SELECT DISTINCT * FROM account_snapshot),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx FROM (SELECT DISTINCT snapshot_date FROM r)),
n AS (SELECT account_id, snapshot_date, count(*) AS cnt FROM r GROUP BY account_id, snapshot_date),
v AS (SELECT r.*, d.idx, n.cnt > 1 AS conflict, struct_pack({_ATTRS}) AS version
      FROM r JOIN d ON r.snapshot_date = d.snapshot_date JOIN n ON r.account_id = n.account_id AND r.snapshot_date = n.snapshot_date),
s AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1 OR version IS DISTINCT FROM lag(version) OVER w THEN 1 ELSE 0 END AS start
      FROM v WHERE NOT conflict WINDOW w AS (PARTITION BY account_id ORDER BY idx)),
g AS (SELECT *, sum(start) OVER (PARTITION BY account_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM s),
m AS (SELECT account_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, any_value(version) AS version, false AS conflict
      FROM g GROUP BY account_id, run
      UNION ALL SELECT account_id, snapshot_date, snapshot_date, version, true FROM v WHERE conflict)
SELECT account_id, valid_from, valid_to, {', '.join('version.' + a for a in CUSTOMER_ATTRIBUTES)}, conflict,
       valid_to = (SELECT max(snapshot_date) FROM account_snapshot) AS is_current
FROM m"""
