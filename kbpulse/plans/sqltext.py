"""Shared fragments of the reference SQL (DuckDB dialect) kept beside the
queries. They restate the same rules in plain SQL over the raw tables."""

from __future__ import annotations

from kbpulse.model import CATALOGUE_IDS, CUSTOMER_ATTRIBUTES

RANK_ORDER_SQL = "created_at DESC NULLS LAST, value_amount DESC NULLS LAST, trend_change_amount DESC NULLS LAST"


def clean_readings_sql(table: str) -> str:
    """Readings of ``table`` with NaN scores and trends turned into NULL."""
    return f"""SELECT account_id, brand_id, metric_id,
       CASE WHEN isnan(value_amount) THEN NULL ELSE value_amount END AS value_amount,
       CASE WHEN isnan(trend_change_amount) THEN NULL ELSE trend_change_amount END AS trend_change_amount,
       created_at
FROM {table}"""


def latest_sql(source: str) -> str:
    """Newest row per series of the relation ``source``."""
    return f"""SELECT * FROM {source}
QUALIFY row_number() OVER (PARTITION BY account_id, brand_id, metric_id ORDER BY {RANK_ORDER_SQL}) = 1"""


def measures_sql(agg: str) -> str:
    parts = []
    for m in CATALOGUE_IDS:
        for col, suffix in (("value_amount", "value"), ("trend_change_amount", "trend")):
            expr = f"CASE WHEN metric_id = '{m}' THEN {col} END"
            parts.append(f"{agg}({expr}) AS {m}_{suffix}")
    return ",\n       ".join(parts)


def account_rollup_sql(source: str) -> str:
    return f"""SELECT account_id, count(DISTINCT brand_id) AS brand_count,
       {measures_sql('avg')},
       max(created_at) AS last_updated
FROM {source} GROUP BY account_id"""


def brand_rollup_sql(source: str) -> str:
    return f"""SELECT account_id, brand_id,
       {measures_sql('max')},
       max(created_at) AS last_updated
FROM {source} GROUP BY account_id, brand_id"""


MEASURES = ", ".join(f"{m}_value, {m}_trend" for m in CATALOGUE_IDS)
ATTRIBUTES = ", ".join(CUSTOMER_ATTRIBUTES)


def account_summary_sql(metrics_table: str = "metrics_amer") -> str:
    return f"""WITH readings AS ({clean_readings_sql(metrics_table)}),
latest AS ({latest_sql('readings')}),
acct AS ({account_rollup_sql('latest')}),
cust AS (SELECT DISTINCT * FROM account_snapshot WHERE is_latest)
SELECT a.account_id, a.brand_count, {', '.join('a.' + c.strip() for c in MEASURES.split(','))}, a.last_updated,
       {', '.join('c.' + c for c in CUSTOMER_ATTRIBUTES)}
FROM acct a LEFT JOIN cust c ON a.account_id = c.account_id"""


def current_brands_sql() -> str:
    return """SELECT DISTINCT * FROM brand_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM brand_snapshot)"""


def brand_name_sql(alias_rows: str, alias_names: str) -> str:
    return f"coalesce({alias_names}.brand_name, 'Brand ' || CAST({alias_rows}.brand_id AS VARCHAR))"


def unicode_lower_sql(expr: str) -> str:
    """Unicode default lower-casing in DuckDB SQL, whose lower() uses simple
    case mapping: capital I with dot above lower-cases to 'i' plus a combining
    dot above, and a capital sigma ending a word to a final sigma."""
    return (
        f"lower(regexp_replace(replace({expr}, '\u0130', 'i\u0307'), "
        f"'(\\p{{L}})\u03a3([^\\p{{L}}]|$)', '\\1\u03c2\\2', 'g'))"
    )
