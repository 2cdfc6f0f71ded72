"""Data model: table schemas, the metric catalogue and the customer attributes.

The engine works on three inputs:

* ``metrics`` - an append-only history of metric readings, one row per
  (account, brand, metric, reading time);
* ``account_snapshot`` - daily CRM snapshots of customer accounts, the current
  rows flagged by ``is_latest``;
* ``brand_snapshot`` - daily snapshots of the brands of each account; the
  current snapshot is the table-wide newest ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A series is one metric of one brand of one account.
SERIES_KEYS = ("account_id", "brand_id", "metric_id")

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("metric_id", T.StringType()),
        T.StructField("value_amount", T.DoubleType()),
        T.StructField("trend_change_amount", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The fourteen customer attributes carried into account-level results, in
# report order.
CUSTOMER_ATTRIBUTES = (
    "subdomain",
    "account_name",
    "arr_usd",
    "arr_band",
    "crm_region",
    "country",
    "segment",
    "industry",
    "seats_capacity",
    "seats_occupied",
    "product_mix",
    "base_plan",
    "top_3000_flag",
    "is_live",
)

ACCOUNT_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("is_latest", T.BooleanType()),
        T.StructField("subdomain", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("arr_usd", T.DoubleType()),
        T.StructField("arr_band", T.StringType()),
        T.StructField("crm_region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("seats_capacity", T.DoubleType()),
        T.StructField("seats_occupied", T.DoubleType()),
        T.StructField("product_mix", T.StringType()),
        T.StructField("base_plan", T.StringType()),
        T.StructField("top_3000_flag", T.BooleanType()),
        T.StructField("is_live", T.BooleanType()),
    ]
)

BRAND_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("brand_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

# Metric catalogue: the three knowledge-base health scores, id -> display
# label, in report order.
METRIC_CATALOGUE = {
    "article_ai_readiness": "AI Readiness",
    "content_coverage": "Content Coverage",
    "article_freshness": "Article Freshness",
}
CATALOGUE_IDS = tuple(METRIC_CATALOGUE)

# Data regions and the metric table each one reads.
REGION_TABLES = {"AMER": "metrics_amer", "EMEA": "metrics_emea"}

# Facets offered by the account search, in display order.
FACETS = ("arr_band", "segment", "industry")

# Sentinel facet choice that applies no filter.
ALL = "All"


def value_column(metric_id: str) -> str:
    return f"{metric_id}_value"


def trend_column(metric_id: str) -> str:
    return f"{metric_id}_trend"


def measure_columns(catalogue=CATALOGUE_IDS) -> list[str]:
    """The six account/brand measures: value and trend of each catalogue metric."""
    out = []
    for m in catalogue:
        out += [value_column(m), trend_column(m)]
    return out


ACCOUNT_SUMMARY_COLUMNS = (
    ["account_id", "brand_count"] + measure_columns() + ["last_updated"] + list(CUSTOMER_ATTRIBUTES)
)
