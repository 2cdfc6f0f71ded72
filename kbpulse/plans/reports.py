"""Report tables: fixed columns, half-even rounding and display labels.

Each report keeps its column names; the display label of every column is
attached as column metadata (``label``) and used as the header when a report
is exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbpulse.functions.columns import round_half_even
from kbpulse.plans import sqltext

# Account report: (column, display label, decimals or None to keep as is).
ACCOUNT_REPORT_COLUMNS = [
    ("account_id", "Account ID", None),
    ("account_name", "Company Name", None),
    ("subdomain", "Subdomain", None),
    ("arr_band", "ARR Band", None),
    ("arr_usd", "ARR ($)", 0),
    ("segment", "Segment", None),
    ("industry", "Industry", None),
    ("country", "Country", None),
    ("product_mix", "Product Mix", None),
    ("seats_capacity", "Seats", 0),
    ("brand_count", "# Brands", None),
    ("article_ai_readiness_value", "AI Readiness %", 1),
    ("content_coverage_value", "Coverage %", 1),
    ("article_freshness_value", "Freshness %", 1),
    ("top_3000_flag", "Top 3000", None),
    ("is_live", "Live", None),
]

# Brand report: (column, display label, decimals or None).
BRAND_REPORT_COLUMNS = [
    ("brand_name", "Brand Name", None),
    ("brand_id", "Brand ID", None),
    ("article_ai_readiness_value", "AI Readiness %", 1),
    ("article_ai_readiness_trend", "AI Readiness Trend", 2),
    ("content_coverage_value", "Content Coverage %", 1),
    ("content_coverage_trend", "Coverage Trend", 2),
    ("article_freshness_value", "Article Freshness %", 1),
    ("article_freshness_trend", "Freshness Trend", 2),
    ("last_updated", "Last Updated", None),
]


def _report(df: DataFrame, spec) -> DataFrame:
    cols = []
    for name, label, digits in spec:
        c = F.col(name) if digits is None else round_half_even(name, digits)
        cols.append(c.alias(name, metadata={"label": label}))
    return df.select(*cols)


def display_labels(df: DataFrame) -> list[str]:
    """Display label of each column (its name when it carries none)."""
    return [f.metadata.get("label", f.name) for f in df.schema.fields]


def account_report(filtered: DataFrame) -> DataFrame:
    """Sixteen labelled columns of the filtered accounts, in account order."""
    return _report(filtered, ACCOUNT_REPORT_COLUMNS).orderBy("account_id")


def brand_report(detail: DataFrame) -> DataFrame:
    """One account's brands, in brand order."""
    return _report(detail, BRAND_REPORT_COLUMNS).orderBy("brand_id")


def brand_report_all(detail: DataFrame) -> DataFrame:
    """Brand report of every account, led by the account id."""
    spec = [("account_id", "Account ID", None)] + BRAND_REPORT_COLUMNS
    return _report(detail, spec).orderBy("account_id", "brand_id")


def export_report(report: DataFrame, folder: str) -> None:
    """Write ``report`` as UTF-8 comma-separated text with one header row of
    display labels. Fields holding commas, quotes or line breaks are quoted
    (quotes doubled); NULL is an empty field; spaces are kept. The folder is
    replaced as a whole."""
    labelled = report.toDF(*display_labels(report))
    (
        labelled.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(folder)
    )


def read_exported_report(spark, folder: str, like: DataFrame) -> DataFrame:
    """Read an exported report back with the column types of ``like``."""
    labels = display_labels(like)
    schema = T.StructType([T.StructField(label, f.dataType) for label, f in zip(labels, like.schema.fields)])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("enforceSchema", False)
        .csv(folder)
    )
    return df.toDF(*like.columns)


def _round_sql(col: str, digits: int) -> str:
    if digits == 0:
        return f"round_even({col}, 0) AS {col}"
    return f"round_even({col} * {10**digits}, 0) / {10**digits} AS {col}"


def _spec_sql(spec) -> str:
    return ", ".join(c if d is None else _round_sql(c, d) for c, _, d in spec)


ACCOUNT_REPORT_SQL = f"""SELECT {_spec_sql(ACCOUNT_REPORT_COLUMNS)}
FROM ({sqltext.account_summary_sql('metrics_amer')}) WHERE arr_band = '$100K-$500K' AND segment = 'Enterprise'"""

_DETAIL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}{{where}}),
latest AS ({sqltext.latest_sql('readings')}),
b AS ({sqltext.brand_rollup_sql('latest')}),
cur AS ({sqltext.current_brands_sql()}),
d AS (SELECT b.*, {sqltext.brand_name_sql('b', 'cur')} AS brand_name FROM b LEFT JOIN cur ON b.brand_id = cur.brand_id)"""

BRAND_REPORT_SQL = _DETAIL.format(where=" WHERE account_id = 4200017") + f"\nSELECT {_spec_sql(BRAND_REPORT_COLUMNS)} FROM d"
BRAND_REPORT_ALL_SQL = _DETAIL.format(where="") + f"\nSELECT account_id, {_spec_sql(BRAND_REPORT_COLUMNS)} FROM d"

ACCOUNT_REPORT_EXPORT_SQL = f"""SELECT {_spec_sql(ACCOUNT_REPORT_COLUMNS)}
FROM ({sqltext.account_summary_sql('metrics_amer')})"""
