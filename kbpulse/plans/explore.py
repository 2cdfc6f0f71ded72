"""Portfolio KPIs, facet options, account search and filters, drill-down
choices and account-level breakdowns, all over the account summary.

These read the (small) account summary, not the history; none collects rows
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kbpulse.functions.columns import facet_predicate, format_grouped, percent_text, search_predicate
from kbpulse.model import ALL, CATALOGUE_IDS, FACETS, value_column
from kbpulse.plans import sqltext


def _avg_columns(catalogue: Sequence[str] = CATALOGUE_IDS):
    return [F.avg(value_column(m)).alias(f"{m}_avg") for m in catalogue]


def portfolio_kpis(summary: DataFrame) -> DataFrame:
    """One row: summary rows and the plain mean of each account-level score
    (each account weighs the same, whatever its brand count)."""
    return summary.agg(F.count(F.lit(1)).alias("total_accounts"), *_avg_columns())


def portfolio_kpi_text(kpis: DataFrame) -> DataFrame:
    """The KPIs as display text: '1,234' and '56.7%'."""
    return kpis.select(
        format_grouped("total_accounts", 0).alias("total_accounts_text"),
        *[percent_text(f"{m}_avg").alias(f"{m}_text") for m in CATALOGUE_IDS],
    )


def facet_options(summary: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """For each facet: 'All' at position 0, then its distinct non-NULL values
    in code-point order at positions 1, 2, ..."""
    long = summary.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets])).alias("o")
    ).select("o.facet", "o.value")
    values = long.where(F.col("value").isNotNull()).distinct()
    ranked = values.withColumn("position", F.row_number().over(Window.partitionBy("facet").orderBy(F.col("value").asc())))
    spark = summary.sparkSession
    sentinels = spark.createDataFrame([(f, 0, ALL) for f in facets], "facet string, position int, value string")
    return sentinels.unionByName(ranked.select("facet", "position", "value"))


def search_accounts(summary: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    """Rows whose account id (as text), name or subdomain match ``term``:
    an unanchored Unicode case-insensitive regular expression, or a literal
    text with ``literal``. NULL never matches; an empty term keeps all."""
    return summary.where(search_predicate(term, literal=literal))


def filter_accounts(
    summary: DataFrame,
    term: str | None = "",
    arr_band: str | None = ALL,
    segment: str | None = ALL,
    industry: str | None = ALL,
    literal: bool = False,
) -> DataFrame:
    """Search AND up to three exact facet filters ('All' or None: no filter)."""
    cond = (
        search_predicate(term, literal=literal)
        & facet_predicate("arr_band", arr_band)
        & facet_predicate("segment", segment)
        & facet_predicate("industry", industry)
    )
    return summary.where(cond)


def account_options(filtered: DataFrame) -> DataFrame:
    """One drill-down label per account: 'Account <id> (<n> brands)'."""
    label = F.concat(F.lit("Account "), F.col("account_id").cast("string"), F.lit(" ("), F.col("brand_count").cast("string"), F.lit(" brands)"))
    return filtered.select("account_id", label.alias("label")).dropDuplicates(["account_id"]).orderBy("account_id")


def account_profiles(filtered: DataFrame) -> DataFrame:
    """Headers of all accounts: title, subdomain, industry, revenue text. An
    account with several rows has one header, made from any one of them."""
    title = F.coalesce(
        F.concat(F.col("account_name"), F.lit(" (Account "), F.col("account_id").cast("string"), F.lit(")")),
        F.concat(F.lit("Account "), F.col("account_id").cast("string")),
    )
    arr_text = F.when(F.col("arr_usd").isNotNull(), F.concat(F.lit("$"), format_grouped("arr_usd", 0)))
    one = filtered.dropDuplicates(["account_id"])
    return one.select("account_id", title.alias("title"), "subdomain", "industry", arr_text.alias("arr_text"))


def account_profile(filtered: DataFrame, account_id: int) -> DataFrame:
    """Header of one account, or no row if it isn't among ``filtered``."""
    return account_profiles(filtered.where(F.col("account_id") == F.lit(account_id)))


def facet_value_counts(
    summary: DataFrame, term: str | None = "", arr_band: str | None = ALL, segment: str | None = ALL, industry: str | None = ALL
) -> DataFrame:
    """For each facet value: rows that would remain if it were chosen under the
    search and the other facets' current choices. One pass: each row is
    exploded into its three (facet, value) pairs with a flag saying whether it
    passes the other filters; values with no match count 0."""
    choice = {"arr_band": arr_band, "segment": segment, "industry": industry}
    search = search_predicate(term)
    pairs = []
    for f in FACETS:
        others = F.lit(True)
        for g in FACETS:
            if g != f:
                others = others & facet_predicate(g, choice[g])
        pairs.append(F.struct(F.lit(f).alias("facet"), F.col(f).alias("value"), (search & others).alias("passes")))
    exploded = summary.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where(F.col("value").isNotNull())
    return exploded.groupBy("facet", "value").agg(F.count(F.when(F.col("passes"), 1)).alias("matches"))


def kpis_by_facet(summary: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Summary rows and mean scores per value of each facet (NULL is a value)."""
    long = summary.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in facets])).alias("o"),
        *[value_column(m) for m in CATALOGUE_IDS],
    ).select("o.facet", "o.value", *[value_column(m) for m in CATALOGUE_IDS])
    return long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("accounts"), *_avg_columns())


def kpis_by_crm_region(summary: DataFrame) -> DataFrame:
    """Rows per (sales region, country), per region and in total: a ROLLUP,
    with grouping_id telling subtotal NULLs from NULL values."""
    agg = summary.rollup("crm_region", "country").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("accounts"), *_avg_columns()
    )
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "region").otherwise("total")
    averages = [f"{m}_avg" for m in CATALOGUE_IDS]
    rows = agg.select(level.alias("level"), "crm_region", "country", "accounts", *averages)
    # A rollup of no rows has no total either.
    total = summary.sparkSession.createDataFrame([("total", 0)], "level string, accounts long")
    both = rows.unionByName(total, allowMissingColumns=True).groupBy("level", "crm_region", "country")
    return both.agg(*[F.max(c).alias(c) for c in ("accounts", *averages)])


def region_kpi_comparison(regional_summaries: dict[str, DataFrame]) -> DataFrame:
    """Portfolio KPIs of each data region, one row per region (present even
    when a region has no readings)."""
    out = None
    for region, summary in sorted(regional_summaries.items()):
        row = portfolio_kpis(summary).select(F.lit(region).alias("region"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def account_values(summary: DataFrame) -> DataFrame:
    """Account-level columns only, one row per account."""
    cols = ["account_id", "brand_count"] + [c for m in CATALOGUE_IDS for c in (f"{m}_value", f"{m}_trend")] + ["last_updated"]
    return summary.select(*cols).dropDuplicates(["account_id"])


def threshold_alerts(account_level: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Accounts whose score of a catalogue metric is below ``threshold``
    (NULL never alerts); one row per account and metric."""
    long = account_level.select(
        "account_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric_id"), F.col(f"{m}_value").alias("value"), F.col(f"{m}_trend").alias("trend"))
                    for m in CATALOGUE_IDS
                ]
            )
        ).alias("a"),
    ).select("account_id", "a.*")
    return long.where(F.col("value") < F.lit(threshold))


def lowest_readiness_accounts(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` live accounts with the lowest AI readiness (ties by id); a
    top-k report, so the limit is the feature. Spark keeps the top k per
    partition before merging."""
    live = summary.where(F.col("is_live") & F.col("article_ai_readiness_value").isNotNull())
    rows = live.select("account_id", F.col("article_ai_readiness_value").alias("readiness"), "brand_count").distinct()
    top = rows.orderBy(F.col("readiness").asc(), F.col("account_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("readiness").asc(), F.col("account_id").asc()))
    return top.select(rank.alias("rank"), "account_id", "readiness", "brand_count")


def brand_ranking_within_account(detail: DataFrame) -> DataFrame:
    """Brands of each account ranked by latest AI readiness (ties share a
    rank, then ranks skip)."""
    ranked = detail.where(F.col("article_ai_readiness_value").isNotNull())
    w = Window.partitionBy("account_id").orderBy(F.col("article_ai_readiness_value").desc())
    return ranked.select(
        "account_id",
        "brand_id",
        "brand_name",
        F.col("article_ai_readiness_value").alias("readiness"),
        F.rank().over(w).alias("rank_in_account"),
        F.count(F.lit(1)).over(Window.partitionBy("account_id")).alias("brands_ranked"),
    )


def brand_count_distribution(summary: DataFrame) -> DataFrame:
    """Accounts per number of brands with readings."""
    per_account = summary.select("account_id", "brand_count").distinct()
    return per_account.groupBy("brand_count").agg(F.count(F.lit(1)).alias("accounts"))


def seat_utilization_vs_scores(summary: DataFrame) -> DataFrame:
    """Mean scores of accounts by seat utilisation band."""
    occ, cap = F.col("seats_occupied"), F.col("seats_capacity")
    u = occ / cap
    bucket = (
        F.when(occ.isNull() | cap.isNull() | (cap <= 0), "unknown")
        .when(u < 0.25, "under 25%")
        .when(u < 0.5, "25-50%")
        .when(u < 0.75, "50-75%")
        .when(u <= 1.0, "75-100%")
        .otherwise("over 100%")
    )
    return summary.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("accounts"), *_avg_columns())


def score_arr_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of revenue with each catalogue score across
    summary rows where both are present; NULL under two pairs or with a
    constant side."""
    long = summary.select(
        "arr_usd",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric_id"), F.col(value_column(m)).alias("v")) for m in CATALOGUE_IDS])).alias("s"),
    ).select("arr_usd", "s.metric_id", "s.v")
    pairs = long.where(F.col("arr_usd").isNotNull() & F.col("v").isNotNull())
    agg = pairs.groupBy("metric_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("arr_usd", "v").alias("_r"),
        F.var_pop("arr_usd").alias("_vx"),
        F.var_pop("v").alias("_vy"),
    )
    grid = summary.sparkSession.createDataFrame([(m,) for m in CATALOGUE_IDS], "metric_id string")
    joined = grid.join(agg, "metric_id", "left")
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return joined.select(
        "metric_id",
        F.coalesce(F.col("pairs"), F.lit(0).cast("long")).alias("pairs"),
        F.when(ok, F.nanvl(F.col("_r"), F.lit(None).cast("double"))).alias("correlation"),
    )


_SUMMARY = f"({sqltext.account_summary_sql('metrics_amer')})"
_AVGS = ", ".join(f"avg({m + '_value'}) AS {m}_avg" for m in CATALOGUE_IDS)

PORTFOLIO_KPIS_SQL = f"SELECT count(*) AS total_accounts, {_AVGS} FROM {_SUMMARY}"

FACET_OPTIONS_SQL = f"""WITH s AS {_SUMMARY},
v AS (SELECT DISTINCT 'arr_band' AS facet, arr_band AS value FROM s WHERE arr_band IS NOT NULL
      UNION SELECT DISTINCT 'segment', segment FROM s WHERE segment IS NOT NULL
      UNION SELECT DISTINCT 'industry', industry FROM s WHERE industry IS NOT NULL)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position, value FROM v
UNION ALL SELECT * FROM (VALUES ('arr_band', 0, 'All'), ('segment', 0, 'All'), ('industry', 0, 'All'))"""

ACCOUNT_SEARCH_SQL = f"""SELECT * FROM {_SUMMARY}
WHERE regexp_matches(CAST(account_id AS VARCHAR), 'zen|^42000', 'i')
   OR coalesce(regexp_matches(account_name, 'zen|^42000', 'i'), false)
   OR coalesce(regexp_matches(subdomain, 'zen|^42000', 'i'), false)"""

ACCOUNT_SEARCH_LITERAL_SQL = f"""SELECT * FROM {_SUMMARY}
WHERE contains(lower(CAST(account_id AS VARCHAR)), 's.a.')
   OR coalesce(contains(lower(account_name), 's.a.'), false)
   OR coalesce(contains(lower(subdomain), 's.a.'), false)"""

FILTERED_ACCOUNTS_SQL = f"""SELECT * FROM {_SUMMARY}
WHERE arr_band = '$100K-$500K' AND segment = 'Enterprise'"""

ACCOUNT_OPTIONS_SQL = f"""SELECT DISTINCT account_id, 'Account ' || CAST(account_id AS VARCHAR) || ' (' || CAST(brand_count AS VARCHAR) || ' brands)' AS label
FROM ({FILTERED_ACCOUNTS_SQL})"""

KPIS_BY_FACET_SQL = f"""WITH s AS {_SUMMARY}
SELECT 'arr_band' AS facet, arr_band AS value, count(*) AS accounts, {_AVGS} FROM s GROUP BY arr_band
UNION ALL SELECT 'segment', segment, count(*), {_AVGS} FROM s GROUP BY segment
UNION ALL SELECT 'industry', industry, count(*), {_AVGS} FROM s GROUP BY industry"""

KPIS_BY_CRM_REGION_SQL = f"""WITH s AS {_SUMMARY}
SELECT CASE grouping(crm_region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       crm_region, country, count(*) AS accounts, {_AVGS}
FROM s GROUP BY ROLLUP (crm_region, country)"""

REGION_KPI_COMPARISON_SQL = f"""SELECT 'AMER' AS region, count(*) AS total_accounts, {_AVGS} FROM ({sqltext.account_summary_sql('metrics_amer')})
UNION ALL SELECT 'EMEA', count(*), {_AVGS} FROM ({sqltext.account_summary_sql('metrics_emea')})"""

FACET_VALUE_COUNTS_SQL = f"""WITH s AS {_SUMMARY},
f AS (SELECT *, (regexp_matches(CAST(account_id AS VARCHAR), 'zen', 'i') OR coalesce(regexp_matches(account_name, 'zen', 'i'), false)
                 OR coalesce(regexp_matches(subdomain, 'zen', 'i'), false)) AS hit FROM s)
SELECT 'arr_band' AS facet, arr_band AS value, count(*) FILTER (WHERE hit) AS matches FROM f WHERE arr_band IS NOT NULL GROUP BY arr_band
UNION ALL SELECT 'segment', segment, count(*) FILTER (WHERE hit AND arr_band = '$500K+') FROM f WHERE segment IS NOT NULL GROUP BY segment
UNION ALL SELECT 'industry', industry, count(*) FILTER (WHERE hit AND arr_band = '$500K+') FROM f WHERE industry IS NOT NULL GROUP BY industry"""

LOWEST_READINESS_ACCOUNTS_SQL = f"""WITH r AS (SELECT DISTINCT account_id, article_ai_readiness_value AS readiness, brand_count FROM {_SUMMARY}
                WHERE is_live AND article_ai_readiness_value IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY readiness, account_id) AS INTEGER) AS rank, account_id, readiness, brand_count
FROM r ORDER BY readiness, account_id LIMIT 20"""

BRAND_COUNT_DISTRIBUTION_SQL = f"""SELECT brand_count, count(*) AS accounts FROM (SELECT DISTINCT account_id, brand_count FROM {_SUMMARY}) GROUP BY brand_count"""

SEAT_UTILIZATION_VS_SCORES_SQL = f"""SELECT CASE WHEN seats_occupied IS NULL OR seats_capacity IS NULL OR seats_capacity <= 0 THEN 'unknown'
            WHEN seats_occupied / seats_capacity < 0.25 THEN 'under 25%'
            WHEN seats_occupied / seats_capacity < 0.5 THEN '25-50%'
            WHEN seats_occupied / seats_capacity < 0.75 THEN '50-75%'
            WHEN seats_occupied / seats_capacity <= 1.0 THEN '75-100%' ELSE 'over 100%' END AS bucket,
       count(*) AS accounts, {_AVGS}
FROM {_SUMMARY} GROUP BY 1"""

THRESHOLD_ALERTS_SQL = f"""WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}),
latest AS ({sqltext.latest_sql('readings')}),
a AS ({sqltext.account_rollup_sql('latest')})
SELECT account_id, 'article_ai_readiness' AS metric_id, article_ai_readiness_value AS value, article_ai_readiness_trend AS trend FROM a WHERE article_ai_readiness_value < 50
UNION ALL SELECT account_id, 'content_coverage', content_coverage_value, content_coverage_trend FROM a WHERE content_coverage_value < 50
UNION ALL SELECT account_id, 'article_freshness', article_freshness_value, article_freshness_trend FROM a WHERE article_freshness_value < 50"""

SCORE_ARR_CORRELATION_SQL = f"""WITH s AS {_SUMMARY},
p AS (SELECT 'article_ai_readiness' AS metric_id, arr_usd AS x, article_ai_readiness_value AS y FROM s
      UNION ALL SELECT 'content_coverage', arr_usd, content_coverage_value FROM s
      UNION ALL SELECT 'article_freshness', arr_usd, article_freshness_value FROM s),
q AS (SELECT metric_id, count(*) AS pairs, corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY metric_id),
m(metric_id) AS (VALUES ('article_ai_readiness'), ('content_coverage'), ('article_freshness'))
SELECT m.metric_id, coalesce(q.pairs, 0) AS pairs, CASE WHEN q.pairs >= 2 AND q.vx > 0 AND q.vy > 0 THEN q.r END AS correlation
FROM m LEFT JOIN q ON m.metric_id = q.metric_id"""

PORTFOLIO_KPI_TEXT_SQL = f"""SELECT format('{{:,}}', total_accounts) AS total_accounts_text,
       printf('%.1f', article_ai_readiness_avg) || '%' AS article_ai_readiness_text,
       printf('%.1f', content_coverage_avg) || '%' AS content_coverage_text,
       printf('%.1f', article_freshness_avg) || '%' AS article_freshness_text
FROM ({PORTFOLIO_KPIS_SQL})"""

ACCOUNT_PROFILE_SQL = f"""SELECT account_id,
       coalesce(account_name || ' (Account ' || CAST(account_id AS VARCHAR) || ')', 'Account ' || CAST(account_id AS VARCHAR)) AS title,
       subdomain, industry,
       CASE WHEN arr_usd IS NOT NULL THEN '$' || format('{{:,.0f}}', arr_usd) END AS arr_text
FROM {_SUMMARY} WHERE account_id = 4200017 LIMIT 1"""

_DETAIL_ALL = f"""(WITH readings AS ({sqltext.clean_readings_sql('metrics_amer')}),
latest AS ({sqltext.latest_sql('readings')}),
b AS ({sqltext.brand_rollup_sql('latest')}),
cur AS ({sqltext.current_brands_sql()})
SELECT b.*, {sqltext.brand_name_sql('b', 'cur')} AS brand_name FROM b LEFT JOIN cur ON b.brand_id = cur.brand_id)"""

BRAND_RANKING_WITHIN_ACCOUNT_SQL = f"""SELECT account_id, brand_id, brand_name, article_ai_readiness_value AS readiness,
       CAST(rank() OVER (PARTITION BY account_id ORDER BY article_ai_readiness_value DESC) AS INTEGER) AS rank_in_account,
       count(*) OVER (PARTITION BY account_id) AS brands_ranked
FROM {_DETAIL_ALL} d WHERE article_ai_readiness_value IS NOT NULL"""

BRAND_NAME_MAP_SQL = f"""SELECT account_id,
       map_from_entries(coalesce(list(struct_pack(k := brand_id, v := brand_name)) FILTER (WHERE brand_id IS NOT NULL), [])) AS brand_names
FROM {_DETAIL_ALL} d GROUP BY account_id"""
