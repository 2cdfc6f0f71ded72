"""Column expressions: NaN handling, ranking order, rounding, formatting, search.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kbpulse.model import METRIC_CATALOGUE


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; Spark sorts NaN above every number, so scores are
    normalised before ranking or averaging."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def rank_order(time_col: str = "created_at") -> list[Column]:
    """Order that picks the newest reading: latest time first, then the greater
    value, then the greater trend; NULL ranks lowest (NaN must already be NULL)."""
    return [
        F.col(time_col).desc_nulls_last(),
        F.col("value_amount").desc_nulls_last(),
        F.col("trend_change_amount").desc_nulls_last(),
    ]


def rank_struct(time_col: str = "created_at") -> Column:
    """The same order as one comparable struct (NULL fields compare lowest),
    for aggregations that keep the greatest reading."""
    return F.struct(
        F.col(time_col).alias("created_at"),
        F.col("value_amount").alias("value_amount"),
        F.col("trend_change_amount").alias("trend_change_amount"),
    )


def round_half_even(col: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals: nearest integer to the double x*10^d, exact
    ties to even, divided by 10^d. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def format_grouped(col: str | Column, digits: int = 0) -> Column:
    """Decimal text with commas between digit groups, rounded half-even on the
    exact binary value ('1,234,567', '1,234.5')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, digits)


def percent_text(col: str | Column) -> Column:
    """One-decimal percentage text such as '70.1%'; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.regexp_replace(F.format_number(c, 1), ",", ""), F.lit("%"))


def brand_display_name(name: str | Column = "brand_name", brand_id: str | Column = "brand_id") -> Column:
    """The stored brand name, or 'Brand <id>' when it is missing."""
    n = F.col(name) if isinstance(name, str) else name
    b = F.col(brand_id) if isinstance(brand_id, str) else brand_id
    return F.coalesce(n, F.concat(F.lit("Brand "), b.cast("string")))


def metric_label(col: str | Column = "metric_id") -> Column:
    """Display label of a catalogue metric id, NULL for other ids."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for k, v in METRIC_CATALOGUE.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def java_literal_pattern(text: str) -> str:
    """Quote ``text`` so that a Java regular expression matches it literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def search_predicate(term: str | None, columns=("account_id", "account_name", "subdomain"), literal: bool = False) -> Column:
    """Unanchored, Unicode case-insensitive match of ``term`` in any of
    ``columns`` (cast to text). NULL never matches; an empty term keeps all rows.
    With ``literal`` no character of the term is special."""
    if term is None or term == "":
        return F.lit(True)
    pattern = java_literal_pattern(term) if literal else term
    pattern = "(?iu)" + pattern
    cond = None
    for c in columns:
        m = F.coalesce(F.col(c).cast("string").rlike(pattern), F.lit(False))
        cond = m if cond is None else (cond | m)
    return cond


def facet_predicate(column: str, choice: str | None, all_value: str = "All") -> Column:
    """Exact match on a facet, or no filter for the 'All' sentinel or None."""
    if choice is None or choice == all_value:
        return F.lit(True)
    return F.coalesce(F.col(column) == F.lit(choice), F.lit(False))
