"""Column expressions shared by the queries (all built-in Spark functions)."""

from kbpulse.functions.columns import (
    brand_display_name,
    format_grouped,
    metric_label,
    nan_to_null,
    percent_text,
    rank_order,
    round_half_even,
    search_predicate,
)

__all__ = [
    "brand_display_name",
    "format_grouped",
    "metric_label",
    "nan_to_null",
    "percent_text",
    "rank_order",
    "round_half_even",
    "search_predicate",
]
