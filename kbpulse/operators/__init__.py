"""Reusable DataFrame operators the queries are composed of."""

from kbpulse.operators.readings import (
    clean_readings,
    daily_close,
    latest_per_series,
    readings_as_of,
    top_per_group,
    trailing_window,
)
from kbpulse.operators.rollups import account_rollup, attach_customers, brand_rollup
from kbpulse.operators.snapshots import (
    current_brand_names,
    current_brands,
    current_customers,
    newest_date,
    with_brand_names,
)

__all__ = [
    "account_rollup",
    "attach_customers",
    "brand_rollup",
    "clean_readings",
    "current_brand_names",
    "current_brands",
    "current_customers",
    "daily_close",
    "latest_per_series",
    "newest_date",
    "readings_as_of",
    "top_per_group",
    "trailing_window",
    "with_brand_names",
]
