"""Current rows of the two snapshot dimensions.

Customers are current when flagged ``is_latest``; brands are current when dated
at the newest ``snapshot_date`` of the whole table (not each brand's own newest
date). Both filters run on the dimension before it is joined, so unmatched
facts keep their rows. The newest date is an uncorrelated scalar subquery that
Spark evaluates once; on a table partitioned by date it prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbpulse.functions.columns import brand_display_name
from kbpulse.model import CUSTOMER_ATTRIBUTES


def current_customers(account_snapshot: DataFrame) -> DataFrame:
    """Rows flagged as latest (NULL is not true); identical repeats count once,
    differing rows of one account all stay."""
    return account_snapshot.where(F.col("is_latest")).distinct()


def newest_date(df: DataFrame, column: str = "snapshot_date") -> Column:
    """Greatest value of ``column`` in the whole of ``df``, as a scalar column."""
    return df.select(F.max(column)).scalar()


def current_brands(brand_snapshot: DataFrame) -> DataFrame:
    """Brand rows dated at the table-wide newest snapshot date, one per brand."""
    return brand_snapshot.where(F.col("snapshot_date") == newest_date(brand_snapshot)).distinct()


def current_brand_names(brand_snapshot: DataFrame) -> DataFrame:
    """(brand_id, brand_name) of the current brand snapshot."""
    return current_brands(brand_snapshot).select("brand_id", F.col("brand_name").alias("_current_name"))


def with_brand_names(df: DataFrame, brand_snapshot: DataFrame) -> DataFrame:
    """Append ``brand_name``: the current name of ``brand_id``, or 'Brand <id>'
    when the brand is absent from the newest snapshot or its name is NULL.

    The join is on brand id alone and left outer; Spark broadcasts the current
    brands only when their measured size is under the broadcast threshold. If it
    shuffles instead, rows without a brand id are dealt by their other columns,
    as they match nothing and would all meet in one task.
    """
    others = [F.col(c) for c in df.columns if c != "brand_id"]
    spread = F.when(F.col("brand_id").isNull(), F.xxhash64(*others)).otherwise(F.lit(0))
    # Always 0, but not a constant that the optimizer would take out of the join keys.
    names = current_brand_names(brand_snapshot).withColumn("_spread", F.col("brand_id") % 1)
    joined = df.withColumn("_spread", spread).join(names, on=["brand_id", "_spread"], how="left")
    out = joined.withColumn("brand_name", brand_display_name("_current_name", "brand_id"))
    return out.select(*df.columns, "brand_name")


def customer_attributes(customers: DataFrame) -> DataFrame:
    """Key and the fourteen attributes of current customer rows."""
    return customers.select("account_id", *CUSTOMER_ATTRIBUTES)
