"""Table scans with declared schemas and region routing.

Tables are Parquet datasets named ``<name>.parquet`` (a file or a folder of
files) under one data folder. Every scan checks the declared columns and types
against the files before any work runs, then projects exactly the declared
columns, so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kbpulse.model import (
    ACCOUNT_SNAPSHOT_SCHEMA,
    BRAND_SNAPSHOT_SCHEMA,
    METRICS_SCHEMA,
    REGION_TABLES,
)


class SchemaMismatch(ValueError):
    """The files lack a declared column or hold it with another type."""


class UnknownRegion(ValueError):
    """A data region outside the configured ones."""


def region_table(region: str, tables: dict[str, str] = REGION_TABLES) -> str:
    """Name of the metric table of a data region, matched exactly."""
    if region not in tables:
        known = ", ".join(sorted(tables))
        raise UnknownRegion(f"unknown region {region!r}; known regions: {known}")
    return tables[region]


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path``, fail if it does not carry ``schema``, and
    return exactly the declared columns in declared order."""
    df = spark.read.parquet(path)
    check_schema(df, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


class Tables:
    """The inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, region_tables: dict[str, str] = REGION_TABLES):
        self.spark = spark
        self.data_dir = data_dir
        self.region_tables = dict(region_tables)

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def metrics_table(self, name: str) -> DataFrame:
        return read_checked(self.spark, self.path(name), METRICS_SCHEMA)

    def metrics(self, region: str = "AMER") -> DataFrame:
        """Raw metric history of a data region, values as stored (NaN kept)."""
        return self.metrics_table(region_table(region, self.region_tables))

    def account_snapshot(self) -> DataFrame:
        return read_checked(self.spark, self.path("account_snapshot"), ACCOUNT_SNAPSHOT_SCHEMA)

    def brand_snapshot(self) -> DataFrame:
        return read_checked(self.spark, self.path("brand_snapshot"), BRAND_SNAPSHOT_SCHEMA)
