"""Scans of the three inputs, schema checks, region routing and ingest jobs."""

from kbpulse.sources.tables import SchemaMismatch, Tables, read_checked, region_table

__all__ = ["SchemaMismatch", "Tables", "read_checked", "region_table"]
