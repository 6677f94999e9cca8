"""Readers for source tables: Parquet folders, catalog tables and JDBC sources."""

from tidemark.sources.tables import (
    FACILITY_SCHEMA,
    MEASUREMENT_SCHEMA,
    PHYSICIAN_SCHEMA,
    STATUS_SCHEMA,
    read_checked,
    read_source,
    scan_jdbc,
    scan_table,
)

__all__ = [
    "FACILITY_SCHEMA",
    "MEASUREMENT_SCHEMA",
    "PHYSICIAN_SCHEMA",
    "STATUS_SCHEMA",
    "read_checked",
    "read_source",
    "scan_jdbc",
    "scan_table",
]
