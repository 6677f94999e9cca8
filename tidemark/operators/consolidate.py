"""Consolidation: the tenants' landing tables as one deduplicated table.

UUID columns become 16-byte binary and the tenant column is dropped. With two or
more tenants the union is distinct (a row repeated within a tenant, or identical
under two tenants, appears once; rows that differ anywhere all stay). With one
tenant there is no union and its rows pass through unchanged, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import uuid_to_binary


def binary_uuids(df: DataFrame, uuid_columns: Sequence[str]) -> DataFrame:
    return df.select(*[uuid_to_binary(c).alias(c) if c in uuid_columns else F.col(c) for c in df.columns])


def union_tenants(frames: Sequence[DataFrame], uuid_columns: Sequence[str]) -> DataFrame:
    """Distinct union of per-tenant frames (no dedup for a single frame)."""
    if not frames:
        raise ValueError("nothing to consolidate")
    converted = [binary_uuids(f.drop("tenant"), uuid_columns) for f in frames]
    first = {f.name: f.dataType for f in converted[0].schema.fields}
    for other in converted[1:]:
        if {f.name: f.dataType for f in other.schema.fields} != first:
            raise ValueError("tenants' landing tables differ in columns or types; convert them to landing types first")
    result = converted[0]
    for f in converted[1:]:
        result = result.unionByName(f)
    return result.distinct() if len(frames) > 1 else result


def consolidate(landing: DataFrame, tenants: Sequence[str], uuid_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Consolidate a tenant-partitioned landing dataset in one scan.

    Equivalent to ``union_tenants`` over each listed tenant's landing table, with
    the tenant filter pruning partitions instead of reading tables one by one.
    """
    tenants = list(dict.fromkeys(tenants))
    if not tenants:
        raise ValueError("empty consolidation list")
    rows = binary_uuids(landing.where(F.col("tenant").isin(tenants)).select(*columns), uuid_columns)
    return rows.distinct() if len(tenants) > 1 else rows


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, in no particular order (a spot check)."""
    return df.limit(n)
