"""The enrichment job: two sources, a join, a column mapping, one write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.operators.conform import apply_mapping
from tidemark.operators.joins import enrich_join
from tidemark.plans.store import write_table


def enriched(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    mappings: Sequence[tuple[str, str, str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join, then keep only the mapped columns (one lazy plan; pruning reaches both scans)."""
    return apply_mapping(enrich_join(left, right, left_keys, right_keys, how), mappings)


def run_enrichment(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    mappings: Sequence[tuple[str, str, str, str]],
    target_path: str,
    how: str = "inner",
) -> DataFrame:
    """Write the enriched rows to ``target_path`` and return them as read back from storage.

    Success is reported only after the write has committed.
    """
    write_table(enriched(left, right, left_keys, right_keys, mappings, how), target_path)
    return left.sparkSession.read.parquet(target_path)
