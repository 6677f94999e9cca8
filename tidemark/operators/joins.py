"""Joins that add the columns of one table to another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_join(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add ``right``'s columns to ``left`` where the key columns are equal, pairwise.

    Keys are required. Equal keys match exactly; NULL keys match nothing. The right
    key columns are dropped from the result, so each side's other columns keep their
    names (they must not clash). Spark broadcasts the smaller side by its size in bytes
    and otherwise splits skewed keys.
    """
    if not left_keys or len(left_keys) != len(right_keys):
        raise ValueError("enrichment needs the same number of left and right keys")
    renamed = right.select(
        *[F.col(c).alias(f"_rk{i}") for i, c in enumerate(right_keys)],
        *[F.col(c) for c in right.columns if c not in right_keys],
    )
    cond = None
    for i, k in enumerate(left_keys):
        eq = left[k] == renamed[f"_rk{i}"]
        cond = eq if cond is None else cond & eq
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk{i}" for i in range(len(right_keys))])
