"""Upserts by key.

Parquet files cannot be updated in place, so a merge computes the table's next
state as ``target rows whose key is not in the batch`` plus ``the batch's latest
row per key``, and the caller writes it as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the rows' evaluation when a merge key is NULL."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.where(F.when(any_null, F.raise_error(F.lit(f"NULL merge key in {list(keys)}"))).otherwise(F.lit(True)))


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str], null_keys: bool = False
) -> DataFrame:
    """Replace or insert each batch key's latest row; other target rows stay.

    Nothing is deleted. Repeated batch rows count once. NULL keys are rejected
    unless ``null_keys`` says NULL is a key value of its own (as for result tables
    grouped by a nullable column); then NULL matches NULL.
    """
    checked = batch if null_keys else reject_null_keys(batch, keys)
    latest = latest_per_key(checked, keys, order, target.columns)
    if null_keys:
        k = latest.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
        cond = None
        for c in keys:
            eq = target[c].eqNullSafe(k[f"_k_{c}"])
            cond = eq if cond is None else cond & eq
        kept = target.join(k, cond, "left_anti")
    else:
        kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def replace_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the target rows whose key occurs in ``rows`` (keys unique there), insert the rest.

    Keys compare null-safely: NULL is a key value of its own.
    """
    k = rows.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
    cond = None
    for c in keys:
        eq = target[c].eqNullSafe(k[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    return target.join(k, cond, "left_anti").unionByName(rows.select(*target.columns))


def merge_with_actions(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``upsert`` plus column ``action``: updated, inserted or kept per key.

    Target and batch are tagged and folded in one aggregation; a batch row always
    outranks the target row of its key.
    """
    cols = [c for c in target.columns]
    tagged = target.select(*cols, F.lit(0).alias("_from_batch")).unionByName(
        reject_null_keys(batch, keys).select(*cols, F.lit(1).alias("_from_batch"))
    )
    rank = [F.col("_from_batch").alias("_b")]
    for i, c in enumerate(order):
        rank += [F.col(c).isNotNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    others = [c for c in cols if c not in keys]
    folded = tagged.groupBy(*keys).agg(
        F.max(F.struct(*rank, *[F.col(c).alias(f"_p_{c}") for c in others])).alias("_best"),
        F.min("_from_batch").alias("_min_b"),
        F.max("_from_batch").alias("_max_b"),
    )
    action = (
        F.when((F.col("_min_b") == 0) & (F.col("_max_b") == 1), "updated")
        .when(F.col("_min_b") == 1, "inserted")
        .otherwise("kept")
    )
    return folded.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in others], action.alias("action")).select(
        *cols, "action"
    )
