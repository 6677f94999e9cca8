"""Keep the latest row per key.

The rule is an aggregation, not a window: each key's rows fold into the greatest
``struct(order..., payload...)``. Spark combines partial results before the shuffle,
so a key holding a large share of all rows costs one partial row per task instead of
a single task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared in sequence, NULL lowest).

    Rows that tie in every ``order`` column must be copies; identical rows count once.
    The output has ``keys`` followed by ``columns`` (default: every other column).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    rank = []
    for i, c in enumerate(order):
        rank += [F.col(c).isNotNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    payload = [F.col(c).alias(f"_p_{c}") for c in columns]
    best = df.groupBy(*keys).agg(F.max(F.struct(*rank, *payload)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in columns])
