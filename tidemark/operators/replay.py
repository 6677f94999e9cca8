"""Replay of daily delta loads, computed in one pass instead of one job per round.

Rounds run at each midnight D of a range. In a round the source holds the rows
visible before D; the round takes those whose cursor is after the checkpoint C (all
of them while C is NULL) and then moves C to the greatest cursor it took.

Because C only grows, C after any round equals the greatest cursor among all rows
visible by then. So each row's fate is decided by the round where it first becomes
visible and by C just before that round: it is taken when that C is NULL, or when its
cursor is strictly greater. A row skipped there is skipped for good.

The running C comes from a per-tenant, per-day aggregate (one row per tenant and day,
bounded by the number of rounds). One join brings it back to the rows; adaptive
execution measures the aggregate when it is built and broadcasts it when small,
without a separate counting pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal

def first_round(visible_at: Column, start: dt.date) -> Column:
    """The first round (midnight) at which a row visible from ``visible_at`` is in the source.

    A row is visible in round D when ``visible_at < D``; a NULL time is visible from
    the first round on.
    """
    start_lit = ntz_literal(dt.datetime.combine(start, dt.time()))
    next_midnight = F.date_add(F.to_date(visible_at), 1).cast("timestamp_ntz")
    return F.when(visible_at.isNull(), start_lit).otherwise(F.greatest(next_midnight, start_lit))


def replay_extracted(
    rows: DataFrame, cursor: str, visible_at: Column, start: dt.date, end: dt.date, keys: tuple[str, ...] = ("tenant",)
) -> DataFrame:
    """``rows`` with boolean column ``_extracted``: whether any round takes the row."""
    end_lit = ntz_literal(dt.datetime.combine(end, dt.time()))
    staged = rows.withColumn("_round", first_round(visible_at, start)).withColumn(
        "_in_range", F.col("_round") <= end_lit
    )
    daily = (
        staged.where(F.col("_in_range"))
        .groupBy(*keys, "_round")
        .agg(F.max(cursor).alias("_day_max"))
    )
    before = Window.partitionBy(*keys).orderBy("_round").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(*keys, "_round", F.max("_day_max").over(before).alias("_c_before"))
    # one row per key and day of the replayed period: the rows themselves need no shuffle
    joined = staged.join(F.broadcast(daily) if keys == ("tenant",) else daily, [*keys, "_round"], "left")
    taken = F.col("_in_range") & (
        F.col("_c_before").isNull() | (F.col(cursor).isNotNull() & (F.col(cursor) > F.col("_c_before")))
    )
    return joined.withColumn("_extracted", taken).drop("_round", "_in_range", "_c_before")
