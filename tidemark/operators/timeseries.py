"""Ordered computations per entity that survive a hot entity.

A window partitioned by patient sends all of a patient's rows to one task; when one
patient holds a large share of all rows, that task holds it all. These operators
partition by (entity, time bucket) instead and carry state across buckets through
small per-bucket aggregates, so no task holds more than one bucket of one entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_micros


def _bucket(ts: str, unit: str):
    """The time bucket of a zone-less timestamp: its date, or its hour as a count of hours."""
    if unit == "day":
        return F.to_date(F.col(ts))
    if unit == "hour":
        return F.floor(ntz_micros(ts) / F.lit(3_600_000_000))
    raise ValueError(f"unknown bucket unit {unit}")


def previous_in_order(
    rows: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, unit: str = "day"
) -> DataFrame:
    """Add ``_prev_ts`` and ``_prev_<tiebreak>``: the row just before each row in (ts, tiebreak) order.

    The first row of each key gets NULLs. Rows must have a non-NULL ``ts``; exact
    copies count once. Rows are hash-partitioned once by (keys, time bucket) and sorted
    once: copies then lie side by side, and the join that brings the last row of the
    bucket before needs no other order.
    """
    keys = list(keys)
    b = rows.withColumn("_bucket", _bucket(ts, unit)).repartition(*keys, "_bucket")
    last = b.groupBy(*keys, "_bucket").agg(F.max(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))).alias("_last"))
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(over_buckets).alias("_carry"))
    ordered = [ts, tiebreak, *[c for c in rows.columns if c not in (*keys, ts, tiebreak)]]
    within = Window.partitionBy(*keys, "_bucket").orderBy(*ordered)
    before = b.select("*", *[F.lag(c).over(within).alias(f"_before{k}") for k, c in enumerate(ordered)])
    is_copy = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_before{k}")) for k, c in enumerate(ordered)])
    joined = before.where(~is_copy).join(carry, [*keys, "_bucket"], "left")
    return joined.select(
        *rows.columns,
        F.coalesce("_before0", "_carry.t").alias("_prev_ts"),
        F.when(F.col("_before0").isNotNull(), F.col("_before1")).otherwise(F.col("_carry.k")).alias(f"_prev_{tiebreak}"),
    )


def sessions(
    rows: DataFrame, keys: Sequence[str], ts: str, count_col: str, gap_seconds: int, unit: str = "day"
) -> DataFrame:
    """Group rows into sessions split by gaps of more than ``gap_seconds``.

    Output: keys, session_start, session_end and ``measurements`` (count of rows).
    Rows must have a non-NULL ``ts``; exact copies count once; equal times share a
    session. One pass over the rows: they are hash-partitioned once by (keys, time
    bucket), deduplicated and split into partial sessions inside each bucket; whether
    a bucket's first partial session continues the previous bucket's last one is then
    decided on the small table of partial sessions.
    """
    keys = list(keys)
    gap_limit = F.lit(gap_seconds * 1_000_000)
    b = rows.withColumn("_bucket", _bucket(ts, unit)).repartition(*keys, "_bucket").distinct()
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts, count_col)
    prev = F.lag(ts).over(within)
    local_start = F.when(prev.isNull() | ((ntz_micros(ts) - ntz_micros(prev)) > gap_limit), F.col(ts))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = b.withColumn("_start", local_start).withColumn("_local", F.max("_start").over(running))
    partial = marked.groupBy(*keys, "_bucket", "_local").agg(F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*keys).orderBy("_bucket", "_local")
    prev_end = F.lag("_end").over(order)
    first_in_bucket = F.lag("_bucket").over(order).isNull() | (F.lag("_bucket").over(order) != F.col("_bucket"))
    continues = first_in_bucket & prev_end.isNotNull() & ((ntz_micros("_local") - ntz_micros(prev_end)) <= gap_limit)
    flagged = partial.withColumn("_new", ~F.coalesce(continues, F.lit(False)))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = flagged.withColumn("_session", F.max(F.when(F.col("_new"), F.col("_local"))).over(upto))
    return keyed.groupBy(*keys, F.col("_session").alias("session_start")).agg(
        F.max("_end").alias("session_end"), F.sum("_n").cast("long").alias("measurements")
    )


def rolling_daily(
    rows: DataFrame, keys: Sequence[str], day: str, value: str, days: int
) -> DataFrame:
    """Per key and day with rows: count and mean of ``value`` over that day and the ``days - 1`` before.

    ``day`` is a date column. Rows are first folded to one row per key and day, so the
    window runs over days, not over rows, and a hot key costs at most one row per day.
    """
    keys = list(keys)
    daily = rows.groupBy(*keys, F.col(day).alias("day")).agg(
        F.count(value).alias("_n"), F.sum(value).alias("_s")
    )
    w = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    mean = F.sum("_s").over(w).cast("double") / F.sum("_n").over(w)
    return daily.select(*keys, "day", F.sum("_n").over(w).alias("n"), mean.alias("mean"))


def trailing_baseline(
    rows: DataFrame, keys: Sequence[str], ts: str, value: str, days: int
) -> DataFrame:
    """Per key and day: count, mean and sample standard deviation of ``value`` over the previous ``days`` days.

    The current day is excluded, so each day is judged only against the past.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    daily = rows.groupBy(*keys, F.to_date(ts).alias("day")).agg(
        F.count(value).alias("_n"), F.sum(v).alias("_s"), F.sum(v * v).alias("_ss")
    )
    w = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    n, s, ss = F.sum("_n").over(w), F.sum("_s").over(w), F.sum("_ss").over(w)
    var = (ss - s * s / n) / (n - 1)
    return daily.select(
        *keys,
        "day",
        F.coalesce(n, F.lit(0)).alias("baseline_n"),
        (s / n).alias("baseline_mean"),
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("baseline_std"),
    )
