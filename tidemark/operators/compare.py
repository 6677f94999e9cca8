"""Compare two copies of a table without moving the rows on which they agree.

Each side sums its rows' hashes per range of keys, inside its own tasks first. Only rows of ranges
whose sums differ are brought together, so the cost follows the differences, not the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: Differing ranges that are sent to all tasks; beyond, so much differs that rows are moved by range.
BROADCAST_RANGES = 1_000_000
RANGE = 1000


def key_range(key: str) -> Column:
    """The range of a key: 1000 neighbouring whole numbers, also as text; other keys go by hash."""
    number = F.col(key).cast("string").try_cast("long")
    return F.coalesce(F.floor(number / RANGE), F.xxhash64(key) % RANGE * RANGE)


def _digest(columns: Sequence[str], seed: int) -> Column:
    """A hash of all columns in which NULL counts as a value of its own."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def differing_ranges(left: DataFrame, right: DataFrame, ranges: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables that lie in ranges on which they differ; columns are matched by name.

    A range is a combination of values of ``ranges``. Row order does not matter, repeats do.
    """
    columns = left.columns
    names = [f"_range{k}" for k in range(len(ranges))]
    keyed = [side.select(*columns, *[r.alias(n) for r, n in zip(ranges, names)]) for side in (left, right)]

    def sums(side: DataFrame, sign: int) -> DataFrame:
        h = _digest(columns, 1)
        parts = [h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32), F.lit(1).cast("long")]
        return side.groupBy(*names).agg(*[(F.sum(x) * sign).alias(f"_s{k}") for k, x in enumerate(parts)])

    both = sums(keyed[0], 1).unionByName(sums(keyed[1], -1)).groupBy(*names).agg(*[F.sum(f"_s{k}").alias(f"_s{k}") for k in range(3)])
    shared_dir(both.sparkSession)
    differ = both.where("_s0 != 0 OR _s1 != 0 OR _s2 != 0").select(*names).checkpoint()
    few = differ.count() <= BROADCAST_RANGES
    wanted = differ.select(*[F.col(n).alias(f"{n}_") for n in names])
    match = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    return tuple(side.join(F.broadcast(wanted) if few else wanted, match, "left_semi").select(*columns) for side in keyed)


def rows_beyond(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows of ``left`` that ``right`` lacks; columns are matched by name.

    A row held n times on the left and m times on the right comes n - m times. Of the right
    table, only 128-bit digests and their counts are moved.
    """
    columns = left.columns
    digests = [_digest(columns, 1).alias("_h1"), _digest(columns, 2).alias("_h2")]
    held = right.select(*digests).groupBy("_h1", "_h2").agg(F.count("*").alias("_held"))
    copy = F.row_number().over(Window.partitionBy("_h1", "_h2").orderBy(F.lit(1)))
    numbered = left.select(*columns, *digests).withColumn("_copy", copy)
    return numbered.join(held, ["_h1", "_h2"], "left").where(F.col("_copy") > F.coalesce("_held", F.lit(0))).select(*columns)


def compare_tables(source: DataFrame, landing: DataFrame, keys: Sequence[str], ranges: Sequence[Column]) -> DataFrame:
    """One row per key on which the tables differ, with ``difference``, ``source_rows`` and ``landing_rows``.

    ``missing``: only the source has the key; ``deleted``: only the landing table has it;
    ``changed``: some row is not on both sides; ``repeated``: only the numbers of rows differ.
    All columns count, and NULL equals NULL.
    """
    mine, theirs = differing_ranges(source, landing, ranges)
    tag = lambda side, a, b: side.select(*keys, _digest(source.columns, 1).alias("_h1"), _digest(source.columns, 2).alias("_h2"), F.lit(a).alias("_a"), F.lit(b).alias("_b"))
    rows = tag(mine, 1, 0).unionByName(tag(theirs, 0, 1)).groupBy(*keys, "_h1", "_h2").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    found = rows.groupBy(*keys).agg(
        F.sum("_a").alias("source_rows"), F.sum("_b").alias("landing_rows"), F.bool_or((F.col("_a") == 0) | (F.col("_b") == 0)).alias("_changed"), F.bool_or(F.col("_a") != F.col("_b")).alias("_differs")
    )
    difference = F.when(F.col("landing_rows") == 0, "missing").when(F.col("source_rows") == 0, "deleted").when(F.col("_changed"), "changed").otherwise("repeated")
    return found.where("_differs").select(*keys, difference.alias("difference"), "source_rows", "landing_rows")
