"""Find undeclared keys: which columns identify a row, and which refer to another table's rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: Relative error of the estimates that rule out column sets, and how far below the row count they must lie.
ESTIMATE_ERROR, ESTIMATE_MARGIN = 0.02, 0.2
#: Types whose columns may refer to one another.
REFERENCE_TYPES = ("string", "int", "bigint")


def _hashes(columns: Sequence[str]) -> list[Column]:
    """A 128-bit hash of several columns in which NULL counts as a value."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def _once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the distinct rows, without moving the others."""
    h1, h2 = _hashes(rows.columns)
    return rows.select(*columns, h1.alias("_h1"), h2.alias("_h2")).dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")


def _unique_sets(rows: DataFrame, within: str, sets: Sequence[tuple[str, ...]], count: int) -> set[tuple[str, ...]]:
    """Those column sets in which no two rows of one group agree."""
    likely = []
    for start in range(0, len(sets), 200):
        some = sets[start : start + 200]
        estimates = rows.agg(*[F.approx_count_distinct(F.xxhash64(within, *s), ESTIMATE_ERROR).alias(str(k)) for k, s in enumerate(some)]).first()
        likely += [s for s, n in zip(some, estimates) if n >= (1 - ESTIMATE_MARGIN) * count]
    if not likely:
        return set()
    values = F.array(*[F.struct(F.lit(k).alias("set"), *[h.alias(n) for h, n in zip(_hashes([within, *s]), ("h1", "h2"))]) for k, s in enumerate(likely)])
    repeated = rows.select(F.inline(values)).groupBy("set", "h1", "h2").count().where("count > 1").select("set").distinct().collect()
    return set(likely) - {likely[r["set"]] for r in repeated}


def minimal_keys(rows: DataFrame, within: str, ignore: Collection[str] = (), largest: int | None = None) -> list[tuple[str, ...]]:
    """The smallest column sets that identify a row among those with the same ``within``.

    Sets grow one column at a time. A set is only looked at while no part of it is a key, so
    each result is minimal. Equal rows count once; columns that hold a NULL are never part of a
    key. ``largest`` limits the size of the sets (default: none).
    """
    names = sorted(c for c in rows.columns if c != within and c not in ignore)
    nulls = rows.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in names]).first()
    names = [c for c in names if nulls[c] == 0]
    if not nulls["_rows"] or not names:
        return []
    shared_dir(rows.sparkSession)
    narrow = _once(rows, [within, *names]).checkpoint()
    count, found, open_ = narrow.count(), [], [()]
    for size in range(1, (largest or len(names)) + 1):
        known = set(open_)
        sets = [s for s in combinations(names, size) if all(part in known for part in combinations(s, size - 1))]
        if not sets:
            break
        keys = _unique_sets(narrow, within, sets, count)
        found += sorted(keys)
        open_ = [s for s in sets if s not in keys]
    return found


def references(tables: Mapping[str, DataFrame], current: Mapping[str, DataFrame], within: str, percent: int = 90) -> DataFrame:
    """Columns whose values occur in an identifying column of another table, for the same ``within``.

    ``current`` replaces tables that hold several versions of a row where these are referred to.
    Values of all columns are counted in one grouping by value. Returned are the pairs of which
    at least ``percent`` percent of the referring rows with a value find it: ``table_name``,
    ``column_name``, ``referenced_table``, ``referenced_column``, ``checked_rows`` and
    ``dangling_rows``.
    """
    cells = []
    for name, rows in tables.items():
        kinds = {c: t for c, t in rows.dtypes if t in REFERENCE_TYPES and c != within}
        target = current.get(name, rows)
        identifying = {k[0] for k in minimal_keys(target, within, ignore=set(target.columns) - set(kinds), largest=1)}

        def values(frame: DataFrame, columns: Sequence[str], refers: bool) -> DataFrame:
            cell = [F.struct(F.lit(kinds[c]).alias("kind"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
            found = frame.select(F.col(within).alias("_within"), F.inline(F.array(*cell))).where("value IS NOT NULL")
            return found.groupBy("_within", "kind", "value", "column_name").agg(F.count("*").alias("n")).withColumns({"table_name": F.lit(name), "refers": F.lit(refers)})

        if kinds:
            cells.append(values(rows, list(kinds), True))
        if identifying:
            cells.append(values(target, sorted(identifying), False))
    every = cells[0]
    for more in cells[1:]:
        every = every.unionByName(more)
    column = F.struct("table_name", "column_name")
    # a value's lists hold each column once at most, however many rows have the value
    by_value = every.groupBy("_within", "kind", "value").agg(
        F.collect_list(F.when(F.col("refers"), F.struct(column.alias("column"), "n"))).alias("from"), F.collect_list(F.when(~F.col("refers"), column)).alias("to")
    ).select("from", "to")
    cells_of = by_value.select(F.explode("from").alias("from"), "to").select("from.column", "from.n", "to")
    checked = cells_of.groupBy("column").agg(F.sum("n").alias("checked_rows"))
    met = cells_of.select("column", "n", F.explode("to").alias("target")).where(F.col("column.table_name") != F.col("target.table_name")).groupBy("column", "target").agg(F.sum("n").alias("met"))
    return met.join(checked, "column").where(100 * F.col("met") >= percent * F.col("checked_rows")).select(
        "column.table_name", "column.column_name", F.col("target.table_name").alias("referenced_table"), F.col("target.column_name").alias("referenced_column"),
        "checked_rows", (F.col("checked_rows") - F.col("met")).alias("dangling_rows"),
    )
