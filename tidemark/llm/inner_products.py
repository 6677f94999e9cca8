"""Exact search for the vectors with the largest inner products.

Vectors are ordered by descending length and cut into blocks. By Cauchy and Schwarz, an inner
product is at most the product of both lengths, so a query only visits the first blocks: up to
where even a parallel vector could no longer enter its result.

Inside a block, vectors are rotated onto the axes on which a sample varies most (by singular value
decomposition), which changes no inner product. The first axes then hold most of it. What the
others can add is at most the product of the residual lengths, and only pairs whose partial sum
plus that bound reaches the query's result so far are multiplied in full, in whole numbers. The
sample and the starting bounds decide how much is skipped, never what is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import run_folder

#: Vectors in a block, and queries that meet a block in one task, about.
BLOCK = 20_000
#: Numbers in the sample that sets the axes, and in the longest vectors that set first bounds.
SAMPLE_NUMBERS = 250_000
_QUERIES, _STEP = 256, 2048
#: Rounding of rotated vectors, as a share of the product of both lengths; far above what doubles lose.
_SLACK = 1e-9
_LOWEST = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = pc.list_flatten(column).to_numpy()
    return values.reshape(len(column), -1)


def _best(query: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best entries, best first; of equal scores, the smaller id."""
    order = np.lexsort((found, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


class Rotated:
    """Vectors turned onto the axes, and the length of what lies beyond the first quarter of them."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        turned = vectors @ axes
        first = -(-turned.shape[1] // 4)
        self.length = _lengths(vectors)
        self.head, self.tail = turned[:, :first], turned[:, first:]
        self.rest = _lengths(self.tail)


class Block:
    """Vectors in descending length, which queries are held against."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        order = np.lexsort((ids, -_lengths(vectors)))
        self.ids, self.vectors, self.axes = ids[order], vectors[order], axes
        self.turned = Rotated(self.vectors, axes)

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, last: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` vectors of each query, as places of queries, ids and scores.

        ``least`` and ``last`` are the score and the id of a query's ``k``-th best vector so far;
        what comes after it is left out.
        """
        own, other = Rotated(queries, self.axes), self.turned
        least, last = least.copy(), last.copy()
        query, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for a in range(0, len(self.ids), _STEP):
            reach = own.length * other.length[a] * (1 + _SLACK)
            rows = np.flatnonzero(reach >= least)
            if not len(rows):
                break
            enough = least[rows, None] - _SLACK * reach[rows, None]
            part = own.head[rows] @ other.head[a : a + _STEP].T
            likely = part + own.rest[rows, None] * other.rest[a : a + _STEP] >= enough
            some, columns = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
            part = part[np.ix_(some, columns)] + own.tail[rows[some]] @ other.tail[a + columns].T
            row, column = np.nonzero(part >= enough[some])
            row, column = rows[some[row]], a + columns[column]
            exact, id_ = np.einsum("ij,ij->i", queries[row], self.vectors[column]), self.ids[column]
            kept = (ids[row] != id_) & ((exact > least[row]) | ((exact == least[row]) & (id_ <= last[row])))
            query, found, score = np.append(query, row[kept]), np.append(found, id_[kept]), np.append(score, exact[kept])
            kept = _best(query, score, found, k)
            query, found, score = query[kept], found[kept], score[kept]
            full = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
            end = np.searchsorted(query, full, "right") - 1
            least[full], last[full] = score[end], found[end]
        return query, found, score


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "vector", block: int = BLOCK) -> DataFrame:
    """The ``k`` largest inner products of every query with other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` holds whole numbers (arrays of long) whose products fit 64 bits; ``is_query`` picks
    the queries by their columns. Results are exact: largest first, of equal scores the smaller id,
    and all other vectors if there are fewer than ``k``. Rows whose id or vector is NULL or whose
    vector holds a NULL take no part. Of rows with the same id, the greatest vector counts. Shorter
    vectors count as if zeros followed. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "products")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    one = rows.select("vec_id", F.struct(padded.alias("vector"), "asks").alias("row")).groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    one = stored(one.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))), f"{folder}/all")
    count, asking = one.agg(F.count("*"), F.count_if("asks")).first()

    few = max(k + 1, SAMPLE_NUMBERS // size)
    sample = one.orderBy(F.xxhash64("vec_id")).limit(few).select("vector").toArrow()
    axes = np.linalg.svd(_matrix(sample["vector"]).astype(float), full_matrices=True)[2].T if count else np.eye(size)
    longest = one.orderBy(F.desc("length"), "vec_id").limit(few).select("vec_id", "vector").toArrow()
    seeds = Block(longest["vec_id"].to_numpy(), _matrix(longest["vector"]), axes) if count else None

    blocks = max(-(-count // block), min(spark.sparkContext.defaultParallelism, -(-count // 1000)), 1)
    by_length = one.repartitionByRange(blocks, F.desc("length"), "vec_id").select("vec_id", "vector", "length", F.spark_partition_id().alias("block"))
    by_length = stored(by_length, f"{folder}/blocks")
    reach = by_length.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").toPandas()
    greatest, numbers = reach["length"].to_numpy(), reach["block"].to_numpy()

    def visits(batches):
        for batch in batches:
            ids, queries = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            for a in range(0, len(ids), _QUERIES):
                part = slice(a, a + _QUERIES)
                least, last = np.full(len(ids[part]), _LOWEST), np.full(len(ids[part]), _LOWEST)
                query, found, score = seeds.search(ids[part], queries[part], least, last, k)
                full = np.flatnonzero(np.bincount(query, minlength=len(least)) == k)
                end = np.searchsorted(query, full, "right") - 1
                least[full], last[full] = score[end], found[end]
                wanted = [numbers[greatest * n * (1 + _SLACK) >= low] for n, low in zip(_lengths(queries[part]), least)]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, _QUERIES).columns, pa.array(least), pa.array(last), pa.array(wanted, pa.list_(pa.int32()))], ["vec_id", "vector", "least", "last", "blocks"])

    slices = max(1, -(-asking // block))
    queries = one.where("asks").select("vec_id", "vector").mapInArrow(visits, "vec_id long, vector array<long>, least long, last long, blocks array<int>")
    queries = queries.select("vec_id", "vector", "least", "last", F.explode("blocks").alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"))
    items = by_length.select("vec_id", "vector", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))

    def meet(items: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(items) and len(queries):
            own = Block(items["vec_id"].to_numpy(), _matrix(items["vector"]), axes)
            ids, least, last = (queries[c].to_numpy() for c in ("vec_id", "least", "last"))
            asked = _matrix(queries["vector"])
            for a in range(0, len(ids), _QUERIES):
                part = slice(a, a + _QUERIES)
                query, found, score = own.search(ids[part], asked[part], least[part], last[part], k)
                out.append(pa.table([ids[part][query], found, score], ["query_id", "vec_id", "score"]))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    found = items.groupBy("block", "slice").cogroup(queries.groupBy("block", "slice")).applyInArrow(meet, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
