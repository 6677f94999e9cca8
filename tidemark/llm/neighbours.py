"""Nearest neighbours by multi-index hashing over learned binary codes.

A rotation learned on a bounded sample turns every vector into a code of 64 bits, such that
near vectors differ in few of them. The code is cut into eight substrings, each with an index
of its own. Two codes that differ in at most ``r`` bits agree to within ``r / 8`` bits in some
substring, so probing each index that far finds every code within the radius. What is found is
ranked by the exact inner product.

Vectors are dealt into blocks, and every block is searched for all queries, which come in
groups. A query's radius follows from its own best matches: it covers the distances that codes
of vectors as near as those have, all but about one in a thousand. Codes are made around the
vectors' centre, so nearness is turned into an angle seen from there; how far codes stray from
that angle is measured on the true neighbours within the sample.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import run_folder

BITS, SUBSTRINGS = 64, 8
#: Vectors that the rotation is learned on, about; vectors in a block, and queries in a group, on average.
SAMPLE, BLOCK_VECTORS, GROUP_QUERIES = 20_000, 16_000, 1_000
#: Vectors of the sample whose neighbours are searched in full, and the share of those that a radius must cover.
MEASURED, COVERED = 500, 0.999

#: Stands for the distance of a code that no probe has met.
UNMET = 255

_VALUES = np.arange(256, dtype=np.uint8)
_NEAR = np.argsort(np.bitwise_count(_VALUES), kind="stable").astype(np.uint8)
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(_VALUES)))


@dataclass(frozen=True)
class Codes:
    """Centre and projection of the binary codes; the longest vector, which all are extended to.

    ``spread`` is how many standard deviations codes of neighbours may differ by beyond their angle.
    """

    centre: np.ndarray
    projection: np.ndarray
    longest: float
    spread: float = 3.0

    def extend(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors of one length whose cosine orders candidates like the inner product does."""
        size = np.sqrt((x * x).sum(1))
        if query:
            return np.column_stack((x / np.maximum(size, 1e-300)[:, None], np.zeros(len(x))))
        return np.column_stack((x / self.longest, np.sqrt(np.maximum(0, 1 - (size / self.longest) ** 2))))

    def __call__(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of eight bytes for each vector."""
        return np.packbits((self.extend(x, query) - self.centre) @ self.projection > 0, axis=1)

    def expected(self, queries: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits that codes of vectors with these inner products differ in, and their standard deviation.

        The distance of two extended vectors follows from their inner product and is the same
        from any centre; with the query's distance from the centre it gives the angle there.
        """
        apart = np.sqrt(np.maximum(0, 2 - 2 * scores / (self.longest * np.sqrt((queries * queries).sum(1)))))
        away = np.sqrt(((self.extend(queries, query=True) - self.centre) ** 2).sum(1))
        share = 2 * np.arcsin(np.minimum(1, apart / np.maximum(2 * away, 1e-300))) / np.pi
        return BITS * share, np.sqrt(BITS * share * (1 - share) + 1)


def _measured_spread(sample: np.ndarray, codes: Codes, k: int) -> float:
    """The standard deviations that cover the code distances of nearly all true neighbours in the sample."""
    k = min(k, len(sample) - 1)
    if k < 1:
        return codes.spread
    asked = np.unique(np.linspace(0, len(sample) - 1, MEASURED).astype(int))
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    bits, deviation = codes.expected(sample[asked], np.take_along_axis(scores, nearest, 1).min(1))
    words, own = codes(sample).view(np.uint64).ravel(), codes(sample[asked], query=True).view(np.uint64)
    return float(np.quantile((np.bitwise_count(words[nearest] ^ own) - bits[:, None]) / deviation[:, None], COVERED))


def learn_codes(sample: np.ndarray, longest: float, k: int = 20, rounds: int = 30) -> Codes:
    """Principal directions, rotated so that the sample lies close to the corners of a cube.

    The codes' spread is measured on the ``k`` nearest neighbours within the sample.
    """
    draw = np.random.default_rng(5)
    plain = Codes(np.zeros(1), np.zeros((1, 1)), longest)
    x = plain.extend(sample)
    centre = x.mean(0)
    x = x - centre
    _, vectors = np.linalg.eigh(x.T @ x)
    main = vectors[:, ::-1][:, :BITS]
    if main.shape[1] < BITS:  # more bits than dimensions: further directions are random
        main = np.column_stack((main, np.linalg.qr(draw.standard_normal((x.shape[1], x.shape[1])))[0][:, : BITS - main.shape[1]]))
    if main.shape[1] < BITS:
        main = np.column_stack((main, draw.standard_normal((x.shape[1], BITS - main.shape[1]))))
    rotation = np.linalg.qr(draw.standard_normal((BITS, BITS)))[0]
    turned = x @ main
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
        rotation = (left @ right).T
    codes = Codes(centre, main @ rotation, longest)
    return replace(codes, spread=_measured_spread(sample, codes, k))


class MultiIndex:
    """A block of vectors with one index for each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.codes = ids[order], vectors[order], codes
        self.bytes = codes(self.vectors)
        self.words = self.bytes.view(np.uint64).ravel()
        self.order = [np.argsort(column, kind="stable") for column in self.bytes.T]
        self.starts = [np.searchsorted(column[o], np.arange(257)) for column, o in zip(self.bytes.T, self.order)]

    def probe(self, code: np.ndarray, apart: range, away: np.ndarray) -> None:
        """Note in ``away`` how far codes are that differ from ``code`` in a substring by so many bits as ``apart`` lists."""
        probes = _NEAR[_WITHIN[apart.start - 1] if apart.start else 0 : _WITHIN[apart.stop - 1]]
        met = np.zeros(len(self.ids), bool)
        for value, order, starts in zip(code, self.order, self.starts):
            near = probes ^ value
            first, size = starts[near], starts[near.astype(np.int64) + 1] - starts[near]
            met[order[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)]] = True
        new = np.flatnonzero(met & (away == UNMET))
        away[new] = np.bitwise_count(self.words[new] ^ code.view(np.uint64)[0])

    def search(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` nearest vectors found, nearest first, and their inner products; the query's own row is left out.

        The radius grows until it covers what the best matches ask for. Each step probes only
        values that the steps before left out, and scores only vectors that they did not reach.
        """
        away = np.full(len(self.ids), UNMET, np.uint8)
        best, score = np.zeros(0, np.int64), np.zeros(0)
        covered, probed, radius = 0, 0, SUBSTRINGS
        while True:
            deepest = min(radius // SUBSTRINGS, 8) + 1
            if deepest > probed:
                self.probe(code, range(probed, deepest), away)
            found = np.flatnonzero((away >= covered) & (away <= radius))
            found = found[self.ids[found] != query_id]
            best, score = np.concatenate((best, found)), np.concatenate((score, self.vectors.take(found, axis=0) @ query))
            if len(best) > k:  # all that tie with the last place stay until ids decide
                kept = score >= np.partition(score, len(score) - k)[len(score) - k]
                best, score = best[kept], score[kept]
            order = np.lexsort((self.ids[best], -score))[:k]
            best, score = best[order], score[order]
            needed = BITS
            if len(best) == k:
                bits, deviation = self.codes.expected(query[None], score[-1:])
                needed = min(BITS, int(np.ceil(bits[0] + self.codes.spread * deviation[0])))
            if needed <= radius:
                break
            covered, probed, radius = radius + 1, deepest, min(needed, radius + SUBSTRINGS)
        return self.ids[best], score


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query row, by largest inner product.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the inner product in double precision); equal scores go by the
    smaller id. A query with fewer candidates gets all of them.

    Vectors that are NULL, zero, hold NULL or non-finite components, or differ from the usual
    number of dimensions take no part, nor do rows with a NULL id. Of rows that repeat an id, the
    smallest vector counts. Other columns are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), x.alias("vector")).where(F.col("vec_id").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("query", is_query)
    rows = stored(rows, f"{run_folder(spark, 'neighbours')}/vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    sizes = rows.groupBy(F.size("vector").alias("dimensions")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max(length).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "dimensions").first()
    result = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual.dimensions)
    share = int(1_000_000 * min(1.0, SAMPLE / usual.n))
    sample = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < share).orderBy("vec_id").select("vector").toPandas()["vector"]
    codes = learn_codes(np.stack(sample) if len(sample) else np.eye(usual.dimensions), usual.longest, k)

    blocks, groups = -(-usual.n // BLOCK_VECTORS), max(1, -(-usual.queries // GROUP_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = rows.select("vec_id", "vector", F.lit(False).alias("query"), dealt(blocks).alias("block"), every(groups).alias("group"))
    asked = rows.where("query").select("vec_id", "vector", F.lit(True).alias("query"), every(blocks).alias("block"), dealt(groups).alias("group"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        held, queries = cell[~cell["query"]], cell[cell["query"]]
        if not len(held) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index, asked = MultiIndex(held["vec_id"].to_numpy(), np.stack(held["vector"]), codes), np.stack(queries["vector"])
        found = [index.search(i, q, c, k) for i, q, c in zip(queries["vec_id"], asked, codes(asked, query=True))]
        return pd.DataFrame(
            {
                "query_id": np.repeat(queries["vec_id"].to_numpy(), [len(ids) for ids, _ in found]),
                "vec_id": np.concatenate([ids for ids, _ in found]),
                "score": np.concatenate([score for _, score in found]),
            }
        )

    cells = base.unionByName(asked).repartition(blocks * groups, "block", "group")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = cells.groupBy("block", "group").applyInPandas(search, result).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
