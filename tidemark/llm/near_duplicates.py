"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared as sets of word shingles. Equal sets are folded to one
representative first, so groups of copies cost one row. Representatives that share a
band of their MinHash signature become candidates. A candidate pair's signatures are
compared batch by batch, and the pair is dropped as soon as the posterior chance that it
reaches the threshold falls below the chosen miss probability. Survivors are confirmed on
their full shingle sets.

A band's bucket is never expanded into all of its pairs. Every member is first compared
with one hub, which joins large groups at once. Only members that are still apart from
their bucket's largest component are then compared with the rest of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import discard, stored
from tidemark.llm.words import RangeHash, mix, pieces, words
from tidemark.operators.components import connected_components
from tidemark.session import run_folder

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
HASHES, BAND_ROWS, BATCH = 128, 4, 32
MISS_PROBABILITY = 1e-5
#: Documents of each kind in one cell of a large bucket.
CELL_ROWS = 512

_draw = np.random.default_rng(7_919)
_FACTORS = _draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and where each text's begin (one more at the end)."""
    found = words(data, offsets, lower=True)
    count = np.diff(found.first)
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate(([0], np.cumsum(shingles)))
    start = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], shingles)
    end = start + np.repeat(np.minimum(count, size), shingles)
    hashes = RangeHash(found.codes)(start, end)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return (np.concatenate(sets) if sets else hashes), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row per non-empty set."""
    starts = first[:-1][np.diff(first) > 0]
    low, out = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((len(starts), HASHES), np.uint32)
    if len(starts):
        for i in range(HASHES):
            out[:, i] = np.minimum.reduceat((low ^ _MASKS[i]) * _FACTORS[i], starts)
    return out


def _sketch(id_column: str, text_column: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in pieces(batch, text_column):
                hashes, first = shingle_sets(data, offsets, size)
                count = np.diff(first)
                full = np.flatnonzero(count)
                sums = np.zeros((2, len(count)), np.uint64)
                signed: list[bytes | None] = [None] * len(count)
                if len(full):
                    sums[0, full] = np.add.reduceat(hashes, first[full])
                    sums[1, full] = np.add.reduceat(mix(hashes), first[full])
                    for k, row in zip(full, signatures(hashes, first)):
                        signed[k] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column), pa.array(count), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(signed, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                hashes, first = shingle_sets(data, offsets, size)
                held = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("rep"), pa.array(held, pa.binary())], ["rep", "shingles"])

    return run


def least_matches(percent: int, miss: float) -> list[int]:
    """Per compared batch, the fewest equal hashes at which the threshold is still likelier than ``miss``.

    The prior is uniform. The posterior after ``m`` equal hashes of ``n`` is then the
    Beta(m + 1, n - m + 1) distribution, summed here on a fine grid.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[s >= percent / 100].sum() >= miss * weight.sum():
                break
        out.append(m)
    return out


def _likely(percent: int, miss: float):
    limits = least_matches(percent, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("sig_a", "sig_b"))
            left, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
            for k, limit in enumerate(limits):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal[left] += (a[left, part] == b[left, part]).sum(1)
                left = left[equal[left] >= limit]
            yield batch.select(["a", "b"]).take(pa.array(left))

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    keep.append(k)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return run


def _bands() -> Column:
    """A 64-bit key for each band of a signature."""
    width = 4 * BAND_ROWS
    return F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND_ROWS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))


def _links(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The candidate pairs (a, b) that reach the threshold."""
    for side in "ab":
        pairs = pairs.join(signed.select(F.col("rep").alias(side), F.col("signature").alias(f"sig_{side}")), side)
    likely = pairs.mapInArrow(_likely(percent, miss), "a long, b long")
    for side in "ab":
        likely = likely.join(sets.select(F.col("rep").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return likely.mapInArrow(_confirm(percent), "a long, b long")


def _apart(members: DataFrame, components: DataFrame, folder: str) -> DataFrame:
    """Members of buckets that still hold several components, with their bucket's largest one as ``main``."""
    labelled = members.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    groups = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"), F.sum("n").alias("size"))
    largest = largest.where(F.col("parts") > 1).select("band", F.col("top.component").alias("main"), "size", (F.col("size") - F.col("top.n")).alias("strays"))
    return labelled.drop("size").join(stored(largest, f"{folder}/open"), "band")


def _cells(open_: DataFrame, signed: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per cell: a block of a bucket's strays (members outside its largest component) and a block of its members."""
    blocks = lambda n: F.ceil(F.col(n) / CELL_ROWS).cast("int")
    own = lambda n: F.pmod(F.xxhash64("rep"), blocks(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    keep = [F.col(c) for c in ("band", "rep", "component")]
    strays = open_.where(F.col("component") != F.col("main")).select(*keep, F.lit(True).alias("stray"), own("strays").alias("i"), others("size").alias("j"))
    members = open_.select(*keep, F.lit(False).alias("stray"), own("size").alias("j"), others("strays").alias("i"))
    rows = strays.unionByName(members).join(signed, "rep").join(sets, "rep")
    return rows.groupBy("band", "i", "j").agg(F.collect_list(F.struct("component", "stray", "signature", "shingles")).alias("docs"))


def _cell_links(percent: int, miss: float):
    """Pairs of components that a link between a cell's documents joins."""
    limits = least_matches(percent, miss)

    def links(docs: pa.StructArray) -> list[tuple[int, int]]:
        component, stray = (docs.field(k).to_numpy(zero_copy_only=False) for k in range(2))
        signed = np.frombuffer(b"".join(docs.field(2).to_pylist()), np.uint32).reshape(-1, HASHES)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in docs.field(3)]
        size = np.array([len(x) for x in sets])
        members = np.flatnonzero(~stray)
        out = []
        for s in np.flatnonzero(stray):
            least, most = np.minimum(size[s], size[members]), np.maximum(size[s], size[members])
            left = members[(component[members] != component[s]) & (100 * least >= percent * most)]
            equal = np.zeros(len(docs), np.int64)
            for k, limit in enumerate(limits):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal[left] += (signed[left, part] == signed[s, part]).sum(1)
                left = left[equal[left] >= limit]
            if len(left):
                at = np.searchsorted(sets[s], every := np.concatenate([sets[m] for m in left]))
                hit = sets[s][np.minimum(at, size[s] - 1)] == every
                common = np.add.reduceat(hit.astype(np.int64), np.concatenate(([0], np.cumsum(size[left])[:-1])))
                linked = left[100 * common >= percent * (size[s] + size[left] - common)]
                _, one_each = np.unique(component[linked], return_index=True)
                out += [(component[s], component[m]) for m in linked[one_each]]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("docs")
            found = [x for k in range(len(docs)) for x in links(docs[k].values)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of non-blank characters with A-Z lower-cased; a text of fewer words than
    a shingle is one shingle. Documents are linked when their sets' intersection is at least
    ``percent`` of the union; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that carries it. A NULL, empty or blank text has no shingles
    and is linked with nothing. Rows that repeat an id count as one document: their texts'
    links are shared. A row with a NULL id gets a NULL component and is kept. Other columns
    are ignored, whatever their names.
    """
    folder = run_folder(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketch = texts.mapInArrow(_sketch("doc_id", "text", shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature binary")
    sketch = stored(sketch, f"{folder}/sketch")

    filled = sketch.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep")), f"{folder}/classes")
    classed = filled.join(classes, ["set_a", "set_b"])
    signed = stored(classed.where(F.col("doc_id") == F.col("rep")).select("rep", "signature"), f"{folder}/signed")

    bands = signed.select("rep", F.explode(_bands()).alias("band"))
    buckets = bands.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("size")).where(F.col("size") > 1)
    members = stored(bands.join(stored(buckets, f"{folder}/buckets"), "band"), f"{folder}/members")
    candidates = texts.join(members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").select(F.col("doc_id").alias("rep"), "text")
    sets = stored(candidates.mapInArrow(_sets(shingle_words), "rep long, shingles binary"), f"{folder}/sets")

    repeated = classed.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where(F.col("a") < F.col("b")).select("a", "b")
    to_hub = members.where(F.col("rep") != F.col("hub")).select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    links = stored(_links(to_hub, signed, sets, percent, miss_probability).unionByName(repeated), f"{folder}/links")
    hubs = stored(connected_components(links, "a", "b"), f"{folder}/hubs")
    apart = _apart(members.where(F.col("size") > 2), hubs, folder)
    merged = connected_components(_cells(apart, signed, sets).mapInArrow(_cell_links(percent, miss_probability), "a long, b long"), "a", "b")
    merged = merged.select(F.col("node").alias("part"), F.col("component").alias("whole"))
    discard(documents.sparkSession, folder, "signed", "buckets", "members", "sets", "links", "open")

    rows = sketch.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    parts = rows.join(hubs.select(F.col("node").alias("rep"), "component"), "rep", "left").withColumn("part", F.coalesce("component", "rep"))
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("whole", "part")).otherwise(F.col("doc_id"))
    return parts.join(merged, "part", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept")
    )
