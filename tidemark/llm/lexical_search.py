"""Ranked lexical search for a set of queries: the best documents of every query item.

The search is reversed. The query items are indexed, not the documents: for each term, the items
that hold it. Every task gets this index and streams its documents through it once. A document's
term counts add to the scores of the items they meet, and each item keeps a heap of its best
documents so far. The tasks' heaps are merged in the end, so no posting of a document is ever
stored or shuffled.

Terms are runs of ASCII letters, digits and any non-ASCII characters; A-Z count as a-z. They are
compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import RangeHash, pieces

#: Distinct terms of items, counted per item, that one index may hold; more items take further passes.
INDEX_POSTINGS = 2_000_000
#: Documents whose scores are kept side by side.
_SLICE = 256
#: Bytes of text hashed at once.
_HASHED = 1 << 20

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of several texts end to end, and the number of the text that holds it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = _IN_TERM[data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | starts_text[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | starts_text[1:-1]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    terms = np.empty(len(first), np.uint64)
    cuts = np.searchsorted(first, np.arange(0, len(data) + _HASHED, _HASHED))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            low, high = first[a], last[b - 1]
            terms[a:b] = RangeHash(_CODES[data[low:high]])(first[a:b] - low, last[a:b] - low)
    return terms, np.searchsorted(offsets, first, "right") - 1


@dataclass(frozen=True)
class ItemIndex:
    """For every term, in the order of ``terms``, the items that hold it and how often.

    Those of term ``t`` are ``first[t]:first[t + 1]`` of ``item`` and ``times``.
    """

    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    items: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of the index, and these terms' places."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        return known, at[known]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in pieces(batch, "text"):
            terms, owner = text_terms(data, offsets)
            yield pa.RecordBatch.from_arrays([part.column("item").take(pa.array(owner)), pa.array(terms.view(np.int64))], ["item", "term"])


def _statistics(documents: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, length = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                terms, owner = text_terms(data, offsets)
                filled, length = filled + len(np.unique(owner)), length + len(terms)
                known, at = index.find(terms)
                held += np.bincount(np.unique(owner[known] * len(held) + at) % len(held), minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *some]), pa.array([filled, length, *held[some]])], ["term", "n"])

    counts = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(index.terms) + 2, np.int64)
    found[counts["term"]] = counts["n"]
    return int(found[-2]), int(found[-1]), found[:-2]


def _search(documents: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """Each item's ``k`` best documents of every task: ``number`` (the item's place in the index), ``doc_id``, ``score``."""
    filled, length, held = _statistics(documents, index)
    weight = np.floor(1000 * np.log((2 * filled + 2) / (2 * held + 1))).astype(np.int64)

    def scores(owner: np.ndarray, at: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Scores of a slice of documents: one row per document, one column per item."""
        pair, times = np.unique(owner * len(index.terms) + at, return_counts=True)
        doc, term = np.divmod(pair, len(index.terms))
        part = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
        width = index.first[term + 1] - index.first[term]
        posting = np.arange(width.sum()) + np.repeat(index.first[term] - (np.cumsum(width) - width), width)
        total = np.zeros(len(norm) * index.items, np.int64)
        np.add.at(total, np.repeat(doc * index.items, width) + index.item[posting], np.repeat(part, width) * index.times[posting])
        return total.reshape(len(norm), index.items)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.items)]
        least = np.ones(index.items, np.int64)  # a score below this cannot enter the item's heap
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                ids = part.column("doc_id").to_numpy()
                terms, owner = text_terms(data, offsets)
                norm = 75 + 25 * np.bincount(owner, minlength=len(ids)) * filled // max(length, 1)
                known, at = index.find(terms)
                owner = owner[known]
                for a in range(0, len(ids), _SLICE):
                    b = min(a + _SLICE, len(ids))
                    x, y = np.searchsorted(owner, [a, b])
                    found = scores(owner[x:y] - a, at[x:y], norm[a:b])
                    for doc, item in zip(*np.nonzero(found >= least)):
                        heap, entry = heaps[item], (int(found[doc, item]), -int(ids[a + doc]))
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        else:
                            heapq.heappushpop(heap, entry)
                        if len(heap) == k:
                            least[item] = heap[0][0]
        rows = [(item, -negative, score) for item, heap in enumerate(heaps) for score, negative in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["number", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(stream, "number long, doc_id long, score long")


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", postings: int = INDEX_POSTINGS
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Scores follow BM25 in whole numbers, with rare terms and short documents counting for more.
    A term that an item repeats counts as often. Of equal scores, the smaller ``doc_id`` comes
    first; documents that share no weighted term with an item are not listed, so an item may have
    fewer than ``k`` rows or none. Texts that are NULL or hold no term match nothing. Documents
    without an id are left out; repeated rows of a document rank separately. Equal rows of an item
    count once, and different texts of one item are searched together. Other columns are ignored.

    Items go to every task as an index of at most about ``postings`` entries. More items than that
    are searched in further passes over the documents.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(F.col("doc_id").isNotNull())
    texts = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).distinct()
    terms = texts.mapInArrow(_item_terms, texts.select("item", F.lit(0).cast("long").alias("term")).schema).groupBy("item", "term").count()
    passes = max(1, -(-terms.count() // postings))
    ranked = None
    for number in range(passes):
        held = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if not len(held):
            continue
        item = pc.dictionary_encode(held["item"].combine_chunks(), null_encoding="encode")
        hashes = held["term"].to_numpy().view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        index = ItemIndex(distinct, np.append(first, len(order)), item.indices.to_numpy()[order].astype(np.int64), held["count"].to_numpy()[order], len(item.dictionary))
        names = documents.sparkSession.createDataFrame(list(enumerate(item.dictionary.to_pylist())), texts.select(F.lit(0).cast("long").alias("number"), "item").schema)
        best_first = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        best = _search(docs, index, k).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        found = best.join(F.broadcast(names), "number").select(F.col("item").alias("item_id"), "rank", "doc_id", "score")
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        return texts.select(F.col("item").alias("item_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return ranked
