"""Removal of long passages that repeat across documents, by grouping hashed windows of words.

A window is ``window`` successive words. Comparing all windows of all documents would move far
more than the texts, so windows first meet by a sample:

1. Every window holds one sampled start, the smallest hash of its short prefixes, so equal
   windows hold equal ones. Successive windows with the same start form one run. Runs are
   grouped by the short prefix.
2. Under a prefix that only one document has, nothing repeats. Of runs with equal words, all
   but those of the smallest document repeat as a whole.
3. Where the runs of a prefix differ, one run of each kind is taken apart into its windows,
   and these are grouped by their full words. The smallest document of a group keeps the passage.

Words are compared by 64-bit hashes. All groups are folded to their smallest document before
the shuffle, so a passage that a third of all documents share never meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import discard, stored
from tidemark.llm.words import RangeHash, pieces, words
from tidemark.session import run_folder

WINDOW_WORDS = 50
PREFIX_WORDS = 10

_PLACE = np.uint64((1 << 24) - 1)


def sampled_starts(prefixes: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """For each index, that of the smallest of ``width`` successive prefix hashes (the first, if equal).

    ``place`` numbers the positions; the result has ``width - 1`` fewer entries than the input.
    """
    low = (prefixes & ~_PLACE) | (place.astype(np.uint64) & _PLACE)
    done = 1
    while 2 * done <= width:
        low, done = np.minimum(low[:-done], low[done:]), 2 * done
    if width > done:
        low = np.minimum(low[: len(low) - (width - done)], low[width - done :])
    at = place[: len(low)]
    return np.arange(len(low)) + ((low & _PLACE).astype(np.int64) - at) % (int(_PLACE) + 1)


def runs(codes: np.ndarray, first: np.ndarray, window: int, prefix: int) -> dict[str, np.ndarray]:
    """Runs of successive windows with one sampled start: text, first and last window, prefix and path hashes."""
    count = np.maximum(np.diff(first) - window + 1, 0)
    if not count.sum():
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "last", "prefix", "path")}
    of = RangeHash(codes)
    grams = np.arange(len(codes) - prefix + 1)
    hashes = of(grams, grams + prefix)
    place = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    sampled = sampled_starts(hashes, place[: len(hashes)], window - prefix + 1)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) + np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(count)[:-1])), count)
    chosen = sampled[at]
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.concatenate((begin[1:], [len(at)])) - 1
    base = first[text[begin]]
    return {
        "text": text[begin],
        "start": at[begin] - base,
        "last": at[end] - base,
        "prefix": hashes[chosen[begin]].view(np.int64),
        "path": of(at[begin], at[end] + window).view(np.int64),
    }


def _profile(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                found = words(data, offsets)
                held = runs(found.codes, found.first, window, prefix)
                raw = data.tobytes()
                digests = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
                items = pa.StructArray.from_arrays(
                    [pa.array(held["start"].astype(np.int32)), pa.array(held["last"].astype(np.int32)), pa.array(held["prefix"]), pa.array(held["path"])],
                    ["start", "last", "prefix", "path"],
                )
                ends = np.searchsorted(held["text"], np.arange(len(found) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row_key"), pa.array(np.diff(found.first)), pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(ends), items)],
                    ["doc_id", "row_key", "n_words", "kept_sha256", "runs"],
                )

    return run


def _windows(window: int):
    """Every window of the listed runs, with two hashes of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in pieces(batch, "text"):
                found = words(data, offsets)
                spans = part.column("spans")
                text = pc.list_parent_indices(spans).to_numpy()
                start, last = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                count = last - start + 1
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                text, place = np.repeat(text, count), np.repeat(start, count) + inner
                of, at = RangeHash(found.codes), found.first[text] + place
                half = window // 2
                take = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(take), part.column("row_key").take(take), pa.array(place.astype(np.int32)), pa.array(of(at, at + window).view(np.int64)), pa.array(of(at, at + half).view(np.int64))],
                    ["doc_id", "row_key", "start", "path", "prefix"],
                )

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                parts = text.as_buffer().to_pybytes().split()
                steps = np.zeros(len(parts) + 1, np.int64)
                np.add.at(steps, spans.values.field(0).to_numpy(), 1)
                np.add.at(steps, spans.values.field(1).to_numpy() + window, -1)
                keep = np.cumsum(steps)[:-1] == 0
                kept = b" ".join(compress(parts, keep))
                out.append((len(parts), len(parts) - int(keep.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return run


def _per_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("start", "last")).alias("spans"))


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS, prefix: int = PREFIX_WORDS
) -> DataFrame:
    """One row per document with the words that repeated passages leave.

    A word is removed if it lies in a window of ``window`` successive words that also starts
    in a document with a smaller id. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (the kept words joined by single spaces; NULL where nothing was removed, as
    the text then stays as it is) and ``kept_sha256`` (of the kept words joined that way).

    A NULL text has no words. Rows that repeat an id keep what they share with each other. A
    row with a NULL id neither loses words nor takes them from others. Other columns are
    ignored, whatever their names.
    """
    folder = run_folder(documents.sparkSession, "repeated-passages")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("text"))
    row = "doc_id long, row_key long"
    kinds = f"{row}, n_words long, kept_sha256 string, runs array<struct<start int, last int, prefix long, path long>>"
    profile = stored(texts.mapInArrow(_profile(window, prefix), kinds), f"{folder}/profile")

    every = profile.where(F.col("doc_id").isNotNull()).select("doc_id", "row_key", F.inline("runs"))
    prefixes = every.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("path") != F.max("path")).alias("branches"))
    shared = stored(prefixes.where(F.col("low") < F.col("high")).select("prefix", "branches"), f"{folder}/prefixes")
    runs_ = stored(every.join(shared, "prefix"), f"{folder}/runs")
    runs_ = runs_.join(stored(runs_.groupBy("prefix", "path").agg(F.min("doc_id").alias("source")), f"{folder}/paths"), ["prefix", "path"])
    whole = runs_.where(F.col("doc_id") > F.col("source"))
    apart = _per_document(runs_.where(F.col("branches") & (F.col("doc_id") == F.col("source"))))
    single = texts.join(apart, ["doc_id", "row_key"]).mapInArrow(_windows(window), f"{row}, start int, path long, prefix long")
    single = stored(single, f"{folder}/windows")
    nodes = single.groupBy("prefix", "path").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("high"))
    nodes = stored(nodes.where(F.col("source") < F.col("high")), f"{folder}/nodes")
    single = single.join(nodes, ["prefix", "path"]).where(F.col("doc_id") > F.col("source")).withColumn("last", F.col("start"))
    columns = ["doc_id", "row_key", "start", "last"]
    spans = stored(_per_document(whole.select(columns).unionByName(single.select(columns))), f"{folder}/spans")
    discard(documents.sparkSession, folder, "prefixes", "runs", "paths", "windows", "nodes")
    changed = texts.join(spans, ["doc_id", "row_key"]).mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
    same = profile.join(spans.select("doc_id", "row_key"), ["doc_id", "row_key"], "left_anti")
    return changed.unionByName(same.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept_text"), "kept_sha256"))
