"""Packing of tokenized documents into training sequences by vector best fit.

Documents are tokenized where they lie. Only longer ones than a sequence are cut: all of
their pieces but the first fill a sequence alone. What is left is dealt evenly over shards of
a fixed size, and each shard is packed on its own, longest first. A sequence has three
capacities (tokens, documents and attention cost, the sum of squared lengths). An item goes to
the open sequence that has room in all of them and keeps the smallest weighted residual norm.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import run_folder

#: Pieces that are packed together; more would save less than one sequence in a thousand.
SHARD_PIECES = 5_000
#: Words in a worker's cache; a full cache is emptied.
CACHED_WORDS = 800_000

_BLANKS = re.compile(r"\s\s|^ | $")
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each capacity counts when a sequence is chosen.

    ``documents`` and ``attention`` default to the most that ``tokens`` allows anyway.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every item. Raises if an item alone exceeds a capacity."""
    limits = capacity.limits()
    needs = np.stack((lengths, np.ones(len(lengths)), lengths.astype(float) ** 2), 1) / limits
    if len(lengths) and needs.max() > 1:
        raise ValueError("an item exceeds the capacity of an empty sequence")
    weights = np.array(capacity.weights)
    room, used = np.ones((len(lengths), 3)), np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # sequences without room for the shortest item leave the search
    open_, count = np.zeros(0, np.int64), 0
    shortest = needs[:, 0].min(initial=1)
    for k in np.argsort(-lengths, kind="stable"):
        left = room[open_] - needs[k]
        norm = np.where((left > -1e-12).all(1), (left * left) @ weights, np.inf)
        best = int(np.argmin(norm)) if len(norm) else 0
        if len(norm) and norm[best] < np.inf:
            chosen = open_[best]
        else:
            chosen, best, count = count, len(open_), count + 1
            open_ = np.append(open_, chosen)
        room[chosen] -= needs[k]
        sequence[k], offset[k] = chosen, used[chosen]
        used[chosen] += lengths[k]
        if room[chosen, 0] < shortest - 1e-12:
            open_ = np.delete(open_, best)
    return sequence, offset


@lru_cache(maxsize=1)
def _tokenizer(content: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


#: How a byte-level tokenizer splits texts before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def word_encoder(content: str) -> Callable[[str], list[int]]:
    """Token ids of a word, as the tokenizer gives them.

    Where ids follow the order of merges, as usual in byte-level vocabularies, the same merges
    are done by ``tiktoken``, which needs less than half the time for a short string. Words
    that hold a special token are left to the tokenizer itself.
    """
    import json

    import tiktoken

    tokenizer = _tokenizer(content)
    plain = lambda word: tokenizer.encode(word, add_special_tokens=False).ids
    read = json.loads(content)
    model, special = read["model"], [x["content"] for x in read["added_tokens"]]
    merged = ["".join(x if isinstance(x, list) else x.split(" ")) for x in model["merges"]]
    if read["normalizer"] or read["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        return plain
    if any(model["vocab"][x] != 256 + k for k, x in enumerate(merged)):
        return plain
    # the vocabulary writes bytes as printable characters: unprintable ones, in order, from U+0100 on
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda word: plain(word) if any(x in word for x in special) else fast(word)


class WordIds(dict):
    """Little-endian 32-bit token ids by word; a missing word is encoded and kept."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = array("I", self.encode(word)).tobytes()
        return ids


def split_words(text: str) -> list[str]:
    """Cut before every single blank between two other characters, where the tokenizer always starts anew."""
    first, *others = _WORD_START.split(text) if _BLANKS.search(text) else text.split(" ")
    return [first, *[" " + x for x in others]]


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first one with what is over."""
    first = (tokens - 1) % size + 1
    return [(0, first), *[(start, size) for start in range(first, tokens, size)]]


_caches: dict[int, WordIds] = {}


def _tokenize(table, size: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(table.value)
        ids_of = _caches.setdefault(id(encode), WordIds(encode))
        closing = array("I", [end]).tobytes()
        for batch in batches:
            owner, rows = [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                ids = b"".join(map(ids_of.__getitem__, split_words(text))) + closing if text else closing
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    owner.append(k)
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity(), end_token: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of its token ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``. Pieces lie in a sequence without gaps from 0.

    ``tokenizer_file`` is a byte-level tokenizer on the driver; its content is sent to the
    tasks. Every document ends with ``end_token``. A NULL text counts as empty and is that
    token alone. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    table = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    row = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(texts.mapInArrow(_tokenize(table, capacity.tokens, end_token), row), f"{folder}/pieces")

    alone = (F.col("length") == capacity.tokens) if capacity.attention is None else F.lit(False)
    full = pieces.where(alone).withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    parts = pieces.where(~alone)
    shards = max(1, -(-parts.count() // SHARD_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="shard").assign(sequence_id=rows["shard"].astype("int64") * 2**32 + sequence, offset=offset)

    # by place in the stored table, not by content, which would put all rows that repeat into one shard
    dealt = parts.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int")).repartition(shards, "shard")
    return full.unionByName(dealt.groupBy("shard").applyInPandas(pack, f"{row}, sequence_id long, offset long"))
