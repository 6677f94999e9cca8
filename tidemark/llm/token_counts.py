"""Token counts of whole texts, from a table of frequent words and a cache for the others.

The tokenizer never joins characters across the start of a word (a blank after something
else), so a text's count is the sum of its words' counts. A bounded sample of documents shows
which words are frequent, and their counts are broadcast as one compact table. Each task then
looks every word up there, then in its worker's cache, and encodes only what both lack. Words
are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the broadcast table, and words that one task reports for it and counts at once.
FREQUENT_WORDS, REPORTED_WORDS, COUNTED_WORDS = 50_000, 50_000, 200_000
#: Documents in which frequent words are looked for, about, and the tasks that share them.
SAMPLE_DOCUMENTS, SAMPLE_TASKS = 8_000, 8
#: Words in a worker's cache; a full cache is emptied.
CACHED_WORDS = 500_000
SPACE = "▁"


@lru_cache(maxsize=2)
def _model(content: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


def check_words(model: bytes) -> None:
    """Raise if words cannot be counted one by one: a piece runs past a word's start, or texts are changed first."""
    found = _model(model)
    crossing = next((p for i in range(found.get_piece_size()) if SPACE in (p := found.id_to_piece(i)).lstrip(SPACE)), None)
    if crossing:
        raise ValueError(f"piece {crossing!r} runs past the start of a word")
    if "".join(found.encode("a  b ", out_type=str)) != f"{SPACE}a{SPACE * 2}b{SPACE}":
        raise ValueError("the model drops or adds white space")


def split_words(text: str) -> list[str]:
    """Words as the tokenizer sees them, without the first blank of each; blanks at the end stay with the last one."""
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return parts
    out, blanks = [], 0
    for part in parts:
        if part:
            out.append(" " * blanks + part)
            blanks = 0
        else:
            blanks += 1
    if blanks and out:
        out[-1] += " " * blanks
    return out or [" " * (blanks - 1)]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen.update(split_words(text or ""))
            if len(seen) > COUNTED_WORDS:
                seen = Counter(dict(seen.most_common(COUNTED_WORDS // 2)))
    top = seen.most_common(REPORTED_WORDS)
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def frequent_words(texts: DataFrame, size: int = FREQUENT_WORDS) -> list[str]:
    """About the ``size`` most frequent words of a sample of ``texts``; which ones they are only affects speed."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(texts.count(), 1))
    sample = texts.where(F.pmod(F.xxhash64(F.lit("words"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts: Counter[str] = Counter()
    for r in sample.select("text").repartition(SAMPLE_TASKS).mapInArrow(_frequent, "word string, n long").where(F.length("word") <= 64).collect():
        counts[r.word] += r.n
    return [w for w, _ in counts.most_common(size)]


class WordLengths(dict):
    """Token counts by word; a missing word is encoded and kept."""

    def __init__(self, known: dict[str, int], count: Callable[[str], int], most: int = CACHED_WORDS) -> None:
        super().__init__(known)
        self.known, self.count, self.most = known, count, most + len(known)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(self.known)
        self[word] = n = self.count(word)
        return n


def _lengths(words: Sequence[str], model: bytes) -> list[int]:
    return [len(x) for x in _model(model).encode(list(words), num_threads=1)]


_tables: dict[int, WordLengths] = {}


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    ``model_file`` is a SentencePiece model on the driver; its content is sent to the tasks.
    Counts equal those of the library for the whole text, without begin or end tokens. A NULL
    text counts as empty and has none. Repeated rows are kept; other columns are ignored.
    """
    model = Path(model_file).read_bytes()
    check_words(model)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    words = frequent_words(texts)
    table = documents.sparkSession.sparkContext.broadcast((model, dict(zip(words, _lengths(words, model)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, known = table.value
        encode = _model(content).encode
        lengths = _tables.get(id(known))
        if lengths is None:
            _tables.clear()
            lengths = _tables[id(known)] = WordLengths(known, lambda w: len(encode(w)))
        for batch in batches:
            size, tokens = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                size.append(len(text.encode()))
                tokens.append(sum(map(lengths.__getitem__, split_words(text))) if text else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
