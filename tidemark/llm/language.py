"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, word ends marked) of a
language, most frequent first. A document gets the language whose profile is nearest to its
own list by out-of-place distance: the sum of the differences in rank, where an n-gram that
the profile lacks counts as a whole profile length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.letters import is_letter
from tidemark.llm.words import pieces

PROFILE_SIZE = 400
#: Labelled documents to learn from, for each language, about.
SAMPLE_PER_LANGUAGE = 3000
#: Characters whose n-grams are formed at once; they take about 160 bytes each.
SEGMENT = 1 << 17
UNKNOWN = "und"


def ngram_codes(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes of all texts end to end, grouped by text, and the texts' offsets in them.

    Anything but letters is a word end; a code holds up to three code points of 21 bits.
    """
    letter = is_letter()[points]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    after = np.zeros(len(points), bool)
    after[1:] = letter[:-1] & (text[1:] == text[:-1])
    keep = letter | after
    filled = np.flatnonzero(np.diff(offsets))
    symbols, owner = np.where(letter, points, 0)[keep].astype(np.int64), text[keep]
    # one word end before and after every text, so that no n-gram spans two texts
    at = np.searchsorted(owner, filled)
    symbols, owner = np.insert(symbols, at, 0), np.insert(owner, at, filled)
    symbols, owner = np.append(symbols, [0, 0]), np.append(owner, [-1, -1])
    one, two, three = symbols[:-2], symbols[1:-1], symbols[2:]
    same = owner[:-2] == owner[1:-1]
    two = np.where(same, two, 0)
    three = np.where(owner[:-2] == owner[2:], three, 0)
    parts = [(one, one > 0), ((one << 21 | two) + (1 << 62), (one > 0) | (two > 0)), (one << 42 | two << 21 | three, two > 0)]
    codes = np.stack([x for x, _ in parts], 1).ravel()
    valid = np.stack([x for _, x in parts], 1).ravel()
    return codes[valid], np.searchsorted(np.repeat(owner[:-2], 3)[valid], np.arange(len(offsets)))


def _segments(texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
    """Texts by number, long ones in several segments that end where a word ends, if any word does."""
    for number, text in enumerate(texts):
        text, start = text or "", 0
        while len(text) - start > SEGMENT:
            end = start + SEGMENT
            end = next((k for k in range(end, start, -1) if not text[k].isalpha()), end)
            yield number, text[start:end].lower()
            start = end
        yield number, text[start:].lower()


def ngrams(texts: Iterable[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """N-gram codes of texts, about ``SEGMENT`` characters at a time.

    Each time: the numbers of the texts, all codes, and the offsets of each text's codes. A long
    text comes several times in a row.
    """
    held: list[tuple[int, str]] = []
    size = 0

    def codes() -> tuple[list[int], np.ndarray, np.ndarray]:
        offsets = np.concatenate(([0], np.cumsum([len(x) for _, x in held])))
        points = np.frombuffer("".join(x for _, x in held).encode("utf-32-le", "surrogatepass"), np.uint32)
        return [n for n, _ in held], *ngram_codes(points, offsets)

    for number, segment in _segments(texts):
        held.append((number, segment))
        size += len(segment)
        if size >= SEGMENT:
            yield codes()
            held, size = [], 0
    if held:
        yield codes()


def ranked_ngrams(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's ``size`` most frequent n-grams, most frequent first; of equally frequent ones, the smaller first."""
    top = lambda codes, count: codes[np.argsort(-count, kind="stable")[:size]]
    current, codes, count = None, None, None
    for numbers, found, first in ngrams(texts):
        for number, a, b in zip(numbers, first[:-1], first[1:]):
            more, times = np.unique(found[a:b], return_counts=True)
            if number == current:
                codes, place = np.unique(np.concatenate((codes, more)), return_inverse=True)
                count = np.bincount(place, np.concatenate((count, times))).astype(np.int64)
                continue
            if current is not None:
                yield top(codes, count)
            current, codes, count = number, more, times
    if current is not None:
        yield top(codes, count)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, _ in pieces(batch, "text"):
            labels = np.array(part.column("lang").to_pylist(), object)
            for numbers, codes, first in ngrams(part.column("text").to_pylist()):
                owner = np.repeat(labels[numbers], np.diff(first))
                for label in sorted(set(labels[numbers])):
                    found, count = np.unique(codes[owner == label], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.string()), pa.array(found), pa.array(count)], ["lang", "ngram", "n"])


@dataclass(frozen=True)
class Profiles:
    """Languages, the n-grams of all profiles in order, and each one's rank by language (``size``: not in that profile)."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, own: np.ndarray) -> tuple[str, float]:
        """The nearest language of a text's most frequent n-grams, and how near it is: 1 for equal lists, 0 for nothing in common."""
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        rank = np.where((self.ngrams[at] == own)[:, None], self.ranks[at], self.size)
        apart = np.where(rank < self.size, np.abs(rank - np.arange(len(own))[:, None]), self.size).sum(0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))

    def identify(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """:meth:`nearest` for each text."""
        return [self.nearest(own) for own in ranked_ngrams(texts, self.size)]


def learn_profiles(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", size: int = PROFILE_SIZE, sample: int = SAMPLE_PER_LANGUAGE
) -> Profiles:
    """Profiles of all languages in ``labelled``; rows without a text or a language are left out.

    They are learned from about ``sample`` documents of each language, chosen by a hash of
    their text before anything is shuffled: only the languages' shares, one row each, go to all
    tasks. Only the finished profiles reach the driver.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = rows.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    counts = chosen.select("lang", "text").mapInArrow(_count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "ngram", "rank").toPandas()
    languages, ngrams = sorted(top["lang"].unique()), np.unique(top["ngram"].to_numpy(np.int64))
    ranks = np.full((len(ngrams), len(languages)), size)
    ranks[np.searchsorted(ngrams, top["ngram"]), np.searchsorted(languages, top["lang"])] = top["rank"]
    return Profiles(list(languages), ngrams, ranks, size)


def identify_language(documents: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, higher: nearer to the profile) of every document.

    A text that is NULL or has no letter gets ``und`` and score 0, and so does every text if
    there are no profiles. Of equally near languages, the first in alphabetical order is
    taken. Repeated rows are kept; other columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in pieces(batch, "text"):
                found = profiles.identify(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, profiles: Profiles, least_score: float = 0.1, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language can be told.

    Left out are texts that are NULL or have no letter, and those that share next to nothing
    with any profile: other languages and scripts, encoded data.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in pieces(batch, text_column):
                found = profiles.identify(part.column(text_column).to_pylist())
                yield part.filter(pa.array([x != UNKNOWN and score >= least_score for x, score in found], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
