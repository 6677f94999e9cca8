"""Toxicity by a subsequence string kernel and a support vector machine on Nyström landmarks.

The kernel compares two words by the three-letter subsequences they share. Letters may be
skipped: a subsequence counts less the longer the stretch it spans. An insult with inserted,
missing or separated characters therefore stays close to the plain one.

Landmarks are words that mark sentences as toxic. A text's kernel value with a landmark is
that of its closest word. The landmarks' own kernel matrix maps these values into the Nyström
feature space, where a linear support vector machine with a logistic scale is trained.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.letters import is_letter, lower_points

LANDMARKS = 64
#: Labelled documents to learn from, about, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 12_000, 200_000
#: Kernel values below this count as none.
FLOOR = 0.45
DECAY = 0.7
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_SYMBOLS = 64


def symbols(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words as symbols from 0 to 63, the words' offsets in them, and each word's text.

    White space separates words; other characters between letters are skipped. Successive
    words of one letter are taken as one word that was spaced out.
    """
    letter = is_letter()[points]
    blank = (points == 32) | ((points >= 9) & (points <= 13)) | (points == 0xA0)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    word = np.cumsum(blank) + text
    held, owner, group = points[letter].astype(np.int64), text[letter], word[letter]
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    single = np.diff(np.append(first, len(held))) == 1
    join = np.zeros(len(first), bool)
    join[1:] = single[1:] & single[:-1] & (owner[first[1:]] == owner[first[:-1]])
    first = first[~join]
    latin = (held >= 97) & (held <= 122)
    return np.where(latin, held - 97, 26 + held % (_SYMBOLS - 26)), np.append(first, len(held)), owner[first]


def subsequences(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters: where its subsequences begin, their codes, and their weight."""
    ends = np.repeat(first[1:], np.diff(first))
    for middle, last in _GAPS:
        at = np.flatnonzero(np.arange(len(codes)) + last < ends)
        yield at, (codes[at] * _SYMBOLS + codes[at + middle]) * _SYMBOLS + codes[at + last], DECAY ** (last + 1)


@dataclass(frozen=True)
class Landmarks:
    """Landmark words as weights of their subsequences, scaled to length one.

    ``place`` maps a subsequence to its row of ``weights``; row 0 is for those that no landmark has.
    """

    place: np.ndarray
    weights: np.ndarray
    highest: np.ndarray

    @staticmethod
    def of(words: Sequence[str]) -> Landmarks:
        weights = np.zeros((_SYMBOLS**3, len(words)), np.float32)
        for k, word in enumerate(words):
            points = np.array([ord(x) for x in word], np.uint32)
            codes, first, _ = symbols(points, np.array([0, len(points)]))
            for _, found, weight in subsequences(codes, first):
                np.add.at(weights[:, k], found, weight)
        weights /= np.maximum(np.sqrt((weights.astype(np.float64) ** 2).sum(0)), 1e-9)
        held, place = np.flatnonzero(weights.any(1)), np.zeros(len(weights), np.int32)
        place[held] = np.arange(1, len(held) + 1)
        return Landmarks(place, np.concatenate((np.zeros_like(weights[:1]), weights[held])), weights.max(1, initial=0))

    def compare(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's kernel value with each landmark: that of its closest word, 0 below ``FLOOR``."""
        out = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        codes, first, text = symbols(points, offsets)
        if not len(codes):
            return out
        # an upper bound for all landmarks at once leaves few words to compare exactly
        most, own = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
        for at, found, weight in subsequences(codes, first):
            most[at] += weight * self.highest[found]
            own[at] += weight**2
        close = np.flatnonzero(np.add.reduceat(most, first[:-1]) >= FLOOR * np.sqrt(np.add.reduceat(own, first[:-1])) + 1e-9)
        if not len(close):
            return out
        size = np.diff(first)[close]
        ends = np.cumsum(size)
        codes = codes[np.arange(ends[-1]) + np.repeat(first[close] - (ends - size), size)]
        word = np.repeat(np.arange(len(close)), size)
        found, weights = [], []
        for at, code, weight in subsequences(codes, np.concatenate(([0], ends))):
            found.append(word[at] * _SYMBOLS**3 + code)
            weights.append(np.full(len(at), weight))
        keys, inverse = np.unique(np.concatenate(found), return_inverse=True)
        total = np.bincount(inverse, np.concatenate(weights))
        begin = np.flatnonzero(np.concatenate(([True], np.diff(keys // _SYMBOLS**3) > 0)))
        with_words = keys[begin] // _SYMBOLS**3
        for a in range(0, len(begin), 4096):
            b = min(a + 4096, len(begin))
            part = slice(begin[a], begin[b] if b < len(begin) else len(keys))
            inner = begin[a:b] - begin[a]
            values = np.add.reduceat(self.weights[self.place[keys[part] % _SYMBOLS**3]] * total[part, None], inner) / np.sqrt(np.add.reduceat(total[part] ** 2, inner))[:, None]
            owner = text[close[with_words[a:b]]]
            each = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            out[owner[each]] = np.maximum(out[owner[each]], np.maximum.reduceat(np.where(values >= FLOOR, values, 0), each))
        return out


def choose_landmarks(texts: Sequence[str], toxic: np.ndarray, count: int = LANDMARKS) -> list[str]:
    """Words of three letters or more that mark a text as toxic, the surest first.

    A word qualifies if, at 2.5 standard errors below its share of toxic texts (the Wilson
    bound), most texts that hold it are still toxic. Equal texts count once, as toxic if any is.
    """
    labels: dict[str, int] = {}
    for text, label in zip(texts, toxic):
        labels[text] = max(labels.get(text, 0), int(label))
    seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
    for text, label in labels.items():
        seen[label].update({w for w in re.split(r"\W+", text.lower()) if len(w) > 2})

    def surest(word: str) -> float:
        p, n, z = seen[1][word], seen[1][word] + seen[0][word], 2.5
        return (p + z * z / 2 - z * float(np.sqrt(p * (n - p) / n + z * z / 4))) / (n + z * z)

    ranked = sorted(((surest(w), w) for w in seen[1]), key=lambda x: (-x[0], x[1]))
    return [w for bound, w in ranked[:count] if bound > 0.5]


def _train(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights (the last is the constant) of a linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    balance = np.where(y > 0, len(y) / max((y > 0).sum(), 1), len(y) / max((y < 0).sum(), 1)) / 2
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = y * (x @ w) < 1
        a = x[active] * balance[active, None]
        step = np.linalg.solve(a.T @ x[active] + penalty * np.eye(len(w)), a.T @ y[active])
        if np.allclose(step, w, atol=1e-9):
            break
        w = step
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks with one weight each, a constant, and the logistic scale of the margin."""

    landmarks: Landmarks
    weights: np.ndarray
    constant: float
    scale: tuple[float, float]

    def score(self, values: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * (values @ self.weights + self.constant) + shift, -30, 30)))


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities; targets are smoothed by the class sizes."""
    up, down = (y > 0).sum(), (y < 0).sum()
    target = np.where(y > 0, (up + 1) / (up + 2), 1 / (down + 2))
    x, w = np.column_stack((margin, np.ones(len(margin)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return float(w[0]), float(w[1])


def _points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    lower = [x.lower() for x in texts]
    return np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32), np.concatenate(([0], np.cumsum([len(x) for x in lower])))


def fit(texts: Sequence[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on texts and their labels (1 toxic, 0 not). Without both kinds, every text scores the share of toxic ones."""
    y = np.where(toxic > 0, 1.0, -1.0)
    words = choose_landmarks(texts, toxic, landmarks) if 0 < toxic.sum() < len(toxic) else []
    marks = Landmarks.of(words or ["none"])
    if not words:
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        return ToxicityModel(marks, np.zeros(1), 0.0, (0.0, float(np.log(share / (1 - share)))))
    values = np.concatenate([marks.compare(*_points(texts[k : k + 256])) for k in range(0, len(texts), 256)])
    kernel = np.stack([marks.compare(*_points([w]))[0] for w in words])
    roots, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    keep = roots > 1e-3
    nystroem = vectors[:, keep] / np.sqrt(roots[keep])
    # each landmark, plain or with one letter more, is a toxic sentence of its own, so that a single insult is enough
    alone = marks.compare(*_points([w[:k] + w[max(k - 1, 0)] * (k > 0) + w[k:] for w in words for k in range(len(w))]))
    values, y = np.concatenate((values, alone)), np.concatenate((y, np.ones(len(alone))))
    w = _train(values @ nystroem, y)
    weights = nystroem @ w[:-1]
    return ToxicityModel(marks, weights, float(w[-1]), _logistic(values @ weights + w[-1], y))


def learn_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, characters: int = SAMPLE_CHARACTERS) -> ToxicityModel:
    """Train on documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic`` 0 or 1).

    About ``rows`` labelled documents of at most ``characters`` are used, chosen by a hash of
    their id, so what reaches the driver is bounded. Rows without a label or text are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    held = documents.select("doc_id", "text").where(F.length("text") <= characters).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
    held = held.sort_values(["doc_id", "text"])
    return fit(held["text"].tolist(), held["toxic"].to_numpy(np.int64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier) of every document.

    NULL, empty and letterless texts get the score of a text close to no landmark. Repeated
    rows are kept; other columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, points, offsets in lower_points(batch, "text"):
                scores = model.score(model.landmarks.compare(points, offsets))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, "doc_id long, score double")
