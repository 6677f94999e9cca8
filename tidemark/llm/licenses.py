"""License notices in texts, found by conditional compression.

The text around a cue word is compressed by itself and with each usual wording as a raw
zstandard dictionary. Wordings are ranked by the bytes they save, so a full license text wins
over a sentence that many licenses share. The first in that order whose words are really there
is confirmed; of wordings that save about as much, the one with the fewest differing words is
reported. Words that name a license or its version must all be there, and no others of their
kind among them. Tags such as ``SPDX-License-Identifier: MIT`` are read as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_wordings import WORDINGS

#: The share of a wording's words that may differ, and the share of the most bytes saved that still competes.
MOST_DIFFERENT, ABOUT_AS_MUCH = 0.2, 0.9
#: Of zstandard; low levels save nothing on some short notices.
LEVEL = 9

_CUE = re.compile(
    r"licen[sc]e|all rights reserved|permission is (?:hereby )?granted|permission to use|redistribution and use|\bunder (?:the )?(?:CC|[AL]?GPL)", re.I
)
_TAG = re.compile(r"""(SPDX-License-Identifier|\blicen[sc]e)["']?[ \t]*[:=][ \t]*["']?(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)""", re.I)
_IDENTIFIER = re.compile(r"[\w.+-]*\w\+?")
_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
#: Words that tell licenses apart, besides version numbers.
_NAMES = frozenset(
    "affero agpl apache attribution boost bsd cc cc0 commons eclipse gnu gpl isc lesser lgpl mit mozilla nc nd noncommercial noderivatives sa sharealike zlib".split()
)
_VERSION = re.compile(r"([al]?gpl)?v?(\d{1,2}(?:\.\d+)?)")


class Notice(NamedTuple):
    """A license, its place in code points (end exclusive), the share of size saved, and the words that differ.

    A tag saves nothing, as it is not compressed.
    """

    license: str
    start: int
    end: int
    saved: float
    differences: int


class Wording(NamedTuple):
    """A license's wording, its naming words, and how many characters around a cue can belong to it."""

    license: str
    text: str
    words: list[str]
    naming: list[str]
    reach: int


def _plain(word: str) -> str:
    """A word in lower case; versions without a leading v or a final .0."""
    word = word.lower()
    version = _VERSION.fullmatch(word)
    return (version[1] or "") + version[2].removesuffix(".0") if version else "noderivatives" if word == "noderivs" else word


def _words(wording: str) -> list[str]:
    return [_plain(w) for w in _WORD.findall(wording)]


def _naming(words: Iterable[str]) -> list[str]:
    """The words that name a license or its version, in order."""
    return [w for w in words if w in _NAMES or _VERSION.fullmatch(w)]


@cache
def _wordings() -> list[Wording]:
    every = [(name, text, _words(text)) for name, texts in WORDINGS.items() for text in texts]
    return [Wording(name, text, words, _naming(words), len(text) * 5 // 4) for name, text, words in every]


@cache
def _compressor(wording: str | None):
    import zstandard

    if wording is None:
        return zstandard.ZstdCompressor(level=LEVEL)
    known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known)


def compressed_size(block: str, wording: str | None = None) -> int:
    """Bytes of a compressed block, with a wording as dictionary if one is given."""
    return len(_compressor(wording).compress(block.encode("utf-8", "surrogatepass")))


def _differences(wording: list[str], found: list[str]) -> tuple[int, int, int]:
    """Words missing from or inserted into a wording, and the first and last word of the text that belong to it."""
    same = [m for m in SequenceMatcher(None, wording, found, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return len(wording), 0, 0
    first, last = same[0].b, same[-1].b + same[-1].size - 1
    held = sum(m.size for m in same)
    return max(len(wording), last - first + 1) - held, first, last


def _confirm(wording: Wording, places: list[tuple[int, int, str]], cue: int) -> tuple[int, int, int] | None:
    """Differing words, start and end of a wording that is there around a cue; None where it is not."""
    words = [w for _, _, w in places]
    most = int(MOST_DIFFERENT * len(wording.words))
    if not set(words).issuperset(wording.naming) or len(set(wording.words).difference(words)) > most:
        return None
    differ, first, last = _differences(wording.words, words)
    if differ > most or not places[first][0] <= cue < places[last][1] or _naming(words[first : last + 1]) != wording.naming:
        return None
    return differ, places[first][0], places[last][1]


def _notice_at(text: str, cue: re.Match, after: int) -> Notice | None:
    """The notice that holds a cue and starts no earlier than ``after``."""
    blocks = {}
    for reach in {w.reach for w in _wordings()}:
        start = max(after, cue.start() - reach)
        block = text[start : cue.end() + reach]
        blocks[reach] = block, compressed_size(block), [(m.start() + start, m.end() + start, _plain(m[0])) for m in _WORD.finditer(block)]
    ranked = sorted(((blocks[w.reach][1] - compressed_size(blocks[w.reach][0], w.text), w) for w in _wordings()), key=lambda x: -x[0])
    best, least = None, 1
    for saved, wording in ranked:
        if saved < least:
            break
        found = _confirm(wording, blocks[wording.reach][2], cue.start())
        if found:
            least = max(least, ABOUT_AS_MUCH * saved)
            if best is None or found[0] < best.differences:
                best = Notice(wording.license, found[1], found[2], round(saved / blocks[wording.reach][1], 4), found[0])
    return best


def _tagged(tag: re.Match) -> list[Notice]:
    """Licenses that a tag names; outside SPDX tags only known identifiers count."""
    known, out = {name.lower(): name for name in WORDINGS}, []
    for m in _IDENTIFIER.finditer(tag[2]):
        if m[0].upper() not in ("OR", "AND", "WITH") and (m[0].lower() in known or tag[1].lower().startswith("spdx")):
            out.append(Notice(known.get(m[0].lower(), m[0]), tag.start(2) + m.start(), tag.start(2) + m.end(), 0.0, 0))
    return out


def find_notices(text: str) -> list[Notice]:
    """All license notices of a text by place."""
    out: list[Notice] = []
    tags = {tag.end(1): tag for tag in _TAG.finditer(text)}
    for cue in _CUE.finditer(text):
        after = out[-1].end if out else 0
        if cue.start() < after:
            continue
        tag = tags.get(cue.end()) or tags.get(cue.end() + len("-Identifier"))
        found = _tagged(tag) if tag else []
        if not found:
            found = [x for x in [_notice_at(text, cue, after)] if x]
        out += found
    return out


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``notices`` (license, place, share of size saved, differing words) of every document.

    A NULL text has none. Repeated rows are kept; other columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.float64()), ("differences", pa.int32())]
        for batch in batches:
            found = [[n._asdict() for n in find_notices(x or "")] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(fields)))], ["doc_id", "notices"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, notices array<struct<license string, start long, end long, saved double, differences int>>")
