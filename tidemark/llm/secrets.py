"""Secrets in texts, confirmed by their structure.

Three kinds are plain patterns: values assigned to a credential's name, access key ids and
long hexadecimal strings. Two more are candidates that are decoded before they are reported:

* ``token``: a signed token, whose first part must decode to a JSON header that names an
  algorithm, and whose second part to a JSON object;
* ``key``: a private key in base64 or hex of either case, bare or between BEGIN and END lines,
  whose ends may be escaped as in JSON. It must parse as one of the usual key encodings, with
  every nested length adding up.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "token", "key"]
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 12, 18, 16

_NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(rf"(?<![0-9a-f])[0-9a-f]{{{LEAST_HEX},}}")
_HEX_KEY = re.compile(rf"(?<![0-9A-Fa-f])[0-9A-Fa-f]{{{LEAST_HEX},}}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")
_LINES = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nrt/])+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{48,}={0,2}")
_SSH_START = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


class Span(NamedTuple):
    """A secret's kind and place in code points, end exclusive."""

    kind: str
    start: int
    end: int


def _decode(text: str) -> bytes:
    """Bytes of a base64 string in either alphabet, with or without padding and escapes; empty if it is none."""
    text = re.sub(r"\\+[nrt]|\\+(?=/)|[\s=]+", "", text).translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def _is_der_key(data: bytes) -> bool:
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE or not (parts := _elements(outer[0][1])):
        return False
    tags = [tag for tag, _ in parts]
    named = lambda k: bool((inner := _elements(parts[k][1])) and inner[0][0] == _OBJECT_ID)
    if tags[0] == _INTEGER:
        numbers = len(tags) >= 6 and set(tags) == {_INTEGER}
        wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and named(1)
        curve = tags[1:2] == [_OCTETS] and parts[0][1] == b"\1" and len(parts[1][1]) >= 16
        return numbers or wrapped or curve
    return tags == [_SEQUENCE, _OCTETS] and named(0)


def _is_ssh_key(data: bytes) -> bool:
    if not data.startswith(_SSH_START):
        return False
    at, fields = len(_SSH_START), 0
    while at + 4 <= len(data) and fields < 3:  # cipher, key derivation and its options
        at, fields = at + 4 + int.from_bytes(data[at : at + 4]), fields + 1
    return fields == 3 and at + 4 < len(data) and int.from_bytes(data[at : at + 4]) >= 1


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key in DER or OpenSSH encoding."""
    return _is_der_key(data) or _is_ssh_key(data)


def _is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = json.loads(_decode(header)), json.loads(_decode(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by place, then kind; those of one kind do not overlap."""
    spans = []
    if _NAMES.search(text):
        spans += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    hexes = [m.span() for m in _HEX.finditer(text)]
    spans += [Span("hex", *x) for x in hexes]
    if "ey" in text:
        spans += [Span("token", *m.span()) for m in _TOKEN.finditer(text) if _is_signed_token(m[1], m[2])]
    keys = [m.span() for m in _LINES.finditer(text) if is_private_key(_decode(m[1]))] if "PRIVATE KEY-----" in text else []
    bare = [m.span() for m in _ENCODED.finditer(text) if is_private_key(_decode(m[0]))]
    either_case = dict.fromkeys([*(m.span() for m in _HEX_KEY.finditer(text)), *hexes])
    bare += [(a, b) for a, b in either_case if (b - a) % 2 == 0 and is_private_key(bytes.fromhex(text[a:b]))]
    keys += [x for x in bare if not any(a < x[1] and x[0] < b for a, b in keys)]
    spans += [Span("key", *x) for x in keys]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with every stretch of secrets replaced by one mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start and end of each, by place) of every document.

    Places are code points, end exclusive. A NULL text counts as empty. Repeated rows are kept;
    other columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[s._asdict() for s in find_secrets(x or "")] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def mask_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, and every secret in their texts replaced by a mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [x and redact(x, find_secrets(x)) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
