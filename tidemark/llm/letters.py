"""Lower-case code points of texts as arrays, for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from tidemark.llm.words import pieces


@cache
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def lower_points(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts' lower-case code points end to end, and the texts' offsets; NULL is empty."""
    for part, _, _ in pieces(batch, column):
        texts = [(x or "").lower() for x in part.column(column).to_pylist()]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
        yield part, np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets
