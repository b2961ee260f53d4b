"""Splitting and hashing the texts of an Arrow batch with numpy, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: ASCII white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: The same with ASCII punctuation.
MARKS = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 * (0x41 <= c <= 0x5A) for c in range(256)], dtype=np.uint8)
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 21


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` text bytes, so that work arrays stay small; one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            limit = most + (ends[begin - 1] if begin else 0)
            end = max(begin + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins and the last ends; null is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or edges[-1] == edges[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, dtype=np.uint64), np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Substrings:
    """Hashes of any substrings of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = max(CHUNK_BYTES, 1 << len(data).bit_length()) + 1
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin])


def spans(data: np.ndarray, edges: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: the row it is in, and where it begins and ends in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    firsts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    opens[firsts] = inside[firsts + 1]
    closes[firsts - 1] = inside[firsts]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return np.searchsorted(edges, begin, side="right") - 1, begin, end
