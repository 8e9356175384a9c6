"""Words of Arrow text columns, and their rolling hashes, as NumPy arrays.

Texts are handled as UTF-8 bytes. Every separator is an ASCII byte, so a byte
of a longer character is never taken for one. A batch is worked on in slices of
bounded size; only a single longer text makes a slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of several texts. ``first[i] : first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, case: np.ndarray = SAME_CASE) -> Words:
    """The maximal runs of bytes that are no separators, in each text."""
    data, offsets = text_bytes(texts)
    if case is not SAME_CASE:
        data = case[data]
    inside = ~separators[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1] | ~inside[1:]
    edge[offsets] = True
    start = np.flatnonzero(inside & edge[:-1])
    end = np.flatnonzero(inside & edge[1:]) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    made = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    return made[0], made[1]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``count`` of the hash base, and of its inverse, modulo 2**64."""
    up, down = _powers(1 << max(16, int(count).bit_length()))
    return up[: count + 1], down[: count + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _rolling(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start : end]`` for many ranges at once."""
    up, down = powers(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return _rolling(_BYTE_VALUES[words.data], words.start, words.end)


def window_hashes(words: Words, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every window of ``size`` consecutive words of one
    text, and the number of the word that each window starts with."""
    hashes = word_hashes(words) if hashes is None else hashes
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    start = np.flatnonzero(np.arange(len(hashes)) <= last)
    return _rolling(hashes, start, start + size), start
