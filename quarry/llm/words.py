"""Vectorised word splitting and hashing of Arrow text columns inside Spark tasks.

The operators that look at every word of a corpus share one representation: the
UTF-8 bytes of a slice of documents, the byte range of each word and a 64-bit
hash of its bytes. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one slice holds, unless a single document is longer.
SLICE_BYTES = 2 << 20

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over byte values, true inside the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x09, 0x0D), (0x20, 0x20))

# Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Running powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            ones = np.ones(n, dtype=np.uint64)
            ones[1:] = _POWER
            self.up = np.cumprod(ones)
            ones[1:] = _INVERSE
            self.down = np.cumprod(ones)
        return self.up, self.down


_powers = _Powers()


@dataclass
class Words:
    """Words of a slice of documents, in document order.

    ``data`` holds the bytes of all texts, ``text_at`` where each text starts
    (one entry more than texts), ``start`` and ``end`` the bytes of each word,
    ``hash`` its hash, ``doc`` its text and ``first`` the index of each text's
    first word (again one entry more than texts).
    """

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text's bytes of a per-byte array."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.text_at[1:]] - total[self.text_at[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without copying, and where each text starts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    at = np.frombuffer(where, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def split_words(texts: pa.Array, separator: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words are the longest runs of bytes outside ``separator``; null texts have none."""
    data, at = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separator[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[at] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[at] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    up, down = _powers.get(len(data) + 1)
    run = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=run[1:])
    hashes = mix((run[end] - run[start]) * down[start])
    first = np.searchsorted(start, at)
    return Words(data, at, start, end, hashes, np.repeat(np.arange(len(at) - 1), np.diff(first)), first)


def text_slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``size`` bytes of text or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
