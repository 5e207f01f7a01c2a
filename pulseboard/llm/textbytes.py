"""Hashing of words and byte spans in whole Arrow batches of text with numpy.

A span's hash is a polynomial in its bytes modulo 2**64, taken from one
running sum over the batch, then mixed.  Equal spans get equal hashes
wherever they stand, and every span of a batch costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BLOCK = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses, for at least ``size`` positions."""
    size = 1 << max(19, int(size).bit_length())
    return _powers(size, BASE), _powers(size, pow(BASE, -1, 1 << 64))


class SpanHashes:
    """Hashes of any byte spans of ``data``."""

    def __init__(self, data: np.ndarray):
        self.scale, self.unscale = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.scale[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.unscale[start])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes at every position that has so many."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + n] - self.sums[:n]) * self.unscale[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, joined, and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes each; a longer row comes alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 8 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text each."""
    for batch in batches:
        for first, last in row_blocks(text_bytes(batch.column("text"))[1], size):
            yield batch.slice(first, last - first)
    pa.default_memory_pool().release_unused()  # the worker process lives on


def word_places(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one text's bytes begins and ends."""
    edges = np.flatnonzero(np.diff(~SPACE[text], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (run of bytes without ASCII white space) and the bounds of each row's words."""
    data, offsets = text_bytes(column)
    hashes, counts = [], np.zeros(len(offsets), np.int64)
    for first, last in row_blocks(offsets):
        at, end = int(offsets[first]), int(offsets[last])
        while at < end:
            cut = end
            if end - at > 4 * BLOCK:  # one very long text, hashed piece by piece
                gaps = np.flatnonzero(SPACE[data[at + BLOCK:end]])
                cut = at + BLOCK + int(gaps[0]) if len(gaps) else end
            part, starts = data[at:cut], offsets[first:last + 1] - at
            word = ~SPACE[part]
            edge = np.zeros(len(part) + 1, bool)
            edge[starts[(starts >= 0) & (starts <= len(part))]] = True
            before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
            after = np.concatenate((word[1:], [False])) & ~edge[1:]
            begin, stop = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
            hashes.append(SpanHashes(part)(begin, stop))
            counts[1:] += np.bincount(np.searchsorted(offsets, begin + at, "right") - 1,
                                      minlength=len(counts))[:len(counts) - 1]
            at = cut
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum(counts)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    n = len(words) - length + 1
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(BASE) + words[i:i + n]
    return mixed(out)
