"""Texts of an Arrow batch as byte, word and shingle arrays in numpy.

Nothing here loops over bytes or words in Python.  Words are runs of bytes other
than space and the controls 0x09 to 0x0D.  Hashes are 64 bits wide: a word's is
the sum of one random number per byte value, weighted by position, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes between terms: all ASCII but digits and letters.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_HASH = BYTE_HASH.copy()
LOWER_HASH[65:91] = BYTE_HASH[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE), np.full(n, INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i for i < n (at least), modulo 2 ** 64."""
    return _powers(1 << max(21, n.bit_length()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the len + 1 offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text_col: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``limit`` bytes of text, to bound memory; a longer text comes alone."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(text_col))[1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the len + 1 offsets of each row's words among them.

    ``between`` says for each byte value whether it separates words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = BYTE_HASH) -> np.ndarray:
    """A hash for the bytes of each span."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def gram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` items, by where it starts."""
    if len(items) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(items) - n + 1, np.uint64)
    for k in range(n):
        out = out * BASE + items[k : len(items) - n + 1 + k]
    return mix(out)


def shingle_sets(column: pa.Array, n: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles, A-Z in lower case.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, LOWER_HASH)
    grams = gram_hashes(words, n) >> np.uint64(1)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            out.append(gram_hashes(words[a:b], b - a) >> np.uint64(1))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
