"""Suffix arrays by two-stage sorting, in numpy.

Only suffixes that are smaller than their successor (the one that starts a byte
later) are sorted directly.  One scan over the buckets of equal first bytes then
puts every other suffix in order: it follows its successor, which is met earlier.
"""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, extra: int) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(extra + 8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text) + extra, np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k : k + len(out)]
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All places in ``text`` by what follows, where at least ``depth`` bytes count."""
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    # Smaller than the successor: decided by the next byte that differs; the end counts as smallest.
    step = np.diff(text.astype(np.int16), append=-1)
    decided = np.where(step != 0, np.arange(size), size - 1)
    small = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0

    direct = np.flatnonzero(small)
    keys = words_at(text, depth + 8)
    direct = direct[np.lexsort([keys[direct + k] for k in range((depth - 1) // 8 * 8, -1, -8)])]
    counts = np.bincount(text, minlength=256)
    heads = np.cumsum(counts) - counts
    from_here = np.cumsum(counts) - np.bincount(text[direct], minlength=256)
    order = np.empty(size, np.int64)
    sorted_small = np.split(direct, np.cumsum(np.bincount(text[direct], minlength=256))[:-1])
    free = heads.copy()

    def induce(places: np.ndarray) -> None:
        """Put what comes a byte before each place, unless sorted directly, next in its bucket."""
        before = places[places > 0] - 1
        before = before[~small[before]]
        first = text[before]
        by = np.argsort(first, kind="stable")
        number = np.bincount(first, minlength=256)
        rank = np.arange(len(by)) - np.repeat(np.cumsum(number) - number, number)
        order[free[first[by]] + rank] = before[by]
        free[:] += number

    order[free[text[-1]]] = size - 1
    free[text[-1]] += 1
    for bucket in np.flatnonzero(counts):
        done = heads[bucket]
        while done < free[bucket]:
            done, start = free[bucket], done
            induce(order[start:done])
        order[from_here[bucket] : from_here[bucket] + len(sorted_small[bucket])] = sorted_small[bucket]
        induce(sorted_small[bucket])
    return order


def shared_prefix(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """For each of these places, in suffix order, whether ``length`` bytes agree with the one before it."""
    keys, same = words_at(text, length + 8), np.ones(max(0, len(places) - 1), bool)
    for k in sorted({*range(0, length - 7, 8), max(0, length - 8)}):
        at = keys[places + k]
        if length < 8:
            at = at >> np.uint64(64 - 8 * length)
        same &= at[1:] == at[:-1]
    return np.concatenate([[False], same]) if len(places) else same
