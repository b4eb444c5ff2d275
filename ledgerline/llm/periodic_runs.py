"""Stretches of a text that repeat with a period, such as a line written over and over.

A run is a longest stretch of words with smallest period q that holds the period at least
twice.  Its first q words start a string that occurs again q words on, and neither the word
before nor the word after is the same at both places: the two are a maximal pair.

The suffixes of a text in order form a tree of intervals that share a prefix.  The tree is
walked bottom-up.  A node keeps where its prefix occurs, in order of place, and the class of
each place is the word to its left.  Where two children join, neighbours from different
children with different left words are maximal pairs.  Those no further apart than their
prefix is long are exactly the runs: if a smaller period fitted, the child that holds the first
place would have another one in between.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text_arrays import BASE, gram_hashes, mix, slices, span_hashes, text_bytes, word_spans
from .worktables import texts_by_id

#: Words that a run has at least.
LEAST = 12
SLICE = 1 << 20
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
Run = tuple[int, int, int]


def rows_with_repeats(words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The texts in which some string of ``size`` words occurs twice; no other has a run of twice that length."""
    grams = gram_hashes(words, size)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(grams)]
    whole = np.arange(len(grams)) + size <= rows[row + 1]
    keys = mix(grams[whole] + row[whole].astype(np.uint64) * BASE)
    order = np.argsort(keys)
    again = keys[order[1:]] == keys[order[:-1]]
    return np.unique(row[whole][order[1:][again]])


def suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places by the words from there to the end of their text, text by text, and how many
    words each shares with the one before.  ``ends`` is where the text of each place ends.

    Ranks of places by their next 1, 2, 4... words follow from each other.
    """
    size = len(words)
    _, rank = np.unique(words, return_inverse=True)
    _, rank = np.unique(ends * (rank.max() + 1) + rank, return_inverse=True)
    ranks, reach = [rank], 1
    while rank.max() < size - 1:
        after = np.arange(size) + reach
        following = np.where(after < ends, rank[np.minimum(after, size - 1)] + 1, 0)
        _, rank = np.unique(rank * (size + 1) + following, return_inverse=True)
        ranks.append(rank)
        reach *= 2
    order = np.argsort(rank)
    one, two = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = (one < ends[order[:-1]]) & (two < ends[order[1:]])
        same = inside & (ranks[level][np.minimum(one, size - 1)] == ranks[level][np.minimum(two, size - 1)])
        one[same] += 1 << level
        two[same] += 1 << level
    return order, np.append(0, one - order[:-1])


def join(some: list[int], others: list[int], shared: int, left: list[int], least: int, found: list[Run]) -> list[int]:
    """The places of two children as one list; pairs across them that make a run go to ``found``."""
    if len(some) > len(others):
        some, others = others, some
    last = -1
    for place in reversed(some):  # so that all of ``some`` that follow are in
        at = bisect(others, place)
        pairs = []
        if at < len(others) and others[at] != last:
            pairs.append((place, others[at]))
        if at:
            pairs.append((others[at - 1], place))
        for first, second in pairs:
            period = second - first
            if period <= shared and period + shared >= least and left[first] != left[second]:
                found.append((first, period + shared, period))
        others.insert(at, place)
        last = place
    return others


def find_runs(words: np.ndarray, rows: np.ndarray, least: int = LEAST) -> list[Run]:
    """(start, length, period) of all runs of texts that lie one after another; ``rows`` has the len + 1 offsets."""
    sizes = np.diff(rows)
    order, shared = suffixes(words, np.repeat(rows[1:], sizes))
    # The word to the left; the start of a text differs from all others.
    _, number = np.unique(words, return_inverse=True)
    left = np.append(-1, number[:-1])
    left[rows[:-1][sizes > 0]] = -1
    left, found = left.tolist(), []
    deep = shared >= -(-least // 2)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], deep, [False]])))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        # Open nodes, each with the length of its prefix and its places so far.
        nodes: list[tuple[int, list[int]]] = []
        places = [int(order[a - 1])]
        for place, depth in zip(order[a:b].tolist(), shared[a:b].tolist(), strict=True):
            while nodes and nodes[-1][0] >= depth:
                inner, others = nodes.pop()
                places = join(places, others, inner, left, least, found)
            nodes.append((depth, places))
            places = [place]
        while nodes:
            depth, others = nodes.pop()
            places = join(places, others, depth, left, least, found)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=SLICE)):
            data, ends = text_bytes(batch.column("text"))
            first, last, rows = word_spans(data, ends)
            words = span_hashes(data, first, last)
            runs: list[list[Run]] = [[] for _ in range(batch.num_rows)]
            some = rows_with_repeats(words, rows, -(-least // 2))
            if len(some):
                chosen = np.concatenate([np.arange(rows[r], rows[r + 1]) for r in some.tolist()])
                offsets = np.append(0, np.cumsum(np.diff(rows)[some]))
                for start, length, period in find_runs(words[chosen], offsets, least):
                    k = int(np.searchsorted(offsets, start, side="right")) - 1
                    runs[some[k]].append((start - int(offsets[k]), length, period))
            texts = []
            for r in range(batch.num_rows):
                kept = data[ends[r] : ends[r + 1]].tobytes().split()
                for start, length, period in runs[r]:
                    kept[start + period : start + length] = [None] * (length - period)
                texts.append(b" ".join(w for w in kept if w is not None) if runs[r] else b" ".join(kept))
            spans = [[{"start": a, "length": n, "period": q} for a, n, q in found] for found in runs]
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(spans, kind), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(documents: DataFrame, least: int = LEAST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, n_words, runs (start, length, period, by start), collapsed.

    A run has at least ``least`` words and no neighbouring word carries its period on.  Of each
    run, ``collapsed`` keeps the first period; its words are joined by one space.  Null and empty
    texts have no words.  Rows without an id are left out and a repeated id counts once, with
    its smallest text.
    """
    return texts_by_id(documents, id_col, text_col).mapInArrow(_find(least), SCHEMA)
