"""Removes byte strings that a document with a smaller id has too.

Texts travel in pieces to the bucket of their minimiser.  There a suffix array, built
by two-stage sorting, brings equal strings next to each other, common prefixes of
neighbours tell which are long enough, and the smallest document id of each group of
equal strings keeps its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .repeats import Stretches, Windows, covered, equal_groups, repeated_windows, runs
from .suffix_array import shared_prefix, suffix_array
from .text_arrays import slices
from .worktables import WorkTables, texts_by_id

WINDOW, GRAM = 50, 24
#: Bytes sorted in one suffix array, which takes up to 160 times their memory; a minimiser's strings stay together, even if they are more.
BLOCK = 1 << 18
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _settle(found: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Of equal stretches, those outside the smallest document are repeated whole; the first goes on for all."""
    order, first = equal_groups(found)
    size = np.diff(np.append(first, len(order)))
    done = np.zeros(len(order), bool)
    done[order] = found.doc[order] > np.repeat(found.doc[order[first]], size)
    return done, np.flatnonzero(~done)


def _judge(window: int):
    def one(found: Stretches) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in found.text])
        text, starts = np.frombuffer(b"".join(found.text), np.uint8), np.cumsum(sizes) - sizes
        order = suffix_array(text, window)
        owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        inside = order - starts[owner] < found.count[owner]
        order, owner = order[inside], owner[inside]
        group = np.flatnonzero(~shared_prefix(text, order, window))
        doc = found.doc[owner]
        least = np.repeat(np.minimum.reduceat(doc, group), np.diff(np.append(group, len(doc))))
        again = doc > least
        owner, place = owner[again], order[again]
        return runs(found.doc[owner], found.start[owner] + place - starts[owner], np.ones(len(owner), np.int64))

    def run(found: Stretches) -> Iterator[pa.RecordBatch]:
        found = found.take(np.argsort(found.minimiser, kind="stable"))
        if not len(found.doc):
            return
        total = np.cumsum([len(t) for t in found.text])
        edges = np.flatnonzero(np.concatenate([[True], found.minimiser[1:] != found.minimiser[:-1]]))
        block = total[edges] // BLOCK
        cuts = edges[np.concatenate([[True], block[1:] != block[:-1]])].tolist()
        for a, b in zip(cuts, [*cuts[1:], len(found.doc)], strict=True):
            yield one(found.take(np.arange(a, b)))

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                data, spans = (text or "").encode(), covered(found, window)
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(data), len(data) - len(kept), len(spans), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in RESULT.split(", ")])

    return run


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, n_bytes, n_removed, n_spans, kept (the bytes left, which may cut a character).

    Goes is every byte of a ``window``-byte string (8 or more) that also starts in a
    document with a smaller id, in the texts as they come, in UTF-8.  A null text is
    empty.  Rows without an id are left out and a repeated id counts once, with its smallest text.
    """
    tables = WorkTables(documents.sparkSession, "suffix-dedup")
    texts = texts_by_id(documents, id_col, text_col)
    found = repeated_windows(texts, Windows(window, min(GRAM, window), words=False), _settle, _judge(window), F.col("doc_id") > F.col("least"), tables)
    return found.mapInArrow(_remove(window), RESULT)


def suffix_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    kept = remove_repeated_bytes(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
