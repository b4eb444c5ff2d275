"""Removes passages of words that stand anywhere else too.

Consecutive windows that share a minimiser travel as one packed string to the
minimiser's bucket; there the windows are cut out and sorted, and those that occur
more than once are removed wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .repeats import Stretches, Windows, covered, equal_groups, repeated_windows, runs
from .text_arrays import slices
from .worktables import WorkTables, texts_by_id

WINDOW, GRAM = 35, 8
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def spaced(text: Column) -> Column:
    """All words, one space between them."""
    return F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), r"^ | \z", "")


def _settle(found: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """All windows of equal stretches are repeated; one stretch of each group goes on, as others may share some windows with it."""
    order, first = equal_groups(found)
    size = np.diff(np.append(first, len(order)))
    several = np.logical_or.reduceat(found.several[order], first) | (size > 1) if len(first) else np.zeros(0, bool)
    done = np.zeros(len(order), bool)
    done[order] = np.repeat(several, size)
    ask = order[first]
    found.several = done
    return done, ask


def _judge(window: int):
    def run(found: Stretches) -> Iterator[pa.RecordBatch]:
        """Sort the windows of each minimiser; neighbours that are equal are repeated."""
        order = np.argsort(found.minimiser, kind="stable").tolist()
        hashes, again, a = found.minimiser, [], 0
        while a < len(order):
            b = a
            cut = []
            while b < len(order) and hashes[order[b]] == hashes[order[a]]:
                text = found.text[order[b]]
                spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
                starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(text)]
                cut += [(text[starts[k] : ends[k + window - 1]], order[b], k) for k in range(len(starts) - window + 1)]
                b += 1
            cut.sort()
            for one, two in zip(cut[:-1], cut[1:], strict=True):
                if one[0] == two[0]:
                    again += [one[1:], two[1:]]
            a = b
        if again:
            which, k = np.unique(np.array(again), axis=0).T
            yield runs(found.doc[which], found.start[which] + k, np.ones(len(k), np.int64))

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            count, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words, spans = text.split(" ") if text else [], covered(found, window)
                edges = [0, *(x for span in spans for x in span), len(words)]
                left = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                count.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(" ".join(left))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, n_words, n_removed, kept_text (the words left, one space between them).

    Goes are all words in a run of ``window`` words that also starts elsewhere, in the
    same document or another, in the texts as they come.  Null, empty and blank texts
    have no words.  Rows without an id are left out and a repeated id counts once, with its smallest text.
    """
    tables = WorkTables(documents.sparkSession, "substring-dedup")
    texts = texts_by_id(documents, id_col, text_col).withColumn("text", spaced(F.col("text")))
    found = repeated_windows(texts, Windows(window, min(GRAM, window), words=True), _settle, _judge(window), F.lit(True), tables)
    return found.mapInArrow(_remove(window), RESULT)


def substring_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat anywhere."""
    kept = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
