"""The highest-scoring documents for each text of a query set, by exact dual-tree search.

A text is a point with one coordinate per term: for a query how much the term counts, for
a document how much of it there is.  The score is their inner product.  Queries and the
documents of a batch each form a hierarchy whose nodes hold the greatest value of each
coordinate below them, so the product of two nodes bounds the score of every pair below
them.  A pair of nodes is left alone if this bound is less than the lowest score that any
query of the node still has among its best.

Queries come in blocks of bounded size, which are sent to all tasks.  Each task keeps the
best documents of its part for every query, and Spark merges these short lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_arrays import LOWER_HASH, NO_TERM, slices, span_hashes, text_bytes, word_spans
from .worktables import WorkTables, texts_by_id

BEST = 20
#: Text of the queries that one pass over the documents serves, on average; a longer query comes alone.
BLOCK_BYTES = 64 << 10
#: Coordinates of a batch of documents: 16 MB.
CELLS = 2 << 20
#: Documents or queries below a lowest node, and nodes below the others.
LEAF, FAN = 16, 4
#: Every document's share of a term is below this.
TOP_SHARE = 1_000_000
FOUND = "doc_id long, n_terms long, terms array<int>, counts array<int>"
HITS = "item_id long, doc_id long, score long"


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and the len + 1 offsets of each text's terms."""
    data, offsets = text_bytes(column)
    first, last, rows = word_spans(data, offsets, NO_TERM)
    return span_hashes(data, first, last, LOWER_HASH), rows


def query_terms(queries: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct terms of the queries, and how often each query has each of them."""
    hashes, rows = term_hashes(pa.array([q["text"] for q in queries], pa.string()))
    terms, which = np.unique(hashes, return_inverse=True)
    times = np.zeros((len(queries), len(terms)), np.int64)
    np.add.at(times, (np.repeat(np.arange(len(queries)), np.diff(rows)), which), 1)
    return terms, times


def _find(terms: np.ndarray):
    """Count the given terms in each document, and all its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, rows = term_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[at] == hashes
            row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
            both, counts = np.unique(row[hit] << 32 | at[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(both, np.arange(batch.num_rows + 1) << 32), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (both & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(rows)), *lists], names=[c.split()[0] for c in FOUND.split(", ")])

    return run


class Tree:
    """Points in an order that keeps similar ones together, with the greatest coordinates of each node by level."""

    def __init__(self, points: np.ndarray, common: np.ndarray):
        """``common`` says how frequent each term is; texts of a kind share their most frequent terms."""
        self.order = np.argsort((points * common).argmax(axis=1), kind="stable")
        self.points = points[self.order]
        self.levels = [self._above(self.points, LEAF)]
        while len(self.levels[-1]) > FAN:
            self.levels.append(self._above(self.levels[-1], FAN))

    @staticmethod
    def _above(points: np.ndarray, size: int) -> np.ndarray:
        return np.maximum.reduceat(points, np.arange(0, len(points), size))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The nodes, or at level 0 the points, right below some nodes."""
        size, number = (FAN, len(self.levels[level - 1])) if level else (LEAF, len(self.points))
        inner = (nodes[:, None] * size + np.arange(size)).ravel()
        return inner[inner < number]


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.documents = [np.zeros(0, np.int64)] * queries
        self.scores = [np.zeros(0, np.int64)] * queries
        #: What a document must score at least to enter; only scores above 0 count.
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, documents: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least[query]
        if enough.any():
            documents = np.concatenate([self.documents[query], documents[enough]])
            scores = np.concatenate([self.scores[query], scores[enough].astype(np.int64)])
            top = np.lexsort((documents, -scores))[: self.size]
            self.documents[query], self.scores[query] = documents[top], scores[top]
            if len(top) == self.size:
                self.least[query] = scores[top[-1]]


def search(queries: Tree, documents: Tree, ids: np.ndarray, best: Best) -> None:
    """Enter the documents of a tree into the queries' best."""
    top, deep = len(queries.levels) - 1, len(documents.levels) - 1
    # A node of queries with the document nodes that may have something for it, each with its level.
    open_pairs = [(top, node, deep, np.arange(len(documents.levels[deep]))) for node in range(len(queries.levels[top]))]
    while open_pairs:
        level, node, depth, alive = open_pairs.pop()
        own = _points_below(queries, level, node)
        bound = documents.levels[depth][alive] @ queries.levels[level][node]
        alive = alive[bound >= best.least[queries.order[own]].min()]
        if not len(alive):
            continue
        if level or depth:
            inner = documents.below(depth, alive) if depth else alive
            for child in queries.below(level, np.array([node])).tolist() if level else [node]:
                open_pairs.append((max(0, level - 1), child, max(0, depth - 1), inner))
            continue
        near = documents.below(0, alive)
        scores = documents.points[near] @ queries.points[own].T
        for query, column in zip(queries.order[own].tolist(), scores.T, strict=True):
            best.add(query, ids[documents.order[near]], column)


def _points_below(tree: Tree, level: int, node: int) -> np.ndarray:
    size = LEAF * FAN**level
    return np.arange(node * size, min((node + 1) * size, len(tree.points)))


def shares(counts: np.ndarray, n_terms: np.ndarray, texts: int, total: int) -> np.ndarray:
    """How much of a term a document has: more for each occurrence, less in a long document."""
    length = 100 - 25 + 25 * n_terms * texts // total
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def _search(items: list[int], weights: np.ndarray, common: np.ndarray, texts: int, total: int, size: int):
    # Products of whole numbers are exact in floating point, which is faster, up to 2 ** 53.
    kind = np.float64 if weights.sum(axis=1).max() * TOP_SHARE < 1 << 53 else np.int64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = Tree(weights.astype(kind), common), Best(len(items), size)
        rows = max(LEAF, CELLS // weights.shape[1])
        for batch in (whole.slice(k, rows) for whole in batches for k in range(0, whole.num_rows, rows)):
            terms, counts = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
            points = np.zeros((batch.num_rows, weights.shape[1]), kind)
            points[row, terms] = shares(counts, batch.column("n_terms").to_numpy()[row], texts, total)
            search(queries, Tree(points, common), batch.column("doc_id").to_numpy(), best)
        found = [len(d) for d in best.documents]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(items, np.int64), found)), pa.array(np.concatenate(best.documents)), pa.array(np.concatenate(best.scores))], names=["item_id", "doc_id", "score"])

    return run


def _best_of_block(texts: DataFrame, queries: list[Row], size: int, tables: WorkTables) -> DataFrame | None:
    terms, times = query_terms(queries)
    if not len(terms):
        return None
    found = tables.save(texts.mapInArrow(_find(terms), FOUND).where("n_terms > 0"), "terms")
    n, total = found.agg(F.count("*"), F.sum("n_terms")).first()
    # One row for each term of the block.
    holders = {r["term"]: r["count"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    common = np.array([holders.get(t, 0) for t in range(len(terms))])
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in common.tolist()])
    return tables.save(found.where(F.size("terms") > 0).mapInArrow(_search([q["doc_id"] for q in queries], times * weight, common, n, total, size), HITS), "hits") if n else None


def search_documents(items: DataFrame, documents: DataFrame, size: int = BEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``size`` best documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII, A-Z in lower case.  Rare
    terms count more, and so do several occurrences in a short document.  Only scores above
    0 count; documents of equal score go by id.  Items and documents without an id are left
    out, and a repeated id counts once, with its smallest text.  Null and empty texts have no
    terms.
    """
    tables = WorkTables(documents.sparkSession, "lexical-search")
    queries = texts_by_id(items, "item_id").where("text is not null")
    texts = texts_by_id(documents, id_col, text_col)
    blocks = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    hits = [_best_of_block(texts, queries.where(block == b).collect(), size, tables) for b in range(blocks)]
    nothing = documents.sparkSession.createDataFrame([], HITS)
    merged = reduce(DataFrame.union, [h for h in hits if h is not None], nothing)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return merged.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= size)


def search_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best documents for each item of the benchmark."""
    return search_documents(read_table(spark, source_dir, "benchmark"), read_table(spark, source_dir, "documents"))
