"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function maps each document's set of shingles to numbers; its sketch
   is the smallest ``SKETCH`` of them.  Documents with equal sets form one class
   and go on as one representative.
2. Inverted lists of the retained values find overlaps.  Similar sets share at
   least ``SHARED`` of their sketches, so a document looks only into the lists of
   its rarest values: with all documents ordering values the same way, two such
   sketches must meet there.  Passages that unrelated documents share stay unused.
3. For a pair that meets, the smallest values of both sketches together estimate
   the similarity; the exact one on whole sets decides.

Lists may be long, as thousands of documents can be near copies of each other.
So each list first compares its members with one of them only, which joins most
of a large group at a cost that is linear in its size.  Where several components
still meet in a list, documents that meet in many lists are put into common blocks.
Where blocks meet, sketches give the estimate for all their pairs, a multiplication of
matrices the intersections of the sets that have a pair left, and only links that connect
something new leave the task.  So no link between components is lost, and pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..sources.tables import read_table
from .components import connected_components
from .text_arrays import BASE, mix, shingle_sets, slices
from .worktables import WorkTables, texts_by_id

#: Retained values of a document, and the part of them that similar documents share.
#: At a similarity of 0.8, sharing less has a chance of about one in a million.
SKETCH, SHARED = 64, 0.5
#: How far the estimate from sketches may lie below the threshold: over four standard deviations.
SLACK = 0.22
#: Documents in a block and about how many shingles they have, and shingles in one multiplication.
BLOCK, BLOCK_SHINGLES, COLUMNS = 256, 2_000_000, 4096
#: Pairs whose sketches are merged at once.
PAIRS = 8192
#: Rounds with one comparison partner per list go on while over so many pairs per list entry are open.
OPEN_PAIRS = 4


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sets = shingle_sets(batch.column("text"), shingle)
            signed = lambda f: pa.array(np.array([f(s) for s in sets], np.uint64).view(np.int64))
            sketch = [s[:SKETCH] for s in sets]
            offsets = np.cumsum([0, *map(len, sketch)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), signed(lambda s: np.sum(mix(s), dtype=np.uint64)), signed(lambda s: np.sum(mix(s ^ BASE), dtype=np.uint64)), pa.ListArray.from_arrays(offsets, np.concatenate(sketch).view(np.int64))],
                names=["doc_id", "n_shingles", "digest_1", "digest_2", "sketch"],
            )

    return run


def _linked(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (part for half in slices(whole, "text_a") for part in slices(half, "text_b")):
                keep = []
                for a, b in zip(shingle_sets(batch.column("text_a"), shingle), shingle_sets(batch.column("text_b"), shingle), strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    out = np.zeros((len(left), len(right)))
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where shared values lie: column and row, by column."""
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.searchsorted(shared, values)
        hit = np.flatnonzero(shared[np.minimum(column, len(shared) - 1)] == values)
        hit = hit[np.argsort(column[hit], kind="stable")]
        return column[hit], row[hit]

    if not len(shared):
        return out
    sides = [(len(sets), *places(sets)) for sets in (left, right)]
    for start in range(0, len(shared), COLUMNS):
        dense = []
        for size, column, row in sides:
            part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            dense.append(np.zeros((size, COLUMNS), np.float32))
            dense[-1][row[part], column[part] - start] = 1
        out += dense[0] @ dense[1].T
    return out


def estimated(left: list[np.ndarray], right: list[np.ndarray], least: float) -> np.ndarray:
    """Which sets on the left may be similar to which on the right, by the smallest values of both together.

    Sets are sorted.  A pair stays if at least the share ``least`` of those values is in both."""
    left, right = ([s[:SKETCH] for s in sets] for sets in (left, right))
    size = [np.array([len(s) for s in sets]) for sets in (left, right)]
    # What both sketches share is no less than what counts, and the union no smaller than either.
    a, b = np.nonzero(intersections(left, right) >= np.maximum(1, least * np.maximum(size[0][:, None], size[1][None, :])))
    none = np.uint64(2**64 - 1)
    rows = [np.full((len(sets), SKETCH), none) for sets in (left, right)]
    for padded, sets in zip(rows, (left, right), strict=True):
        for row, values in zip(padded, sets, strict=True):
            row[: len(values)] = values
    out = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(a), PAIRS):
        i, j = a[start : start + PAIRS], b[start : start + PAIRS]
        both = np.sort(np.concatenate([rows[0][i], rows[1][j]], axis=1), axis=1)
        again = np.zeros(both.shape, bool)
        again[:, 1:] = both[:, 1:] == both[:, :-1]
        real = both != none
        rank = np.cumsum(real & ~again, axis=1)
        common = np.count_nonzero(again & real & (rank <= SKETCH), axis=1)
        out[i, j] = common >= least * np.minimum(rank[:, -1], SKETCH)
    return out


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Of the links in a symmetric matrix, enough to connect what all of them connect: fewer than rows."""
    out, seen = [], np.zeros(len(near), bool)
    for root in range(len(near)):
        ahead = [] if seen[root] else [root]
        seen[root] = True
        while ahead:
            i = ahead.pop()
            found = np.flatnonzero(near[i] & ~seen).tolist()
            seen[found] = True
            out += [(i, j) for j in found]
            ahead += found
    return out


def _compare_blocks(shingle: int, percent: int):
    def run(rows: pa.Table) -> pa.Table:
        """Links between the documents of two blocks, or within one that comes alone."""
        rows = rows.combine_chunks()
        sets = [s for batch in rows.to_batches() for part in slices(batch) for s in shingle_sets(part.column("text"), shingle)]
        ids, second = rows.column("id").to_numpy(), rows.column("second").to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        if not len(right):
            right = left
        near = np.zeros((len(ids), len(ids)), bool)
        maybe = estimated([sets[i] for i in left], [sets[i] for i in right], percent / 100 - SLACK)
        left, right, maybe = left[maybe.any(axis=1)], right[maybe.any(axis=0)], maybe[np.ix_(maybe.any(axis=1), maybe.any(axis=0))]
        if len(left):
            both = intersections([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(s) for s in sets])
            near[np.ix_(left, right)] = maybe & (100 * both >= percent * (size[left][:, None] + size[right][None, :] - both))
        links = np.array(spanning_links(near | near.T), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def _blocks(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """(id, block): documents that meet in many lists lie together, in blocks of bounded size.

    ``entries`` has value, id, component and parts, the number of components in that
    list; ``sizes`` has id and n_shingles.  A component that fills a block has blocks
    of its own; other documents lie with those of the list where most components meet.
    """
    home = entries.groupBy("id", "component").agg(F.max_by("value", F.struct("parts", "value")).alias("value"))
    full = home.groupBy("component").count().where(F.col("count") >= BLOCK).select("component", F.lit(True).alias("full"))
    own = F.coalesce("full", F.lit(False))
    home = home.join(full, "component", "left").select("id", own.alias("own"), F.when(own, F.col("component")).otherwise(F.col("value")).alias("home")).join(sizes, "id")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    home = home.join(home.groupBy("own", "home").agg(needed.alias("needed")), ["own", "home"])
    return home.select("id", F.struct("own", "home", F.pmod(F.xxhash64("id"), "needed").alias("part")).alias("block"))


def _between(entries: DataFrame, blocks: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect all documents which meet in a list and are similar enough."""
    first = entries.join(blocks, "id").select("value", "block").distinct()
    other = first.withColumnRenamed("block", "other")
    # Blocks of one large component have no new links between them.
    new = (F.col("block") <= F.col("other")) & ~(F.col("block.own") & F.col("other.own") & (F.col("block.home") == F.col("other.home")))
    pairs = first.join(other, "value").where(new).select("block", "other").distinct()
    left = pairs.join(blocks, "block").select("block", "other", "id", F.lit(False).alias("second"))
    right = pairs.where("block != other").join(blocks.withColumnRenamed("block", "other"), "other").select("block", "other", "id", F.lit(True).alias("second"))
    rows = left.union(right).join(texts.withColumnRenamed("doc_id", "id"), "id")
    return rows.groupBy("block", "other").applyInArrow(_compare_blocks(shingle, percent), "a long, b long")


def _lists(classes: DataFrame, tables: WorkTables) -> DataFrame:
    """(value, id, size, sketch): the entries in which similar representatives must meet."""
    entries = classes.where("doc_id = rep and n_shingles > 0").select("doc_id", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    frequent = entries.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    shared = entries.join(frequent, "value")
    # At most SKETCH rows for each document: no large window.
    rarest = Window.partitionBy("doc_id").orderBy("df", "value")
    needed = F.ceil(F.col("k") * SHARED)
    ranked = shared.withColumn("rank", F.row_number().over(rarest)).withColumn("n", F.count("*").over(Window.partitionBy("doc_id")))
    return tables.save(ranked.where(F.col("rank") <= F.col("n") - needed + 1).select("value", F.col("doc_id").alias("id")), "lists")


def near_duplicates(documents: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, n_shingles, component_id, kept.

    Documents are linked if the intersection of their sets of ``shingle``-word
    shingles has at least ``percent`` (80 or more) % of the size of the union;
    component_id is the smallest id that links lead to, and its document is kept.
    Null, empty and blank texts have no shingles and no links.  Rows without an id are
    left out and a repeated id counts once, with its smallest text.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100: sketches are sized for that")
    tables = WorkTables(documents.sparkSession, "near-dedup")
    texts = texts_by_id(documents, id_col, text_col)
    schema = "doc_id long, n_shingles long, digest_1 long, digest_2 long, sketch array<long>"
    sketches = tables.save(texts.mapInArrow(_sketches(shingle), schema), "sketches")
    same = ["n_shingles", "digest_1", "digest_2"]
    reps = sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("rep"))
    member = sketches.select("doc_id", *same).join(reps, same, "left")
    classes = tables.save(member.select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "classes")
    first = classes.where("doc_id = rep and n_shingles > 0").select("doc_id", "rep")
    lists = _lists(sketches.join(first, "doc_id"), tables)

    # What the comparisons need of the few documents that are in any list with another.
    listed = lists.join(lists.groupBy("value").count().where("count > 1"), "value", "left_semi").select(F.col("id").alias("doc_id")).distinct()
    small = tables.save(sketches.join(listed, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch"), "listed-sketches")
    full = tables.save(texts.join(small.select("doc_id"), "doc_id", "left_semi"), "listed-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda df, x: df.select(*(F.col(c).alias({"doc_id": x}.get(c, f"{c}_{x}")) for c in df.columns))
        near = pairs.join(side(small, "a"), "a").join(side(small, "b"), "b")
        near = near.where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        common = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
        near = tables.save(near.where(common >= (percent / 100 - SLACK) * F.size(union)).select("a", "b"), "near")
        whole = near.join(side(full, "a"), "a").join(side(full, "b"), "b")
        return tables.save(whole.mapInArrow(_linked(shingle, percent), "a long, b long"), "linked")

    links = labels = None
    before = None
    for turn in count():
        here = lists.withColumn("component", F.col("id")) if labels is None else lists.join(labels, "id", "left").select("value", "id", F.coalesce("component", "id").alias("component"))
        # Lists that lie in one component have nothing left to find.
        parts = here.groupBy("value", "component").agg(F.count("*").alias("n"))
        sizes = parts.groupBy("value").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.count("*").alias("parts")).where("parts > 1")
        entries, pairs = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("squares")) / 2), F.lit(0))).first()
        if not entries:
            break
        last = pairs <= OPEN_PAIRS * entries or (before is not None and pairs > before / 2)
        before = pairs
        here = here.join(sizes.select("value", "parts"), "value")
        if last:
            here = tables.save(here, "open-lists")
            blocks = tables.save(_blocks(here, small.select(F.col("doc_id").alias("id"), "n_shingles")), "blocks")
            new = tables.save(_between(here, blocks, full, shingle, percent), "linked")
        else:
            order = F.xxhash64("id", "value", F.lit(turn))
            partner = here.groupBy("value").agg(F.min_by("id", order).alias("b"), F.min_by("component", order).alias("other"))
            found = here.join(partner, "value").where("component != other").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
            new = linked(found.distinct())
        links = new if links is None else links.union(new)
        labels = connected_components(links, tables)
        if last:
            break
    if labels is None:
        labels = classes.select(F.col("doc_id").alias("id"), F.col("rep").alias("component")).limit(0)
    out = classes.join(labels, classes["rep"] == labels["id"], "left").select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), percent=85)
