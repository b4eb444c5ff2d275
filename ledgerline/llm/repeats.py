"""Finding repeated windows in texts by minimisers.

A window is a fixed number of consecutive items (words or bytes) of one document.
Its minimiser is the smallest hash among its short runs of items, and equal windows
have equal minimisers.  Neighbouring windows mostly share theirs, so they travel as
one *stretch*.  Two steps find the repeated windows:

1. ``meet``: hashes of each stretch's minimiser and content go to the minimiser's
   bucket.  That settles stretches that are equal as a whole, and those whose
   minimiser is nowhere else.
2. ``compare``: stretches that have the minimiser but not all content in common with
   another travel as packed strings to the bucket, where a function given by the
   caller judges each window.

Equal stretches of one part of the input are settled there and only one goes on.  But
a passage in many documents has as many surroundings, so the stretches at its edges
share a minimiser and all differ.  Minimisers with many different stretches are
therefore *crowded*: their windows go on as single rows, each to the place of its own
hash, and are added up before and after the shuffle (``count_singly``).  A part of the
input tells the bucket only that a minimiser is crowded, so a passage in any share of
all documents never piles up in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text_arrays import BASE, BYTE_HASH, mix, powers, slices, span_hashes, text_bytes, word_spans
from .worktables import WorkTables

RUNS = "doc_id long, start long, count long"
BLOBS = "bucket int, size int, packed binary"
#: Buckets for each partition of the input at least, and bytes of text in a bucket at most, as a task holds a bucket in memory.
BUCKETS_PER_PARTITION, BUCKET_BYTES = 2, 8 << 20
SLICE = 1 << 20
#: A minimiser is crowded if it has more different stretches in a slice of the input, or in its bucket.
CROWDED_SLICE, CROWDED_BUCKET = 32, 2000
#: What is known of a run of windows: repeated, to compare as strings, or to count one by one.
REPEATED, COMPARE, COUNT = range(3)


@dataclass(frozen=True)
class Windows:
    """``size`` items make a window, ``gram`` items a candidate for its minimiser."""

    size: int
    gram: int
    words: bool


@dataclass
class Stretches:
    """Consecutive windows with one minimiser; a number, hash or flag for each stretch."""

    doc: np.ndarray
    start: np.ndarray  # first window, counted in items of the document
    count: np.ndarray  # windows
    minimiser: np.ndarray
    content: np.ndarray  # hash of all items
    several: np.ndarray  # stands for more than one equal stretch
    text: list[bytes] | None = None

    def take(self, chosen: np.ndarray) -> Stretches:
        text = None if self.text is None else [self.text[i] for i in (np.flatnonzero(chosen) if chosen.dtype == bool else chosen).tolist()]
        return Stretches(*(getattr(self, c)[chosen] for c in COLUMNS), text)

    def runs(self, chosen: np.ndarray) -> pa.RecordBatch:
        return runs(self.doc[chosen], self.start[chosen], self.count[chosen])


COLUMNS = {"doc": np.int64, "start": np.int64, "count": np.int64, "minimiser": np.uint64, "content": np.uint64, "several": np.bool_}
#: Says which stretches have all their windows judged as repeated, and which must still be compared.
Settle = Callable[[Stretches], tuple[np.ndarray, np.ndarray]]


def runs(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Runs of windows as rows; runs that follow on one another become one."""
    order = np.lexsort((start, doc))
    doc, start, count = doc[order], start[order], count[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + count[:-1])
    total = np.add.reduceat(count, np.flatnonzero(first)) if len(doc) else count
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(start[first]), pa.array(total)], names=["doc_id", "start", "count"])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def items_of(batch: pa.RecordBatch, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all items, the len + 1 offsets of each text's items, where items start and end, and all bytes."""
    data, offsets = text_bytes(batch.column("text"))
    if windows.words:
        first, last, rows = word_spans(data, offsets)
        return span_hashes(data, first, last), rows, first, last, data
    place = np.arange(len(data) + 1)
    return BYTE_HASH[data], offsets, place[:-1], place[1:], data


def stretches(batch: pa.RecordBatch, windows: Windows, with_text: bool, only: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> Stretches:
    """The stretches of a batch of documents: all, or those that ``only`` chooses by their row and first window."""
    items, rows, first, last, data = items_of(batch, windows)
    size = len(items)
    if size < windows.size:
        return Stretches(*(np.zeros(0, t) for t in COLUMNS.values()), [] if with_text else None)
    up, down = powers(size + 1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(items * up[:size], out=total[1:])
    gram = windows.gram
    grams = mix((total[gram:] - total[:-gram]) * down[: size - gram + 1])
    smallest = sliding_min(grams, windows.size - gram + 1)
    whole = np.arange(len(smallest)) + windows.size <= np.repeat(rows[1:], np.diff(rows))[: len(smallest)]
    change = np.ones(len(smallest) + 1, bool)
    # A minimiser that falls out on the left and comes again is another one, so text that repeats itself gives several stretches.
    change[1:-1] = (smallest[1:] != smallest[:-1]) | (grams[: len(smallest) - 1] == smallest[:-1]) | ~(whole[1:] & whole[:-1])
    start = np.flatnonzero(change[:-1] & whole)
    stop = np.flatnonzero(change[1:] & whole) + 1
    row = np.searchsorted(rows, start, side="right") - 1
    if only is not None:
        chosen = only(row, start - rows[row])
        start, stop, row = start[chosen], stop[chosen], row[chosen]
    end = stop - 1 + windows.size
    out = Stretches(batch.column("doc_id").to_numpy()[row], start - rows[row], stop - start, smallest[start], mix((total[end] - total[start]) * down[start]), np.zeros(len(start), bool))
    if with_text:
        view = data.tobytes()
        out.text = [view[i:j] for i, j in zip(first[start].tolist(), last[end - 1].tolist(), strict=True)]
    return out


def equal_groups(found: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal stretches together, by document, and where each group starts in it."""
    order = np.lexsort((found.start, found.doc, found.content, found.minimiser))
    m, c = found.minimiser[order], found.content[order]
    return order, np.flatnonzero(np.concatenate([[True], (m[1:] != m[:-1]) | (c[1:] != c[:-1])])) if len(order) else order


def planes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of each number, all first bytes first, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def zigzag(values: np.ndarray) -> np.ndarray:
    """Differences of neighbours as small numbers without a sign."""
    step = np.diff(values, prepend=0)
    return step << 1 ^ step >> 63


#: Bytes kept of each column; a minimiser needs few beside its bucket.
WIDTHS = {"doc": 8, "start": 8, "count": 8, "minimiser": 4, "content": 6}


def pack(found: Stretches, buckets: int) -> bytes:
    columns = {"doc": zigzag(found.doc), "start": zigzag(found.start), "count": found.count, "minimiser": found.minimiser // np.uint64(buckets), "content": found.content}
    parts = [planes(columns[c], width) for c, width in WIDTHS.items()] + [found.several.tobytes()]
    if found.text is not None:
        parts += [planes(np.array([len(t) for t in found.text], np.int64)), *found.text]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(packed: bytes, size: int, bucket: int, with_text: bool) -> Stretches:
    data, at = zstandard.ZstdDecompressor().decompress(packed), 0

    def column(width: int) -> np.ndarray:
        nonlocal at
        out = np.zeros((size, 8), np.uint8)
        out[:, :width] = np.frombuffer(data, np.uint8, width * size, at).reshape(width, size).T
        at += width * size
        return out.view("<i8")[:, 0]

    doc, start, count, minimiser, content = (column(width) for width in WIDTHS.values())
    back = lambda step: np.cumsum(step >> 1 ^ -(step & 1))
    several = np.frombuffer(data, np.bool_, size, at)
    at += size
    out = Stretches(back(doc), back(start), count, minimiser.view(np.uint64) << np.uint64(32) | np.uint64(bucket), content.view(np.uint64), several)
    if with_text:
        ends = np.cumsum(column(8)) + at
        out.text = [data[i:j] for i, j in zip([at, *ends[:-1].tolist()], ends.tolist(), strict=True)]
    return out


def joined(parts: list[Stretches]) -> Stretches:
    text = None if parts[0].text is None else [t for p in parts for t in p.text]
    return Stretches(*(np.concatenate([getattr(p, c) for p in parts]) for c in COLUMNS), text)


def _send(found: Stretches, buckets: int) -> pa.RecordBatch:
    """One row for each bucket."""
    bucket = (found.minimiser % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    here, at = np.unique(bucket[order], return_index=True)
    parts = [found.take(part) for part in np.split(order, at[1:])] if len(here) else []
    return pa.RecordBatch.from_arrays([pa.array(here, pa.int32()), pa.array([len(p.doc) for p in parts], pa.int32()), pa.array([pack(p, buckets) for p in parts], pa.binary())], names=BLOB_NAMES)


def _received(batches: Iterator[pa.RecordBatch], with_text: bool) -> Stretches | None:
    parts = [unpack(packed.as_py(), size, bucket, with_text) for batch in batches for bucket, size, packed in zip(batch.column("bucket").to_pylist(), batch.column("size").to_pylist(), batch.column("packed"), strict=True)]
    return joined(parts) if parts else None


def _with_nulls(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The batch with all columns of ``schema``."""
    have = set(batch.schema.names)
    return pa.RecordBatch.from_arrays([batch.column(f.name) if f.name in have else pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema)


def crowded(found: Stretches, different: int) -> np.ndarray:
    """Whether each stretch's minimiser has more than so many different stretches, or over CROWDED_BUCKET in all."""
    _, first = np.unique(found.content, return_index=True)
    many = []
    for minimiser, limit in ((found.minimiser[first], different), (found.minimiser, CROWDED_BUCKET)):
        value, count = np.unique(minimiser, return_counts=True)
        many.append(value[count > limit])
    return np.isin(found.minimiser, np.concatenate(many))


def _marks(found: Stretches) -> Stretches:
    """One entry without windows for each minimiser, to say that it is crowded."""
    marks = found.take(np.unique(found.minimiser, return_index=True)[1])
    marks.count = np.zeros_like(marks.count)
    return marks


def meet(texts: DataFrame, windows: Windows, settle: Settle, buckets: int) -> DataFrame:
    """(doc_id, start, count, step): repeated windows, and those still to compare or count."""
    step = lambda batch, known: batch.append_column("step", pa.array(np.full(batch.num_rows, known, np.int32)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, limit=4 * SLICE)):
            found = joined([stretches(batch, windows, with_text=False) for batch in slices(part, limit=SLICE)])
            done, ask = settle(found)
            yield _with_nulls(step(found.runs(done), REPEATED), MIXED)
            found = found.take(ask)
            many = crowded(found, CROWDED_SLICE)
            yield _with_nulls(step(found.runs(many), COUNT), MIXED)
            yield _with_nulls(_send(joined([found.take(~many), _marks(found.take(many))]), buckets), MIXED)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[pa.RecordBatch] = []

        def packed_only() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch.column("packed").is_valid())
                known.append(batch.filter(batch.column("packed").is_null()).select([*RUN_NAMES, "step"]))

        found = _received(packed_only(), with_text=False)
        yield from known
        if found:
            marked = np.unique(found.minimiser[found.count == 0])
            found = found.take(found.count > 0)
            done, ask = settle(found)
            yield step(found.runs(done), REPEATED)
            found = found.take(ask)
            many = np.isin(found.minimiser, marked) | crowded(found, CROWDED_BUCKET)
            yield step(found.runs(many), COUNT)
            found = found.take(~many)
            yield step(found.runs(different_only(found)), COMPARE)

    # Runs need no bucket; their document spreads them.
    sent = texts.mapInArrow(send, f"{BLOBS}, {RUNS}, step int")
    return sent.repartition(buckets, F.coalesce("bucket", F.pmod("doc_id", F.lit(buckets)))).mapInArrow(receive, f"{RUNS}, step int")


def count_singly(texts: DataFrame, windows: Windows, again: Column) -> DataFrame:
    """(doc_id, start, count): repeated windows among the ``runs`` that come with the texts.

    Windows are equal if 128 bits of hashes are.  ``again`` says whether one of several
    equal windows is repeated, from its doc_id and ``least``, the smallest of them all.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=SLICE)):
            items, rows, *_ = items_of(batch, windows)
            chosen = batch.column("runs")
            start, count = (chosen.flatten().field(c).to_numpy() for c in ("start", "count"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(chosen.offsets.to_numpy()))
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row, place = np.repeat(row, count), np.repeat(start, count) + within
            at = rows[row] + place
            up, down = powers(len(items) + 1)
            hashes = []
            for kind in (items, mix(items ^ BASE)):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(kind * up[: len(kind)], dtype=np.uint64)])
                hashes.append(mix((total[at + windows.size] - total[at]) * down[at]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*hashes, batch.column("doc_id").to_numpy()[row], place)], names=["hash_1", "hash_2", "doc_id", "start"])

    key = ["hash_1", "hash_2"]
    single = texts.mapInArrow(cut, "hash_1 long, hash_2 long, doc_id long, start long")
    several = single.groupBy(key).agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    found = single.join(several, key).where(again).select("doc_id", "start")
    # Neighbours become one run: their start and their rank in the document grow alike.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("start"))
    return found.withColumn("run", F.col("start") - rank).groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.count("*").alias("count")).select("doc_id", "start", "count")


def compare(texts: DataFrame, windows: Windows, judge: Callable[[Stretches], Iterator[pa.RecordBatch]], buckets: int) -> DataFrame:
    """(doc_id, start, count): windows judged as repeated, of texts that come with the ``runs`` to compare."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=SLICE)):
            chosen = batch.column("runs")
            start, count = (chosen.flatten().field(c).to_numpy() for c in ("start", "count"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(chosen.offsets.to_numpy()))
            asked = row << 40 | start
            order = np.argsort(asked)
            first, stop = asked[order], (asked + count)[order]

            def wanted(row: np.ndarray, place: np.ndarray, first: np.ndarray = first, stop: np.ndarray = stop) -> np.ndarray:
                mine = row << 40 | place
                at = np.searchsorted(first, mine, side="right") - 1
                return (at >= 0) & (mine < stop[np.maximum(at, 0)])

            yield _send(stretches(batch, windows, with_text=True, only=wanted), buckets)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := _received(batches, with_text=True):
            yield from judge(found)

    return texts.mapInArrow(send, BLOBS).repartition(buckets, "bucket").mapInArrow(receive, RUNS)


BLOB_NAMES, RUN_NAMES = ["bucket", "size", "packed"], ["doc_id", "start", "count"]
MIXED = pa.schema([("bucket", pa.int32()), ("size", pa.int32()), ("packed", pa.binary()), *((c, pa.int64()) for c in RUN_NAMES), ("step", pa.int32())])


def different_only(found: Stretches) -> np.ndarray:
    """Whether another stretch with the same minimiser has other content, so that windows must be compared."""
    order = np.lexsort((found.content, found.minimiser))
    m, c = found.minimiser[order], found.content[order]
    first = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1]])) if len(m) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(m)))
    out = np.zeros(len(m), bool)
    out[order] = np.repeat(c[first] != c[first + size - 1], size) if len(m) else False
    return out


def bucket_count(texts: DataFrame) -> int:
    """Buckets that stay the same size however much text there is, and however few partitions it comes in."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(BUCKETS_PER_PARTITION * max(1, texts.rdd.getNumPartitions()), -(-size // BUCKET_BYTES))


def repeated_windows(texts: DataFrame, windows: Windows, settle: Settle, judge: Callable[[Stretches], Iterator[pa.RecordBatch]], again: Column, tables: WorkTables) -> DataFrame:
    """(doc_id, text, runs) for every document: where runs of repeated windows start and how many windows they have; null if none.

    ``settle``, ``judge`` and ``again`` hold the same rule for equal stretches, for strings with a common minimiser and for single windows.
    """
    buckets = bucket_count(texts)
    listed = lambda df: df.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    met = tables.save(meet(texts, windows, settle, buckets), "met")
    open_runs = lambda step: texts.join(listed(met.where(F.col("step") == step)), "doc_id")
    # In one query, so that all branches share one shuffle of the texts.
    judged = tables.save(compare(open_runs(COMPARE), windows, judge, buckets).union(count_singly(open_runs(COUNT), windows, again)), "judged")
    return texts.join(listed(met.where(F.col("step") == REPEATED).drop("step").union(judged)), "doc_id", "left")


def covered(runs_of_text: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Maximal runs of items that repeated windows cover, as (start, end)."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["count"] - 1 + window) for r in runs_of_text or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
