"""Documents packed into as few fixed-size training sequences as possible.

Spark tokenizes, counts pieces by length, and numbers the pieces of each length.
The plan for the lengths then says where the i-th piece of a length goes, so
placing a piece is one lookup, wherever its document is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..sources.tables import read_table
from .packing_plan import Bins, plan
from .text_arrays import slices
from .tokens import END_OF_TEXT, encode, encoding, tokenizer_path
from .worktables import WorkTables, texts_by_id

CAPACITY = 1024
#: Pieces of one length are numbered in parts of about so many rows.
PART_ROWS = 50_000


def _pieces(capacity: int, tokenizers: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(tokenizer_path(tokenizers))
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py(), coder), np.uint32(END_OF_TEXT)).astype("<u4")
                # All pieces but the first are full.
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _place(bins: list[Bins]):
    """Look up the sequence and offset of the n-th piece of a length."""
    slots, used, sequence = [], {}, 0
    for b in bins:
        offset = 0
        for n in b.lengths:
            slots.append((n << 44 | used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + b.count
            offset += n
        sequence += b.count
    table = np.array(sorted(slots), np.int64).reshape(-1, 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() << 44 | batch.column("number").to_numpy()
            slot = table[np.searchsorted(table[:, 0], key, side="right") - 1]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(slot[:, 1] + key - slot[:, 0]), pa.array(slot[:, 2])], names=[*kept.schema.names, "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and an end token, so null and empty texts take one
    place.  Only documents longer than ``capacity`` are cut.  Pieces of a sequence
    lie one after another from offset 0.  Rows without an id are left out and a
    repeated id counts once, with its smallest text.
    """
    tables = WorkTables(documents.sparkSession, "packing")
    pieces = tables.save(texts_by_id(documents, id_col, text_col).mapInArrow(_pieces(capacity, tokenizers), "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = max(1, sum(histogram.values()) // PART_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("within", within).join(sizes, ["length", "part"]).withColumn("number", F.col("before") + F.col("within") - 1)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(_place(plan(histogram, capacity)), schema)


def packing_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
