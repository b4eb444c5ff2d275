"""Token ids in training order, as binary files of fixed-size records.

Documents are cut into sequences of equal length as they stream by.  A keyed Feistel
permutation gives each sequence a place in the training order: its number goes in,
and as the permutation covers more numbers than there are places, results outside are
put in again until one falls inside.  Equal ranges of places form the shards.  The
places have gaps, which counting closes: a sequence's slot is its rank.  Record i of a
shard starts at byte i * stride, so a reader can go on from any slot.
"""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_arrays import mix, slices
from .tokens import END_OF_TEXT, encode, encoding, tokenizer_path
from .worktables import WorkTables, texts_by_id

LENGTH, KEY = 1024, 20_240_229
#: Numbers kept for the sequences of one input partition.
PER_PARTITION = 1 << 31
ROUNDS = 4
INDEX = "shard long, record long, n_tokens int, ids_crc32 long, doc_ids array<long>"


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size) by a balanced Feistel network with cycle-walking."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + turn) % (1 << 63))) & low)
        return left << half | right

    out = once(numbers.astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _sequences(partitions: int, length: int, key: int, tokenizers: str | None):
    """(shard, place, n_tokens, ids, doc_ids) for one partition's documents, end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number, size = encoding(tokenizer_path(tokenizers)), TaskContext.get().partitionId() * PER_PARTITION, partitions * PER_PARTITION
        ids, owners = np.zeros(0, "<u2"), np.zeros(0, np.int64)

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal ids, owners, number
            count = -(-len(ids) // length) if last else len(ids) // length
            place = permuted(number + np.arange(count), size, key)
            rows = [ids[k * length : (k + 1) * length] for k in range(count)]
            docs = [np.unique(owners[k * length : (k + 1) * length]) for k in range(count)]
            ids, owners, number = ids[count * length :], owners[count * length :], number + count
            return pa.RecordBatch.from_arrays(
                [pa.array(place // PER_PARTITION), pa.array(place), pa.array([len(r) for r in rows], pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(docs, pa.list_(pa.int64()))],
                names=["shard", "place", "n_tokens", "ids", "doc_ids"],
            )

        for batch in (part for whole in batches for part in slices(whole)):
            new = [np.append(encode(text.as_py(), coder), np.uint32(END_OF_TEXT)) for text in batch.column("text")]
            ids = np.concatenate([ids, *new]).astype("<u2")
            owners = np.concatenate([owners, np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in new])])
            yield cut(last=False)
        if len(ids):
            yield cut(last=True)

    return run


def _write(folder: str, length: int):
    """Write each shard under a name of its own, then move it into place, so a repeated task does no harm."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, file, part, record = None, None, "", 0

        def close() -> None:
            if file is not None:
                file.close()
                store.move(part, posixpath.join(root, shard_name(shard)))

        for batch in batches:
            rows = []
            for at, n, ids, docs in zip(*(batch.column(c) for c in ("shard", "n_tokens", "ids", "doc_ids")), strict=True):
                if at.as_py() != shard:
                    close()
                    shard, part, record = at.as_py(), posixpath.join(root, f".{uuid.uuid4().hex}"), 0
                    file = store.open_output_stream(part)
                file.write(ids.as_py().ljust(2 * length, b"\0"))
                rows.append((shard, record, n.as_py(), zlib.crc32(ids.as_py()), docs.as_py()))
                record += 1
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])
        close()

    return run


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def read_records(folder: str, shard: int, first: int = 0, count: int | None = None, length: int = LENGTH) -> np.ndarray:
    """Records of a shard as rows of ids, from any record on; places after a sequence's end are 0."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(posixpath.join(root, shard_name(shard))) as file:
        file.seek(first * 2 * length)
        return np.frombuffer(file.read(None if count is None else count * 2 * length), "<u2").reshape(-1, length)


def write_token_shards(documents: DataFrame, folder: str | None = None, length: int = LENGTH, key: int = KEY, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents' token ids; one row per sequence: slot, shard, record, n_tokens, ids_crc32, doc_ids, folder.

    ``folder`` is a URI that all executors reach, by default a new one in the shared
    folder.  Each document ends with an end token, so null and empty texts give one
    token.  Only the last sequence of an input partition may be shorter than
    ``length``; its record is filled up with zeros.  Rows without an id are left out
    and a repeated id counts once, with its smallest text.
    """
    tables = WorkTables(documents.sparkSession, "token-shards")
    folder = re.sub("^file:/+", "/", folder or tables.path("shards"))
    texts = texts_by_id(documents, id_col, text_col)
    shards = max(1, texts.rdd.getNumPartitions())
    made = texts.mapInArrow(_sequences(shards, length, key, tokenizers), "shard long, place long, n_tokens int, ids binary, doc_ids array<long>")
    index = tables.save(made.repartition(shards, "shard").sortWithinPartitions("shard", "place").mapInArrow(_write(folder, length), INDEX), "index")
    # One row per shard in this window.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return index.join(F.broadcast(starts), "shard").select((F.col("start") + F.col("record")).alias("slot"), *index.columns, F.lit(folder).alias("folder"))


def token_shards_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token shards in training order, and where each sequence is."""
    return write_token_shards(read_table(spark, source_dir, "documents")).drop("folder")
