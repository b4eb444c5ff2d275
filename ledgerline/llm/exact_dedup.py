"""Exact deduplication by radix partitioning on successive bytes of the text.

Documents start as one group.  Each pass splits every group by the next bytes of
the text and names the parts by their smallest document id.  A document alone in
its part is unique; a part whose text has ended holds equal texts, and its name is
the id of the copy to keep.  Only the undecided rest enters the next pass, which
looks at eight times as many bytes, so texts are compared as they are, without a
digest, in a number of passes that grows with the logarithm of their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .worktables import WorkTables, texts_by_id

FIRST_WIDTH, GROWTH, LAST_WIDTH = 64, 8, 1 << 20


def normalised(text: Column) -> Column:
    """Runs of space and control characters 0x09 to 0x0D as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, keep_id, group_size, kept.

    Texts are equal if they are identical after ``normalised``; null and empty
    texts are equal.  The smallest id of a group is kept.  Rows without an id are
    left out and a repeated id counts once, with its smallest text.  A group may
    hold any share of all rows: it is counted with partial sums, and its rows then join
    their count.
    """
    tables = WorkTables(documents.sparkSession, "exact-dedup")
    rest = texts_by_id(documents, id_col, text_col).select("doc_id", F.lit(0).cast("long").alias("part"), F.encode(normalised(F.col("text")), "UTF-8").alias("bytes"))
    width, decided = FIRST_WIDTH, []
    while True:
        head = rest.select("doc_id", "part", F.substring("bytes", 1, width).alias("head"), (F.length("bytes") <= width).alias("ended"), F.expr(f"substring(bytes, {width + 1})").alias("bytes"))
        parts = head.groupBy("part", "head", "ended").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        split = tables.save(head.join(parts, ["part", "head", "ended"]).select("doc_id", "keep_id", "group_size", "ended", F.when(~F.col("ended") & (F.col("group_size") > 1), F.col("bytes")).alias("bytes")), "split")
        done = F.col("ended") | (F.col("group_size") == 1)
        decided.append(split.where(done).select("doc_id", "keep_id", "group_size"))
        rest = split.where(~done).select("doc_id", F.col("keep_id").alias("part"), "bytes")
        if rest.isEmpty():
            break
        width = min(width * GROWTH, LAST_WIDTH)
    return reduce(DataFrame.union, decided).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def exact_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for every document, with a digest of its normalised text."""
    documents = read_table(spark, source_dir, "documents")
    digests = texts_by_id(documents).select("doc_id", F.sha2(F.encode(normalised(F.col("text")), "UTF-8"), 256).alias("text_sha256"))
    return exact_duplicates(documents).join(digests, "doc_id")
