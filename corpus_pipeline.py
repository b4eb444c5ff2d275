"""From raw documents to training sequences: a pipeline of five stages.

Each stage works on all documents that the one before kept.  ``run`` writes every
stage's result as Parquet in the shared folder and reads it back, so a stage that
fails or loses executors never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_passages
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.language_id import UNKNOWN, held_out, predict_language
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.worktables import WorkTables
from ledgerline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents with a known language, also if they mix several."""
    found = predict_language(docs, docs.where(~held_out()))
    return docs.join(found.where(F.col("lang_pred") != UNKNOWN).select("doc_id"), "doc_id", "left_semi")


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def no_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def no_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_passages(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", no_near_copies),
    ("decontamination", no_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
