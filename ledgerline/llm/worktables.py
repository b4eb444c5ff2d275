"""Intermediate tables in the shared folder, and the common reading of inputs.

Operators with several passes write what the passes share as Parquet under the
folder named by ``spark.checkpoint.dir``.  A lost executor then costs only the
tasks it ran, and lineages stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir


class WorkTables:
    """Tables of one run of one operator, in a new folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.folder}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def texts_by_id(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``doc_id`` (long) and ``text`` (null stays null), one row per id.

    Rows without an id are left out.  If an id is repeated, its smallest text
    counts; finding out reads the id column only, so unique ids cost no shuffle
    of texts.
    """
    rows = df.select(df[id_col].cast("long").alias("doc_id"), df[text_col].cast("string").alias("text")).where("doc_id is not null")
    repeated = rows.groupBy("doc_id").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.groupBy("doc_id").agg(F.min("text").alias("text"))
