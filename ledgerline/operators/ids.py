"""Surrogate ids that are exact ranks, computed without a global window.

A window over the whole table would pull every row into one task.  Instead the
rows are range-partitioned by the ranking key and sorted inside each
partition; each row takes its position inside its partition, and a tiny table
of per-partition counts (one row per partition) gives each partition its
starting offset.  The partitioned rows are checkpointed first, because range
partitioning samples the data and must not be recomputed with other bounds
between counting and numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def rank_ids(df: DataFrame, order_cols: list[str], id_col: str = "id", start: int | DataFrame = 0) -> DataFrame:
    """Add ``id_col`` = start + 1-based rank of the row by ``order_cols``.

    ``order_cols`` should identify a row; ties are numbered in an arbitrary
    but consistent order.  ``start`` may be a number or a one-row, one-column
    DataFrame such as the maximum id already stored.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = (
        df.repartitionByRange(_partitions(df), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # One row per partition: a window without partitioning is fine here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        row = start.first()  # a single number, like a load cursor
        start = int(row[0]) if row is not None and row[0] is not None else 0
    offsets = offsets.withColumn("_base", F.lit(int(start)).cast("long"))
    numbered = staged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_base") + F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1).cast("long")
    )
    return numbered.drop("_part", "_seq", "_n", "_first", "_offset", "_base")


def keep_ids(existing: DataFrame, rows: DataFrame, key_cols: list[str], id_col: str = "id") -> DataFrame:
    """Give ``rows``, numbered anew, the ids that their keys have in ``existing``.

    Rows that share a key are matched in the order of their ids.  New rows are
    numbered above the current maximum."""
    nth = F.row_number().over(Window.partitionBy(*key_cols).orderBy(id_col)).alias("_nth")
    numbered = rows.select("*", nth).drop(id_col)
    return continue_ids(existing.select(*key_cols, id_col, nth), numbered, [*key_cols, "_nth"], id_col).select(*rows.columns)


def continue_ids(existing: DataFrame, new_rows: DataFrame, key_cols: list[str], id_col: str = "id") -> DataFrame:
    """Ids for a second load: keys already in ``existing`` keep their id, new
    keys are numbered above the current maximum by rank of their key."""
    known = existing.select(*key_cols, id_col)
    kept = new_rows.join(known, key_cols, "inner")
    fresh = new_rows.join(known.select(*key_cols), key_cols, "left_anti")
    top = existing.agg(F.max(id_col).alias("_max"))
    numbered = rank_ids(fresh, key_cols, id_col, start=top)
    return kept.unionByName(numbered)
