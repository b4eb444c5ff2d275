"""Type-2 history: one row per period in which tracked attributes stayed the same.

Versions of a document are ordered by the time written inside the document,
then by the landing time.  Windows are partitioned by document, whose version
count is small, so no window gathers a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import time as T
from ..sources.tables import read_table
from .snowflake import restaurant_versions, user_versions

VERSION_ORDER = ["doc_ts", "update_ts", "object_value"]


def periods(versions: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Collapse consecutive versions with equal ``tracked`` values into periods
    [active_from, active_to), the last one open until the far-future end."""
    w = Window.partitionBy("object_id").orderBy(*VERSION_ORDER)
    prev = F.struct(*[F.lag(c).over(w) for c in tracked])
    first_row = F.row_number().over(w) == 1
    changed = first_row | ~F.coalesce(prev.eqNullSafe(F.struct(*[F.col(c) for c in tracked])), F.lit(False))
    starts = versions.withColumn("_start", changed).where("_start")
    nxt = Window.partitionBy("object_id").orderBy(*VERSION_ORDER)
    return starts.select(
        key, *tracked, F.col("doc_ts").alias("active_from"),
        F.coalesce(F.lead("doc_ts").over(nxt), T.open_end()).alias("active_to"),
    )


def restaurant_history(restaurant_docs: DataFrame) -> DataFrame:
    versions = restaurant_versions(restaurant_docs).where("valid").select(
        "object_id", "update_ts", "object_value", "doc_ts", "restaurant_id", "restaurant_name"
    ).distinct()
    return periods(versions, "restaurant_id", ["restaurant_name"])


def user_history(user_docs: DataFrame) -> DataFrame:
    versions = user_versions(user_docs).where("valid").select(
        "object_id", "update_ts", "object_value", "doc_ts", "user_id", "user_name", "user_login"
    ).distinct()
    return periods(versions, "user_id", ["user_name", "user_login"])


def product_price_history(restaurant_docs: DataFrame) -> DataFrame:
    """Periods in which an item stayed on a restaurant's menu at one price.  A
    version that drops the item or changes its price ends the period at that
    version's time."""
    versions = restaurant_versions(restaurant_docs).where("valid").select(
        "object_id", "update_ts", "object_value", "doc_ts", "restaurant_id", "menu"
    ).distinct()
    seq_w = Window.partitionBy("object_id").orderBy(*VERSION_ORDER)
    numbered = versions.withColumn("seq", F.row_number().over(seq_w))
    items = numbered.select(
        "object_id", "restaurant_id", "seq", "doc_ts", F.posexplode("menu").alias("pos", "item")
    ).select(
        "object_id", "restaurant_id", "seq", "doc_ts", "pos",
        F.col("item._id").alias("product_id"), F.col("item.name").alias("product_name"), F.col("item.price").alias("product_price"),
    )
    first_hit = Window.partitionBy("object_id", "seq", "product_id").orderBy("pos")
    items = items.withColumn("_k", F.row_number().over(first_hit)).where(F.col("_k") == 1).drop("_k", "pos")
    w = Window.partitionBy("object_id", "product_id").orderBy("seq")
    new_period = (
        F.lag("seq").over(w).isNull()
        | (F.lag("seq").over(w) != F.col("seq") - 1)
        | (F.lag("product_price").over(w) != F.col("product_price"))
    )
    running = Window.partitionBy("object_id", "product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    tagged = items.withColumn("_new", new_period.cast("int")).withColumn("_period", F.sum("_new").over(running))
    grouped = tagged.groupBy("object_id", "product_id", "_period").agg(
        F.min_by("restaurant_id", "seq").alias("restaurant_id"),
        F.min_by("product_name", "seq").alias("product_name"),
        F.min_by("product_price", "seq").alias("product_price"),
        F.min_by("doc_ts", "seq").alias("active_from"),
        (F.max("seq") + 1).alias("end_seq"),
    )
    ends = numbered.select("object_id", F.col("seq").alias("end_seq"), F.col("doc_ts").alias("end_ts"))
    return grouped.join(ends, ["object_id", "end_seq"], "left").select(
        "restaurant_id", "product_id", "product_name", "product_price", "active_from",
        F.coalesce("end_ts", T.open_end()).alias("active_to"),
    )


def restaurant_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return restaurant_history(read_table(spark, source_dir, "restaurant_docs"))


def user_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_history(read_table(spark, source_dir, "user_docs"))


def product_price_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_price_history(read_table(spark, source_dir, "restaurant_docs"))
