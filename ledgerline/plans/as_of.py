"""Looking up what was in effect at a time: names and prices as of each order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..sources.tables import read_table
from .history import product_price_history, restaurant_history
from .snowflake import Snowflake


def as_of(facts: DataFrame, periods: DataFrame, keys: list[str], ts: str, take: list[str]) -> DataFrame:
    """``facts`` with the columns ``take`` of the period that their time falls in, or NULL.

    ``periods`` has no two for one key and time, each from ``active_from`` up to but not at
    ``active_to``.  They are dealt to the months they reach into, and facts meet those of their
    own month only.  So a key with very many facts is many small groups, and joining costs no
    more for a long history.  A fact with a NULL key or time stays, too."""
    first, last = facts.agg(F.min(ts), F.max(ts)).first()
    month = lambda time: F.trunc(time, "month")
    # Months before the first fact or after the last are of no use.
    near = periods.where((F.col("active_from") <= F.lit(last)) & (F.col("active_to") > F.lit(first)) & (F.col("active_from") < F.col("active_to")))
    months = F.sequence(month(F.greatest("active_from", F.lit(first))), month(F.least("active_to", F.lit(last))), F.expr("interval 1 month"))
    dealt = near.select(*(F.col(k).alias(f"_{k}") for k in keys), F.explode(months).alias("_month"), "active_from", "active_to", F.struct(*take).alias("_found"))
    fits = [F.col(k) == F.col(f"_{k}") for k in keys] + [month(F.col(ts)) == F.col("_month"), F.col("active_from") <= F.col(ts), F.col(ts) < F.col("active_to")]
    return facts.join(dealt, reduce(Column.__and__, fits), "left").select(*facts.columns, *(F.col(f"_found.{c}").alias(c) for c in take))


def own_documents(docs: DataFrame) -> DataFrame:
    """Versions whose ``_id`` is that of their document."""
    return docs.where(_is_own())


def foreign_documents(docs: DataFrame) -> DataFrame:
    """The versions that ``own_documents`` leaves out."""
    return docs.where(~F.coalesce(_is_own(), F.lit(False)))


def _is_own() -> Column:
    return J.get(J.parse("object_value"), "$._id", "string") == F.col("object_id")


def sales_as_of_order(restaurant_docs: DataFrame, user_docs: DataFrame, order_docs: DataFrame, bonus_events: DataFrame) -> DataFrame:
    """Every sales line with the restaurant's name and the item's menu price when the order was placed.
    A later rename or price change alters no earlier line; where nothing was in effect, the columns are NULL."""
    restaurants = own_documents(restaurant_docs)
    snow = Snowflake(restaurants, own_documents(user_docs), own_documents(order_docs), bonus_events)
    orders = snow.settled_orders.select("order_key", "restaurant_key", F.col("ts").alias("order_ts"))
    lines = snow.fact_lines.select("event_id", "line_no", "order_key", "product_key", "total_sum").join(orders, "order_key").checkpoint()
    names = restaurant_history(restaurants).withColumnRenamed("restaurant_id", "restaurant_key")
    prices = product_price_history(restaurants).select(
        F.col("restaurant_id").alias("restaurant_key"), F.col("product_id").alias("product_key"), F.col("product_price").alias("menu_price"),
        F.col("active_from").alias("price_from"), "active_from", "active_to",
    )
    named = as_of(lines, names, ["restaurant_key"], "order_ts", ["restaurant_name"])
    return as_of(named, prices, ["restaurant_key", "product_key"], "order_ts", ["menu_price", "price_from"]).select(
        "event_id", "line_no", "order_key", "restaurant_key", "restaurant_name", "product_key", "order_ts", "total_sum", "menu_price", "price_from",
    )


def sales_as_of_order_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_as_of_order(*(read_table(spark, source_dir, n) for n in ("restaurant_docs", "user_docs", "order_docs", "bonus_events")))
