"""Where every source row went: loaded, repeated, superseded, ignored, pending or rejected.

A row counts in the first class that fits, so the six counts of a source add up to its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..operators.store import write_tables
from ..sources.tables import read_table
from . import snowflake as SF
from .as_of import own_documents


def _tally(source: str, rows: DataFrame, current: Column) -> DataFrame:
    """Numbers of one source.  ``rows`` has what tells its rows apart, and whether each is ``ignored``
    or ``valid``; ``current`` is how many of the different valid rows are in use."""
    different = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return different.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("different"),
        F.count_if("ignored").alias("ignored"), F.count_if("valid").alias("valid"), current.alias("current"),
    ).withColumn("source", F.lit(source))


def _documents(source: str, versions: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The tally of a document source, and its rejected rows."""
    own = versions.withColumn("valid", F.coalesce(F.col("valid") & (F.col(key) == F.col("object_id")), F.lit(False)))
    rows = own.select("object_id", "update_ts", F.sha2("object_value", 256).alias("digest"), F.lit(False).alias("ignored"), "valid")
    return _tally(source, rows, F.count_distinct(F.when(F.col("valid"), F.col("object_id")))), _rejected(source, own.where("not valid"), "update_ts", "object_value")


def _rejected(source: str, rows: DataFrame, ts: str, payload: str) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), F.col(ts).alias("ts"), F.col(payload).alias("payload"))


def row_balance(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """One row per source with its six counts, and the rejected rows with their source."""
    restaurants, users, orders = (tables[n] for n in ("restaurant_docs", "user_docs", "order_docs"))
    parts = [
        _documents("restaurant_docs", SF.restaurant_versions(restaurants), "restaurant_id"),
        _documents("user_docs", SF.user_versions(users), "user_id"),
        _documents("order_docs", SF.order_versions(orders), "order_key"),
    ]
    snow = SF.Snowflake(own_documents(restaurants), own_documents(users), own_documents(orders), tables["bonus_events"])

    sale, all_events = F.col("event_type") == "bonus_transaction", tables["bonus_events"]
    usable = all_events.join(snow.events.where("valid").select(F.col("event_id").alias("id"), F.lit(True).alias("valid")), "id", "left")
    events = usable.select("id", "event_ts", "event_type", F.sha2("event_value", 256).alias("digest"), F.coalesce(~sale, F.lit(True)).alias("ignored"), F.coalesce("valid", F.lit(False)).alias("valid"))
    parts.append((_tally("bonus_events", events, F.count_if("valid")), _rejected("bonus_events", snow.events.where("not valid"), "event_ts", "event_value")))

    named = lambda v: {"valid": J.is_object(v) & J.is_text(v, "$._id") & J.is_text(v, "$.name")}
    feed = J.with_fields(tables["courier_feed"], "record", named)
    newest = feed.agg(F.max("fetch_ts")).first()[0]
    latest = F.col("fetch_ts") == (T.ts_literal(newest) if newest else F.lit(None))
    couriers = feed.select("fetch_ts", F.sha2("record", 256).alias("digest"), F.lit(False).alias("ignored"), "valid")
    parts.append((_tally("courier_feed", couriers, F.count_if(F.col("valid") & latest)), _rejected("courier_feed", feed.where("not valid"), "fetch_ts", "record")))

    # Deliveries of equal content are one, whenever they came; broken ones are equal if fetch and text are.
    feed = J.with_fields(tables["delivery_feed"], "record", lambda v: {"content": J.content_hash(v)})
    valid = F.col("content").isNotNull()
    broken = F.when(~valid, F.struct("fetch_ts", "record"))
    deliveries = feed.select("content", broken.alias("broken"), F.lit(False).alias("ignored"), valid.alias("valid"))
    parts.append((_tally("delivery_feed", deliveries, F.count_if("valid")), _rejected("delivery_feed", feed.where(~valid), "fetch_ts", "record")))

    held = lambda source, rows: rows.agg(F.count(F.lit(1)).alias("pending")).withColumn("source", F.lit(source))
    pending = held("order_docs", snow.pending_orders).union(held("bonus_events", snow.pending_events))
    n = F.col
    counts = {
        "rows": n("rows"), "loaded": n("current") - F.coalesce("pending", F.lit(0)), "repeated": n("rows") - n("different"), "superseded": n("valid") - n("current"),
        "ignored": n("ignored"), "pending": F.coalesce("pending", F.lit(0)), "rejected": n("different") - n("ignored") - n("valid"),
    }
    tallies = reduce(DataFrame.unionByName, (tally for tally, _ in parts)).join(pending, "source", "left")
    return tallies.select("source", *(c.cast("long").alias(name) for name, c in counts.items())), reduce(DataFrame.union, (rows for _, rows in parts))


def source_row_balance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("restaurant_docs", "user_docs", "order_docs", "bonus_events", "courier_feed", "delivery_feed")
    balance, rejected = row_balance({n: read_table(spark, source_dir, n) for n in names})
    return write_tables(spark, "row_balance", balance, rejected_rows=rejected)
