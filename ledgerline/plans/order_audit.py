"""Checks of what closed orders cost: amounts that differ between systems, and transactions sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import money as M
from ..operators.latest import pick_per_key
from ..sources.tables import read_table
from . import couriers as C
from .as_of import own_documents
from .snowflake import Snowflake, order_totals, order_versions


def closed_order_amounts(order_docs: DataFrame, field: str) -> DataFrame:
    """Orders whose latest valid version is closed, with their user and the amount in ``field``: NULL unless it is a number."""
    valid = order_versions(order_docs).where("valid").select("object_id", "update_ts", "object_value", "order_key", "user_key", "order_status")
    latest = pick_per_key(valid, ["object_id"], ["update_ts", "object_value"]).where("order_status = 'CLOSED'")
    return J.with_fields(latest, "object_value", lambda v: {field: J.number(v, f"$.{field}", M.MONEY)}).select("order_key", "user_key", field)


def delivered_sums(stored: DataFrame) -> DataFrame:
    """The order sum that the latest stored delivery record of each order states."""
    fields = lambda v: {"order_key": J.get(v, "$.order_id", "string"), "delivery_sum": J.number(v, "$.sum", M.MONEY)}
    records = J.with_fields(stored.select("fetch_ts", "object_value"), "object_value", fields)
    return pick_per_key(records.where("order_key is not null"), ["order_key"], ["fetch_ts", "object_value"]).select("order_key", "delivery_sum")


def order_amount_audit(closed: DataFrame, totals: DataFrame, delivered: DataFrame) -> DataFrame:
    """Closed orders with an amount that is missing, or that differs from the cost in the order document."""
    amounts = closed.withColumnRenamed("cost", "order_cost").join(totals.select("order_key", F.col("order_total").alias("facts_total")), "order_key", "left")
    amounts = amounts.join(delivered, "order_key", "left")
    issues = {
        "no_cost": "order_cost is null", "no_facts": "facts_total is null", "no_delivery": "delivery_sum is null",
        "facts_differ": "facts_total != order_cost", "delivery_differs": "delivery_sum != order_cost",
    }
    found = F.array_compact(F.array(*(F.when(F.expr(rule), name) for name, rule in issues.items())))
    return amounts.select("order_key", "order_cost", "facts_total", "delivery_sum", found.alias("issues")).where(F.size("issues") > 0)


def resent_transactions(snow: Snowflake) -> DataFrame:
    """Transactions of closed orders that were sent again under another event id, and what the repeats overpay.

    Events are summed one by one first; those of equal content then meet by its hash, and the one
    with the smallest id is the one that counts."""
    sums = snow.fact_lines.groupBy("event_id", "order_key").agg(F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("bonus"))
    hashes = snow.events.where("valid").select("event_id", J.canonical_hash("event_value").alias("content"))
    copies = sums.join(hashes, "event_id").groupBy("content", "order_key").agg(
        F.min(F.struct("event_id", "total", "bonus")).alias("first"), F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"), F.sum("bonus").alias("bonus"),
    ).where("n > 1")
    total, bonus = F.col("total") - F.col("first.total"), F.col("bonus") - F.col("first.bonus")
    return copies.join(snow.settled_orders.where("order_status = 'CLOSED'"), "order_key").select(
        F.col("first.event_id").alias("first_event_id"), "order_key", "restaurant_key", F.to_date("ts").alias("settlement_date"), (F.col("n") - 1).alias("repeats"),
        M.round_half_up(total, 5, M.MONEY).alias("extra_total"), M.round_half_up(total - M.processing_fee(total) - bonus, 5, M.MONEY).alias("extra_reward"),
    )


def _own_snowflake(spark: SparkSession, source_dir: str) -> Snowflake:
    docs = (own_documents(read_table(spark, source_dir, name)) for name in ("restaurant_docs", "user_docs", "order_docs"))
    return Snowflake(*docs, read_table(spark, source_dir, "bonus_events"))


def order_amount_audit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    snow = _own_snowflake(spark, source_dir)
    stored = C.delivery_classes(read_table(spark, source_dir, "delivery_feed"))
    return order_amount_audit(closed_order_amounts(snow.order_docs, "cost"), order_totals(snow.fact_lines, snow.settled_orders), delivered_sums(stored))


def resent_transactions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return resent_transactions(_own_snowflake(spark, source_dir))
