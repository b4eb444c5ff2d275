"""Monthly result of the platform: what comes in per restaurant, what restaurants and couriers are due, what stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..operators.store import write_tables
from ..sources.tables import read_table
from . import couriers as C
from .as_of import foreign_documents, own_documents
from .snowflake import Snowflake

MONTH = ["restaurant_key", "year", "month"]
AMOUNTS = ["total_sum", "bonus_payment", "courier_tips_sum", "courier_reward_sum"]


def monthly_result(sales: DataFrame, orders: DataFrame, priced: DataFrame) -> DataFrame:
    """One row per restaurant and month with sales of closed orders or with deliveries.

    ``orders`` has one row per order.  Sales count in the month of the order, deliveries in the month
    for which they are paid; those of unknown orders have no restaurant.  Both are summed per order
    first, so that a restaurant with very many of them, or deliveries without an order, are few rows to join."""
    total = lambda c: F.sum(c).alias(c)
    none = lambda c: F.lit(None).cast("decimal(38,5)").alias(c)
    sold = sales.groupBy("order_key").agg(total("total_sum"), total("bonus_payment")).join(orders.where("order_status = 'CLOSED'"), "order_key")
    sold = sold.select("restaurant_key", F.year("ts").alias("year"), F.month("ts").alias("month"), *AMOUNTS[:2], *map(none, AMOUNTS[2:]))
    paid = priced.groupBy(F.col("order_id").alias("order_key"), F.col("settlement_year").alias("year"), F.col("settlement_month").alias("month"))
    paid = paid.agg(total("courier_tips_sum"), total("courier_reward_sum")).join(orders.select("order_key", "restaurant_key"), "order_key", "left")
    both = sold.union(paid.select(*MONTH, *map(none, AMOUNTS[:2]), *AMOUNTS[2:]))
    sums = both.groupBy(*MONTH).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,5)").alias(c) for c in AMOUNTS))
    turnover, bonus, tips, reward = map(F.col, AMOUNTS)
    fee = M.processing_fee(turnover)
    money = lambda value, name: M.round_half_up(value, 5, M.MONEY).alias(name)
    return sums.select(
        *MONTH, money(turnover, "orders_total"), money(turnover - fee - bonus, "restaurant_reward"),
        money(tips, "courier_tips"), money(reward, "courier_reward"), money(fee + tips - reward, "platform_result"),
    )


def ledger_differences(result: DataFrame, priced: DataFrame) -> DataFrame:
    """Months whose courier rewards do not add up to those of the courier ledger; none if all is well."""
    ledger = C.ledger_sums(priced, ["courier_id", "settlement_year", "settlement_month"])
    ledger = ledger.groupBy(F.col("settlement_year").alias("year"), F.col("settlement_month").alias("month")).agg(F.coalesce(F.sum("couriers_reward_sum"), F.lit(0)).alias("ledger_reward"))
    months = result.groupBy("year", "month").agg(F.sum("courier_reward").alias("courier_reward"))
    return months.join(ledger, ["year", "month"], "full").where(F.coalesce("courier_reward", F.lit(0)) != F.coalesce("ledger_reward", F.lit(0)))


def platform_result_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result; beside it what could not be loaded, what waits for a parent, and differences from the ledger."""
    restaurants, users, orders = (read_table(spark, source_dir, f"{name}_docs") for name in ("restaurant", "user", "order"))
    feed = read_table(spark, source_dir, "delivery_feed")
    snow = Snowflake(own_documents(restaurants), own_documents(users), own_documents(orders), read_table(spark, source_dir, "bonus_events"))
    deliveries = C.typed_deliveries(C.delivery_classes(feed))
    priced = C.price_deliveries(deliveries, C.monthly_ratings(deliveries)).checkpoint()
    result = monthly_result(snow.fact_lines, snow.settled_orders, priced).checkpoint()
    strangers = {f"foreign_{name}": foreign_documents(docs) for name, docs in (("restaurants", restaurants), ("users", users), ("orders", orders))}
    return write_tables(
        spark, "platform_result", result, ledger_differences=ledger_differences(result, priced), pending_orders=snow.pending_orders,
        pending_sales_events=snow.pending_events, quarantine_deliveries=C.unparseable_records(feed), **snow.rejected(), **strangers,
    )
