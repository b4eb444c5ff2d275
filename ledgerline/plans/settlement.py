"""Restaurant settlement: what each restaurant is owed per day (or month).

Facts are first summed per order, which shrinks them by the number of lines
per order before any join; closed orders then carry their restaurant and
time, and the sums are grouped by restaurant and date.  Every money column is
rounded once, after all arithmetic on the exact sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions import time as T
from ..operators.ids import rank_ids
from ..operators.store import write_tables
from ..sources.tables import read_table
from .snowflake import Snowflake, in_calendar_range

MEASURES = [
    "orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
    "order_processing_fee", "restaurant_reward_sum",
]
# Settlement dates must lie strictly between these days.
DATE_FLOOR = dt.date(2022, 1, 1)
DATE_CEILING = dt.date(2050, 1, 1)


def closed_order_sums(lines: DataFrame, orders: DataFrame, status: str = "CLOSED") -> DataFrame:
    """Per closed order with fact lines: item quantity and money sums, with
    its restaurant id and time.  Lines are summed per order before the join,
    so the join sees one row per order."""
    per_order = lines.groupBy("order_key").agg(
        F.sum("count").alias("items"),
        F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
    )
    closed = orders.where(F.col("order_status") == status).select("order_key", "restaurant_id", "ts")
    return per_order.join(closed, "order_key")


def settlement_groups(order_sums: DataFrame, restaurants: DataFrame, grain: str = "day") -> DataFrame:
    """Exact sums per restaurant and period.  Orders are summed per
    restaurant and period before the restaurant's name is attached, so the
    dimension join sees one row per restaurant-period.  Times outside the
    calendar range have no calendar row and settle nowhere."""
    timed = order_sums.where(in_calendar_range(F.year("ts")))
    period = [F.to_date("ts").alias("date")] if grain == "day" else [F.year("ts").alias("year"), F.month("ts").alias("month")]
    grouped = timed.groupBy("restaurant_id", *period).agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("total"), F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
    )
    r = restaurants.select(F.col("id").alias("restaurant_id"), "restaurant_name", F.col("restaurant_id").alias("restaurant_key"))
    return grouped.join(r, "restaurant_id")


def settlement_measures(groups: DataFrame, count: str = "items") -> DataFrame:
    """The six measures: item (or order) count, three sums, 25% fee and the
    restaurant's reward = total - fee - bonus paid, each rounded once."""
    total = F.col("total")
    fee = M.processing_fee(total)
    return groups.select(
        *[c for c in groups.columns if c not in ("items", "orders", "total", "bonus_payment", "bonus_grant")],
        F.col(count).cast("int").alias("orders_count"),
        M.round_half_up(total, 2, M.SETTLEMENT_MONEY).alias("orders_total_sum"),
        M.round_half_up(F.col("bonus_payment"), 2, M.SETTLEMENT_MONEY).alias("orders_bonus_payment_sum"),
        M.round_half_up(F.col("bonus_grant"), 2, M.SETTLEMENT_MONEY).alias("orders_bonus_granted_sum"),
        M.round_half_up(fee, 2, M.SETTLEMENT_MONEY).alias("order_processing_fee"),
        M.round_half_up(total - fee - F.col("bonus_payment"), 2, M.SETTLEMENT_MONEY).alias("restaurant_reward_sum"),
    )


def broken_rules(date_col: str | None = "settlement_date", year_floor: int | None = None) -> F.Column:
    """Names of the range rules a settlement row breaks: the date first, then
    each negative measure in column order ('reward' for the restaurant reward,
    which goes negative when bonus payments exceed 75% of the total)."""
    checks = []
    if date_col is not None:
        d = F.col(date_col)
        checks.append(F.when(~((d > F.lit(DATE_FLOOR)) & (d < F.lit(DATE_CEILING))), F.lit("date")))
    if year_floor is not None:
        checks.append(F.when(F.col("settlement_year") < year_floor, F.lit("year")))
    for m in MEASURES:
        name = "reward" if m == "restaurant_reward_sum" else m
        checks.append(F.when(F.col(m) < 0, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def settle_days(lines: DataFrame, orders: DataFrame, restaurants: DataFrame, count: str = "items") -> tuple[DataFrame, DataFrame]:
    """dm_settlement_report rows before id assignment, and the rows failing
    the range checks.  Columns include restaurant_key for upserts by business key."""
    groups = settlement_groups(closed_order_sums(lines, orders), restaurants, "day")
    # Both results read these few rows; the facts are summed once.
    rows = settlement_measures(groups.withColumnRenamed("date", "settlement_date"), count).withColumn("rules", broken_rules()).checkpoint()
    good = rows.where(F.size("rules") == 0).drop("rules")
    return good, rows.where(F.size("rules") > 0)


def daily_settlement(snow: Snowflake, count: str = "items") -> tuple[DataFrame, DataFrame]:
    """``settle_days`` of a detail layer that is not written to tables."""
    return settle_days(snow.fact_lines, snow.settled_orders, snow.restaurants, count)


REPORT_COLUMNS = ["id", "restaurant_id", "restaurant_name", "settlement_date", *MEASURES]


def settlement_report(snow: Snowflake, count: str = "items") -> DataFrame:
    good, bad = daily_settlement(snow, count)
    report = rank_ids(good, ["restaurant_id", "settlement_date"]).select(*REPORT_COLUMNS)
    return write_tables(good.sparkSession, "dm_settlement_report", report, quarantine_settlement=bad)


def monthly_settlement(snow: Snowflake) -> DataFrame:
    groups = settlement_groups(closed_order_sums(snow.fact_lines, snow.settled_orders), snow.restaurants, "month")
    rows = settlement_measures(
        groups.withColumnRenamed("year", "settlement_year").withColumnRenamed("month", "settlement_month")
    ).withColumn("rules", broken_rules(date_col=None, year_floor=2022))
    return rows.where(F.size("rules") == 0).select(
        "restaurant_id", "restaurant_name",
        F.col("settlement_year").cast("int").alias("settlement_year"),
        F.col("settlement_month").cast("int").alias("settlement_month"),
        *MEASURES,
    )


def range_violations(snow: Snowflake) -> DataFrame:
    _, bad = daily_settlement(snow)
    return bad.select("restaurant_id", "settlement_date", "restaurant_reward_sum", "rules")


def upsert_measures(target: DataFrame, updates: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Upsert by ``keys``: matched rows take the new measures (including a new
    NULL) but keep their id and other columns; new keys are inserted with ids
    above the current maximum; rows missing from ``updates`` stay."""
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in updates.columns if c not in keys], F.lit(True).alias("_hit"))
    t = target.withColumn("_old", F.lit(True))
    merged = t.join(u, keys, "full_outer")
    matched = merged.where(F.col("_old").isNotNull())
    kept = matched.select(
        *[
            (F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in measures else F.col(c)).alias(c)
            for c in target.columns
        ]
    )
    fresh = merged.where(F.col("_old").isNull()).select(
        *[F.col(k) for k in keys], *[F.col(f"_new_{c}").alias(c) for c in updates.columns if c not in keys]
    )
    numbered = rank_ids(fresh, keys, start=target.agg(F.max("id")))
    return kept.unionByName(numbered.select(*target.columns))


# -- whole-table queries --------------------------------------------------------

def dm_settlement_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return settlement_report(Snowflake.from_sources(spark, source_dir))


def settlement_distinct_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return settlement_report(Snowflake.from_sources(spark, source_dir), count="orders")


def settlement_monthly_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_settlement(Snowflake.from_sources(spark, source_dir))


def settlement_range_violations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return range_violations(Snowflake.from_sources(spark, source_dir))


def settlement_ignore_updates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    good, _ = daily_settlement(Snowflake.from_sources(spark, source_dir, pick="first"))
    return good.select("restaurant_key", "restaurant_name", "settlement_date", *MEASURES)


def settlement_upsert_query(spark: SparkSession, source_dir: str, cut: dt.datetime = dt.datetime(2023, 3, 1)) -> DataFrame:
    """Run 1 over source rows before ``cut``, run 2 over all rows upserted into it."""
    before, whole = Snowflake.from_sources(spark, source_dir).with_earlier(T.ts_literal(cut))

    def run(snow: Snowflake) -> DataFrame:
        good, _ = daily_settlement(snow)
        return good.select("restaurant_key", "restaurant_name", "settlement_date", *MEASURES)

    first = rank_ids(run(before), ["restaurant_key", "settlement_date"])
    merged = upsert_measures(first, run(whole), ["restaurant_key", "settlement_date"], MEASURES)
    return merged.select("id", "restaurant_key", "restaurant_name", "settlement_date", *MEASURES)
