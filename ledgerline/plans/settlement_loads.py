"""What each load of the detail layer changes in the settlement, and payouts booked from it.

A load touches the restaurant-days, or months, that one of its changed orders was or is in, or
that a changed sales event belongs to.  These are settled again as a whole; all others stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions import time as T
from ..operators.changelog import REMOVED, Load, newest
from ..operators.store import TableStore
from ..session import new_run_dir, together
from ..sources.tables import read_table
from . import couriers as C
from . import settlement as ST
from .detail_loads import LOAD_DATES, TABLES, date_of, dated_loads, for_loads, read_sources
from .snowflake import in_calendar_range

MEASURES = "orders_count int, " + ", ".join(f"{m} {M.SETTLEMENT_MONEY}" for m in ST.MEASURES[1:])
DAYS = f"restaurant_key string, settlement_date date, {MEASURES}"
BOOKINGS = "payee_type string, payee_key string, settlement_year int, settlement_month int, amount decimal(19,5), load int"
DELIVERIES = (
    "payload_hash binary, object_value string, fetch_ts timestamp_ntz, order_id string, delivery_id string, courier_id string, "
    "order_ts timestamp_ntz, delivery_ts timestamp_ntz, rate decimal(19,5), sum decimal(19,5), tip_sum decimal(19,5), settlement_year int, settlement_month int"
)
MONTH = ["settlement_year", "settlement_month"]


def settle_touched(load: Load, period: dict[str, Column], rules: Column) -> tuple[DataFrame, DataFrame]:
    """The settlement of all periods that a load touches, and which these are.

    ``period`` has the period's columns as expressions of the order time ``ts``; rows that
    break one of the ``rules`` are left out."""
    orders, events = load.log("orders", TABLES["orders"][1]), load.log("events", TABLES["events"][1]).drop("lines")
    here = F.col("load") == load.number
    changed = orders.where(here).select("order_key").union(events.where(here).select("order_key")).distinct()
    key = ["restaurant_key", *period]
    timed = orders.where(in_calendar_range(F.year("ts"))).withColumns(period)
    # Every place that a changed order ever had.
    touched = timed.join(changed, "order_key", "left_semi").select(*key).distinct().checkpoint()
    inside = newest(orders.drop("user_key"), ["order_key"], timed.join(touched, key, "left_semi")).where("order_status = 'CLOSED'")
    inside = inside.withColumns(period).join(touched, key, "left_semi").select("order_key", *key)
    # Each event takes its order's period along, so that orders are looked up only once.
    sales = newest(events.join(inside, "order_key"), ["event_id"])
    total = lambda c: F.sum(c).alias(c)
    # Events without lines make no day.
    groups = sales.where("n_lines > 0").groupBy(*key).agg(
        total("items"), F.count_distinct("order_key").alias("orders"), total("total"), total("bonus_payment"), total("bonus_grant"),
    )
    rows = ST.settlement_measures(groups).withColumn("rules", rules)
    return rows.where(F.size("rules") == 0).drop("rules"), touched


def settle_days(load: Load) -> None:
    """Bring the daily settlement up to date and keep what changed."""
    rows, touched = settle_touched(load, {"settlement_date": F.to_date("ts")}, ST.broken_rules())
    # Few rows, but the comparison with the table reads them twice.
    load.record("settlement_days", DAYS, ["restaurant_key", "settlement_date"], rows.checkpoint(), touched)


# -- payouts ---------------------------------------------------------------------------


def book(load: Load, kind: str, due: DataFrame, touched: DataFrame) -> DataFrame:
    """Bookings that bring what was booked for the touched payees and months to what is due."""
    key = ["payee_key", *MONTH]
    booked = load.read("bookings", BOOKINGS).where(F.col("payee_type") == kind).groupBy(*key).agg(F.sum("amount").alias("booked"))
    open_ = touched.join(due, key, "left").join(booked, key, "left")
    amount = (F.coalesce("due", F.lit(0)) - F.coalesce("booked", F.lit(0))).cast(M.MONEY)
    return open_.select(F.lit(kind).alias("payee_type"), *key, amount.alias("amount"), F.lit(load.number).alias("load")).where("amount != 0")


def restaurant_bookings(load: Load) -> DataFrame:
    months = {"settlement_year": F.year("ts"), "settlement_month": F.month("ts")}
    rows, touched = settle_touched(load, months, ST.broken_rules(date_col=None, year_floor=2022))
    due = rows.select(F.col("restaurant_key").alias("payee_key"), *MONTH, F.col("restaurant_reward_sum").alias("due"))
    return book(load, "restaurant", due, touched.withColumnRenamed("restaurant_key", "payee_key"))


def courier_bookings(load: Load, feed: DataFrame) -> DataFrame:
    """Store the new records among fetched deliveries, and price their couriers' months again."""
    seen = load.read("deliveries", DELIVERIES)
    fetched = C.delivery_classes(feed).checkpoint()
    known = seen.select("payload_hash").join(fetched.select("payload_hash"), "payload_hash", "left_semi")
    parsed = C.parse_deliveries(fetched.join(known, "payload_hash", "left_anti"), "payload_hash")
    new = parsed.withColumns({"settlement_year": F.year("order_ts"), "settlement_month": F.month("order_ts")}).checkpoint()
    load.append("deliveries", new.select(*[c.split()[0] for c in DELIVERIES.split(", ")]))
    load.append("rejected_deliveries", C.unparseable_records(feed))
    touched = new.where("courier_id is not null and order_ts is not null").select("courier_id", *MONTH).distinct()
    months = load.read("deliveries", DELIVERIES).join(touched, ["courier_id", *MONTH], "left_semi").drop("payload_hash", "object_value", *MONTH).checkpoint()
    priced = C.price_deliveries(months, C.monthly_ratings(months))
    due = priced.groupBy(F.col("courier_id").alias("payee_key"), *MONTH).agg(F.sum("courier_reward_sum").alias("due"))
    return book(load, "courier", due, touched.withColumnRenamed("courier_id", "payee_key"))


def run_payouts(store: TableStore, sources: dict[str, DataFrame], deliveries: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Book payouts at each date, of what arrived before it.  Called again, it books nothing."""

    records = None

    def payouts(load: Load, since: dt.datetime | None, until: dt.datetime | None) -> None:
        nonlocal records
        if records is None:  # in the first load that is due
            feed = deliveries if since is None else deliveries.where(F.col("fetch_ts") >= T.ts_literal(since))
            records = for_loads(store, "records", C.hashed_records(feed), "fetch_ts", dates)
        restaurants, couriers = together(lambda: restaurant_bookings(load), lambda: courier_bookings(load, records(load.number)))
        load.append("bookings", restaurants.union(couriers))

    dated_loads(store, sources, dates, payouts, with_ids=False)
    return Load(store, 0).read("bookings", BOOKINGS).select(date_of("load", dates).alias("run_date"), "payee_type", "payee_key", *MONTH, "amount")


def monthly_payout_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "payouts"))
    return run_payouts(store, read_sources(spark, source_dir), read_table(spark, source_dir, "delivery_feed"), LOAD_DATES)


# -- the settlement's history ---------------------------------------------------------------


def day_changes(store: TableStore) -> DataFrame:
    """Each load's changes of restaurant-days, with the measures afterwards; none for a day that is gone."""
    log = Load(store, 0).log("settlement_days", DAYS)
    left = lambda m: F.when(F.col("change") != REMOVED, F.col(m)).alias(m)
    return log.select(F.col("load").alias("batch"), "restaurant_key", "settlement_date", "change", *map(left, ST.MEASURES))
