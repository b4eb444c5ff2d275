"""Back pay of couriers: deliveries that arrive after a month was paid change what is due for it.

Each feed is one load.  It stores the records that are new, prices again the courier-months that
they touch, each as a whole, and books what is due less what was booked before.  An order is paid
once, by its latest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..operators.changelog import Load, newest
from ..operators.latest import pick_per_key
from ..operators.store import TableStore
from ..session import new_run_dir
from ..sources.tables import read_table
from . import couriers as C
from .settlement_loads import BOOKINGS, DELIVERIES, MONTH, book

KEY = ["courier_id", *MONTH]
LEDGER = "courier_id string, settlement_year int, settlement_month int, orders_count long, rate_avg decimal(4,3), reward decimal(19,5)"


def store_unseen(load: Load, feed: DataFrame) -> DataFrame:
    """Append the records whose content is not stored yet, and return them.

    A record also counts as new if it was fetched before its stored equal: the time of the first
    fetch decides which record of an order is the latest, in whatever order the feeds are loaded."""
    fetched = C.delivery_classes(feed).checkpoint()
    first = F.min(F.struct("fetch_ts", "object_value")).alias("first")
    stored = load.read("deliveries", DELIVERIES).join(fetched.select("payload_hash"), "payload_hash", "left_semi").groupBy("payload_hash").agg(first)
    unseen = fetched.join(stored, "payload_hash", "left").where(F.col("first").isNull() | (F.struct("fetch_ts", "object_value") < F.col("first")))
    parsed = C.parse_deliveries(unseen, "payload_hash").withColumns({"settlement_year": F.year("order_ts"), "settlement_month": F.month("order_ts")})
    new = parsed.select(*[c.split()[0] for c in DELIVERIES.split(", ")]).checkpoint()
    load.append("deliveries", new)
    load.append("rejected_deliveries", C.unparseable_records(feed))
    return new


def records_of_orders(load: Load, some: DataFrame) -> DataFrame:
    """``some`` records and all others of the same orders, each content once, as first fetched."""
    stored = load.read("deliveries", DELIVERIES)
    of_orders = stored.join(some.where("order_id is not null").select("order_id").distinct(), "order_id", "left_semi")
    alone = some.where("order_id is null")
    return pick_per_key(of_orders.unionByName(alone), ["payload_hash"], ["fetch_ts", "object_value"], latest=False)


def settle_months(load: Load, new: DataFrame) -> None:
    """Bring the ledger and the bookings up to date for the courier-months that new records touch.

    A new record may take an order from another month or courier, so the months of all records of
    its order are touched."""
    touched = records_of_orders(load, new).select(*KEY).dropna().distinct().checkpoint()
    inside = load.read("deliveries", DELIVERIES).join(touched, KEY, "left_semi")
    latest = C.latest_record_per_order(records_of_orders(load, inside)).join(touched, KEY, "left_semi").drop(*MONTH).checkpoint()
    ratings = C.monthly_ratings(latest)
    sums = C.ledger_sums(C.price_deliveries(latest, ratings), KEY)
    rates = ratings.select("courier_id", F.col("year").alias("settlement_year"), F.col("month").alias("settlement_month"), "rate_avg")
    reward = F.col("couriers_reward_sum").cast(M.MONEY).alias("reward")
    ledger = sums.join(rates, KEY, "left").select(*KEY, "orders_count", "rate_avg", reward).checkpoint()
    load.record("ledger", LEDGER, KEY, ledger, touched)
    due = ledger.select(F.col("courier_id").alias("payee_key"), *MONTH, F.col("reward").alias("due"))
    load.append("bookings", book(load, "courier", due, touched.withColumnRenamed("courier_id", "payee_key")))


def load_feed(store: TableStore, name: str, feed: DataFrame) -> None:
    """Store, settle and pay what ``feed`` adds, in one commit.  A feed loaded before under this name is left out."""
    loaded = store.cursor("feeds", [])
    if name not in loaded:
        load = Load(store, len(loaded) + 1)
        settle_months(load, store_unseen(load, feed))
        load.commit({"feeds": [*loaded, name]})


def back_pay(store: TableStore, name: str) -> DataFrame:
    """What the feed ``name`` changed: per courier and month the ledger before and after, and the amount booked."""
    number = store.cursor("feeds", []).index(name) + 1
    load = Load(store, 0)
    booked = load.read("bookings", BOOKINGS).where(F.col("load") == number)
    paid = booked.select(F.col("payee_key").alias("courier_id"), *MONTH, F.col("amount").alias("back_pay"))
    log = load.log("ledger", LEDGER)

    def ledger(rows: DataFrame, when: str) -> DataFrame:
        return newest(rows, KEY, paid).select(*KEY, *(F.col(c).alias(f"{c}_{when}") for c in ("orders_count", "rate_avg", "reward")))

    both = paid.join(ledger(log.where(F.col("load") < number), "before"), KEY, "left").join(ledger(log.where(F.col("load") <= number), "after"), KEY, "left")
    known = lambda c: F.coalesce(c, F.lit(0))
    return both.select(
        *KEY, (known("orders_count_after") - known("orders_count_before")).cast("int").alias("new_orders"),
        F.col("rate_avg_before").alias("rate_before"), F.col("rate_avg_after").alias("rate_after"),
        known("reward_before").cast(M.MONEY).alias("reward_before"), known("reward_after").cast(M.MONEY).alias("reward_after"), "back_pay",
    )


def courier_back_pay_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay the regular feed, then the months that were requested again, and report the differences."""
    store = TableStore(spark, new_run_dir(spark, "back-pay"))
    for name in ("delivery_feed", "delivery_backfill"):
        load_feed(store, name, read_table(spark, source_dir, name))
    return back_pay(store, "delivery_backfill")
