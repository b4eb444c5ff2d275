"""Whole jobs over a table store: each run lands new source rows after its
cursors, rebuilds the derived tables and publishes them with the cursors in
one commit.  A rerun with no new input changes nothing; a run stopped at any
point and started again ends in the same state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time as T
from ..operators.ids import continue_ids, rank_ids
from ..operators.store import TableStore
from ..session import new_run_dir
from ..sources.tables import read_table
from . import couriers as C
from . import settlement as ST
from .snowflake import KEPT_KEYS, Snowflake, order_totals
from .staging import DOCUMENT_SOURCES, copy_by_id, land_documents

# -- courier payouts ------------------------------------------------------------------


def append_unseen_deliveries(store: TableStore, delivery_feed: DataFrame) -> int:
    """Append delivery records of fetches after the saved fetch cursor whose
    content is not stored yet.  Stored content is found by a semi-join on the
    batch's hashes, so the stored table is only probed, never shuffled whole
    against the batch.  Returns the number of records appended."""
    cursor = store.cursor("deliveries")
    batch = delivery_feed if cursor is None else delivery_feed.where(
        F.col("fetch_ts") > T.ts_literal(cursor)
    )
    classes = C.delivery_classes(batch).checkpoint(eager=True)
    if batch.isEmpty():
        return 0
    stored = store.read("stg_deliveries")
    if stored is None:
        fresh, numbered = classes, rank_ids(classes, ["fetch_ts", "object_value"])
    else:
        seen = stored.select("payload_hash").join(classes.select("payload_hash"), "payload_hash", "left_semi")
        fresh = classes.join(seen, "payload_hash", "left_anti")
        numbered = rank_ids(fresh, ["fetch_ts", "object_value"], start=stored.agg(F.max("id")))
    n = fresh.count()
    newest = batch.agg(F.max("fetch_ts")).first()[0]
    new = {"stg_deliveries": numbered, "quarantine_deliveries": C.unparseable_records(batch)}
    tables = {name: store.stage_more(name, df) for name, df in new.items()}
    store.commit(tables, {"deliveries": newest.isoformat(sep=" ")})
    return n


def replace_couriers(store: TableStore, courier_feed: DataFrame) -> None:
    """Replace the courier snapshot with the latest fetch (the table is created on first write)."""
    store.write("stg_couriers", C.stage_couriers(courier_feed))


def rebuild_courier_tables(store: TableStore) -> DataFrame:
    """Couriers, ratings, per-delivery pay and the ledger, each replaced whole,
    and what was incomplete: courier records, deliveries and months without a rating."""
    couriers = store.write("dds_couriers", C.courier_dimension(store.read("stg_couriers")))
    deliveries = C.typed_deliveries(store.read("stg_deliveries").select("object_value", "fetch_ts"))
    incomplete = {
        "quarantine_couriers": C.courier_quarantine(store.read("stg_couriers")),
        "incomplete_deliveries": C.incomplete_deliveries(deliveries),
        "quarantine_rates": C.rating_gaps(deliveries),
    }
    store.commit({name: store.stage(name, df) for name, df in incomplete.items()})
    ratings = store.write("couriers_rates", C.monthly_ratings(deliveries))
    priced = store.write("orders_couriers", C.price_deliveries(deliveries, ratings))
    return store.write("dm_courier_ledger", C.courier_ledger(priced, ratings, couriers))


def run_courier_ledger_job(store: TableStore, courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    replace_couriers(store, courier_feed)
    append_unseen_deliveries(store, delivery_feed)
    return rebuild_courier_tables(store)


def courier_ledger_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "courier-ledger"))
    return run_courier_ledger_job(
        store, read_table(spark, source_dir, "courier_feed"), read_table(spark, source_dir, "delivery_feed")
    )


# -- detail layer and settlement ----------------------------------------------------------

DETAIL_TABLES = ["dm_users", "dm_restaurants", "dm_products", "dm_timestamps", "dm_orders", "fct_product_sales"]


def land_sources(store: TableStore, sources: dict[str, DataFrame]) -> None:
    """Land documents and bonus events after their cursors.  Document loads
    also keep every landed version, which the detail layer reads so that a
    document whose newest version is invalid keeps its last valid one."""
    for workflow, table in DOCUMENT_SOURCES.items():
        land_documents(store, workflow, sources[table], keep_versions=True)
    copy_by_id(store, "events", sources["bonus_events"], insert_only=True)


def negative_sales(facts: DataFrame) -> DataFrame:
    """Sales facts with a negative amount or count."""
    return facts.where(F.least("count", "price", "total_sum", "bonus_payment", "bonus_grant") < 0)


def refresh_detail_layer(store: TableStore) -> None:
    """Rebuild the six detail tables from everything landed, in dependency
    order, and keep pending orders, menu items and events for the next run.
    Documents and events that cannot be loaded, and facts with negative
    values, are listed in tables of their own."""
    snow = Snowflake(
        store.read("stg_restaurants_versions"), store.read("stg_users_versions"),
        store.read("stg_orders_versions"), store.read("stg_events"),
        known={name: table for name in KEPT_KEYS if (table := store.read(name)) is not None},
    )
    tables = {
        "dm_users": snow.users, "dm_restaurants": snow.restaurants, "dm_products": snow.products,
        "dm_timestamps": snow.timestamps, "dm_orders": snow.orders, "fct_product_sales": snow.facts,
        "pending_orders": snow.pending_orders, "pending_products": snow.pending_products,
        "pending_sales_events": snow.pending_events, **snow.rejected(),
    }
    written = {name: store.stage(name, df) for name, df in tables.items()}
    facts = store.spark.read.parquet(written["fct_product_sales"])
    store.commit({**written, "negative_sales": store.stage("negative_sales", negative_sales(facts))})


def detail_layer_report(store: TableStore) -> DataFrame:
    """Row counts of the six detail tables and the rows each holds back."""
    spark = store.spark
    pending_orders = store.read("pending_orders").count()
    pending_lines = _pending_lines(store)
    rows = []
    for name in DETAIL_TABLES:
        held = pending_orders if name == "dm_orders" else pending_lines if name == "fct_product_sales" else 0
        rows.append((name, store.read(name).count(), int(held)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, pending bigint")


def _pending_lines(store: TableStore) -> int:
    """Lines of events held back (all lines of each pending event)."""
    events = store.read("stg_events").where(F.col("event_type") == "bonus_transaction")
    pending = store.read("pending_sales_events").select("event_id")
    held = events.join(pending, events["id"] == pending["event_id"], "left_semi")
    return held.select(
        F.size(F.from_json("event_value", "product_payments array<string>")["product_payments"]).alias("n")
    ).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def snowflake_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "snowflake"))
    sources = {n: read_table(spark, source_dir, n) for n in ("restaurant_docs", "user_docs", "order_docs", "bonus_events")}
    land_sources(store, sources)
    refresh_detail_layer(store)
    return detail_layer_report(store)


def upsert_settlement(store: TableStore) -> DataFrame:
    """Upsert the daily settlement of the written detail tables by
    (restaurant_id, settlement_date): new measures replace old ones, ids and
    names stay, nothing is deleted."""
    times = store.read("dm_timestamps").select(F.col("id").alias("timestamp_id"), "ts")
    orders = store.read("dm_orders").join(times, "timestamp_id").select(F.col("id").alias("order_key"), "order_status", "restaurant_id", "ts")
    lines = store.read("fct_product_sales").withColumnRenamed("order_id", "order_key")
    good, bad = ST.settle_days(lines, orders, store.read("dm_restaurants"))
    rows = good.select("restaurant_id", "restaurant_name", "settlement_date", *ST.MEASURES)
    current = store.read("dm_settlement_report")
    keys = ["restaurant_id", "settlement_date"]
    if current is None:
        merged = rank_ids(rows, keys)
    else:
        merged = ST.upsert_measures(current, rows, keys, ST.MEASURES)
    store.commit({
        "dm_settlement_report": store.stage("dm_settlement_report", merged.select(*ST.REPORT_COLUMNS)),
        "quarantine_settlement": store.stage("quarantine_settlement", bad),
    })
    return store.read("dm_settlement_report")


def run_settlement_job(store: TableStore, sources: dict[str, DataFrame]) -> DataFrame:
    land_sources(store, sources)
    refresh_detail_layer(store)
    return upsert_settlement(store)


def settlement_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "settlement"))
    sources = {n: read_table(spark, source_dir, n) for n in ("restaurant_docs", "user_docs", "order_docs", "bonus_events")}
    return run_settlement_job(store, sources)


# -- the courier ledger as designed: order sums from facts, periods from delivery time ----

def ledger_from_facts(deliveries: DataFrame, totals: DataFrame, couriers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Courier ledger whose order sums come from sales facts and whose periods
    follow delivery time.  Returns (ledger, deliveries pending an order total)."""
    t = totals.select(F.col("order_key").alias("order_id"), F.col("order_total"))
    joined = deliveries.join(t, "order_id", "left")
    pending = joined.where(F.col("order_total").isNull()).drop("order_total")
    ready = joined.where(F.col("order_total").isNotNull()).withColumn("sum", F.col("order_total")).drop("order_total")
    ratings = C.monthly_ratings(ready, period_col="delivery_ts")
    priced = C.price_deliveries(ready, ratings, period_col="delivery_ts")
    return C.courier_ledger(priced, ratings, couriers), pending


def ledger_from_facts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    snow = Snowflake.from_sources(spark, source_dir)
    totals = order_totals(snow.fact_lines, snow.settled_orders)
    deliveries = C.typed_deliveries(C.delivery_classes(read_table(spark, source_dir, "delivery_feed")).drop("payload_hash"))
    couriers = C.courier_dimension(C.stage_couriers(read_table(spark, source_dir, "courier_feed")))
    ledger, pending = ledger_from_facts(deliveries, totals, couriers)
    store = TableStore(spark, new_run_dir(spark, "ledger-from-facts"))
    store.commit({"pending_deliveries": store.stage("pending_deliveries", pending), "dm_courier_ledger": store.stage("dm_courier_ledger", ledger)})
    return store.read("dm_courier_ledger")


def surrogate_ids_query(spark: SparkSession, source_dir: str, cut: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Users loaded in two runs: run 1 before ``cut`` numbered by key, run 2
    keeping those ids and numbering new keys above the maximum."""
    from .snowflake import users_dimension

    docs = read_table(spark, source_dir, "user_docs")
    first = users_dimension(docs.where(F.col("update_ts") < T.ts_literal(cut)))
    everyone = users_dimension(docs).select("user_id").distinct()
    first_keys = first.groupBy("user_id").agg(F.min("id").alias("id"))
    merged = continue_ids(first_keys, everyone, ["user_id"])
    flagged = merged.join(first_keys.select("user_id", F.lit(True).alias("first_run")), "user_id", "left")
    return flagged.select("user_id", "id", F.coalesce("first_run", F.lit(False)).alias("first_run"))
