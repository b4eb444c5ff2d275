"""Streaming versions of the warehouse loads.

Every stream runs ``foreachBatch`` over the same DataFrame functions as the
batch jobs.  A batch's data and the id of the micro-batch are committed
together in the table store, so a micro-batch replayed after a restart (Spark
re-runs the last uncommitted batch with the same id) is recognised and
skipped: no row is lost or repeated whatever the split into micro-batches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..operators.changelog import Load
from ..operators.latest import pick_per_key
from ..operators.store import TableStore
from ..session import new_run_dir
from ..sources.tables import SOURCE_COLUMNS, table_path
from ..plans import couriers as C
from ..plans import settlement as ST
from ..plans.detail_loads import LOAD_DATES, SOURCES, arrived, load_detail, read_sources
from ..plans.settlement_loads import day_changes, settle_days
from ..plans.snowflake import Snowflake
from ..plans.staging import latest_envelopes, newer_envelopes, read_envelopes


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A source table read as a file stream with its declared schema."""
    schema = spark.read.parquet(table_path(source_dir, name)).select(*SOURCE_COLUMNS[name]).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(source_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table kept as one file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _once(store: TableStore, stream: str, epoch: int) -> bool:
    """True if this micro-batch is new for ``stream`` (not committed before)."""
    done = store.cursor(f"epoch:{stream}", -1)
    return epoch > done


def run_to_end(df: DataFrame, handler, checkpoint: str) -> None:
    """Consume everything available now, in micro-batches, then stop."""
    query = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- order staging ------------------------------------------------------------------

def stage_orders_batch(store: TableStore, workflow: str = "orders"):
    def handle(batch: DataFrame, epoch: int) -> None:
        if not _once(store, workflow, epoch):
            return
        latest, bad = latest_envelopes(batch)
        newer = newer_envelopes(store.read(f"stg_{workflow}"), latest.checkpoint(eager=True))
        tables = {f"stg_{workflow}": store.stage_more(f"stg_{workflow}", newer)}
        tables[f"quarantine_{workflow}"] = store.stage_more(f"quarantine_{workflow}", bad)
        store.commit(tables, {f"epoch:{workflow}": epoch})

    return handle


def stream_order_staging_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-orders")
    store = TableStore(spark, root)
    run_to_end(read_stream(spark, source_dir, "order_docs"), stage_orders_batch(store), f"{root}/_checkpoints/orders")
    return read_envelopes(store, "orders")


# -- detail layer fed by streams ---------------------------------------------------------

def land_versions_batch(store: TableStore, name: str):
    """Append each micro-batch's rows to the landed versions of ``name``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        if not _once(store, name, epoch):
            return
        current = store.read(f"{name}_versions")
        fresh = batch.distinct() if current is None else batch.subtract(current.select(*batch.columns))
        store.commit({f"{name}_versions": store.stage_more(f"{name}_versions", fresh)}, {f"epoch:{name}": epoch})

    return handle


def stream_sources(spark: SparkSession, source_dir: str, store: TableStore, root: str, names: list[str]) -> Snowflake:
    """Consume each named source as a stream into landed versions and return
    the detail layer over everything landed; orders and events whose parents
    are still missing stay pending and load on a later batch."""
    for name in names:
        run_to_end(read_stream(spark, source_dir, name), land_versions_batch(store, name), f"{root}/_checkpoints/{name}")
    empty = {
        n: spark.read.parquet(table_path(source_dir, n)).select(*SOURCE_COLUMNS[n]).limit(0)
        for n in ("restaurant_docs", "user_docs", "order_docs", "bonus_events")
    }
    landed = {n: store.read(f"{n}_versions") if store.has(f"{n}_versions") else empty[n] for n in empty}
    return Snowflake(landed["restaurant_docs"], landed["user_docs"], landed["order_docs"], landed["bonus_events"])


def stream_orders_detail_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-detail")
    snow = stream_sources(spark, source_dir, TableStore(spark, root), root, ["order_docs", "user_docs", "restaurant_docs"])
    return snow.settled_orders.select("order_key", "order_status", "restaurant_key", "user_key", "ts")


def stream_product_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-sales")
    snow = stream_sources(spark, source_dir, TableStore(spark, root),
                          root, ["bonus_events", "order_docs", "user_docs", "restaurant_docs"])
    products = snow.products.select(F.col("id").alias("product_sid"), F.col("product_id").alias("product_key"), "restaurant_key")
    orders = snow.orders.select(F.col("id").alias("order_id"), "order_key")
    return snow.facts.withColumnRenamed("product_id", "product_sid").join(products, "product_sid").join(orders, "order_id").select(
        "event_id", "line_no", "order_key", F.col("product_key").alias("product_id"), "restaurant_key",
        "count", "price", "total_sum", "bonus_payment", "bonus_grant",
    )


def stream_settlement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-settlement")
    snow = stream_sources(spark, source_dir, TableStore(spark, root),
                          root, ["restaurant_docs", "user_docs", "order_docs", "bonus_events"])
    good, _ = ST.daily_settlement(snow)
    return good.select("restaurant_key", "restaurant_name", "settlement_date", *ST.MEASURES)


# -- settlement kept current, with what each micro-batch changed ------------------------------

ARRIVALS = "source string, key string, ts timestamp_ntz, kind string, payload string"


def as_arrivals(new: dict[str, DataFrame]) -> DataFrame:
    """Rows of all four sources in one shape, so that one stream carries them in common micro-batches."""
    def shaped(name: str) -> DataFrame:
        key, ts, kind, payload = ("id", "event_ts", F.col("event_type"), "event_value") if name == "bonus_events" else ("object_id", "update_ts", F.lit(None).cast("string"), "object_value")
        return new[name].select(F.lit(name).alias("source"), F.col(key).cast("string").alias("key"), F.col(ts).alias("ts"), kind.alias("kind"), F.col(payload).alias("payload"))

    return reduce(DataFrame.union, map(shaped, SOURCES))


def from_arrivals(rows: DataFrame) -> dict[str, DataFrame]:
    """The sources again."""
    of = lambda name: rows.where(F.col("source") == name)
    documents = {n: of(n).select(F.col("key").alias("object_id"), F.col("ts").alias("update_ts"), F.col("payload").alias("object_value")) for n in SOURCES if n != "bonus_events"}
    events = of("bonus_events").select(F.col("key").cast("long").alias("id"), F.col("ts").alias("event_ts"), F.col("kind").alias("event_type"), F.col("payload").alias("event_value"))
    return documents | {"bonus_events": events}


def settle_batch(store: TableStore):
    """Load a micro-batch into the detail layer and settle the restaurant-days it touches, in one commit."""
    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch + 1 > store.cursor("load", 0):
            load = Load(store, epoch + 1)
            load_detail(load, from_arrivals(batch), with_ids=False)
            settle_days(load)
            load.commit({"load": epoch + 1})

    return handle


def stream_settlement_days(store: TableStore, sources: dict[str, DataFrame], dates: list[dt.date]) -> DataFrame:
    """Let the sources arrive in parts, each up to a date and the last with all that is left, and
    keep the settlement current.  Returns what each micro-batch changed.

    A part becomes visible to the stream as a whole.  Started again after a stop, this goes on
    with the first part that is not settled."""
    folder = f"{store.root}/arrivals"
    stream = store.spark.readStream.schema(ARRIVALS).parquet(f"{folder}/*")
    bounds = [None, *(dt.datetime.combine(d, dt.time()) for d in dates[:-1]), None]
    for number in range(1, len(dates) + 1):
        if number > store.cursor("load", 0):
            store.publish(f"{folder}/{number:04d}", as_arrivals(arrived(sources, bounds[number - 1], bounds[number])))
            run_to_end(stream, settle_batch(store), f"{store.root}/_checkpoints/settlement")
    return day_changes(store)


def stream_settlement_touched_days_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "stream-settlement-days"))
    return stream_settlement_days(store, read_sources(spark, source_dir), LOAD_DATES)


# -- courier ledger fed by the delivery stream -------------------------------------------

def ledger_batch(store: TableStore, couriers: DataFrame):
    """Per micro-batch: append unseen deliveries, then re-price only the
    courier-months the new records touch and replace their ledger rows."""
    def handle(batch: DataFrame, epoch: int) -> None:
        if not _once(store, "deliveries", epoch):
            return
        classes = C.delivery_classes(batch)
        stored = store.read("stg_deliveries")
        if stored is not None:
            seen = stored.select("payload_hash").join(classes.select("payload_hash"), "payload_hash", "left_semi")
            classes = classes.join(seen, "payload_hash", "left_anti")
        fresh = classes.checkpoint(eager=True)
        folders = store.stage_more("stg_deliveries", fresh)
        everything = store.spark.read.parquet(*folders)
        keys = ["courier_id", "settlement_year", "settlement_month"]

        def same_month(rows: DataFrame, months: DataFrame, how: str) -> DataFrame:
            return rows.join(months, reduce(Column.__and__, (rows[k].eqNullSafe(months[k]) for k in keys)), how)

        arrived = C.parse_deliveries(fresh.drop("payload_hash"))
        # Those without a readable order time belong to no month and are only listed here.
        incomplete = store.stage_more("incomplete_deliveries", C.incomplete_deliveries(arrived))
        touched = arrived.where(F.col("order_ts").isNotNull()).select(
            "courier_id", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month")
        ).distinct()
        deliveries = C.parse_deliveries(everything.select("object_value", "fetch_ts"))
        months = deliveries.select(
            "*", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month")
        )
        # A delivery without a courier has a month of its own: NULL equals NULL here.
        months = same_month(months, touched, "left_semi").drop("settlement_year", "settlement_month").checkpoint(eager=True)
        ratings = C.monthly_ratings(months)
        fresh_rows = C.courier_ledger(C.price_deliveries(months, ratings), ratings, couriers).drop("id")
        old = store.read("ledger")
        ledger = fresh_rows if old is None else same_month(old, touched, "left_anti").unionByName(fresh_rows)
        tables = {"stg_deliveries": folders, "ledger": store.stage("ledger", ledger), "incomplete_deliveries": incomplete}
        store.commit(tables, {"epoch:deliveries": epoch})

    return handle


def stream_courier_ledger_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-ledger")
    store = TableStore(spark, root)
    couriers = C.courier_dimension(C.stage_couriers(spark.read.parquet(table_path(source_dir, "courier_feed"))))
    couriers = store.write("dds_couriers", couriers)
    run_to_end(read_stream(spark, source_dir, "delivery_feed"), ledger_batch(store, couriers), f"{root}/_checkpoints/deliveries")
    return store.read("ledger")


# -- duplicate removal by order week -------------------------------------------------------

def dedup_batch(store: TableStore):
    """Append each micro-batch's deliveries whose content was not there before.

    Equal content has the same order time, so a delivery is compared only with what is stored for
    the week of its order; nothing is remembered between batches.  A late delivery reads its
    own week again, so it is neither lost nor repeated.  Records that do not parse or have no
    readable order time are listed beside them."""
    def handle(batch: DataFrame, epoch: int) -> None:
        if not _once(store, "dedup", epoch):
            return
        v = J.parse("record")
        order_ts = T.parse_with_fraction(J.get(v, "$.order_ts", "string"))
        typed = batch.select("fetch_ts", "record", J.canonical_hash("record").alias("payload_hash"), order_ts.alias("order_ts"))
        typed = typed.withColumn("week", F.to_date(F.date_trunc("week", "order_ts"))).checkpoint()
        usable = F.col("payload_hash").isNotNull() & F.col("order_ts").isNotNull()
        first = pick_per_key(typed.where(usable), ["payload_hash"], ["fetch_ts", "record"], latest=False)
        stored = store.read("deliveries_seen")
        if stored is not None:
            # Stored rows lie in order of their week, so the scan leaves out all other weeks.
            weeks = [r["week"] for r in first.select("week").distinct().collect()]
            again = stored.where(F.col("week").isin(weeks)).select("payload_hash").join(first, "payload_hash", "left_semi")
            first = first.join(again, "payload_hash", "left_anti")
        tables = {
            "deliveries_seen": store.stage_more("deliveries_seen", first.sortWithinPartitions("week")),
            "quarantine_deliveries": store.stage_more("quarantine_deliveries", typed.where(~usable).select("fetch_ts", "record")),
        }
        store.commit(tables, {"epoch:dedup": epoch})

    return handle


def stream_delivery_dedup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-dedup")
    store = TableStore(spark, root)
    run_to_end(read_stream(spark, source_dir, "delivery_feed"), dedup_batch(store), f"{root}/_checkpoints/dedup")
    return store.read("deliveries_seen").select(F.col("record").alias("object_value"), "fetch_ts", "order_ts")
