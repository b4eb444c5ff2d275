"""The detail layer built load by load: each reads only what arrived since the one before.

Users, restaurants, menu items, order times, orders and sales events are keyed tables kept
as changes (``operators.changelog``).  A load parses the new documents and events, takes up
again the orders and events that still wait for a parent, and appends what differs.  Orders
that lose a parent, and their events, go back to waiting.

Loads must take documents in order of ``update_ts`` and may not split equal times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions import time as T
from ..operators.changelog import ADDED, CHANGED, KEPT, REMOVED, Load, newest
from ..operators.ids import rank_ids
from ..operators.store import TableStore
from ..session import new_run_dir, together
from ..sources.tables import read_table
from . import snowflake as SF

SOURCES = {"restaurant_docs": "update_ts", "user_docs": "update_ts", "order_docs": "update_ts", "bonus_events": "event_ts"}
#: What identifies a row of each table, and its columns by business keys.
TABLES = {
    "users": (["user_id"], "user_id string, user_name string, user_login string"),
    "restaurants": (["restaurant_id"], "restaurant_id string, restaurant_name string, active_from timestamp_ntz"),
    "products": (["restaurant_key", "product_id"], "restaurant_key string, product_id string, product_name string, product_price decimal(19,5), active_from timestamp_ntz"),
    "times": (["ts"], "ts timestamp_ntz, orders long"),
    "orders": (["order_key"], "order_key string, order_status string, restaurant_key string, user_key string, ts timestamp_ntz"),
    "events": (["event_id"], f"event_id long, order_key string, lines array<{SF.SALE_LINE}>, n_lines int, items long, total decimal(38,5), bonus_payment decimal(38,5), bonus_grant decimal(38,5)"),
}
REJECTED = "source string, id string, payload string, reason string, load int"
KEY_MAP = "table_name string, key string, part string, id long, load int"
WAITING = "table_name string, rows long, load int"
WAITING_EVENTS = f"event_id long, order_key string, lines array<{SF.SALE_LINE}>"


# -- what arrived -------------------------------------------------------------------


def arrived(sources: dict[str, DataFrame], since: dt.datetime | None, until: dt.datetime | None) -> dict[str, DataFrame]:
    """The rows of each source from ``since`` up to but not at ``until``; the scan reads no others."""
    def between(rows: DataFrame, ts: str) -> DataFrame:
        rows = rows if since is None else rows.where(F.col(ts) >= T.ts_literal(since))
        return rows if until is None else rows.where(F.col(ts) < T.ts_literal(until))

    return {name: between(sources[name], ts) for name, ts in SOURCES.items()}


def spread(rows: DataFrame) -> DataFrame:
    """New rows dealt over all tasks.  What arrived in one period lies together in a source, where few tasks would parse it all."""
    return rows.repartition(*rows.columns[:2])


def for_loads(store: TableStore, name: str, rows: DataFrame, ts: str, dates: list[dt.date]) -> Callable[[int], DataFrame]:
    """Write ``rows``, which no load has taken yet, once for all loads that are due.  Returns what gives a load its own rows; it reads no others."""
    due = store.cursor("load", 0) + 1
    later = (F.col(ts) >= T.ts_literal(dt.datetime.combine(date, dt.time())) for date in dates[due - 1 : -1])
    kept = Load(store, due).keep(name, rows.withColumn("load", reduce(Column.__add__, (x.cast("int") for x in later), F.lit(due))), "load")
    return lambda number: kept.where(F.col("load") == number).drop("load")


def _own(versions: DataFrame, key: str) -> DataFrame:
    """Typed versions; only those whose ``_id`` is that of their document are valid."""
    return versions.withColumn("valid", F.col("valid") & F.coalesce(F.col(key) == F.col("object_id"), F.lit(False)))


def _sums(lines: str) -> list[F.Column]:
    add = lambda field, kind: F.aggregate(lines, F.lit(0).cast(kind), lambda total, line: (total + F.coalesce(line[field], F.lit(0))).cast(kind))
    return [F.size(lines).alias("n_lines"), add("quantity", "long").alias("items"), add("product_cost", "decimal(38,5)").alias("total"), add("bonus_payment", "decimal(38,5)").alias("bonus_payment"), add("bonus_grant", "decimal(38,5)").alias("bonus_grant")]


# -- one load ------------------------------------------------------------------------


def _record(load: Load, name: str, rows: DataFrame, scope: DataFrame | None = None, old: DataFrame | None = None) -> None:
    keys, schema = TABLES[name]
    load.record(name, schema, keys, rows, scope, old)


def table(load: Load, name: str, of: DataFrame | None = None) -> DataFrame:
    """A table as this load sees it: all rows, or those of some keys."""
    keys, schema = TABLES[name]
    return newest(load.log(name, schema), keys, of)


def _present(load: Load, name: str, of: DataFrame) -> DataFrame:
    """Which of some keys a table has; reads nothing but keys."""
    keys, schema = TABLES[name]
    return newest(load.log(name, schema).select(*keys, "change", "load"), keys, of)


def _known(load: Load, name: str, key: str, wanted: DataFrame) -> DataFrame:
    """Which of the ``wanted`` values the table has as ``key``; for tables that lose no rows."""
    return load.log(name, TABLES[name][1]).select(key).join(wanted.toDF(key).distinct(), key, "left_semi").distinct()


def _load_orders(load: Load, versions: DataFrame) -> None:
    schema = TABLES["orders"][1]
    fresh = SF._pick(versions, "latest").select("order_key", "order_status", "restaurant_key", "user_key", "ts", F.lit(True).alias("fresh"))
    waiting = load.read("waiting_orders", schema)
    tried = fresh.union(waiting.join(fresh, "order_key", "left_anti").select(*waiting.columns, F.lit(False))).checkpoint()
    found = lambda name, key, by: _known(load, name, key, tried.select(by)).select(F.col(key).alias(by), F.lit(True).alias(f"has_{name}"))
    tried = tried.join(found("restaurants", "restaurant_id", "restaurant_key"), "restaurant_key", "left").join(found("users", "user_id", "user_key"), "user_key", "left")
    tried = tried.withColumn("complete", F.col("has_restaurants").isNotNull() & F.col("has_users").isNotNull()).checkpoint()

    # An order time counts while any order has it.
    old = table(load, "orders", tried).checkpoint()
    before = old.select("order_key", "ts").union(waiting.select("order_key", "ts"))
    new = tried.where("fresh")
    moves = new.select("ts", F.lit(1).alias("n")).union(before.join(new, "order_key", "left_semi").select("ts", F.lit(-1)))
    moved = moves.where(SF.in_calendar_range(F.year("ts"))).groupBy("ts").agg(F.sum("n").alias("n")).where("n != 0")

    def count_times() -> None:
        by_time = moved.checkpoint()
        had = table(load, "times", by_time).select("ts", "orders")
        now = by_time.join(had, "ts", "left").select("ts", (F.coalesce("orders", F.lit(0)) + F.col("n")).alias("orders"), F.col("orders").isNull().alias("first"))
        change = F.when(F.col("orders") == 0, REMOVED).when(F.col("first"), ADDED).otherwise(KEPT)
        load.append("times", now.select("ts", "orders", change.alias("change"), F.lit(load.number).alias("load")))

    columns = [c.split()[0] for c in schema.split(", ")]
    together(
        count_times,
        lambda: _record(load, "orders", tried.where("complete").select(*columns), old=old),
        lambda: load.replace("waiting_orders", tried.where("not complete").select(*columns)),
    )


def _load_events(load: Load, events: DataFrame) -> None:
    lost = load.mine("orders", TABLES["orders"][1]).where(F.col("change") == REMOVED).select("order_key")
    log = load.log("events", TABLES["events"][1])
    back = newest(log, ["event_id"], log.join(lost, "order_key", "left_semi")).select("event_id", "order_key", "lines")
    tried = events.where("valid").select("event_id", "order_key", "lines").union(load.read("waiting_events", WAITING_EVENTS)).union(back).checkpoint()
    orders = _present(load, "orders", tried).withColumn("has_order", F.lit(True))
    sold = tried.select("event_id", F.explode("lines.product_id").alias("product_id"))
    products = _known(load, "products", "product_id", sold.select("product_id"))
    unknown = sold.join(products, "product_id", "left_anti").select("event_id").distinct().withColumn("lacks_product", F.lit(True))
    tried = tried.join(orders, "order_key", "left").join(unknown, "event_id", "left")
    tried = tried.withColumn("complete", F.col("has_order").isNotNull() & F.col("lacks_product").isNull()).checkpoint()
    together(
        lambda: _record(load, "events", tried.where("complete").select("event_id", "order_key", "lines", *_sums("lines")), tried.select("event_id")),
        lambda: load.replace("waiting_events", tried.where("not complete").select("event_id", "order_key", "lines")),
    )


def _reject(load: Load, versions: dict[str, DataFrame], events: DataFrame) -> None:
    """List invalid documents and events, order times outside the calendar, and events with a negative amount or count."""
    def listed(source: str, rows: DataFrame, key: str, payload: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("id"), F.col(payload).alias("payload"), "reason", F.lit(load.number).alias("load"))

    def wrong(rows: DataFrame, rule: F.Column, reason: str) -> DataFrame:
        """Rows that are invalid, or valid and break a further rule."""
        return rows.withColumn("reason", F.when(~F.col("valid"), "invalid").when(rule, reason)).where("reason is not null")

    negative = F.exists("lines", lambda x: F.least(x["quantity"], x["price"], x["product_cost"], x["bonus_payment"], x["bonus_grant"]) < 0)
    rules = {"order_docs": ~SF.in_calendar_range(F.year("ts"))}
    parts = [listed(name, wrong(rows, rules.get(name, F.lit(False)), "calendar").distinct(), "object_id", "object_value") for name, rows in versions.items()]
    load.append("rejected", reduce(DataFrame.union, [*parts, listed("bonus_events", wrong(events, negative, "negative"), "event_id", "event_value")]))


def _number_keys(load: Load) -> None:
    """Give keys that no load had before their lasting ids, by key within each table."""
    none, number = F.lit(None).cast("string"), F.lit(None).cast("long")

    def added(name: str, dim: str, key: F.Column, part: F.Column, order: tuple, rows=lambda df: df) -> DataFrame:
        mine = rows(load.mine(name, TABLES[name][1]).where(F.col("change") == ADDED))
        return mine.select(F.lit(dim).alias("table_name"), key.cast("string").alias("key"), part.cast("string").alias("part"), *(c.alias(f"o{i}") for i, c in enumerate(order)))

    c, empty = F.col, F.lit("")
    parts = [
        added("users", "dm_users", c("user_id"), empty, (number, c("user_id"), number, none)),
        added("restaurants", "dm_restaurants", c("restaurant_id"), empty, (number, c("restaurant_id"), number, none)),
        added("products", "dm_products", c("restaurant_key"), c("product_id"), (number, c("restaurant_key"), number, c("product_id"))),
        added("times", "dm_timestamps", T.whole_second_text(c("ts")), empty, (number, T.whole_second_text(c("ts")), number, none)),
        added("orders", "dm_orders", c("order_key"), empty, (number, c("order_key"), number, none)),
        added("events", "fct_product_sales", c("event_id"), c("line_no"), (c("event_id"), none, c("line_no").cast("long"), none), lambda df: df.select("event_id", F.posexplode("lines").alias("line_no", "line"))),
    ]
    known = load.read("key_map", KEY_MAP)
    # Written once: ranking reads its rows twice, and each part by itself would be looked up in the whole map.
    keys = reduce(DataFrame.union, parts).checkpoint()
    fresh = keys.join(known.select("table_name", "key", "part"), ["table_name", "key", "part"], "left_anti")
    ranked = rank_ids(fresh, ["table_name", "o0", "o1", "o2", "o3"], "rank")
    # Six numbers each: where a table's new keys start, and the last id it gave.
    first = ranked.groupBy("table_name").agg(F.min("rank").alias("first"))
    last = known.groupBy("table_name").agg(F.max("id").alias("last"))
    ids = ranked.join(F.broadcast(first), "table_name").join(F.broadcast(last), "table_name", "left")
    load.append("key_map", ids.select("table_name", "key", "part", (F.coalesce("last", F.lit(0)) + F.col("rank") - F.col("first") + 1).alias("id"), F.lit(load.number).alias("load")))


def parse_sources(new: dict[str, DataFrame], keep: Callable) -> list:
    """Parse new rows of the four sources and ``keep`` them, by name and time column: users, restaurants, orders and events."""
    return together(
        lambda: keep("users", _own(SF.user_versions(spread(new["user_docs"])), "user_id"), "update_ts"),
        lambda: keep("restaurants", _own(SF.restaurant_versions(spread(new["restaurant_docs"])), "restaurant_id"), "update_ts"),
        lambda: keep("orders", _own(SF.order_versions(spread(new["order_docs"])), "order_key"), "update_ts"),
        lambda: keep("events", SF.transaction_events(spread(new["bonus_events"])), "event_ts"),
    )


def load_detail(load: Load, new: dict[str, DataFrame], with_ids: bool = True) -> None:
    """Bring the detail tables up to date with new source rows, up to but without the commit."""
    load_parsed(load, parse_sources(new, lambda name, rows, ts: load.keep(name, rows)), with_ids)


def load_parsed(load: Load, parsed: list[DataFrame], with_ids: bool = True) -> None:
    """``load_detail`` for rows that ``parse_sources`` has parsed."""
    users, restaurants, orders, events = parsed
    items = SF.latest_menu_items(restaurants).withColumnRenamed("restaurant_id", "restaurant_key")
    together(
        lambda: _record(load, "users", SF._pick(users, "latest").select("user_id", "user_name", "user_login")),
        lambda: _record(load, "restaurants", SF._pick(restaurants, "latest").select("restaurant_id", "restaurant_name", F.col("doc_ts").alias("active_from"))),
        lambda: _record(load, "products", items.select("restaurant_key", "product_id", "product_name", "product_price", F.col("doc_ts").alias("active_from"))),
        lambda: _reject(load, {"user_docs": users, "restaurant_docs": restaurants, "order_docs": orders}, events),
    )
    _load_orders(load, orders)
    _load_events(load, events)
    held = load.read("waiting_orders", TABLES["orders"][1]).select(F.lit("dm_orders").alias("table_name"), F.lit(1).alias("n"))
    held = held.union(load.read("waiting_events", WAITING_EVENTS).select(F.lit("fct_product_sales"), F.size("lines")))
    together(
        lambda: with_ids and _number_keys(load),
        lambda: load.append("waiting_counts", held.groupBy("table_name").agg(F.sum("n").alias("rows")).withColumn("load", F.lit(load.number))),
    )


# -- dated loads and their reports -------------------------------------------------------

#: The first of each month from December 2022 to June 2023.
LOAD_DATES = [dt.date(2022, 12, 1), *(dt.date(2023, m, 1) for m in range(1, 7))]


def dated_loads(store: TableStore, sources: dict[str, DataFrame], dates: list[dt.date], also=lambda load, since, until: None, with_ids: bool = True) -> None:
    """One load for each date, of what arrived before it; the last takes all that is left.

    A load that is committed already is left out, so this can be called again at any time.
    The sources are read and parsed once for all loads that are due.
    ``also`` does more work within each load, before its commit.
    """
    done = store.cursor("load", 0)
    if done >= len(dates):
        return
    bounds = [None, *(dt.datetime.combine(date, dt.time()) for date in dates[:-1]), None]
    parsed = parse_sources(arrived(sources, bounds[done], None), lambda name, rows, ts: for_loads(store, name, rows, ts, dates))
    for number in range(done + 1, len(dates) + 1):
        load = Load(store, number)
        load_parsed(load, [rows(number) for rows in parsed], with_ids)
        also(load, bounds[number - 1], bounds[number])
        load.commit({"load": number})


def date_of(load: str, dates: list[dt.date]) -> F.Column:
    return F.element_at(F.array(*map(F.lit, dates)), F.col(load))


#: Detail tables by the table of changes that each comes from.
DETAIL = {"users": "dm_users", "restaurants": "dm_restaurants", "products": "dm_products", "times": "dm_timestamps", "orders": "dm_orders", "events": "fct_product_sales"}


def load_report(store: TableStore, dates: list[dt.date]) -> DataFrame:
    """Per load and detail table: its size afterwards, rows added, changed and removed, and rows that wait."""
    spark, load = store.spark, Load(store, 0)

    def counts(name: str, dim: str) -> DataFrame:
        size = F.size("lines") if name == "events" else F.lit(1)
        rows = load.log(name, TABLES[name][1]).select(F.lit(dim).alias("table_name"), "load", "change", size.cast("long").alias("n"))
        return rows.groupBy("table_name", "load", "change").agg(F.sum("n").alias("n"))

    done = reduce(DataFrame.union, (counts(name, dim) for name, dim in DETAIL.items())).union(_repointed(load))
    grid = spark.createDataFrame([(dim, k) for dim in DETAIL.values() for k in range(1, len(dates) + 1)], "table_name string, load int")
    total = lambda change: F.coalesce(F.sum(F.when(F.col("change") == change, F.col("n"))), F.lit(0)).alias(change)
    per_load = grid.join(done, ["table_name", "load"], "left").groupBy("table_name", "load").agg(total(ADDED), total(CHANGED), total(REMOVED))
    # One row per table and load.
    so_far = F.expr(f"sum({ADDED} - {REMOVED}) over (partition by table_name order by load)")
    waiting = load.read("waiting_counts", WAITING).select("table_name", "load", F.col("rows").alias("pending"))
    return per_load.withColumn("rows", so_far).join(waiting, ["table_name", "load"], "left").select(
        date_of("load", dates).alias("run_date"), "table_name", "rows", ADDED, CHANGED, REMOVED, F.coalesce("pending", F.lit(0).cast("long")).alias("pending"),
    )


def _repointed(load: Load) -> DataFrame:
    """Sales lines that a load points to another restaurant's menu item, as it came later under the same id."""
    items = load.log("products", TABLES["products"][1]).where(F.col("change") == ADDED).select("product_id", "load")
    again = items.join(items.groupBy("product_id").agg(F.min("load").alias("first")), "product_id").where("load > first").select("product_id", "load").distinct()
    log = load.log("events", TABLES["events"][1]).select("event_id", "change", F.col("load").alias("at"), F.explode("lines.product_id").alias("product_id"))
    hit = log.join(again, "product_id").where(F.col("at") < F.col("load"))
    # As often loaded as removed before that load: not in the table then.
    there = hit.groupBy("event_id", "product_id", "load").agg(F.sum(F.when(F.col("change") == ADDED, 1).otherwise(-1)).alias("n"))
    return there.groupBy("load").agg(F.sum("n").alias("n")).select(F.lit("fct_product_sales").alias("table_name"), "load", F.lit(CHANGED).alias("change"), "n")


def key_map(store: TableStore, dates: list[dt.date]) -> DataFrame:
    """Every key that a detail table ever had, with its lasting id, its first load and whether it is still there."""
    load = Load(store, 0)
    spots = {
        "users": ("user_id", F.lit("")), "restaurants": ("restaurant_id", F.lit("")), "products": ("restaurant_key", F.col("product_id")),
        "times": ("ts", F.lit("")), "orders": ("order_key", F.lit("")), "events": ("event_id", F.col("line_no").cast("string")),
    }

    def present(name: str) -> DataFrame:
        rows = table(load, name)
        if name == "events":
            rows = rows.select("event_id", F.posexplode("lines").alias("line_no", "line"))
        key, part = spots[name]
        text = T.whole_second_text(F.col(key)) if name == "times" else F.col(key).cast("string")
        return rows.select(F.lit(DETAIL[name]).alias("table_name"), text.alias("key"), part.alias("part"), F.lit(True).alias("present"))

    there = reduce(DataFrame.union, map(present, DETAIL))
    return load.read("key_map", KEY_MAP).join(there, ["table_name", "key", "part"], "left").select(
        "table_name", "key", "part", "id", date_of("load", dates).alias("first_run"), F.coalesce("present", F.lit(False)).alias("present"),
    )


def detail_tables(store: TableStore) -> dict[str, DataFrame]:
    """The six detail tables with their lasting ids, as of the last load."""
    load = Load(store, 0)
    ids = load.read("key_map", KEY_MAP)
    of = lambda dim, key, name, part="_part": ids.where(F.col("table_name") == dim).select(F.col("key").alias(key), F.col("part").alias(part), F.col("id").alias(name))
    one = lambda dim, key, name: of(dim, key, name).drop("_part")
    orders = table(load, "orders").join(one("dm_orders", "order_key", "id"), "order_key").join(one("dm_restaurants", "restaurant_key", "restaurant_id"), "restaurant_key")
    orders = orders.join(one("dm_users", "user_key", "user_id"), "user_key").withColumn("key", T.whole_second_text(F.col("ts"))).join(one("dm_timestamps", "key", "timestamp_id"), "key", "left")
    lines = table(load, "events").select("event_id", "order_key", F.posexplode("lines").alias("line_no", "line")).withColumn("product_key", F.col("line.product_id"))
    line_ids = of("fct_product_sales", "event_id", "id", "line_no").select(F.col("event_id").cast("long"), F.col("line_no").cast("int"), "id")
    items = of("dm_products", "restaurant_key", "product_sid", "product_key").groupBy("product_key").agg(F.max("product_sid").alias("product_id"))
    facts = lines.join(line_ids, ["event_id", "line_no"]).join(items, "product_key").join(one("dm_orders", "order_key", "order_id"), "order_key")
    times = table(load, "times").withColumn("key", T.whole_second_text(F.col("ts"))).join(one("dm_timestamps", "key", "id"), "key")
    products = table(load, "products").join(of("dm_products", "restaurant_key", "id", "product_id"), ["restaurant_key", "product_id"]).join(one("dm_restaurants", "restaurant_key", "restaurant_id"), "restaurant_key")
    return {
        "dm_users": table(load, "users").join(one("dm_users", "user_id", "id"), "user_id").select("id", "user_id", "user_name", "user_login"),
        "dm_restaurants": table(load, "restaurants").join(one("dm_restaurants", "restaurant_id", "id"), "restaurant_id").select("id", "restaurant_id", "restaurant_name", "active_from", T.open_end().alias("active_to")),
        "dm_products": products.select("id", "product_id", "product_name", "product_price", "active_from", T.open_end().alias("active_to"), "restaurant_id", "restaurant_key"),
        "dm_timestamps": SF.calendar_rows(times).join(times.select("ts", "id"), "ts").select("id", "ts", "year", "month", "day", "time", "date"),
        "dm_orders": orders.select("id", "order_key", "order_status", "restaurant_id", "timestamp_id", "user_id"),
        "fct_product_sales": facts.select("id", "event_id", "line_no", "product_id", "order_id", F.col("line.quantity").alias("count"), "line.price", F.col("line.product_cost").alias("total_sum"), "line.bonus_payment", "line.bonus_grant"),
    }


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in SOURCES}


def detail_layer_runs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "detail-loads"))
    dated_loads(store, read_sources(spark, source_dir), LOAD_DATES)
    return load_report(store, LOAD_DATES)


def warehouse_key_map_query(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "key-map"))
    dated_loads(store, read_sources(spark, source_dir), LOAD_DATES)
    return key_map(store, LOAD_DATES)
