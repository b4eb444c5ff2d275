"""Detail layer: users, restaurants, products, timestamps, orders and sales facts.

Documents arrive as versions (object_id, update_ts, object_value).  Each
dimension keeps, per document, its latest *valid* version (greatest update_ts,
then greatest text); ``pick="first"`` keeps the first version instead, which
reproduces a loader that never sees later changes.  Orders and events whose
parents are unknown are returned as pending instead of being dropped.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import money as M
from ..functions import time as T
from ..operators.ids import keep_ids, rank_ids
from ..operators.latest import pick_per_key
from ..operators.store import write_tables
from ..sources.tables import read_table

# Row order that numbers each dimension: the business key first; the other
# columns only order rows whose key repeats.
USER_ORDER = ["user_id", "user_name", "user_login"]
RESTAURANT_ORDER = ["restaurant_id", "restaurant_name", "active_from"]
ORDER_ORDER = ["order_key", "order_status", "restaurant_id", "user_key", "ts"]

#: Columns of a document's version as it comes.
VERSION = ["object_id", "update_ts", "object_value"]
MENU_ITEM = "struct<_id: string, name: string, price: decimal(19,5)>"
SALE_LINE = (
    "struct<product_id: string, product_name: string, price: decimal(19,5), quantity: int, "
    "product_cost: decimal(19,5), bonus_payment: decimal(19,5), bonus_grant: decimal(19,5)>"
)


# -- validation ---------------------------------------------------------------

def user_versions(user_docs: DataFrame) -> DataFrame:
    """User document versions with validity and typed fields."""
    return J.with_fields(user_docs.select(*VERSION), "object_value", lambda v: {
        "valid": J.is_object(v) & J.is_text(v, "$._id") & J.is_text(v, "$.name") & J.is_text(v, "$.login"),
        "user_id": J.get(v, "$._id", "string"),
        "user_name": J.get(v, "$.name", "string"),
        "user_login": J.get(v, "$.login", "string"),
        "doc_ts": T.parse_whole_second(J.get(v, "$.update_ts", "string")),
    })


def _menu_ok(v) -> F.Column:
    items = F.try_variant_get(v, "$.menu", "array<variant>")
    return J.is_array(v, "$.menu") & F.forall(
        items,
        lambda x: J.is_text(x, "$._id") & J.is_text(x, "$.name") & J.is_number(x, "$.price")
        & F.coalesce(J.get(x, "$.price", M.MONEY) >= 0, F.lit(False)),
    )


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    def fields(v: F.Column) -> dict[str, F.Column]:
        doc_ts = T.parse_whole_second(J.get(v, "$.update_ts", "string"))
        valid = (
            J.is_object(v) & J.is_text(v, "$._id") & J.is_text(v, "$.name") & doc_ts.isNotNull()
            & F.coalesce(_menu_ok(v), F.lit(False))
        )
        return {
            "valid": valid,
            "restaurant_id": J.get(v, "$._id", "string"),
            "restaurant_name": J.get(v, "$.name", "string"),
            "doc_ts": doc_ts,
            "menu": J.get(v, "$.menu", f"array<{MENU_ITEM}>"),
        }

    return J.with_fields(restaurant_docs.select(*VERSION), "object_value", fields)


def order_versions(order_docs: DataFrame) -> DataFrame:
    def fields(v: F.Column) -> dict[str, F.Column]:
        date = T.parse_whole_second(J.get(v, "$.date", "string"))
        valid = (
            J.is_text(v, "$._id") & J.is_text(v, "$.final_status")
            & J.is_text(v, "$.restaurant.id") & J.is_text(v, "$.user.id") & date.isNotNull()
        )
        return {
            "valid": valid,
            "order_key": J.get(v, "$._id", "string"),
            "order_status": J.get(v, "$.final_status", "string"),
            "restaurant_key": J.get(v, "$.restaurant.id", "string"),
            "user_key": J.get(v, "$.user.id", "string"),
            "ts": date,
        }

    return J.with_fields(order_docs.select(*VERSION), "object_value", fields)


def _pick(versions: DataFrame, pick: str) -> DataFrame:
    """Latest (or first) valid version per document."""
    return pick_per_key(versions.where("valid"), ["object_id"], ["update_ts", "object_value"], latest=(pick != "first"))


def invalid_versions(versions: DataFrame) -> DataFrame:
    """Invalid versions of documents that have no valid version at all."""
    good = versions.where("valid").select("object_id").distinct()
    return versions.where(~F.col("valid")).join(good, "object_id", "left_anti").select("object_id", "update_ts", "object_value")


# -- dimensions -----------------------------------------------------------------

def users_dimension(user_docs: DataFrame, pick: str = "latest") -> DataFrame:
    latest = _pick(user_versions(user_docs), pick)
    return rank_ids(latest.select("user_id", "user_name", "user_login"), USER_ORDER).select(
        "id", "user_id", "user_name", "user_login"
    )


def restaurants_dimension(restaurant_docs: DataFrame, pick: str = "latest") -> DataFrame:
    latest = _pick(restaurant_versions(restaurant_docs), pick)
    rows = latest.select("restaurant_id", "restaurant_name", F.col("doc_ts").alias("active_from"), T.open_end().alias("active_to"))
    return rank_ids(rows, RESTAURANT_ORDER).select("id", "restaurant_id", "restaurant_name", "active_from", "active_to")


def latest_menu_items(versions: DataFrame) -> DataFrame:
    """Menu items per (restaurant, item): from the restaurant's latest valid version that
    holds the item, its first occurrence there.  A version is ranked before its menu is
    taken apart, so that only its rank travels with the items, not its text."""
    rank = F.row_number().over(Window.partitionBy("restaurant_id").orderBy("update_ts", "object_value"))
    items = versions.where("valid").withColumn("version", rank).select("restaurant_id", "doc_ts", "version", F.posexplode("menu").alias("pos", "item"))
    return pick_per_key(
        items.select(
            "restaurant_id", F.col("item._id").alias("product_id"), "version", (-F.col("pos")).alias("neg_pos"),
            F.col("item.name").alias("product_name"), F.col("item.price").alias("product_price"), "doc_ts",
        ),
        ["restaurant_id", "product_id"], ["version", "neg_pos"], latest=True,
    )


def products_dimension(restaurant_docs: DataFrame, restaurants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest menu items with the ids of their restaurants.  Returns (products,
    pending items whose restaurant is not in ``restaurants``)."""
    latest = latest_menu_items(restaurant_versions(restaurant_docs))
    parents = lookup_ids(restaurants, "restaurant_id", "restaurant_sid")
    joined = latest.join(parents, "restaurant_id", "left")
    pending = joined.where(F.col("restaurant_sid").isNull()).select("restaurant_id", "product_id")
    rows = joined.where(F.col("restaurant_sid").isNotNull()).select(
        "product_id", "product_name", "product_price",
        F.col("doc_ts").alias("active_from"), T.open_end().alias("active_to"),
        F.col("restaurant_sid").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key"),
    )
    products = rank_ids(rows, ["restaurant_key", "product_id"]).select(
        "id", "product_id", "product_name", "product_price", "active_from", "active_to", "restaurant_id", "restaurant_key"
    )
    return products, pending


def latest_orders(order_docs: DataFrame, pick: str = "latest") -> DataFrame:
    return _pick(order_versions(order_docs), pick).select("order_key", "order_status", "restaurant_key", "user_key", "ts")


def calendar_rows(orders: DataFrame) -> DataFrame:
    """Distinct order times with their calendar parts."""
    return orders.select("ts").distinct().select(
        "ts", F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        T.time_of_day(F.col("ts")).alias("time"), F.to_date("ts").alias("date"),
    )


def in_calendar_range(year: F.Column) -> F.Column:
    """Calendar rows are kept for years in [2020, 2500)."""
    return (year >= 2020) & (year < 2500)


def timestamps_dimension(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calendar rows for distinct order times.  Returns (timestamps, times
    outside the calendar range)."""
    times = calendar_rows(orders)
    ok = in_calendar_range(F.col("year"))
    return rank_ids(times.where(ok), ["ts"]).select("id", "ts", "year", "month", "day", "time", "date"), times.where(~ok)


def resolve_orders(orders: DataFrame, restaurants: DataFrame, user_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach each order's restaurant id and check its user exists.  Returns
    (resolved orders, pending orders naming the missing parents).  Only the
    small restaurant dimension carries ids here; users are checked by key."""
    r = lookup_ids(restaurants, "restaurant_id", "_sid").toDF("restaurant_key", "restaurant_id")
    u = user_keys.select(F.col("user_id").alias("user_key")).distinct().withColumn("_user_found", F.lit(True))
    joined = orders.join(r, "restaurant_key", "left").join(u, "user_key", "left")
    missing = F.concat_ws(
        ",",
        F.when(F.col("restaurant_id").isNull(), F.lit("restaurant")),
        F.when(F.col("_user_found").isNull(), F.lit("user")),
    )
    pending = joined.where(F.col("restaurant_id").isNull() | F.col("_user_found").isNull()).select(
        "order_key", "restaurant_key", "user_key", missing.alias("missing")
    )
    resolved = joined.where(F.col("restaurant_id").isNotNull() & F.col("_user_found").isNotNull()).drop("_user_found")
    return resolved, pending


def orders_dimension(resolved: DataFrame, users: DataFrame, timestamps: DataFrame) -> DataFrame:
    """dm_orders: resolved orders with user and timestamp surrogate ids."""
    u = lookup_ids(users, "user_id", "_sid").toDF("user_key", "user_id")
    t = timestamps.select("ts", F.col("id").alias("timestamp_id"))
    numbered = rank_ids(resolved.select("order_key", "order_status", "restaurant_id", "user_key", "ts"), ORDER_ORDER)
    rows = numbered.join(u, "user_key").join(t, "ts", "left")
    return rows.select("id", "order_key", "order_status", "restaurant_id", "timestamp_id", "user_id")


def first_order_per_key(resolved: DataFrame) -> DataFrame:
    """The resolved order row that takes the lowest id when an order key repeats."""
    return pick_per_key(resolved, ["order_key"], ORDER_ORDER[1:], latest=False)


# -- facts --------------------------------------------------------------------

def transaction_events(bonus_events: DataFrame) -> DataFrame:
    """bonus_transaction events with validity and typed lines."""
    tx = bonus_events.where(F.col("event_type") == "bonus_transaction")

    def fields(v: F.Column) -> dict[str, F.Column]:
        # One walk over the lines takes out all that is checked; it gives NULL for anything but an array.
        numbers = ["price", "quantity", "product_cost", "bonus_payment", "bonus_grant"]
        lines = F.try_variant_get(v, "$.product_payments", f"array<struct<product_id: variant, {', '.join(f'{n}: variant' for n in numbers)}>>")
        line_ok = F.forall(lines, lambda x: reduce(Column.__and__, (J.is_number(x[n], "$") for n in numbers), J.is_text(x["product_id"], "$")))
        return {
            "valid": J.is_text(v, "$.order_id") & F.coalesce(line_ok, F.lit(False)),
            "order_key": J.get(v, "$.order_id", "string"),
            "lines": J.get(v, "$.product_payments", f"array<{SALE_LINE}>"),
        }

    return J.with_fields(tx.select(F.col("id").alias("event_id"), "event_ts", "event_value"), "event_value", fields)


def lookup_ids(dim: DataFrame, key: str, id_name: str) -> DataFrame:
    """Business key to surrogate id for lookups; a repeated key resolves to its lowest id."""
    return dim.groupBy(key).agg(F.min("id").alias(id_name))


def product_ids(products: DataFrame) -> DataFrame:
    """Product business key to surrogate id; a key on several menus takes the highest id."""
    return products.groupBy("product_id").agg(F.max("id").alias("product_sid"))


def sale_lines(events: DataFrame, order_keys: DataFrame, product_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of valid events whose order and every product are known, by
    business keys.  Returns (lines, pending events with their reason).

    An event's lines load all together or not at all: unknown products are
    counted per event with a grouped aggregate, so no event is split."""
    valid = events.where("valid").select("event_id", "order_key", "lines")
    known_orders = order_keys.select("order_key").distinct().withColumn("_order_found", F.lit(True))
    known_products = product_keys.select(F.col("product_id").alias("product_key")).distinct().withColumn("_product_found", F.lit(True))
    with_order = valid.join(known_orders, "order_key", "left")
    exploded = with_order.select(
        "event_id", "order_key", "_order_found", F.posexplode("lines").alias("line_no", "line")
    ).withColumn("product_key", F.col("line.product_id")).join(known_products, "product_key", "left")
    per_event = exploded.groupBy("event_id").agg(F.count_if(F.col("_product_found").isNull()).alias("unknown_products"))
    state = with_order.select("event_id", "order_key", "_order_found").join(per_event, "event_id", "left").withColumn(
        "unknown_products", F.coalesce("unknown_products", F.lit(0))
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("_order_found").isNull(), F.lit("order")),
        F.when(F.col("unknown_products") > 0, F.lit("product")),
    )
    pending = state.where(F.col("_order_found").isNull() | (F.col("unknown_products") > 0)).select(
        "event_id", "order_key", reason.alias("reason"), F.col("unknown_products").cast("int").alias("unknown_products")
    )
    loadable = state.where(F.col("_order_found").isNotNull() & (F.col("unknown_products") == 0)).select("event_id")
    lines = exploded.join(loadable, "event_id", "left_semi").select(
        "event_id",
        F.col("line_no").cast("int").alias("line_no"),
        "order_key",
        "product_key",
        F.col("line.quantity").alias("count"),
        F.col("line.price").alias("price"),
        F.col("line.product_cost").alias("total_sum"),
        F.col("line.bonus_payment").alias("bonus_payment"),
        F.col("line.bonus_grant").alias("bonus_grant"),
    )
    return lines, pending


def sales_facts(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """fct_product_sales: loadable lines with order and product surrogate ids."""
    o = lookup_ids(orders, "order_key", "order_id")
    p = product_ids(products).withColumnRenamed("product_id", "product_key")
    rows = lines.join(o, "order_key").join(p, "product_key").select(
        "event_id", "line_no", F.col("product_sid").alias("product_id"), "order_id",
        "count", "price", "total_sum", "bonus_payment", "bonus_grant",
    )
    return rank_ids(rows, ["event_id", "line_no"]).select(
        "id", "event_id", "line_no", "product_id", "order_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"
    )


# -- the whole detail layer -------------------------------------------------------

#: Detail tables whose ids stay from run to run, and what identifies their rows.
KEPT_KEYS = {"dm_users": ["user_id"], "dm_restaurants": ["restaurant_id"], "dm_products": ["product_id"], "dm_timestamps": ["ts"], "dm_orders": ["order_key"]}


class Snowflake:
    """The six detail tables built from whole source tables, plus pending rows.

    Tables are built on first use, so a mart that only needs business keys
    never pays for numbering the large tables."""

    def __init__(self, restaurant_docs: DataFrame, user_docs: DataFrame, order_docs: DataFrame,
                 bonus_events: DataFrame, pick: str = "latest", known: dict[str, DataFrame] | None = None):
        """``known`` has the detail tables of the run before; their rows keep their ids."""
        self.restaurant_docs, self.user_docs, self.order_docs, self.bonus_events = (
            restaurant_docs, user_docs, order_docs, bonus_events,
        )
        self.pick = pick
        self.known = known or {}

    def _keep(self, name: str, rows: DataFrame) -> DataFrame:
        return keep_ids(self.known[name], rows, KEPT_KEYS[name]) if name in self.known else rows

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, pick: str = "latest") -> "Snowflake":
        return cls(
            read_table(spark, source_dir, "restaurant_docs"),
            read_table(spark, source_dir, "user_docs"),
            read_table(spark, source_dir, "order_docs"),
            read_table(spark, source_dir, "bonus_events"),
            pick,
        )

    def with_earlier(self, moment: F.Column) -> tuple[Snowflake, Snowflake]:
        """The detail layer of what came before ``moment``, and of everything, from latest versions.

        Orders and events, by far the most rows, are parsed once for both."""
        early = lambda ts: F.coalesce(F.col(ts) < moment, F.lit(False))
        documents = (self.restaurant_docs, self.user_docs, self.order_docs)
        before = Snowflake(*(docs.where(early("update_ts")) for docs in documents), self.bonus_events.where(early("event_ts")))
        whole = Snowflake(*documents, self.bonus_events)
        versions = order_versions(self.order_docs).where("valid").withColumn("early", early("update_ts"))
        # At most two versions of an order are left, and never two of one time.
        latest = pick_per_key(versions, ["object_id", "early"], ["update_ts", "object_value"]).drop("object_value").checkpoint()
        columns = ["order_key", "order_status", "restaurant_key", "user_key", "ts"]
        before.order_rows = latest.where("early").select(*columns)
        whole.order_rows = pick_per_key(latest, ["object_id"], ["update_ts"]).select(*columns).checkpoint()
        whole.events = self.events
        before.events = self.events.where(early("event_ts"))
        return before, whole

    @cached_property
    def user_rows(self) -> DataFrame:
        return _pick(user_versions(self.user_docs), self.pick).select("user_id", "user_name", "user_login")

    @cached_property
    def users(self) -> DataFrame:
        numbered = rank_ids(self.user_rows, ["user_id", "user_name", "user_login"])
        return self._keep("dm_users", numbered.select("id", "user_id", "user_name", "user_login"))

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._keep("dm_restaurants", restaurants_dimension(self.restaurant_docs, self.pick))

    @cached_property
    def _products(self) -> tuple[DataFrame, DataFrame]:
        products, pending = products_dimension(self.restaurant_docs, self.restaurants)
        return self._keep("dm_products", products), pending

    @property
    def products(self) -> DataFrame:
        return self._products[0]

    @property
    def pending_products(self) -> DataFrame:
        return self._products[1]

    @cached_property
    def product_keys(self) -> DataFrame:
        """Business keys of products on the menu of a known restaurant."""
        versions = restaurant_versions(self.restaurant_docs).where("valid")
        items = versions.select("restaurant_id", F.explode("menu._id").alias("product_id"))
        known = self.restaurants.select("restaurant_id")
        return items.join(known, "restaurant_id", "left_semi").select("product_id").distinct()

    @cached_property
    def order_rows(self) -> DataFrame:
        return latest_orders(self.order_docs, self.pick).checkpoint(eager=True)

    @cached_property
    def _resolved(self) -> tuple[DataFrame, DataFrame]:
        return resolve_orders(self.order_rows, self.restaurants, self.user_rows)

    @cached_property
    def settled_orders(self) -> DataFrame:
        """One resolved row per order key: the one its facts are attached to."""
        return first_order_per_key(self.resolved_orders)

    @property
    def resolved_orders(self) -> DataFrame:
        return self._resolved[0]

    @property
    def pending_orders(self) -> DataFrame:
        return self._resolved[1]

    @cached_property
    def timestamps(self) -> DataFrame:
        return self._keep("dm_timestamps", timestamps_dimension(self.order_rows)[0])

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep("dm_orders", orders_dimension(self.resolved_orders, self.users, self.timestamps))

    @cached_property
    def events(self) -> DataFrame:
        """Typed events, parsed once: facts, pending and rejected events all read them."""
        return transaction_events(self.bonus_events).checkpoint(eager=True)

    @cached_property
    def _lines(self) -> tuple[DataFrame, DataFrame]:
        return sale_lines(self.events, self.resolved_orders.select("order_key"), self.product_keys)

    @property
    def fact_lines(self) -> DataFrame:
        return self._lines[0]

    @property
    def pending_events(self) -> DataFrame:
        return self._lines[1]

    @cached_property
    def facts(self) -> DataFrame:
        return sales_facts(self.fact_lines, self.orders, self.products)

    @property
    def invalid_events(self) -> DataFrame:
        return self.events.where(~F.col("valid")).select("event_id", "event_ts", "event_value")

    def rejected(self) -> dict[str, DataFrame]:
        """Tables of what cannot be loaded: documents without a valid version, order times
        outside the calendar, and invalid events."""
        return {
            "quarantine_dm_users": invalid_versions(user_versions(self.user_docs)),
            "quarantine_dm_restaurants": invalid_versions(restaurant_versions(self.restaurant_docs)),
            "quarantine_dm_orders": invalid_versions(order_versions(self.order_docs)),
            "quarantine_dm_timestamps": calendar_rows(self.order_rows).where(~in_calendar_range(F.col("year"))),
            "quarantine_sales_events": self.invalid_events,
        }


def order_totals(fact_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's total from its fact lines, with its business key and status."""
    per_order = fact_lines.groupBy("order_key").agg(F.sum("total_sum").alias("order_total"), F.count(F.lit(1)).alias("lines"))
    return per_order.join(orders.select("order_key", "order_status"), "order_key").select(
        "order_key", "order_status", F.col("order_total").cast(M.MONEY).alias("order_total"), F.col("lines").cast("int").alias("lines")
    )


# -- whole-table queries --------------------------------------------------------

def dm_users_query(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "user_docs")
    return write_tables(spark, "dm_users", users_dimension(docs), quarantine_dm_users=invalid_versions(user_versions(docs)))


def dm_restaurants_query(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "restaurant_docs")
    return write_tables(spark, "dm_restaurants", restaurants_dimension(docs), quarantine_dm_restaurants=invalid_versions(restaurant_versions(docs)))


def dm_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "restaurant_docs")
    return products_dimension(docs, restaurants_dimension(docs))[0]


def dm_timestamps_query(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "order_docs")
    times, outside = timestamps_dimension(latest_orders(docs).checkpoint())
    return write_tables(spark, "dm_timestamps", times, quarantine_dm_timestamps=outside, quarantine_dm_orders=invalid_versions(order_versions(docs)))


def dm_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return Snowflake.from_sources(spark, source_dir).orders


def pending_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return Snowflake.from_sources(spark, source_dir).pending_orders


def fct_product_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Snowflake.from_sources(spark, source_dir)
    return write_tables(spark, "fct_product_sales", s.facts, pending_sales_events=s.pending_events, quarantine_sales_events=s.invalid_events)


def pending_sales_events_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return Snowflake.from_sources(spark, source_dir).pending_events


def order_totals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Snowflake.from_sources(spark, source_dir)
    return order_totals(s.fact_lines, s.settled_orders)
