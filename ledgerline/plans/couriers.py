"""Courier payouts: staged courier and delivery feeds, the courier dimension,
monthly ratings, pay per delivery and the monthly courier ledger.

Each function maps DataFrames to DataFrames.  Pay is decided per delivery by
the courier's monthly rating, so ratings are aggregated first (partial
aggregation absorbs a courier holding a large share of deliveries) and joined
back on (courier, year, month); the rating table has one row per courier-month
and is broadcast by adaptive execution once its measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import money as M
from ..functions import time as T
from ..operators.ids import rank_ids
from ..operators.latest import pick_per_key
from ..operators.store import write_tables
from ..sources.tables import read_table

LEDGER_COLUMNS = [
    "id", "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
    "orders_total_sum", "rate_avg", "order_processing_fee", "couriers_order_sum",
    "couriers_tips_sum", "couriers_reward_sum",
]


# -- staging ------------------------------------------------------------------

def latest_fetch(feed: DataFrame) -> DataFrame:
    """Rows of the most recent fetch.  The fetch time is read first (one
    value), so the filter is pushed into the Parquet scan as a literal."""
    newest = feed.agg(F.max("fetch_ts")).first()[0]
    if newest is None:
        return feed.limit(0)
    return feed.where(F.col("fetch_ts") == T.ts_literal(newest))


def stage_couriers(courier_feed: DataFrame) -> DataFrame:
    """Courier snapshot: distinct record texts of the latest fetch (page
    overlaps count once); the table is replaced whole on every run."""
    snapshot = latest_fetch(courier_feed).select(F.col("record").alias("object_value")).distinct()
    return rank_ids(snapshot, ["object_value"]).select("id", "object_value")


def hashed_records(delivery_feed: DataFrame) -> DataFrame:
    """Delivery records with the hash of their content, NULL unless they are JSON objects.
    The functions below take them as they take a feed, and do not parse them again."""
    if "payload_hash" in delivery_feed.columns:
        return delivery_feed
    return J.with_fields(delivery_feed.select("fetch_ts", "record"), "record", lambda v: {"payload_hash": J.content_hash(v)})


def delivery_classes(delivery_feed: DataFrame) -> DataFrame:
    """Group delivery records into classes of equal content.

    Two records are equal when their canonical JSON matches (key order,
    spacing and number formatting ignored).  Each class keeps its first
    occurrence: earliest fetch, then smallest text.  Returns
    (payload_hash, object_value, fetch_ts).
    """
    hashed = hashed_records(delivery_feed).where(F.col("payload_hash").isNotNull())
    first = hashed.groupBy("payload_hash").agg(F.min(F.struct("fetch_ts", "record")).alias("_first"))
    return first.select(
        "payload_hash", F.col("_first.record").alias("object_value"), F.col("_first.fetch_ts").alias("fetch_ts")
    )


def unparseable_records(feed: DataFrame, text_col: str = "record") -> DataFrame:
    """Feed rows whose payload is not a JSON object."""
    if "payload_hash" in feed.columns:
        return feed.where(F.col("payload_hash").isNull()).drop("payload_hash")
    return feed.where(~J.is_object(J.parse(text_col)))


def stage_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """All deliveries stored after taking the fetches in order and appending
    only unseen content.  Equivalent to one row per content class."""
    classes = delivery_classes(delivery_feed)
    return rank_ids(classes, ["fetch_ts", "object_value"]).select("id", "object_value", "fetch_ts")


def parse_deliveries(stored: DataFrame, *also: str) -> DataFrame:
    """Typed fields of stored delivery payloads; absent or JSON-null fields are NULL.
    ``also`` names further columns to keep."""
    return J.with_fields(stored.select(*also, "object_value", "fetch_ts"), "object_value", lambda v: {
        "order_id": J.get(v, "$.order_id", "string"),
        "delivery_id": J.get(v, "$.delivery_id", "string"),
        "courier_id": J.get(v, "$.courier_id", "string"),
        "order_ts": T.parse_with_fraction(J.get(v, "$.order_ts", "string")),
        "delivery_ts": T.parse_with_fraction(J.get(v, "$.delivery_ts", "string")),
        "rate": J.get(v, "$.rate", M.MONEY),
        "sum": J.get(v, "$.sum", M.MONEY),
        "tip_sum": J.get(v, "$.tip_sum", M.MONEY),
    })


def incomplete_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parsed deliveries without a field that their pay or month depends on."""
    needed = ["order_id", "courier_id", "order_ts", "sum", "tip_sum"]
    lacking = F.array_contains(F.array(*[F.col(c).isNull() for c in needed]), True)
    return deliveries.where(lacking).select("object_value", "fetch_ts")


# -- detail layer -------------------------------------------------------------

def courier_dimension(stg_couriers: DataFrame) -> DataFrame:
    """Courier dimension: one row per distinct (_id, name) of records with a
    text _id and name, numbered by that pair in byte order."""
    v = J.parse(F.col("object_value"))
    valid = stg_couriers.where(J.is_object(v) & J.is_text(v, "$._id") & J.is_text(v, "$.name"))
    pairs = valid.select(
        J.get(v, "$._id", "string").alias("courier_id"), J.get(v, "$.name", "string").alias("courier_name")
    ).distinct()
    return rank_ids(pairs, ["courier_id", "courier_name"]).select("id", "courier_id", "courier_name")


def courier_quarantine(stg_couriers: DataFrame) -> DataFrame:
    v = J.parse(F.col("object_value"))
    ok = J.is_object(v) & J.is_text(v, "$._id") & J.is_text(v, "$.name")
    return stg_couriers.where(~ok)


def _period(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))


def rating_groups(deliveries: DataFrame, period_col: str = "order_ts") -> DataFrame:
    """Per courier-month: sum and count of ratings and the number of deliveries."""
    rated = _period(deliveries.where(F.col("courier_id").isNotNull() & F.col(period_col).isNotNull()), period_col)
    return rated.groupBy("courier_id", "year", "month").agg(
        F.sum("rate").alias("rate_total"), F.count("rate").alias("rate_n"), F.count(F.lit(1)).alias("deliveries")
    )


def monthly_ratings(deliveries: DataFrame, period_col: str = "order_ts") -> DataFrame:
    """couriers_rates: mean rating per courier-month, rounded half away from
    zero to 2 places.  Months without any rating have no row (see rating_gaps)."""
    groups = rating_groups(deliveries, period_col)
    return groups.where(F.col("rate_n") > 0).select(
        "courier_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        M.rounded_mean_2(F.col("rate_total"), F.col("rate_n")).alias("rate_avg"),
    )


def rating_gaps(deliveries: DataFrame, period_col: str = "order_ts") -> DataFrame:
    """Courier-months whose deliveries all lack a rating."""
    groups = rating_groups(deliveries, period_col)
    return groups.where(F.col("rate_n") == 0).select(
        "courier_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("deliveries").cast("long").alias("deliveries"),
    )


def price_deliveries(deliveries: DataFrame, ratings: DataFrame, period_col: str = "order_ts") -> DataFrame:
    """orders_couriers: one row per delivery with a parseable period time, with
    the courier's pay by monthly rating tier and the reward after deduction."""
    timed = _period(deliveries.where(F.col(period_col).isNotNull()), period_col)
    rated = timed.join(ratings, ["courier_id", "year", "month"], "left")
    pay = M.tiered_pay(F.col("rate_avg"), F.col("sum"))
    return rated.select(
        "order_id",
        F.col("year").cast("int").alias("settlement_year"),
        F.col("month").cast("int").alias("settlement_month"),
        F.col("sum").cast(M.MONEY).alias("order_sum"),
        "courier_id",
        M.round_half_up(pay, 5, M.MONEY).alias("courier_order_sum"),
        F.col("tip_sum").cast(M.MONEY).alias("courier_tips_sum"),
        M.round_half_up(M.courier_reward(pay, F.col("tip_sum")), 5, M.MONEY).alias("courier_reward_sum"),
    )


def ledger_sums(orders_couriers: DataFrame, keys: list[str]) -> DataFrame:
    return orders_couriers.groupBy(*keys).agg(
        F.count("order_id").alias("orders_count"),
        F.sum("order_sum").alias("orders_total_sum"),
        F.sum("courier_order_sum").alias("couriers_order_sum"),
        F.sum("courier_tips_sum").alias("couriers_tips_sum"),
        F.sum("courier_reward_sum").alias("couriers_reward_sum"),
    )


def _ledger_columns(df: DataFrame, multiplier=None) -> DataFrame:
    def m(c):
        return F.col(c) if multiplier is None else F.col(c) * multiplier

    total = m("orders_total_sum")
    return df.select(
        "courier_id", "courier_name",
        F.col("settlement_year").cast("int").alias("settlement_year"),
        F.col("settlement_month").cast("int").alias("settlement_month"),
        m("orders_count").cast("int").alias("orders_count"),
        total.cast(M.MONEY).alias("orders_total_sum"),
        F.col("rate_avg").cast(M.RATING).alias("rate_avg"),
        M.round_half_up(M.processing_fee(total), 5, M.MONEY).alias("order_processing_fee"),
        m("couriers_order_sum").cast(M.MONEY).alias("couriers_order_sum"),
        m("couriers_tips_sum").cast(M.MONEY).alias("couriers_tips_sum"),
        m("couriers_reward_sum").cast(M.MONEY).alias("couriers_reward_sum"),
    )


def courier_names(couriers: DataFrame) -> DataFrame:
    """The name of each courier's lowest-id dimension row."""
    return pick_per_key(couriers.select("courier_id", "id", "courier_name"), ["courier_id"], ["id"], latest=False).select(
        "courier_id", "courier_name"
    )


def courier_ledger(orders_couriers: DataFrame, ratings: DataFrame, couriers: DataFrame) -> DataFrame:
    """dm_courier_ledger: deliveries, totals, fee, pay, tips and reward per
    courier and month.  Sums are taken before the name and rating are joined,
    so the joins touch one row per courier-month."""
    keys = ["courier_id", "settlement_year", "settlement_month"]
    sums = ledger_sums(orders_couriers, keys)
    rates = ratings.select(
        "courier_id", F.col("year").alias("settlement_year"), F.col("month").alias("settlement_month"), "rate_avg"
    )
    joined = sums.join(courier_names(couriers), "courier_id", "left").join(rates, keys, "left")
    ledger = _ledger_columns(joined)
    return rank_ids(ledger, keys).select(*LEDGER_COLUMNS)


def courier_ledger_literal(orders_couriers: DataFrame, ratings: DataFrame, couriers: DataFrame) -> DataFrame:
    """Ledger with ratings joined on the courier alone, as the original SQL
    did: each courier-month repeats once per distinct rating of that courier,
    its sums multiplied by the number of months sharing that rating.

    The multiplication is applied to per-month sums instead of pairing every
    delivery with every rating, so no intermediate row set grows beyond the
    output.
    """
    keys = ["courier_id", "settlement_year", "settlement_month"]
    sums = ledger_sums(orders_couriers, keys)
    names = couriers.select("courier_id", "courier_name").groupBy("courier_id", "courier_name").agg(
        F.count(F.lit(1)).alias("_names")
    )
    rate_values = ratings.groupBy("courier_id", "rate_avg").agg(F.count(F.lit(1)).alias("_months"))
    joined = sums.join(names, "courier_id", "left").join(rate_values, "courier_id", "left")
    factor = F.coalesce(F.col("_names"), F.lit(1)) * F.coalesce(F.col("_months"), F.lit(1))
    ledger = _ledger_columns(joined, multiplier=factor)
    return rank_ids(ledger, keys + ["courier_name", "rate_avg"]).select(*LEDGER_COLUMNS)


def latest_per_order(stored: DataFrame) -> DataFrame:
    """One stored delivery per order_id: the latest fetch, ties broken by the
    greatest text; records without order_id are kept as they are."""
    return latest_record_per_order(parse_deliveries(stored))


def latest_record_per_order(parsed: DataFrame) -> DataFrame:
    """``latest_per_order`` for deliveries that are parsed already."""
    keyed = parsed.where(F.col("order_id").isNotNull())
    latest = pick_per_key(keyed, ["order_id"], ["fetch_ts", "object_value"], latest=True)
    return latest.unionByName(parsed.where(F.col("order_id").isNull()))


# -- reports over the feeds ---------------------------------------------------

def distinct_payloads(delivery_feed: DataFrame) -> DataFrame:
    """Distinct delivery texts, byte for byte, with copies, fetches and first fetch."""
    per_fetch = delivery_feed.groupBy("record", "fetch_ts").agg(F.count(F.lit(1)).alias("_n"))
    return per_fetch.groupBy("record").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.min("fetch_ts").alias("first_fetch_ts"),
    )


def delivery_corrections(stored: DataFrame) -> DataFrame:
    """Deliveries stored more than once, with first and last tip and rating."""
    parsed = parse_deliveries(stored).where(F.col("delivery_id").isNotNull())
    version = F.struct("fetch_ts", "object_value", "tip_sum", "rate")
    agg = parsed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min(version).alias("_first"), F.max(version).alias("_last")
    )
    return agg.where(F.col("versions") >= 2).select(
        "delivery_id",
        F.col("versions").cast("long").alias("versions"),
        F.col("_first.tip_sum").alias("first_tip"),
        F.col("_last.tip_sum").alias("last_tip"),
        F.col("_first.rate").alias("first_rate"),
        F.col("_last.rate").alias("last_rate"),
    )


def lookback_bounds(as_of: dt.date, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """Midnight bounds [as_of - days, as_of) of the delivery API window."""
    end = dt.datetime.combine(as_of, dt.time())
    return end - dt.timedelta(days=days), end


def delivery_window(stored: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Stored deliveries whose order time falls in the API window for ``as_of``."""
    start, end = lookback_bounds(as_of, days)
    parsed = parse_deliveries(stored)
    return parsed.where(
        (F.col("order_ts") >= T.ts_literal(start)) & (F.col("order_ts") < T.ts_literal(end))
    ).select("object_value", "order_id", "delivery_id", "order_ts")


def courier_page(courier_feed: DataFrame, offset: int = 50, limit: int = 50) -> DataFrame:
    """One page of the latest courier list sorted by _id then text, as the
    paged endpoint serves it.  Spark plans sort + offset + limit as a top-k,
    so only offset + limit rows per partition reach the final merge."""
    snapshot = latest_fetch(courier_feed).select(F.col("record")).distinct()
    v = J.parse(F.col("record"))
    ids = snapshot.where(J.is_object(v) & J.is_text(v, "$._id")).select(
        J.get(v, "$._id", "string").alias("courier_id"), "record"
    )
    page = ids.orderBy("courier_id", "record").offset(offset).limit(limit)
    return _positions(page, offset)


def _positions(page: DataFrame, offset: int) -> DataFrame:
    from pyspark.sql import Window

    # The page holds at most ``limit`` rows, so numbering them in one task is fine.
    w = Window.orderBy("courier_id", "record")
    return page.select((F.row_number().over(w) + F.lit(offset)).cast("int").alias("position"), "courier_id", "record")


# -- whole-table queries --------------------------------------------------------

def _stored_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored delivery payloads without their ids, which no report reads."""
    return delivery_classes(read_table(spark, source_dir, "delivery_feed")).drop("payload_hash")


def typed_deliveries(stored: DataFrame) -> DataFrame:
    """Parsed stored deliveries, checkpointed once: ratings, pricing and the
    ledger all read them, and parsing is the costly step."""
    return parse_deliveries(stored).checkpoint(eager=True)


def _courier_inputs(spark: SparkSession, source_dir: str):
    stored = _stored_deliveries(spark, source_dir)
    deliveries = typed_deliveries(stored)
    ratings = monthly_ratings(deliveries)
    couriers = courier_dimension(stage_couriers(read_table(spark, source_dir, "courier_feed")))
    return deliveries, ratings, couriers


def stg_couriers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_couriers(read_table(spark, source_dir, "courier_feed"))


def stg_deliveries_query(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = read_table(spark, source_dir, "delivery_feed")
    return write_tables(spark, "stg_deliveries", stage_deliveries(feed), quarantine_deliveries=unparseable_records(feed))


def dds_couriers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = stage_couriers(read_table(spark, source_dir, "courier_feed"))
    return write_tables(spark, "dds_couriers", courier_dimension(staged), quarantine_couriers=courier_quarantine(staged))


def couriers_rates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    deliveries = typed_deliveries(_stored_deliveries(spark, source_dir))
    return write_tables(spark, "couriers_rates", monthly_ratings(deliveries), quarantine_rates=rating_gaps(deliveries))


def rating_gaps_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_gaps(parse_deliveries(_stored_deliveries(spark, source_dir)))


def orders_couriers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    deliveries = typed_deliveries(_stored_deliveries(spark, source_dir))
    return price_deliveries(deliveries, monthly_ratings(deliveries))


def dm_courier_ledger_query(spark: SparkSession, source_dir: str) -> DataFrame:
    deliveries, ratings, couriers = _courier_inputs(spark, source_dir)
    return courier_ledger(price_deliveries(deliveries, ratings), ratings, couriers)


def courier_ledger_literal_query(spark: SparkSession, source_dir: str) -> DataFrame:
    deliveries, ratings, couriers = _courier_inputs(spark, source_dir)
    return courier_ledger_literal(price_deliveries(deliveries, ratings), ratings, couriers)


def courier_ledger_by_order_query(spark: SparkSession, source_dir: str) -> DataFrame:
    deliveries = latest_per_order(_stored_deliveries(spark, source_dir)).checkpoint(eager=True)
    ratings = monthly_ratings(deliveries)
    couriers = courier_dimension(stage_couriers(read_table(spark, source_dir, "courier_feed")))
    return courier_ledger(price_deliveries(deliveries, ratings), ratings, couriers)


def distinct_delivery_payloads_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_payloads(read_table(spark, source_dir, "delivery_feed"))


def delivery_corrections_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_corrections(_stored_deliveries(spark, source_dir))


def delivery_window_query(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2023, 2, 1)) -> DataFrame:
    return delivery_window(_stored_deliveries(spark, source_dir), as_of)


def courier_page_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return courier_page(read_table(spark, source_dir, "courier_feed"), offset=50, limit=50)
