"""Data-quality checks over the raw sources: quarantine of payloads that
cannot become typed records, NULL counts, range rules, duplicate keys and
dangling references.  Each check is one pass of column expressions plus, at
most, a grouped aggregate or an anti-join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..sources.tables import read_table

# Required fields per payload, in the order they are checked, with the kind
# of value each must hold.  Line fields belong to each product_payments element.
REQUIRED = {
    "restaurant_docs": [("_id", "id"), ("name", "text"), ("update_ts", "time"), ("menu", "array")],
    "user_docs": [("_id", "id"), ("name", "text"), ("login", "text"), ("update_ts", "time")],
    "order_docs": [("_id", "id"), ("date", "time"), ("final_status", "text"), ("restaurant.id", "id"),
                   ("user.id", "id"), ("update_ts", "time")],
    "bonus_events": [("user_id", "number"), ("order_id", "id"), ("order_date", "time"), ("product_payments", "array")],
    "courier_feed": [("_id", "id"), ("name", "text")],
    "delivery_feed": [("order_id", "id"), ("order_ts", "fraction_time"), ("courier_id", "id"), ("rate", "nullable_number"),
                      ("sum", "number"), ("tip_sum", "number")],
}
LINE_FIELDS = [("product_id", "id"), ("product_name", "text"), ("price", "number"), ("quantity", "number"),
               ("product_cost", "number"), ("bonus_payment", "number"), ("bonus_grant", "number")]
PAYLOAD_COLUMN = {
    "restaurant_docs": "object_value", "user_docs": "object_value", "order_docs": "object_value",
    "bonus_events": "event_value", "courier_feed": "record", "delivery_feed": "record",
}


def _ok(v: Column, path: str, kind: str) -> Column:
    if kind in ("id", "text"):
        return J.is_text(v, path)
    if kind == "array":
        return J.is_array(v, path)
    if kind == "number":
        return J.is_number(v, path)
    if kind == "nullable_number":
        return J.is_number(v, path) | F.coalesce(J.vtype(v, path) == F.lit("VOID"), F.lit(False))
    text = J.get(v, path, "string")
    parsed = T.parse_with_fraction(text) if kind == "fraction_time" else T.parse_whole_second(text)
    return J.is_text(v, path) & parsed.isNotNull()


def payloads(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """(payload) rows of a source; bonus events only of type bonus_transaction."""
    df = read_table(spark, source_dir, source)
    if source == "bonus_events":
        df = df.where(F.col("event_type") == "bonus_transaction")
    return df.select(F.col(PAYLOAD_COLUMN[source]).alias("payload"))


def _line_broken(path: str, kind: str):
    def broken(x: Column) -> Column:
        return ~_ok(x, path, kind)

    return broken


def first_failure(source: str, payload: Column) -> Column:
    """'malformed', 'field:NAME' for the first failing field, or NULL when valid."""
    v = J.parse(payload)
    expr = F.when(~J.is_object(v), F.lit("malformed"))
    for name, kind in REQUIRED[source]:
        expr = expr.when(~_ok(v, f"$.{name}", kind), F.lit(f"field:{name}"))
    if source == "bonus_events":
        lines = F.try_variant_get(v, "$.product_payments", "array<variant>")
        for name, kind in LINE_FIELDS:
            expr = expr.when(F.exists(lines, _line_broken(f"$.{name}", kind)), F.lit(f"field:product_payments.{name}"))
    return expr


def payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for source in REQUIRED:
        rows = payloads(spark, source_dir, source).withColumn("reason", first_failure(source, F.col("payload")))
        parts.append(
            rows.where(F.col("reason").isNotNull()).groupBy("payload", "reason").agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(source).alias("source"), "payload", "reason", F.col("copies").cast("long"))
        )
    return reduce(DataFrame.unionByName, parts)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and required field: rows (or lines) checked and how many lack the field.

    One pass over each source counts all its fields."""

    def absent(path: str):
        return lambda x: ~J.is_present(x, path)

    parts = []
    for source, fields in REQUIRED.items():
        parsed = payloads(spark, source_dir, source).where(J.is_object(J.parse("payload"))).select(J.parse("payload").alias("v"))
        v = F.col("v")
        counts = [(n, F.count(F.lit(1)), F.count_if(absent(f"$.{n}")(v))) for n, _ in fields if n != "rate"]
        if source == "bonus_events":
            lines = F.try_variant_get(v, "$.product_payments", "array<variant>")
            counts += [
                (f"product_payments.{n}", F.sum(F.array_size(lines)), F.sum(F.array_size(F.filter(lines, absent(f"$.{n}")))))
                for n, _ in LINE_FIELDS
            ]
        number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        report = F.array(*[
            F.struct(F.lit(n).alias("field"), number(rows).alias("rows"), number(failures).alias("failures")) for n, rows, failures in counts
        ])
        parts.append(parsed.agg(report.alias("report")).select(F.lit(source).alias("source"), F.inline("report")))
    return reduce(DataFrame.unionByName, parts)


LINE_RULES = ["quantity", "price", "product_cost", "bonus_payment", "bonus_grant"]
DATE_PARTS = r"^(\d{4})-(\d{2})-(\d{2}) \d{2}:\d{2}:\d{2}$"


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with a negative amount or count, and order dates whose
    year, month or day is out of range; NULL passes every rule."""
    events = read_table(spark, source_dir, "bonus_events").where(F.col("event_type") == "bonus_transaction").select(
        "id", F.col("event_value").alias("payload")
    ).distinct()
    v = J.parse(F.col("payload"))
    lines = events.where(J.is_object(v)).select(
        "id", F.posexplode(F.try_variant_get(v, "$.product_payments", "array<variant>")).alias("pos", "x")
    )
    line_rules = F.filter(
        F.array(*[F.when(J.get(F.col("x"), f"$.{r}", "decimal(38,10)") < 0, F.lit(r)) for r in LINE_RULES]), lambda r: r.isNotNull()
    )
    bad_lines = lines.select(
        F.lit("line").alias("source"), F.concat_ws(":", F.col("id").cast("string"), F.col("pos").cast("string")).alias("item"),
        line_rules.alias("rules"),
    ).where(F.size("rules") > 0)
    orders = read_table(spark, source_dir, "order_docs").select(F.col("object_value").alias("payload"))
    ov = J.parse(F.col("payload"))
    dates = orders.where(J.is_object(ov)).select(
        J.get(ov, "$._id", "string").alias("item"), J.get(ov, "$.date", "string").alias("d")
    ).where(F.col("d").rlike(DATE_PARTS)).distinct()
    y = F.regexp_extract("d", DATE_PARTS, 1).cast("int")
    m = F.regexp_extract("d", DATE_PARTS, 2).cast("int")
    day = F.regexp_extract("d", DATE_PARTS, 3).cast("int")
    date_rules = F.filter(F.array(
        F.when((y < 2020) | (y >= 2500), F.lit("year")),
        F.when((m < 1) | (m > 12), F.lit("month")),
        F.when((day < 1) | (day > 31), F.lit("day")),
    ), lambda r: r.isNotNull())
    bad_orders = dates.select(F.lit("order").alias("source"), "item", date_rules.alias("rules")).where(F.size("rules") > 0).distinct()
    return bad_lines.unionByName(bad_orders)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by two or more distinct rows."""
    parts = []
    for source in ("bonus_events", "bonus_users", "bonus_ranks"):
        df = read_table(spark, source_dir, source).distinct()
        parts.append(df.groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select(
            F.lit(source).alias("source"), F.col("id").cast("string").alias("key_value"), F.col("versions").cast("long")))
    for source in ("restaurant_docs", "user_docs", "order_docs"):
        df = read_table(spark, source_dir, source).distinct()
        key = F.concat_ws(" ", F.col("object_id"), F.date_format("update_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        parts.append(df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select(
            F.lit(source).alias("source"), "key_value", F.col("versions").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def _ids(df: DataFrame, col: str, path: str) -> DataFrame:
    v = J.parse(F.col(col))
    return df.where(J.is_object(v) & J.is_text(v, path)).select(J.get(v, path, "string").alias("value")).distinct()


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values that match no parent, with the number of distinct child rows holding each."""
    t = {n: read_table(spark, source_dir, n) for n in PAYLOAD_COLUMN}
    t["bonus_users"] = read_table(spark, source_dir, "bonus_users")
    restaurants = _ids(t["restaurant_docs"], "object_value", "$._id")
    users = _ids(t["user_docs"], "object_value", "$._id")
    orders = _ids(t["order_docs"], "object_value", "$._id")
    couriers = _ids(t["courier_feed"], "record", "$._id")
    rv = J.parse(F.col("object_value"))
    menu = t["restaurant_docs"].where(J.is_object(rv)).select(
        F.explode(F.try_variant_get(rv, "$.menu", "array<variant>")).alias("x")
    ).where(J.is_text(F.col("x"), "$._id")).select(J.get(F.col("x"), "$._id", "string").alias("value")).distinct()

    def children(df: DataFrame, col: str, path: str) -> DataFrame:
        rows = df.distinct()
        v = J.parse(F.col(col))
        return rows.where(J.is_object(v)).select(J.get(v, path, "string").alias("value")).where(F.col("value").isNotNull())

    events = t["bonus_events"].where(F.col("event_type") == "bonus_transaction")
    ev = J.parse(F.col("event_value"))
    lines = events.distinct().where(J.is_object(ev)).select(
        "id", F.posexplode(F.try_variant_get(ev, "$.product_payments", "array<variant>")).alias("pos", "x")
    ).select(J.get(F.col("x"), "$.product_id", "string").alias("value")).where(F.col("value").isNotNull())
    bonus_users = t["bonus_users"].distinct().select(F.col("order_user_id").alias("value")).where(F.col("value").isNotNull())
    rel = [
        ("order_restaurant", children(t["order_docs"], "object_value", "$.restaurant.id"), restaurants),
        ("order_user", children(t["order_docs"], "object_value", "$.user.id"), users),
        ("event_order", children(events, "event_value", "$.order_id"), orders),
        ("line_product", lines, menu),
        ("bonus_user", bonus_users, users),
        ("delivery_order", children(t["delivery_feed"], "record", "$.order_id"), orders),
        ("delivery_courier", children(t["delivery_feed"], "record", "$.courier_id"), couriers),
    ]
    # Counted before the join, which then sees a value that very many rows hold once.
    parts = [
        child.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("children")).join(parent, "value", "left_anti")
        .select(F.lit(name).alias("relationship"), "value", "children")
        for name, child, parent in rel
    ]
    return reduce(DataFrame.unionByName, parts)


def json_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored documents rewritten in one canonical JSON text (keys sorted at
    every level, no insignificant spaces, non-ASCII unescaped, numbers
    normalised, times in whole seconds); documents that do not parse are left out."""
    parts = []
    for source in ("restaurant_docs", "user_docs", "order_docs"):
        df = read_table(spark, source_dir, source)
        parts.append(df.select(
            F.lit(source).alias("source"), "object_id", "update_ts", J.whole_seconds(J.canonical("object_value")).alias("object_value")
        ).where(F.col("object_value").isNotNull()))
    return reduce(DataFrame.unionByName, parts)
