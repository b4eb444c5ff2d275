"""Quality checks, upserts and quarantine over a few made-up rows, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.store import TableStore
from ledgerline.plans import jobs, quality, settlement
from ledgerline.plans.snowflake import Snowflake
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table

DOCS = "object_id string, update_ts timestamp_ntz, object_value string"
FEED = "fetch_ts timestamp_ntz, record string"


def _day(month, day):
    return dt.datetime(2023, month, day)


def _restaurant(name, price, month):
    return json.dumps({"_id": "r1", "name": name, "update_ts": f"2023-0{month}-01 00:00:00", "menu": [{"_id": "p1", "name": "Soup", "price": price, "category": "c"}]})


def _order(key, restaurant, status, date):
    return json.dumps({"_id": key, "date": date, "final_status": status, "restaurant": {"id": restaurant}, "user": {"id": "u1"}, "update_ts": "2023-01-05 11:00:00"})


def _event(order, quantity, price, bonus):
    line = {"product_id": "p1", "product_name": "Soup", "price": price, "quantity": quantity, "product_cost": price * quantity, "bonus_payment": bonus, "bonus_grant": 0}
    return json.dumps({"user_id": 1, "order_id": order, "order_date": "2023-01-05 10:00:00", "product_payments": [line]})


def _delivery(order):
    return json.dumps({"order_id": order, "order_ts": "2023-01-31 23:50:00.000000", "delivery_id": f"d-{order}", "courier_id": "c1", "address": "a", "delivery_ts": "2023-02-01 00:10:00.000000", "rate": 5, "sum": 999, "tip_sum": 10})


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """All names, ids and amounts, and the broken documents, are made up for these tests."""
    user = json.dumps({"_id": "u1", "name": "Anna", "login": "anna", "update_ts": "2023-01-01 00:00:00"})
    tables = {
        "restaurant_docs": (DOCS, [("r1", _day(1, 1), _restaurant("Old", 10, 1)), ("r1", _day(4, 1), _restaurant("New", 12, 4))]),
        "user_docs": (DOCS, [("u1", _day(1, 1), user), ("u2", _day(1, 1), '{"_id": "u2", "name": "Bo"}'), ("u3", _day(1, 1), '{"_id": '), ("u3", _day(1, 1), '{"_id": ')]),
        "order_docs": (DOCS, [
            ("o1", _day(1, 5), _order("o1", "r1", "CLOSED", "2023-01-05 10:00:00")),
            ("o2", _day(4, 5), _order("o2", "r1", "CLOSED", "2023-04-05 10:00:00")),
            ("o3", _day(4, 6), _order("o3", "r9", "OPEN", "1999-05-05 10:00:00")),
        ]),
        "bonus_events": ("id long, event_ts timestamp_ntz, event_type string, event_value string", [
            (1, _day(1, 5), "bonus_transaction", _event("o1", 2, 10, 5)),
            (2, _day(4, 5), "bonus_transaction", _event("o2", 1, 12, 0)),
            (3, _day(4, 6), "bonus_transaction", _event("o1", 1, 10, -1)),
            (4, _day(4, 6), "bonus_transaction", '{"user_id": 1, "order_id": "o1", "order_date": "2023-01-05 10:00:00", "product_payments": [{"product_id": "p1"}]}'),
        ]),
        "bonus_users": ("id long, order_user_id string", [(1, "u1"), (2, "u7"), (2, "u8"), (1, "u1")]),
        "bonus_ranks": ("id long, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)", [(1, "first", Decimal("0.01"), Decimal(0))]),
        "courier_feed": (FEED, [(_day(2, 1), '{"_id": "c1", "name": "Vera"}')]),
        "delivery_feed": (FEED, [(_day(2, 2), _delivery("o1")), (_day(2, 2), _delivery("ox"))]),
    }
    root = tmp_path_factory.mktemp("warehouse")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_payload_quarantine(spark, source):
    found = {(r["source"], r["reason"], r["copies"]) for r in quality.payload_quarantine(spark, source).collect()}
    assert found == {("user_docs", "field:login", 1), ("user_docs", "malformed", 2), ("bonus_events", "field:product_payments.product_name", 1)}


def test_null_counts(spark, source):
    found = {(r["source"], r["field"]): (r["rows"], r["failures"]) for r in quality.check_not_null(spark, source).collect()}
    assert len(found) == 32
    assert {k: v for k, v in found.items() if v[1]} == {
        ("user_docs", "login"): (2, 1), ("user_docs", "update_ts"): (2, 1),
        **{("bonus_events", f"product_payments.{n}"): (4, 1) for n in ("product_name", "price", "quantity", "product_cost", "bonus_payment", "bonus_grant")},
    }
    assert found["bonus_events", "product_payments.product_id"] == (4, 0)


def test_ranges_unique_keys_and_references(spark, source):
    ranges = {(r["source"], r["item"], tuple(r["rules"])) for r in quality.check_ranges(spark, source).collect()}
    assert ranges == {("line", "3:0", ("bonus_payment",)), ("order", "o3", ("year",))}
    assert _rows(quality.check_unique(spark, source)) == {("bonus_users", "2", 2)}
    assert _rows(quality.check_foreign_keys(spark, source)) == {
        ("order_restaurant", "r9", 1), ("bonus_user", "u7", 1), ("bonus_user", "u8", 1), ("delivery_order", "ox", 1),
    }


def test_canonical_text(spark):
    texts = ['{"b": "2023-01-01 10:00:00.250", "a": [7.00, "2023-01-01 10:00:00.5"]}', '{"a": "at \\"2023-01-01 10:00:00.5\\""}', '{"a": 1} x']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(J.whole_seconds(J.canonical("t"))).collect()]
    assert got == ['{"a":[7,"2023-01-01 10:00:00"],"b":"2023-01-01 10:00:00"}', '{"a":"at \\"2023-01-01 10:00:00.5\\""}', None]


def test_second_settlement_keeps_ids_and_names(spark, source):
    rows = {r["settlement_date"].month: r for r in settlement.settlement_upsert_query(spark, source).collect()}
    money = lambda r: [float(r[c]) for c in ("orders_count", "orders_total_sum", "orders_bonus_payment_sum", "order_processing_fee", "restaurant_reward_sum")]
    assert (rows[1]["id"], rows[1]["restaurant_name"], money(rows[1])) == (1, "Old", [3, 30, 4, 7.5, 18.5])
    assert (rows[4]["id"], rows[4]["restaurant_name"], money(rows[4])) == (2, "New", [1, 12, 0, 3, 9])


def test_ledger_from_facts(spark, source):
    (row,) = jobs.ledger_from_facts_query(spark, source).collect()
    assert (row["courier_name"], row["settlement_month"], row["orders_count"]) == ("Vera", 2, 1)
    assert [float(row[c]) for c in ("orders_total_sum", "order_processing_fee", "couriers_order_sum", "couriers_reward_sum")] == [30, 7.5, 200, 199.5]


def test_detail_layer_accounts_for_every_row(spark, source):
    store = TableStore(spark, new_run_dir(spark, "t-detail"))
    sources = {n: read_table(spark, source, n) for n in ("restaurant_docs", "user_docs", "order_docs", "bonus_events")}
    for _ in range(2):  # the second run finds nothing new and changes nothing
        jobs.land_sources(store, sources)
        jobs.refresh_detail_layer(store)
        ids = lambda name, column: {r[0] for r in store.read(name).select(column).collect()}
        assert (ids("dm_users", "user_id"), ids("quarantine_dm_users", "object_id")) == ({"u1"}, {"u2", "u3"})
        assert (ids("dm_orders", "order_key"), ids("pending_orders", "order_key")) == ({"o1", "o2"}, {"o3"})
        assert (ids("fct_product_sales", "event_id"), ids("quarantine_sales_events", "event_id")) == ({1, 2, 3}, {4})
        assert ids("negative_sales", "event_id") == {3}
        assert store.read("fct_product_sales").agg(F.sum("total_sum")).first()[0] == 42


def test_order_times_outside_the_calendar_are_listed(spark):
    # Made-up orders, one of them dated long before there were any.
    order = '{"_id": "%s", "final_status": "CLOSED", "restaurant": {"id": "r"}, "user": {"id": "u"}, "date": "%s"}'
    docs = [(k, dt.datetime(2023, 1, 2), order % (k, date)) for k, date in (("a", "2023-01-01 10:00:00"), ("b", "1970-01-01 00:00:00"))]
    none = spark.createDataFrame([], "object_id string, update_ts timestamp_ntz, object_value string")
    events = spark.createDataFrame([], "id long, event_ts timestamp_ntz, event_type string, event_value string")
    snow = Snowflake(none, none, spark.createDataFrame(docs, none.schema), events)
    assert [r["year"] for r in snow.timestamps.collect()] == [2023]
    assert [r["year"] for r in snow.rejected()["quarantine_dm_timestamps"].collect()] == [1970]
