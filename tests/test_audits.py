"""Back pay over several feeds, amounts of closed orders, loyalty ranks and the profile of payload fields."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline.operators.store import TableStore
from ledgerline.plans import back_pay, field_profile, loyalty, order_audit
from ledgerline.plans import couriers as C
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table
from tests.compare import data_dir

FEED = "fetch_ts timestamp_ntz, record string"


def ledger_by_order(feed):
    """Each courier-month's orders, rating and reward, computed at once from a whole feed."""
    latest = C.latest_per_order(C.delivery_classes(feed)).checkpoint()
    ratings = {tuple(r)[:3]: r["rate_avg"] for r in C.monthly_ratings(latest).collect()}
    sums = C.ledger_sums(C.price_deliveries(latest, C.monthly_ratings(latest)), back_pay.KEY).collect()
    return {(k := tuple(r[c] for c in back_pay.KEY)): (r["orders_count"], ratings.get(k), r["couriers_reward_sum"] or Decimal(0)) for r in sums}


def differences(before, after):
    none = (0, None, Decimal(0))
    pairs = {k: (before.get(k, none), after.get(k, none)) for k in before.keys() | after.keys()}
    return {k: (a[0] - b[0], b[1], a[1], b[2], a[2], a[2] - b[2]) for k, (b, a) in pairs.items() if a[2] != b[2]}


def paid(store, name):
    return {tuple(r)[:3]: tuple(r)[3:] for r in back_pay.back_pay(store, name).collect()}


@pytest.mark.parametrize("first,second", [("delivery_feed", "delivery_backfill"), ("delivery_backfill", "delivery_feed")])
def test_back_pay_is_the_difference_of_whole_ledgers(spark, first, second):
    feeds = {name: read_table(spark, data_dir("odd"), name) for name in (first, second)}
    root = new_run_dir(spark, "t-back-pay")
    store = TableStore(spark, root)
    back_pay.load_feed(store, first, feeds[first])
    back_pay.load_feed(TableStore(spark, root), second, feeds[second])
    store = TableStore(spark, root)
    expected = differences(ledger_by_order(feeds[first]), ledger_by_order(feeds[first].union(feeds[second])))
    assert expected and paid(store, second) == expected
    # The same records under another name pay nothing, and a feed loaded again is left out.
    back_pay.load_feed(store, "again", feeds[second])
    back_pay.load_feed(store, second, feeds[second])
    assert paid(store, "again") == {} and paid(store, second) == expected


def test_back_pay_of_made_up_deliveries(spark):
    """An order that moves to another courier, a rating that lowers a whole month's pay, and records that cannot be used."""
    def record(order, courier, total, rate, day="2023-01-05", tip=0):
        return json.dumps({"order_id": order, "courier_id": courier, "order_ts": f"{day} 10:00:00", "sum": total, "rate": rate, "tip_sum": tip})

    def feed(day, *records):
        return spark.createDataFrame([(dt.datetime.fromisoformat(day), r) for r in records], FEED)

    store = TableStore(spark, new_run_dir(spark, "t-back-pay"))
    back_pay.load_feed(store, "empty", feed("2023-01-10"))
    back_pay.load_feed(store, "first", feed("2023-01-10", record("a", "x", 10000, 5), record("b", "y", 1000, 5), record("c", "x", 1000, 5, "2023-02-01")))
    assert paid(store, "empty") == {}
    back_pay.load_feed(store, "second", feed("2023-02-10", record("a", "x", 10000.0, 5), record("d", "x", 100, 1), record("b", "z", 1000, 5), record(None, None, 1, 5), "{broken"))
    d = Decimal
    assert paid(store, "second") == {
        # 5 and 1 make 3: 5 % of 10000 and the least pay of 100, less 5 %.
        ("x", 2023, 1): (1, d(5), d(3), d(950), d(570), d(-380)),
        ("y", 2023, 1): (-1, d(5), None, d(190), d(0), d(-190)),
        ("z", 2023, 1): (1, None, d(5), d(0), d(190), d(190)),
    }
    assert store.read("rejected_deliveries").count() == 1


def test_a_stopped_load_pays_nothing(spark, monkeypatch):
    feed = read_table(spark, data_dir("odd"), "delivery_backfill")
    root = new_run_dir(spark, "t-back-pay")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(TableStore, "commit", stop)
        back_pay.load_feed(TableStore(spark, root), "feed", feed)
    store = TableStore(spark, root)
    back_pay.load_feed(store, "feed", feed)
    assert paid(store, "feed") == differences({}, ledger_by_order(feed))


def test_issues_of_made_up_orders(spark):
    """Amounts are missing, differ, or agree in another form."""
    money = "order_key string, {} decimal(19,5)"
    orders = [("a", 10), ("b", 10), ("c", None), ("d", 10), ("e", 10)]
    closed = spark.createDataFrame([(k, "u", v and Decimal(v)) for k, v in orders], "order_key string, user_key string, cost decimal(19,5)")
    totals = spark.createDataFrame([("a", Decimal(10)), ("b", Decimal(20)), ("c", Decimal(1)), ("d", Decimal(10)), ("other", Decimal(1))], money.format("order_total"))
    stored = spark.createDataFrame(
        [("2023-01-02", '{"order_id": "a", "sum": 10.00}'), ("2023-01-01", '{"order_id": "a", "sum": 9}'), ("2023-01-01", '{"order_id": "b", "sum": 9.5}'), ("2023-01-01", '{"order_id": "d", "sum": "10"}'), ("2023-01-01", '{"sum": 1}')],
        "fetch_ts string, object_value string",
    )
    got = {r["order_key"]: r["issues"] for r in order_audit.order_amount_audit(closed, totals, order_audit.delivered_sums(stored)).collect()}
    assert got == {"b": ["facts_differ", "delivery_differs"], "c": ["no_cost", "no_delivery"], "d": ["no_delivery"], "e": ["no_facts", "no_delivery"]}


def test_ranks_of_made_up_accounts(spark):
    """Sums at and below a threshold, ranks of equal threshold, an unknown rank, and no ranks at all."""
    d = Decimal
    ranks = spark.createDataFrame([(1, "iron", d(10)), (2, "gold", d(100)), (3, "ruby", d(100))], "id long, name string, min_payment_threshold decimal(19,5)")
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "a"), (5, "b")], "id long, order_user_id string")
    payments = spark.createDataFrame([("a", d(60)), ("a", d(40)), ("a", None), ("b", d("99.99999")), (None, d(500))], "user_key string, payment decimal(19,5)")
    day = dt.datetime(2023, 1, 1)
    given = [(1, 1, 2, True), (2, 2, 3, True), (3, 3, 1, True), (4, 1, 1, False), (5, 5, 9, True)]
    events = spark.createDataFrame([(i, day, "user_rank", u, r, c) for i, u, r, c in given], "id long, event_ts timestamp_ntz, event_type string, user_id long, rank_id long, counts boolean")
    got = {r["user_id"]: tuple(r)[3:] for r in loyalty.loyalty_rank_review(payments, events, users, ranks).collect()}
    assert got == {1: ("ruby", "gold", "same"), 2: ("iron", "ruby", "down"), 3: (None, "iron", None), 4: ("ruby", None, "new"), 5: ("iron", None, "new")}
    assert {tuple(r)[3:] for r in loyalty.loyalty_rank_review(payments, events, users, ranks.limit(0)).collect()} == {(None, None, None)}


def test_profile_of_made_up_payloads(spark):
    """Nested values, repeated and odd keys, and texts that are not one JSON value."""
    day = lambda n: dt.datetime(2023, 1, n)
    texts = ['{"a": [1, 2.5, {"B": null}], "a.b": true}', '{"a": 1, "a": "x"}', '{"a": []} x', "", None, "NaN", "[" * 100_000, " 7 ", "1" * 5000, '{"\\ud800": 1}']
    rows = spark.createDataFrame([("s", text, day(i + 1)) for i, text in enumerate(texts)], "source string, payload string, ts timestamp_ntz")
    got = {(r["path"], r["type"]): (r["value_count"], r["row_count"], r["first_ts"].day, r["last_ts"].day) for r in field_profile.field_profile(rows.repartition(3)).collect()}
    assert got == {
        ("$", "object"): (3, 3, 1, 10), ("$", "malformed"): (5, 5, 3, 7), ("$", "number"): (2, 2, 8, 9), ("$.a", "array"): (1, 1, 1, 1), ("$.a[]", "number"): (2, 1, 1, 1),
        ("$.a[]", "object"): (1, 1, 1, 1), ("$.a[].B", "null"): (1, 1, 1, 1), ("$.a.b", "boolean"): (1, 1, 1, 1), ("$.a", "string"): (1, 1, 2, 2), ("$.\\ud800", "number"): (1, 1, 10, 10),
    }
    assert field_profile.field_profile(rows.limit(0)).collect() == []


def test_profile_counts_every_row_once(spark):
    profile = field_profile.payload_field_profile_query(spark, data_dir("odd")).where("path = '$'").collect()
    got = Counter()
    for r in profile:
        got[r["source"].split(":")[0]] += r["row_count"]
    assert got == {name: read_table(spark, data_dir("odd"), name).count() for name in field_profile.PAYLOADS}
