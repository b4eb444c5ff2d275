"""The detail layer, settlement and payouts load by load, against the same tables built at once."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.changelog import Load
from ledgerline.operators.store import TableStore
from ledgerline.plans import couriers as C
from ledgerline.plans import detail_loads as D
from ledgerline.plans import settlement as ST
from ledgerline.plans import settlement_loads as L
from ledgerline.plans.as_of import as_of, own_documents
from ledgerline.plans.snowflake import Snowflake
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table
from ledgerline.streaming import pipelines as streams
from tests.compare import data_dir

DATES = [dt.date(2022, 12, 15), dt.date(2023, 2, 1), dt.date(2023, 6, 1)]
KEYS = {"dm_users": 1, "dm_restaurants": 1, "dm_products": 2, "dm_timestamps": 1, "dm_orders": 1, "fct_product_sales": 2}


def at_once(sources, until):
    """The detail layer of everything that arrived before a date."""
    seen = D.arrived(sources, None, until)
    return Snowflake(*(own_documents(seen[n]) for n in ("restaurant_docs", "user_docs", "order_docs")), seen["bonus_events"])


def by_business_key(tables):
    """Rows of the six tables as {key: values}, with business keys for references."""
    col = F.col
    name = lambda table, key, out: tables[table].select(col("id").alias(out), col(key).alias(f"{out}_key"))
    orders = tables["dm_orders"].join(name("dm_restaurants", "restaurant_id", "restaurant_id"), "restaurant_id").join(name("dm_users", "user_id", "user_id"), "user_id").join(name("dm_timestamps", "ts", "timestamp_id"), "timestamp_id", "left")
    facts = tables["fct_product_sales"].join(name("dm_products", "product_id", "product_id"), "product_id").join(name("dm_orders", "order_key", "order_id"), "order_id")
    rows = {
        "dm_users": tables["dm_users"].drop("id"), "dm_restaurants": tables["dm_restaurants"].drop("id"),
        "dm_products": tables["dm_products"].select("restaurant_key", "product_id", "product_name", "product_price", "active_from", "active_to"),
        "dm_timestamps": tables["dm_timestamps"].drop("id"), "dm_orders": orders.select("order_key", "order_status", "restaurant_id_key", "user_id_key", "timestamp_id_key"),
        "fct_product_sales": facts.select("event_id", "line_no", "order_id_key", "product_id_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant"),
    }
    return {t: {tuple(r)[: KEYS[t]]: tuple(r)[KEYS[t] :] for r in df.collect()} for t, df in rows.items()}


def whole(snow):
    return {"dm_users": snow.users, "dm_restaurants": snow.restaurants, "dm_products": snow.products, "dm_timestamps": snow.timestamps, "dm_orders": snow.orders, "fct_product_sales": snow.facts}


@pytest.fixture(scope="module")
def sources(spark):
    return D.read_sources(spark, data_dir("odd"))


def test_loads_give_the_tables_built_at_once(spark, sources):
    root = new_run_dir(spark, "t-detail")

    def stop(load, since, until):
        if load.number == 2:
            raise RuntimeError("stopped before the commit")

    with pytest.raises(RuntimeError, match="stopped"):
        D.dated_loads(TableStore(spark, root), sources, DATES, stop)
    store = TableStore(spark, root)
    assert store.cursor("load") == 1
    first_ids = {(r["table_name"], r["key"], r["part"]): r["id"] for r in D.key_map(store, DATES).collect()}
    D.dated_loads(store, sources, DATES)

    expected, before, waiting = set(), {t: {} for t in KEYS}, None
    for date in DATES:
        snow = at_once(sources, None if date == DATES[-1] else dt.datetime.combine(date, dt.time()))
        now = by_business_key(whole(snow))
        held = {"dm_orders": snow.pending_orders.count()}
        events = snow.events.join(snow.pending_events, "event_id", "left_semi")
        held["fct_product_sales"] = events.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
        for t, rows in now.items():
            both = rows.keys() & before[t].keys()
            changed = sum(rows[k] != before[t][k] for k in both)
            expected.add((date, t, len(rows), len(rows) - len(both), changed, len(before[t]) - len(both), held.get(t, 0)))
        before = now
    assert {tuple(r) for r in D.load_report(store, DATES).collect()} == expected
    assert by_business_key(D.detail_tables(store)) == before

    keys = D.key_map(store, DATES).collect()
    ids = defaultdict(list)
    for r in keys:
        ids[r["table_name"]].append((r["id"], r["first_run"], r["key"]))
    for t, found in ids.items():
        assert [i for i, *_ in sorted(found)] == list(range(1, len(found) + 1))
        assert [d for _, d, _ in sorted(found)] == sorted(d for _, d, _ in found)
    assert first_ids.items() <= {(r["table_name"], r["key"], r["part"]): r["id"] for r in keys}.items()
    assert Counter(r["table_name"] for r in keys if r["present"]) == {t: len(rows) for t, rows in before.items()}

    # Again, with nothing new.
    commits = store._state["seq"]
    D.dated_loads(TableStore(spark, root), sources, DATES)
    assert TableStore(spark, root)._state["seq"] == commits


def _document(key, ts, **fields):
    import json

    return key, dt.datetime.fromisoformat(ts), json.dumps({"_id": key, "update_ts": ts, **fields})


def test_orders_and_events_wait_and_go_back(spark):
    """Made-up rows: an order moves to an unknown restaurant and comes back, with another time; its event follows."""
    docs, events = "object_id string, update_ts timestamp_ntz, object_value string", "id long, event_ts timestamp_ntz, event_type string, event_value string"
    order = lambda ts, restaurant, date: _document("o", ts, final_status="CLOSED", date=date, restaurant={"id": restaurant}, user={"id": "u"})
    line = '{"product_id": "p", "price": 5, "quantity": 2, "product_cost": 10, "bonus_payment": 1, "bonus_grant": 0}'
    sources = {
        "user_docs": spark.createDataFrame([_document("u", "2023-01-01 00:00:00", name="n", login="l")], docs),
        "restaurant_docs": spark.createDataFrame([_document("r", "2023-01-01 00:00:00", name="n", menu=[{"_id": "p", "name": "p", "price": 5}])], docs),
        "order_docs": spark.createDataFrame([order("2023-01-02 00:00:00", "r", "2023-01-01 10:00:00"), order("2023-02-02 00:00:00", "x", "2023-01-01 10:00:00"), order("2023-03-02 00:00:00", "r", "2023-01-03 10:00:00")], docs),
        "bonus_events": spark.createDataFrame([(1, dt.datetime(2023, 1, 3), "bonus_transaction", '{"order_id": "o", "product_payments": [%s]}' % line)], events),
    }
    store, dates = TableStore(spark, new_run_dir(spark, "t-back")), [dt.date(2023, m, 1) for m in (2, 3, 4)]
    D.dated_loads(store, sources, dates, lambda load, since, until: L.settle_days(load))
    report = {(r["table_name"], r["run_date"].month): tuple(r)[2:] for r in D.load_report(store, dates).collect()}
    for t in ("dm_orders", "fct_product_sales"):
        assert [report[t, m] for m in (2, 3, 4)] == [(1, 1, 0, 0, 0), (0, 0, 0, 1, 1), (1, 1, 0, 0, 0)]
    assert [report["dm_timestamps", m] for m in (2, 3, 4)] == [(1, 1, 0, 0, 0), (1, 0, 0, 0, 0), (1, 1, 0, 1, 0)]
    kept = {(r["table_name"], r["id"], r["first_run"].month) for r in D.key_map(store, dates).collect() if r["table_name"] in ("dm_orders", "fct_product_sales")}
    assert kept == {("dm_orders", 1, 2), ("fct_product_sales", 1, 2)}
    days = [(r["batch"], r["settlement_date"].day, r["change"], r["orders_count"]) for r in L.day_changes(store).orderBy("batch").collect()]
    assert days == [(1, 1, "added", 2), (2, 1, "removed", None), (3, 3, "added", 2)]


def test_stream_settles_only_touched_days(spark, sources, monkeypatch):
    root, settle = new_run_dir(spark, "t-days"), streams.settle_days

    def stop_once(load):
        settle(load)
        if load.number == 2:
            monkeypatch.setattr(streams, "settle_days", settle)
            raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(streams, "settle_days", stop_once)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_settlement_days(TableStore(spark, root), sources, DATES)
    changes = streams.stream_settlement_days(TableStore(spark, root), sources, DATES).collect()
    assert len({tuple(r)[:3] for r in changes}) == len(changes)
    mart = {}
    for batch, date in enumerate(DATES, 1):
        good, _ = ST.daily_settlement(at_once(sources, None if date == DATES[-1] else dt.datetime.combine(date, dt.time())))
        now = {tuple(r)[:2]: tuple(r)[2:] for r in good.select("restaurant_key", "settlement_date", *ST.MEASURES).collect()}
        change = lambda k: "added" if k not in mart else "removed" if k not in now else "changed"
        want = {(*k, change(k), *now.get(k, (None,) * 6)) for k in now.keys() | mart.keys() if now.get(k) != mart.get(k)}
        assert {tuple(r)[1:] for r in changes if r["batch"] == batch} == want
        mart = now


def test_settling_looks_up_orders_once(spark):
    load = Load(TableStore(spark, new_run_dir(spark, "t-settle")), 1)
    for name in ("orders", "events"):
        load.append(name, load.log(name, D.TABLES[name][1]))
    rows, _ = L.settle_touched(load, {"settlement_date": F.to_date("ts")}, ST.broken_rules())
    # Which orders were ever in a touched day, their newest rows, and the events.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3


def _plans_run(monkeypatch, rows):
    """The optimized plan of everything that is written or checkpointed from now on, with the table's name."""
    plans, stage, checkpoint = [], TableStore.stage, type(rows).checkpoint
    note = lambda df, name: plans.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
    monkeypatch.setattr(TableStore, "stage", lambda store, name, df, *by: (note(df, name), stage(store, name, df, *by))[1])
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, *args, **options: (note(df, ""), checkpoint(df, *args, **options))[1])
    return plans


def test_days_are_settled_once(spark, monkeypatch):
    load = Load(TableStore(spark, new_run_dir(spark, "t-settle-once")), 1)
    for name in ("orders", "events"):
        load.append(name, load.log(name, D.TABLES[name][1]))
    plans = _plans_run(monkeypatch, spark.range(1))
    L.settle_days(load)
    assert [plan.count("Relation [") for name, plan in plans if name == "settlement_days"] == [0]


def test_new_keys_are_looked_up_in_one_go(spark, monkeypatch):
    load = Load(TableStore(spark, new_run_dir(spark, "t-keys-once")), 1)
    for name in D.TABLES:
        load.append(name, load.log(name, D.TABLES[name][1]))
    load.append("key_map", load.read("key_map", D.KEY_MAP))
    plans = _plans_run(monkeypatch, spark.range(1))
    D._number_keys(load)
    # Once for the keys that it has, and once for the last id of each table.
    assert sum(plan.count("Relation [table_name") for _, plan in plans) == 2


def test_rejected_rows_are_listed_with_one_reason(spark):
    """Made-up documents and events: broken, repeated, outside the calendar and with a negative count."""
    order = '{"_id": "%s", "final_status": "NEW", "restaurant": {"id": "r"}, "user": {"id": "u"}, "date": "%s"}'
    event = '{"order_id": "o", "product_payments": [{"product_id": "p", "price": 1, "quantity": %s, "product_cost": 1, "bonus_payment": 0, "bonus_grant": 0}]}'
    day = dt.datetime(2023, 1, 1)
    documents = [("a", order % ("a", "2023-01-01 00:00:00")), ("b", order % ("b", "1999-01-01 00:00:00")), ("c", order % ("x", "1999-01-01 00:00:00")), ("d", "{"), ("d", "{"), ("e", None)]
    docs = spark.createDataFrame([(k, day, v) for k, v in documents], "object_id string, update_ts timestamp_ntz, object_value string")
    events = spark.createDataFrame([(n, day, "bonus_transaction", v) for n, v in enumerate([event % 1, event % -1, event % '"1"', "{", "{"])], "id long, event_ts timestamp_ntz, event_type string, event_value string")
    load = Load(TableStore(spark, new_run_dir(spark, "t-rejected")), 1)
    D.load_detail(load, {"user_docs": docs.limit(0), "restaurant_docs": docs.limit(0), "order_docs": docs, "bonus_events": events}, with_ids=False)
    found = sorted((r["source"], r["id"], r["reason"]) for r in load.read("rejected", D.REJECTED).collect())
    assert found == [("bonus_events", "1", "negative"), *(("bonus_events", n, "invalid") for n in "234"), ("order_docs", "b", "calendar"), *(("order_docs", k, "invalid") for k in "cde")]


def test_payouts_add_up_and_are_booked_once(spark, sources):
    feed, store = read_table(spark, data_dir("odd"), "delivery_feed"), TableStore(spark, new_run_dir(spark, "t-payouts"))
    booked = L.run_payouts(store, sources, feed, DATES).collect()
    total = Counter()
    for r in booked:
        total[tuple(r)[1:5]] += r["amount"]
    snow = at_once(sources, None)
    names = snow.restaurants.select(F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("key"))
    due = {("restaurant", r["key"], r["settlement_year"], r["settlement_month"]): r["restaurant_reward_sum"] for r in ST.monthly_settlement(snow).join(names, "restaurant_id").collect()}
    due |= {("courier", r["courier_id"], r["settlement_year"], r["settlement_month"]): r["couriers_reward_sum"] or 0 for r in C.dm_courier_ledger_query(spark, data_dir("odd")).collect()}
    assert {k: v for k, v in total.items() if v} == {k: v for k, v in due.items() if v}
    assert sorted(map(str, L.run_payouts(store, sources, feed, DATES).collect())) == sorted(map(str, booked))
    # A load without new rows books nothing either.
    load = Load(store, 99)
    assert L.restaurant_bookings(load).isEmpty() and L.courier_bookings(load, feed.limit(0)).isEmpty()


def test_due_loads_read_each_source_once(spark, sources, monkeypatch):
    feed, reads = read_table(spark, data_dir("odd"), "delivery_feed"), Counter()
    files = {f for rows in (*sources.values(), feed) for f in rows.inputFiles()}

    def count_reads(of, name):
        run = getattr(of, name)

        def counted(*args, **options):
            reads.update(f for rows in args if isinstance(rows, type(feed)) for f in rows.inputFiles() if f in files)
            return run(*args, **options)

        monkeypatch.setattr(of, name, counted)

    count_reads(TableStore, "stage")
    count_reads(type(feed), "checkpoint")
    L.run_payouts(TableStore(spark, new_run_dir(spark, "t-once")), sources, feed, DATES)
    assert reads == Counter(files)


def test_rows_go_to_the_load_that_is_due(spark):
    """Made-up rows at the bounds between loads, twice, and without a time."""
    times = ["2022-12-14 23:59:59", "2022-12-15", "2022-12-15", "2023-01-31", "2023-02-01", "2024-01-01", None]
    rows = spark.createDataFrame([(n, t and dt.datetime.fromisoformat(t)) for n, t in enumerate(times)], "n int, ts timestamp_ntz")
    store = TableStore(spark, new_run_dir(spark, "t-due"))
    ids = lambda taken, number: sorted(r["n"] for r in taken(number).collect())
    first = D.for_loads(store, "rows", rows, "ts", DATES)
    assert [ids(first, n) for n in (1, 2, 3)] == [[0], [1, 2, 3], [4, 5]]
    store.commit(cursors={"load": 1})
    assert [ids(D.for_loads(store, "rows", rows.where("n > 0"), "ts", DATES), n) for n in (2, 3)] == [[1, 2, 3], [4, 5]]
    # With all loads but one done there is nothing to tell apart.
    assert ids(D.for_loads(TableStore(spark, store.root + "-one"), "rows", rows, "ts", DATES[:1]), 1) == list(range(7))
    assert ids(D.for_loads(store, "none", rows.limit(0), "ts", DATES), 2) == []


def test_hashed_deliveries_are_taken_as_the_feed_is(spark):
    """Made-up records: equal content written in two ways and twice, broken and empty texts, and none at all."""
    texts = ['{"a": 1, "b": 2}', '{"b":2,"a":1}', '{"b":2,"a":1}', "{}", "[1]", '"{"', '{"a": ', "", None]
    feed = spark.createDataFrame([(dt.datetime(2023, 1, 1 + n % 2), t) for n, t in enumerate(texts)], "fetch_ts timestamp_ntz, record string")
    hashed = C.hashed_records(feed)
    for of in (C.delivery_classes, C.unparseable_records):
        assert of(hashed).columns == of(feed).columns
        assert sorted(map(str, of(hashed).collect())) == sorted(map(str, of(feed).collect()))


def test_lookup_by_time(spark):
    # Made-up periods with a gap, and sales before, in, between and after them, on the edges and with nulls.
    at = lambda text: dt.datetime.fromisoformat(text)
    periods = [("a", "old", at("2023-01-05"), at("2023-02-10")), ("a", "none", at("2023-02-10"), at("2023-02-10")), ("a", "new", at("2023-03-01"), at("2099-12-31")), ("b", "b", at("2020-01-01"), at("2023-01-06"))]
    wanted = {("a", "2023-01-04"): None, ("a", "2023-01-05"): "old", ("a", "2023-02-09 23:59:59"): "old", ("a", "2023-02-10"): None, ("a", "2023-03-01"): "new", ("a", "2024-07-01"): "new", ("b", "2023-01-05"): "b", ("c", "2023-01-05"): None, (None, "2023-01-05"): None, ("a", None): None}
    facts = spark.createDataFrame([(k, t and at(t), n) for n, (k, t) in enumerate(wanted)], "k string, t timestamp_ntz, n int")
    frame = spark.createDataFrame(periods, "k string, name string, active_from timestamp_ntz, active_to timestamp_ntz")
    assert [r["name"] for r in as_of(facts, frame, ["k"], "t", ["name"]).orderBy("n").collect()] == list(wanted.values())
    assert as_of(facts.limit(0), frame, ["k"], "t", ["name"]).isEmpty()


@pytest.mark.parametrize("streamed", [False, True])
def test_new_rows_are_parsed_by_all_tasks(spark, streamed):
    """Made-up orders and events that lie in one part of their source, as what arrived in one period does."""
    order = spark.range(200).selectExpr("cast(id as string) object_id", "timestamp_ntz'2023-01-01' update_ts", "concat('{\"_id\": \"', id, '\"}') object_value").coalesce(1)
    event = spark.range(200).selectExpr("id", "timestamp_ntz'2023-01-01' event_ts", "'bonus_transaction' event_type", "'{}' event_value").coalesce(1)
    sources = {n: order for n in D.SOURCES if n != "bonus_events"} | {"bonus_events": event}
    store, merge = TableStore(spark, new_run_dir(spark, "test-spread")), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        D.load_detail(Load(store, 1), streams.from_arrivals(streams.as_arrivals(sources)) if streamed else sources, with_ids=False)
    finally:
        spark.conf.set(merge, "true")
    for name in ("users", "restaurants", "orders", "events"):
        typed = spark.read.parquet(f"{store.root}/work/{name}/*")
        assert typed.count() == 200
        assert typed.select(F.input_file_name()).distinct().count() > 4
