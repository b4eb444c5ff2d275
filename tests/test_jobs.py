"""Jobs run more than once, and under another time zone."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators.store import TableStore
from ledgerline.plans import couriers, jobs
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table
from tests.compare import data_dir

SOURCES = ("restaurant_docs", "user_docs", "order_docs", "bonus_events")


def _settled(store):
    """(restaurant key, day) to the item count and total."""
    keys = store.read("dm_restaurants").select("restaurant_id", F.col("id").alias("sid"))
    report = store.read("dm_settlement_report").withColumnRenamed("restaurant_id", "sid").join(keys, "sid")
    return {(r["restaurant_id"], r["settlement_date"]): (r["orders_count"], r["orders_total_sum"]) for r in report.collect()}


def test_second_settlement_run_keeps_ids_and_pays_the_right_restaurant(spark):
    tables = {n: read_table(spark, data_dir("sf0.001"), n) for n in SOURCES}
    # The first run knows only half of the restaurants, so new ones sort between them in the second.
    early = tables | {"restaurant_docs": tables["restaurant_docs"].where(F.crc32(F.col("object_id").cast("binary")) % 2 == 0)}
    # Later versions arrive later; the made-up gap keeps them after the cursor.
    late = tables["restaurant_docs"].withColumn("update_ts", F.expr("update_ts + interval 1000 days"))
    twice, once = (TableStore(spark, new_run_dir(spark, name)) for name in ("t-twice", "t-once"))
    jobs.run_settlement_job(twice, early)
    before = {r["restaurant_id"]: r["id"] for r in twice.read("dm_restaurants").collect()}
    jobs.run_settlement_job(twice, tables | {"restaurant_docs": late})
    after = {r["restaurant_id"]: r["id"] for r in twice.read("dm_restaurants").collect()}
    assert len(after) > len(before) > 0
    assert {k: after[k] for k in before} == before
    jobs.run_settlement_job(once, tables)
    assert _settled(twice) == _settled(once)


@pytest.mark.parametrize("zone", ["Europe/Moscow", "America/New_York"])
def test_times_do_not_move_with_the_time_zone_of_python(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        feed = read_table(spark, data_dir("sf0.001"), "courier_feed")
        assert couriers.latest_fetch(feed).count() > 0
        # Two made-up deliveries on either side of midnight.
        record = '{"order_id": "o", "order_ts": "%s", "delivery_id": "d", "courier_id": "c", "rate": 5, "sum": 1, "tip_sum": 0}'
        stored = spark.createDataFrame([(record % t,) for t in ("2023-01-08 00:30:00", "2023-01-07 23:30:00")], "object_value string").withColumn("fetch_ts", F.expr("timestamp_ntz'2023-01-09 00:15:00'"))
        assert couriers.delivery_window(stored, dt.date(2023, 1, 8)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_only_whole_json_objects_count(spark):
    # Made-up payloads: an object, one after a line break, an array, broken text, and objects with something behind them.
    behind = ['{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1} x}', '{"a": 1}}', '{"a": 1}, {"b": 2}', '{"a": 1}, 2', '{"a": 1}], [{"b": 2}', '{"a": 1}]']
    texts = ['{"a": 1}', '\n{"a": 1}\n', "[1]", '{"a": ', "", None, *behind]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    good = rows.where(J.is_object(J.parse("t"))).select("i").collect()
    assert sorted(r["i"] for r in good) == [0, 1]
    assert [r["c"] for r in rows.orderBy("i").select(J.canonical("t").alias("c")).collect()] == ['{"a":1}'] * 2 + [None] * (len(texts) - 2)
