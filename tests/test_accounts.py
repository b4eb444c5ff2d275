"""Bonus statements and the balance of source rows."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline.plans import bonus, row_balance
from ledgerline.sources.tables import read_table
from tests.compare import data_dir

EVENTS = "id long, event_ts timestamp_ntz, event_type string, event_value string"


def test_statement_of_a_made_up_account(spark):
    """Equal times, a month without a change of rank, events that do not count, and an account nobody knows."""
    at = lambda day: dt.datetime.fromisoformat(f"2023-{day} 10:00:00")
    line = {"product_id": "p", "price": 1, "quantity": 1, "product_cost": 1, "bonus_payment": 0.1, "bonus_grant": 2}
    sale = {"user_id": 1, "order_id": "o", "product_payments": [line, line]}
    rows = [
        (2, at("01-05"), "user_rank", {"user_id": 1, "rank_id": 2}), (3, at("01-05"), "user_rank", {"user_id": 1, "rank_id": 3}), (1, at("01-05"), "user_rank", {"user_id": 1, "rank_id": 1}),
        (4, at("01-06"), "bonus_transaction", sale), (5, at("01-06"), "bonus_transaction", sale), (6, at("01-07"), "user_balance", {"user_id": 1, "balance_change": -1.25}),
        (7, at("03-01"), "user_balance", {"user_id": 1.0, "balance_change": 3}), (8, at("02-01"), "bonus_transaction", {"user_id": 9, "order_id": "o", "product_payments": []}),
        (10, at("02-01"), "user_balance", {"user_id": "1", "balance_change": 1}), (11, at("02-01"), "user_balance", {"user_id": 1.5, "balance_change": 1}), (12, at("02-01"), "user_rank", {"user_id": 1}),
        (13, at("02-01"), "bonus_transaction", {"user_id": 1, "order_id": "o"}), (14, at("02-01"), "other", {"user_id": 1}),
    ]
    frame = spark.createDataFrame([(i, t, kind, json.dumps(v)) for i, t, kind, v in rows] + [(15, at("02-01"), "user_rank", '{"user_id": 1, "rank_id": 1} x')], EVENTS)
    events = bonus.account_events(frame)
    assert sorted(r["id"] for r in events.where("not counts").collect()) == [10, 11, 12, 13, 14, 15]
    users = spark.createDataFrame([(1, "u")], "id long, order_user_id string")
    ranks = spark.createDataFrame([(3, "gold"), (1, "iron")], "id long, name string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in bonus.account_statement(events, users, ranks).collect()}
    d = Decimal
    assert got == {
        (1, 2023, 1): ("u", 2, d("0.4"), d(8), d("-1.25"), d("-1.25"), "gold"),
        (1, 2023, 3): ("u", 0, d(0), d(0), d(3), d("1.75"), "gold"),
        (9, 2023, 2): (None, 1, d(0), d(0), d(0), d(0), None),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_every_source_row_is_in_one_class(spark, scale):
    got = {r["source"]: r.asDict() for r in row_balance.source_row_balance_query(spark, data_dir(scale)).collect()}
    assert len(got) == 6
    for source, r in got.items():
        rows = [tuple(x) for x in read_table(spark, data_dir(scale), source).collect()]
        assert r["rows"] == len(rows) == sum(r[c] for c in ("loaded", "repeated", "superseded", "ignored", "pending", "rejected"))
        assert r["repeated"] == len(rows) - len(set(rows)) or source == "delivery_feed"

    def parsed(text):
        try:
            value = json.loads(text)
            return value if isinstance(value, dict) else None
        except ValueError:
            return None

    users = set(map(tuple, read_table(spark, data_dir(scale), "user_docs").select("object_id", "update_ts", "object_value").collect()))
    valid = [k for k, _, text in users if (v := parsed(text)) and v.get("_id") == k and isinstance(v.get("name"), str) and isinstance(v.get("login"), str)]
    assert got["user_docs"]["rejected"] == len(users) - len(valid)
    assert (got["user_docs"]["loaded"], got["user_docs"]["superseded"]) == (len(set(valid)), len(valid) - len(set(valid)))
    kinds = Counter(r["event_type"] for r in read_table(spark, data_dir(scale), "bonus_events").distinct().collect())
    assert got["bonus_events"]["ignored"] == kinds.total() - kinds["bonus_transaction"]
