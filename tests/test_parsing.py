"""Each JSON payload is parsed once, whatever is filtered by its fields afterwards."""

import pytest

from ledgerline.functions.time import ts_literal
from ledgerline.plans import couriers, snowflake
from ledgerline.plans.order_audit import delivered_sums
from ledgerline.plans.row_balance import row_balance
from ledgerline.plans.staging import latest_envelopes
from ledgerline.streaming.pipelines import ARRIVALS, from_arrivals

DOCUMENTS, FEED, EVENTS = "object_id string, update_ts timestamp_ntz, object_value string", "fetch_ts timestamp_ntz, record string", "id long, event_ts timestamp_ntz, event_type string, event_value string"
STORED = "object_value string, fetch_ts timestamp_ntz"
VALID = {
    "users": (snowflake.user_versions, DOCUMENTS, "valid"),
    "restaurants": (snowflake.restaurant_versions, DOCUMENTS, "valid"),
    "orders": (snowflake.order_versions, DOCUMENTS, "valid"),
    "sales events": (snowflake.transaction_events, EVENTS, "valid"),
    "envelopes": (lambda docs: latest_envelopes(docs)[0], DOCUMENTS, "object_id > ''"),
    "rejected documents": (lambda docs: latest_envelopes(docs)[1], DOCUMENTS, "object_id > ''"),
    "delivery classes": (couriers.delivery_classes, FEED, "payload_hash is not null"),
    "unparseable deliveries": (couriers.unparseable_records, FEED, "record > ''"),
    "deliveries": (couriers.parse_deliveries, STORED, "courier_id is not null and order_ts is not null and sum > 0"),
    "delivered sums": (delivered_sums, STORED, "delivery_sum > 0"),
    "orders before a date": (lambda docs: snowflake.order_versions(docs.where("update_ts < timestamp_ntz'2023-03-01'")), DOCUMENTS, "valid"),
    "arrivals": (lambda rows: snowflake.transaction_events(from_arrivals(rows)["bonus_events"]), ARRIVALS, "valid"),
    "restaurants under their own id": (snowflake.restaurant_versions, DOCUMENTS, "valid and restaurant_id = object_id"),
}


def _parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


@pytest.mark.parametrize("name", VALID)
def test_once(spark, name):
    typed, schema, rule = VALID[name]
    assert _parses(typed(spark.createDataFrame([], schema)).where(rule)) == 1


def test_rejected_rows(spark):
    """Each source but the events, which are stored typed, is parsed once to list what it rejects."""
    sources = {f"{n}_docs": DOCUMENTS for n in ("restaurant", "user", "order")} | {"bonus_events": EVENTS, "courier_feed": FEED, "delivery_feed": FEED}
    assert _parses(row_balance({n: spark.createDataFrame([], schema) for n, schema in sources.items()})[1]) == 5


def test_an_earlier_run_shares_the_parse(spark):
    """Made-up versions of one order, the last two of one time: each run sees its latest, and neither parses again."""
    text = '{"_id": "a", "final_status": "%s", "restaurant": {"id": "r"}, "user": {"id": "u"}, "date": "2023-02-01 10:00:00"}'
    rows = [("a", day, text % status) for day, status in (("2023-02-01", "NEW"), ("2023-02-02", "OPEN"), ("2023-03-01", "CLOSED"), ("2023-03-01", "CANCELLED"))]
    orders = spark.createDataFrame(rows, "object_id string, day string, object_value string").selectExpr("object_id", "cast(day as timestamp_ntz) update_ts", "object_value")
    none = spark.createDataFrame([], DOCUMENTS)
    before, whole = snowflake.Snowflake(none, none, orders, spark.createDataFrame([], EVENTS)).with_earlier(ts_literal("2023-03-01 00:00:00"))
    assert [[r["order_status"] for r in run.order_rows.collect()] for run in (before, whole)] == [["OPEN"], ["CLOSED"]]
    assert sum(_parses(rows) for run in (before, whole) for rows in (run.order_rows, run.events)) == 0
