"""Worked examples of the money rules on rows built here, including odd ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import money as M
from ledgerline.plans import couriers as C


def _pay(spark, rows):
    df = spark.createDataFrame(rows, "rate_avg decimal(4,3), order_sum decimal(19,5), tip decimal(19,5)")
    pay = M.tiered_pay(F.col("rate_avg"), F.col("order_sum"))
    out = df.select(
        M.round_half_up(pay, 5, M.MONEY).alias("pay"),
        M.round_half_up(M.courier_reward(pay, F.col("tip")), 5, M.MONEY).alias("reward"),
    )
    return [(r.pay, r.reward) for r in out.collect()]


def D(x):
    return None if x is None else Decimal(x)


def test_pay_tiers_at_and_above_floors(spark):
    rows = [
        (D("3.99"), D("1000"), D("0")), (D("3.99"), D("3000"), D("10")), (D("4.00"), D("1000"), D("0")),
        (D("4.49"), D("3000"), D("0")), (D("4.50"), D("1000"), D("0")), (D("4.89"), D("3000"), D("60")),
        (D("4.90"), D("1000"), D("0")), (D("5.00"), D("3000"), D("100")), (D("5.01"), D("3000"), D("0")),
        (None, D("3000"), D("0")), (D("4.00"), None, D("0")), (D("4.00"), D("1000"), None),
    ]
    expected = [
        ("100", "95"), ("150", "152"), ("150", "142.5"), ("210", "199.5"), ("175", "166.25"), ("240", "285"),
        ("200", "190"), ("300", "380"), (None, None), (None, None), ("150", "142.5"), ("150", None),
    ]
    got = _pay(spark, rows)
    assert [(D(a) if a else None, D(b) if b else None) for a, b in expected] == got


def test_rounded_mean_is_exact_half_up(spark):
    # 99 fives and 101 fours average 4.495, which rounds up to 4.50.
    rows = [("c", 5)] * 99 + [("c", 4)] * 101
    df = spark.createDataFrame(rows, "courier_id string, rate int").select(
        "courier_id", F.col("rate").cast("decimal(19,5)").alias("rate"),
        F.lit("2023-01-05 10:00:00").cast("timestamp_ntz").alias("order_ts"),
    )
    assert C.monthly_ratings(df).collect()[0].rate_avg == Decimal("4.500")


def test_months_without_rating_are_gaps_not_rates(spark):
    df = spark.createDataFrame(
        [("c", None, "2023-01-05 10:00:00"), ("c", None, "2023-01-06 10:00:00"), ("d", "4", "2023-01-06 10:00:00")],
        "courier_id string, rate string, order_ts string",
    ).select("courier_id", F.col("rate").cast("decimal(19,5)").alias("rate"), F.col("order_ts").cast("timestamp_ntz").alias("order_ts"))
    assert [r.courier_id for r in C.monthly_ratings(df).collect()] == ["d"]
    gaps = C.rating_gaps(df).collect()
    assert [(r.courier_id, r.deliveries) for r in gaps] == [("c", 2)]


def test_literal_ledger_multiplies_by_months_sharing_a_rating(spark):
    # One courier, January rated 5 and February rated 5: the literal join
    # pairs each month with both ratings, doubling counts and sums.
    oc = spark.createDataFrame(
        [("o1", 2023, 1, Decimal("1000"), "c", Decimal("200"), Decimal("10"), Decimal("199.5")),
         ("o2", 2023, 2, Decimal("3000"), "c", Decimal("300"), Decimal("0"), Decimal("285"))],
        "order_id string, settlement_year int, settlement_month int, order_sum decimal(19,5), courier_id string, "
        "courier_order_sum decimal(19,5), courier_tips_sum decimal(19,5), courier_reward_sum decimal(19,5)",
    )
    rates = spark.createDataFrame([("c", 2023, 1, Decimal("5")), ("c", 2023, 2, Decimal("5"))],
                                  "courier_id string, year int, month int, rate_avg decimal(4,3)")
    couriers = spark.createDataFrame([(1, "c", "Anna")], "id long, courier_id string, courier_name string")
    lit = {(r.settlement_month): r for r in C.courier_ledger_literal(oc, rates, couriers).collect()}
    assert lit[1].orders_count == 2 and lit[1].orders_total_sum == Decimal("2000")
    plain = {(r.settlement_month): r for r in C.courier_ledger(oc, rates, couriers).collect()}
    assert plain[1].orders_count == 1 and plain[1].order_processing_fee == Decimal("250")
