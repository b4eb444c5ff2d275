"""Monthly statements of bonus accounts from the bonus system's event log.

Events are summed per account and month first, so that an account with very many events is a few
rows when its months are put in order for the running balance and the last known rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import money as M
from ..operators.store import write_tables
from ..sources.tables import read_table
from .snowflake import transaction_events

SUM = "decimal(38,5)"


def _whole(variant: F.Column, path: str) -> F.Column:
    """The whole number at ``path``; NULL if it is anything else."""
    number = J.get(variant, path, "decimal(38,10)")
    return F.when(J.is_number(variant, path) & (number == F.floor(number)), J.get(variant, path, "long"))


def account_events(bonus_events: DataFrame) -> DataFrame:
    """Every event with its account and what it adds: ``counts`` says whether it can be used."""
    lines = transaction_events(bonus_events).where("valid").select(F.col("event_id").alias("id"), "lines")
    v = J.parse("event_value")
    typed = bonus_events.select(
        "id", "event_ts", "event_type", "event_value", _whole(v, "$.user_id").alias("user_id"), _whole(v, "$.rank_id").alias("rank_id"),
        F.when(J.is_number(v, "$.balance_change"), J.get(v, "$.balance_change", M.MONEY)).alias("balance_change"),
    ).join(lines, "id", "left")
    has = F.when(F.col("event_type") == "bonus_transaction", F.col("lines").isNotNull())
    has = has.when(F.col("event_type") == "user_rank", F.col("rank_id").isNotNull()).when(F.col("event_type") == "user_balance", F.col("balance_change").isNotNull())
    return typed.withColumn("counts", F.col("user_id").isNotNull() & F.coalesce(has, F.lit(False)))


def account_statement(events: DataFrame, bonus_users: DataFrame, bonus_ranks: DataFrame) -> DataFrame:
    """One row per account and month with an event that counts.  ``events`` comes from ``account_events``."""
    of = lambda kind, value: F.when(F.col("event_type") == kind, value)
    paid = lambda field: F.aggregate("lines", F.lit(0).cast(SUM), lambda total, line: (total + line[field]).cast(SUM))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(SUM)
    months = events.where("counts").groupBy("user_id", F.year("event_ts").alias("year"), F.month("event_ts").alias("month")).agg(
        F.count(of("bonus_transaction", F.lit(1))).alias("transactions"),
        total(of("bonus_transaction", paid("bonus_payment"))).alias("bonus_paid"),
        total(of("bonus_transaction", paid("bonus_grant"))).alias("bonus_granted"),
        total(of("user_balance", F.col("balance_change"))).alias("balance_change"),
        F.max(of("user_rank", F.struct("event_ts", "id", "rank_id"))).alias("rank"),
    )
    so_far = Window.partitionBy("user_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.withColumn("balance", F.sum("balance_change").over(so_far)).withColumn("rank_id", F.max("rank").over(so_far)["rank_id"])
    users = bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
    ranks = bonus_ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"))
    money = [F.col(c).cast(M.MONEY).alias(c) for c in ("bonus_paid", "bonus_granted", "balance_change", "balance")]
    return running.join(users, "user_id", "left").join(ranks, "rank_id", "left").select("user_id", "year", "month", "order_user_id", "transactions", *money, "rank_name")


def bonus_account_statement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statement; events that cannot be used are listed in a table beside it."""
    events = account_events(read_table(spark, source_dir, "bonus_events")).checkpoint()
    statement = account_statement(events, read_table(spark, source_dir, "bonus_users"), read_table(spark, source_dir, "bonus_ranks"))
    unused = events.where("not counts").select("id", "event_ts", "event_type", "event_value")
    return write_tables(spark, "bonus_statement", statement, quarantine_bonus_events=unused)
