"""Review of loyalty ranks: what accounts have earned by their payments, against the rank they were given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..sources.tables import read_table
from .as_of import own_documents
from .bonus import account_events
from .order_audit import closed_order_amounts

#: Ranks are a short ladder, which travels inside the plan.  A longer table is refused, as it cannot be one.
MOST_RANKS = 1000


def earned_rank(bonus_ranks: DataFrame, paid: Column) -> Column:
    """The highest rank (threshold, id, name) whose threshold ``paid`` reaches, or NULL."""
    steps = bonus_ranks.select("min_payment_threshold", "id", "name").orderBy("min_payment_threshold", "id").limit(MOST_RANKS + 1).collect()
    if len(steps) > MOST_RANKS:
        raise ValueError(f"more than {MOST_RANKS} loyalty ranks")
    ladder = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in step.asDict().items())) for step in steps))
    ladder = ladder.cast("array<struct<min_payment_threshold: decimal(19,5), id: long, name: string>>")
    return F.try_element_at(F.filter(ladder, lambda step: step["min_payment_threshold"] <= paid), F.lit(-1))


def loyalty_rank_review(payments: DataFrame, events: DataFrame, bonus_users: DataFrame, bonus_ranks: DataFrame) -> DataFrame:
    """One row per bonus account.  ``payments`` has closed orders with user_key and payment, ``events`` comes from ``account_events``."""
    sums = payments.groupBy(F.col("user_key").alias("order_user_id")).agg(F.sum("payment").alias("paid"))
    given = events.where("counts and event_type = 'user_rank'").groupBy("user_id").agg(F.max(F.struct("event_ts", "id", "rank_id"))["rank_id"].alias("rank_id"))
    ranks = bonus_ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("current_rank"), F.col("min_payment_threshold").alias("current_step"))
    accounts = bonus_users.select(F.col("id").alias("user_id"), "order_user_id").join(sums, "order_user_id", "left")
    accounts = accounts.join(given.join(ranks, "rank_id"), "user_id", "left").withColumn("payment_sum", F.coalesce("paid", F.lit(0)).cast(M.MONEY))
    reviewed = accounts.withColumn("earned", earned_rank(bonus_ranks, F.col("payment_sum")))
    step, current = F.col("earned.min_payment_threshold"), F.col("current_step")
    change = F.when(step > current, "up").when(step < current, "down").when(step == current, "same").when(step.isNotNull(), "new")
    return reviewed.select("user_id", "order_user_id", "payment_sum", F.col("earned.name").alias("earned_rank"), "current_rank", change.alias("change"))


def loyalty_rank_review_query(spark: SparkSession, source_dir: str) -> DataFrame:
    payments = closed_order_amounts(own_documents(read_table(spark, source_dir, "order_docs")), "payment")
    events = account_events(read_table(spark, source_dir, "bonus_events").where("event_type = 'user_rank'"))
    return loyalty_rank_review(payments, events, read_table(spark, source_dir, "bonus_users"), read_table(spark, source_dir, "bonus_ranks"))
