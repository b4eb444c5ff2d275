"""ledgerline: a Spark-native food-delivery warehouse.

Raw document collections, bonus-system tables and paged courier/delivery feeds
are landed as staging envelopes, shaped into a snowflake of users,
restaurants, products, timestamps, orders and sales facts, and summarised into
a daily restaurant settlement and a monthly courier ledger.  Every step is a
DataFrame transform, so the same code runs as a batch job or inside a
Structured Streaming ``foreachBatch``.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
