"""Source tables as Parquet extracts in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the warehouse and the columns each one carries.
SOURCE_COLUMNS = {
    "restaurant_docs": ["object_id", "update_ts", "object_value"],
    "user_docs": ["object_id", "update_ts", "object_value"],
    "order_docs": ["object_id", "update_ts", "object_value"],
    "bonus_events": ["id", "event_ts", "event_type", "event_value"],
    "bonus_ranks": ["id", "name", "bonus_percent", "min_payment_threshold"],
    "bonus_users": ["id", "order_user_id"],
    "courier_feed": ["fetch_ts", "record"],
    "delivery_feed": ["fetch_ts", "record"],
    "delivery_backfill": ["fetch_ts", "record"],
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table, projected to its known columns so that later
    selections prune the Parquet scan."""
    df = spark.read.parquet(table_path(source_dir, name))
    cols = SOURCE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
