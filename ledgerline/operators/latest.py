"""Pick one row per key by an ordering, as a partial (map-side) aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: list[str], order_cols: list[str], latest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``latest``) or smallest
    ``order_cols``, compared field by field.  Implemented as max/min of a struct,
    which Spark pre-aggregates before the shuffle, so a key with many rows does
    not gather them in one task."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in rest])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(
        *keys,
        *[F.col(f"_pick._o{i}").alias(c) for i, c in enumerate(order_cols)],
        *[F.col(f"_pick.{c}").alias(c) for c in rest],
    )
