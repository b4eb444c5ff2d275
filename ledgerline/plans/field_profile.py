"""Which fields occur in JSON payloads, with which types, how often and since when.

Paths are data here, so no fixed expression can list them.  Each batch of rows is walked once in
Python and leaves as counts per path and type, so little is shuffled, however large the payloads are.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Where each source keeps its payload and the time of a row.
PAYLOADS = {
    "restaurant_docs": ("object_value", "update_ts"), "user_docs": ("object_value", "update_ts"), "order_docs": ("object_value", "update_ts"),
    "bonus_events": ("event_value", "event_ts"), "courier_feed": ("record", "fetch_ts"), "delivery_feed": ("record", "fetch_ts"),
}
COUNTS = pa.schema([
    ("source", pa.string()), ("path", pa.string()), ("type", pa.string()), ("value_count", pa.int64()), ("row_count", pa.int64()),
    ("first_ts", pa.timestamp("us")), ("last_ts", pa.timestamp("us")),
])
SCALARS = {str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def typed_paths(payload: str | None) -> Iterator[tuple[str, str]]:
    """The path and type of every value in a JSON text; a text that is not exactly one value is ``malformed`` as a whole."""
    try:
        waiting = [("$", json.loads(payload, parse_int=float, parse_constant=_refuse))]
    except (TypeError, ValueError, RecursionError):
        waiting = []
        yield "$", "malformed"
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            yield path, "object"
            waiting.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            yield path, "array"
            waiting.extend((f"{path}[]", element) for element in value)
        else:
            yield path, SCALARS[type(value)]


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each batch of (source, payload, ts)."""
    for batch in batches:
        found: dict[tuple[str, str, str], list] = {}
        for source, payload, ts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for (path, kind), n in Counter(typed_paths(payload)).items():
                counts = found.setdefault((source, path, kind), [0, 0, ts, ts])
                counts[0] += n
                counts[1] += 1
                counts[2:] = min(counts[2], ts), max(counts[3], ts)
        # A key may hold half of a surrogate pair, which has no UTF-8 form.
        rows = [(source, path.encode("utf-8", "backslashreplace").decode(), kind, *counts) for (source, path, kind), counts in found.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(COUNTS.names, row, strict=True)) for row in rows], schema=COUNTS)


def field_profile(payloads: DataFrame) -> DataFrame:
    """One row per source, path and type in ``payloads`` (source, payload, ts)."""
    schema = "source string, path string, type string, value_count long, row_count long, first_ts timestamp_ntz, last_ts timestamp_ntz"
    counted = payloads.select("source", "payload", "ts").mapInArrow(count_paths, schema)
    return counted.groupBy("source", "path", "type").agg(
        F.sum("value_count").alias("value_count"), F.sum("row_count").alias("row_count"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def payload_field_profile_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of all sources; events are listed by their type."""
    def payloads(table: str) -> DataFrame:
        text, ts = PAYLOADS[table]
        source = F.concat(F.lit(f"{table}:"), "event_type") if table == "bonus_events" else F.lit(table)
        return read_table(spark, source_dir, table).select(source.alias("source"), F.col(text).alias("payload"), F.col(ts).alias("ts"))

    return field_profile(reduce(DataFrame.union, map(payloads, PAYLOADS)))
