"""Staging: land source rows incrementally, resumable from saved cursors.

Document collections are landed as envelopes (id, object_id, object_value,
update_ts), one per document, holding its latest parseable version.  The
relational bonus tables are copied by id.  Every load reads only rows after
its cursor, writes its data first and commits the cursor together with the new
table version, so a stop at any point followed by a rerun adds and changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..operators.ids import rank_ids
from ..operators.latest import pick_per_key
from ..operators.store import TableStore
from ..session import new_run_dir
from ..sources.tables import read_table

DOCUMENT_SOURCES = {"restaurants": "restaurant_docs", "users": "user_docs", "orders": "order_docs"}
ID_SOURCES = {"events": "bonus_events", "bonus_users": "bonus_users", "ranks": "bonus_ranks"}
ENVELOPE = ["id", "object_id", "object_value", "update_ts"]


# -- cursors --------------------------------------------------------------------

def after_document_cursor(docs: DataFrame, cursor_ts: dt.datetime, cursor_key: str) -> DataFrame:
    """Rows whose (update_ts, object_id) is greater than the cursor, compared
    by time then text at full precision; pushed to the scan as a range on update_ts."""
    ts = T.ts_literal(cursor_ts)
    return docs.where((F.col("update_ts") > ts) | ((F.col("update_ts") == ts) & (F.col("object_id") > F.lit(cursor_key))))


def document_cursor(docs: DataFrame, previous: tuple[dt.datetime, str] | None) -> tuple[dt.datetime, str]:
    """Greatest (update_ts, object_id) of the rows read; an empty read keeps
    the previous cursor, and no cursor yet means the start value."""
    top = docs.agg(F.max(F.struct("update_ts", "object_id")).alias("m")).first()["m"]
    if top is None:
        return previous or start_cursor()
    here = (top["update_ts"], top["object_id"])
    return here if previous is None else max(previous, here)


def start_cursor() -> tuple[dt.datetime, str]:
    return dt.datetime.fromisoformat(T.CURSOR_START), ""


def _encode(cursor: tuple[dt.datetime, str]) -> list[str]:
    return [cursor[0].isoformat(sep=" "), cursor[1]]


def _decode(value) -> tuple[dt.datetime, str] | None:
    """A saved cursor; None before the first load, which then reads every row
    (documents created before the nominal start are landed too)."""
    if value is None:
        return None
    return dt.datetime.fromisoformat(value[0]), value[1]


def capped_batch(docs: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` oldest rows by (update_ts, object_id, object_value),
    extended to every row sharing the last row's (update_ts, object_id) so a
    strict cursor on that pair never skips a tie at the cut."""
    if limit is None:
        return docs
    head = docs.orderBy("update_ts", "object_id", "object_value").limit(limit)
    last = head.agg(F.max(F.struct("update_ts", "object_id")).alias("m")).first()["m"]
    if last is None:
        return head
    ts = T.ts_literal(last["update_ts"])
    return docs.where((F.col("update_ts") < ts) | ((F.col("update_ts") == ts) & (F.col("object_id") <= F.lit(last["object_id"]))))


# -- document envelopes -----------------------------------------------------------

def parseable(v: F.Column) -> F.Column:
    """A version, parsed as ``v``, is parseable when it is a JSON object whose _id is text equal to object_id."""
    return J.is_object(v) & J.is_text(v, "$._id") & (J.get(v, "$._id", "string") == F.col("object_id"))


def latest_envelopes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per object_id, the parseable row with the greatest (update_ts,
    object_value).  Returns (envelopes without id, unparseable rows)."""
    flagged = J.with_fields(docs, "object_value", lambda v: {"_ok": F.coalesce(parseable(v), F.lit(False))})
    good = flagged.where("_ok").select("object_id", "update_ts", "object_value")
    bad = flagged.where(~F.col("_ok")).select("object_id", "update_ts", "object_value")
    return pick_per_key(good, ["object_id"], ["update_ts", "object_value"], latest=True), bad


def newer_envelopes(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The incoming latest versions that replace a stored one or are new, to be appended.

    A version replaces the stored one only if its (update_ts, object_value) is greater, so
    late-arriving old versions change nothing.  Ids stay with their object_id; new objects are
    numbered above the current maximum.  The incoming ids go to the stored table, of which only
    their rows are compared."""
    if stored is None:
        return rank_ids(incoming, ["object_id"]).select(*ENVELOPE)
    known = envelopes(stored.join(incoming, "object_id", "left_semi")).select("object_id", "id", F.struct("update_ts", "object_value").alias("_stored"))
    met = incoming.join(known, "object_id", "left").checkpoint()
    changed = met.where(F.struct("update_ts", "object_value") > F.col("_stored")).select(*ENVELOPE)
    fresh = met.where("id is null").select("object_id", "update_ts", "object_value")
    return changed.unionByName(rank_ids(fresh, ["object_id"], start=stored.agg(F.max("id"))).select(*ENVELOPE))


def envelopes(stored: DataFrame) -> DataFrame:
    """The current envelope of each document, from a table to which replaced ones still belong."""
    return pick_per_key(stored.select(*ENVELOPE), ["object_id"], ["update_ts", "object_value"]).select(*ENVELOPE)


def read_envelopes(store: TableStore, workflow: str) -> DataFrame:
    return envelopes(store.read(f"stg_{workflow}"))


def land_documents(store: TableStore, workflow: str, docs: DataFrame, limit: int | None = None, keep_versions: bool = False) -> int:
    """One incremental run of a document load.  Returns the number of rows read.

    Envelopes, rejected rows, the cursor and, with ``keep_versions``, every version
    read are published in one commit, so a stop loses none of them."""
    cursor = _decode(store.cursor(workflow))
    pending = docs if cursor is None else after_document_cursor(docs, *cursor)
    batch = capped_batch(pending, limit).checkpoint(eager=True)
    n = batch.count()
    if n == 0:
        return 0
    latest, bad = latest_envelopes(batch)
    table = f"stg_{workflow}"
    tables = {table: store.stage_more(table, newer_envelopes(store.read(table), latest))}
    # A batch starts after the cursor, so it holds no row of an earlier one.
    tables[f"quarantine_{workflow}"] = store.stage_more(f"quarantine_{workflow}", bad.distinct())
    if keep_versions:
        tables[f"{table}_versions"] = store.stage_more(f"{table}_versions", batch.select("object_id", "update_ts", "object_value").distinct())
    store.commit(tables, {workflow: _encode(document_cursor(batch, cursor))})
    return n


# -- id-keyed copies ------------------------------------------------------------------

def upsert_rows(stored: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and replace every non-key column of existing ones; no row is deleted."""
    if stored is None:
        return incoming
    return stored.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming.select(*stored.columns))


def insert_unseen(stored: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """The incoming rows whose key is not stored yet, to be appended; stored rows never change."""
    if stored is None:
        return incoming
    return incoming.join(stored.select(*keys), keys, "left_anti").select(*stored.columns)


def copy_by_id(store: TableStore, workflow: str, source: DataFrame, mode: str = "incremental",
               limit: int | None = None, insert_only: bool = False) -> int:
    """Copy rows with id above the saved cursor (or all rows in snapshot
    mode), ascending, optionally capped; upsert them by id and save the
    largest id loaded after the data.  Returns the number of rows read."""
    cursor = store.cursor(workflow, -1)
    batch = source if mode == "snapshot" else source.where(F.col("id") > F.lit(cursor))
    if limit is not None:
        batch = batch.orderBy("id").limit(limit)
    batch = batch.checkpoint(eager=True)
    n = batch.count()
    if n == 0:
        return 0
    table = f"stg_{workflow}"
    stored = store.read(table)
    written = store.stage_more(table, insert_unseen(stored, batch, ["id"])) if insert_only else store.stage(table, upsert_rows(stored, batch, ["id"]))
    top = batch.agg(F.max("id")).first()[0]
    store.commit({table: written}, {workflow: max(cursor, int(top))})
    return n


# -- queries -----------------------------------------------------------------------

def _fresh_store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


def stage_documents_query(spark: SparkSession, source_dir: str, workflow: str, limit: int | None = None) -> DataFrame:
    store = _fresh_store(spark, f"stg-{workflow}")
    docs = read_table(spark, source_dir, DOCUMENT_SOURCES[workflow])
    while land_documents(store, workflow, docs, limit):
        if limit is None:
            break
    return read_envelopes(store, workflow)


def stg_restaurants_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_documents_query(spark, source_dir, "restaurants")


def stg_users_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_documents_query(spark, source_dir, "users")


def stg_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_documents_query(spark, source_dir, "orders")


def _copy_query(spark: SparkSession, source_dir: str, workflow: str, insert_only: bool = False) -> DataFrame:
    store = _fresh_store(spark, f"stg-{workflow}")
    source = read_table(spark, source_dir, ID_SOURCES[workflow])
    copy_by_id(store, workflow, source, insert_only=insert_only)
    table = store.read(f"stg_{workflow}")
    return table if table is not None else source.limit(0)


def stg_ranks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _copy_query(spark, source_dir, "ranks")


def stg_bonus_users_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _copy_query(spark, source_dir, "bonus_users")


def stg_bonus_events_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _copy_query(spark, source_dir, "events", insert_only=True)


def bonus_snapshot_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy both bonus tables whole into staging and report what was copied."""
    store = _fresh_store(spark, "bonus-snapshot")
    reports = []
    for workflow, table_name in (("ranks", "bonus_ranks"), ("bonus_users", "bonus_users")):
        source = read_table(spark, source_dir, table_name)
        copy_by_id(store, workflow, source, mode="snapshot")
        reports.append(
            source.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.max("id").cast("long").alias("max_id"))
            .select(F.lit(table_name).alias("table_name"), "rows", "max_id")
        )
    return reports[0].unionByName(reports[1])


def high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """Cursor each load saves after reading its whole source."""
    start_ts, start_key = start_cursor()
    parts = []
    for workflow, source in DOCUMENT_SOURCES.items():
        top = F.max(F.struct("update_ts", "object_id"))
        parts.append(tables[source].agg(top.alias("m")).select(
            F.lit(workflow).alias("workflow"),
            F.coalesce(F.col("m.update_ts"), T.ts_literal(start_ts)).alias("cursor_ts"),
            F.coalesce(F.col("m.object_id"), F.lit(start_key)).alias("cursor_key"),
            F.lit(None).cast("long").alias("cursor_id"),
        ))
    for workflow, source in ID_SOURCES.items():
        parts.append(tables[source].agg(F.max("id").alias("m")).select(
            F.lit(workflow).alias("workflow"),
            F.lit(None).cast("timestamp_ntz").alias("cursor_ts"),
            F.lit(None).cast("string").alias("cursor_key"),
            F.coalesce(F.col("m").cast("long"), F.lit(-1).cast("long")).alias("cursor_id"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_high_water_marks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    names = list(DOCUMENT_SOURCES.values()) + list(ID_SOURCES.values())
    return high_water_marks({n: read_table(spark, source_dir, n) for n in names})


def next_document_batch(docs: DataFrame, cursor: tuple[dt.datetime, str], limit: int) -> DataFrame:
    """The next ``limit`` distinct rows after the cursor, oldest first, with
    their 1-based position.  Spark plans the sort with a limit as a top-k, so
    each partition sends at most ``limit`` rows to the final merge."""
    from pyspark.sql import Window

    page = after_document_cursor(docs.distinct(), *cursor).orderBy("update_ts", "object_id", "object_value").limit(limit)
    # The page is bounded by ``limit``; numbering it needs no repartitioning.
    w = Window.orderBy("update_ts", "object_id", "object_value")
    return page.select(F.row_number().over(w).cast("int").alias("position"), "object_id", "update_ts", "object_value")


def next_document_batch_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_document_batch(read_table(spark, source_dir, "order_docs"), (dt.datetime(2023, 1, 15), ""), 10000)
