"""Incremental loads: any split into batches, and reruns, end in the same state."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import store as store_module
from ledgerline.operators.ids import rank_ids
from ledgerline.operators.store import TableStore
from ledgerline.plans import couriers as C
from ledgerline.plans import staging
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table
from ledgerline.streaming import pipelines as streams
from tests.compare import data_dir


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_document_load_in_capped_batches_equals_one_load(spark):
    docs = read_table(spark, data_dir("odd"), "order_docs")
    one = TableStore(spark, new_run_dir(spark, "t-one"))
    staging.land_documents(one, "orders", docs)
    many = TableStore(spark, new_run_dir(spark, "t-many"))
    runs = 0
    while staging.land_documents(many, "orders", docs, limit=700):
        runs += 1
    assert runs >= 3
    cols = ["object_id", "object_value", "update_ts"]
    assert _rows(staging.read_envelopes(one, "orders"), cols) == _rows(staging.read_envelopes(many, "orders"), cols)
    ids = staging.read_envelopes(many, "orders").select("id")
    assert ids.distinct().count() == ids.count()
    # A rerun after everything is loaded reads nothing and changes nothing.
    before = _rows(staging.read_envelopes(many, "orders"), ["id"] + cols)
    assert staging.land_documents(many, "orders", docs) == 0
    assert _rows(staging.read_envelopes(many, "orders"), ["id"] + cols) == before


def test_restart_from_commit_log_keeps_cursor(spark):
    root = new_run_dir(spark, "t-restart")
    docs = read_table(spark, data_dir("odd"), "user_docs")
    store = TableStore(spark, root)
    staging.land_documents(store, "users", docs, limit=100)
    reopened = TableStore(spark, root)
    assert reopened.cursor("users") == store.cursor("users")
    while staging.land_documents(reopened, "users", docs, limit=100):
        pass
    one = TableStore(spark, new_run_dir(spark, "t-restart-one"))
    staging.land_documents(one, "users", docs)
    cols = ["object_id", "object_value", "update_ts"]
    assert _rows(staging.read_envelopes(one, "users"), cols) == _rows(staging.read_envelopes(reopened, "users"), cols)


def test_ties_at_the_cut_are_not_lost(spark):
    # Three made-up documents share one update time; a cap of 2 must not skip the third.
    ts = dt.datetime(2023, 1, 1, 12, 0, 0)
    docs = spark.createDataFrame(
        [(f"a{i}", ts, '{"_id": "a%d"}' % i) for i in range(3)], "object_id string, update_ts timestamp_ntz, object_value string"
    )
    store = TableStore(spark, new_run_dir(spark, "t-ties"))
    while staging.land_documents(store, "orders", docs, limit=2):
        pass
    assert staging.read_envelopes(store, "orders").count() == 3


def test_rank_ids_are_exact_ranks(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    got = sorted((r.k, r.id) for r in rank_ids(df, ["k"]).collect())
    expected = [(k, i + 1) for i, k in enumerate(sorted(str(x) for x in range(5000)))]
    assert got == sorted(expected)


def test_id_copy_in_batches_equals_snapshot(spark):
    users = read_table(spark, data_dir("odd"), "bonus_users")
    inc = TableStore(spark, new_run_dir(spark, "t-inc"))
    while staging.copy_by_id(inc, "bonus_users", users, limit=50):
        pass
    snap = TableStore(spark, new_run_dir(spark, "t-snap"))
    staging.copy_by_id(snap, "bonus_users", users, mode="snapshot")
    assert _rows(inc.read("stg_bonus_users"), ["id", "order_user_id"]) == _rows(snap.read("stg_bonus_users"), ["id", "order_user_id"])


def test_document_loads_write_what_they_change(spark):
    docs = read_table(spark, data_dir("odd"), "order_docs")
    cut = F.col("update_ts") < F.expr("timestamp_ntz'2023-04-25 00:00:00'")
    store = TableStore(spark, new_run_dir(spark, "t-small"))
    staging.land_documents(store, "orders", docs.where(cut))
    files = set(store.read("stg_orders").inputFiles())
    staging.land_documents(store, "orders", docs)
    new = set(store.read("stg_orders").inputFiles()) - files
    assert files < set(store.read("stg_orders").inputFiles())
    assert 0 < spark.read.parquet(*new).count() <= docs.where(~cut).select("object_id").distinct().count()


def test_appends_write_only_new_rows(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 3)
    root = new_run_dir(spark, "t-append")
    store, files = TableStore(spark, root), []
    for batch in range(5):
        store.commit({"log": store.stage_more("log", spark.range(batch * 10, batch * 10 + 10, numPartitions=1))})
        files.append(set(store.read("log").inputFiles()))
        assert _rows(TableStore(spark, root).read("log"), ["id"]) == [(i,) for i in range(batch * 10 + 10)]
    # Earlier files stay as they are until the fourth batch joins all folders into one.
    assert files[0] < files[1] < files[2] and not files[2] & files[3] and files[3] < files[4]


def test_deliveries_in_several_files_give_the_batch_ledger(spark):
    """Mixed arrival order and a restart between micro-batches change nothing."""
    feed, root = read_table(spark, data_dir("odd"), "delivery_feed"), new_run_dir(spark, "t-stream")
    feed.repartition(3, "record").write.parquet(f"{root}/in/delivery_feed.parquet")
    couriers = C.courier_dimension(C.stage_couriers(read_table(spark, data_dir("odd"), "courier_feed"))).checkpoint()
    stream = lambda: streams.read_stream(spark, f"{root}/in", "delivery_feed", max_files=1)
    for _ in range(2):
        store = TableStore(spark, f"{root}/store")
        streams.run_to_end(stream(), streams.ledger_batch(store, couriers), f"{root}/checkpoint")
    assert store.cursor("epoch:deliveries") == 2
    want = C.dm_courier_ledger_query(spark, data_dir("odd"))
    cols = [c for c in want.columns if c != "id"]
    assert sorted(map(str, store.read("ledger").select(*cols).collect())) == sorted(map(str, want.select(*cols).collect()))


def test_stream_dedup_accounts_for_every_record(spark):
    # Made-up deliveries: one in two spellings and one from months before, each sent again in a later file; one
    # without an order time, one with an unreadable time, one cut off.
    good, old = '{"order_id": "a", "order_ts": "2023-05-02 10:00:00.000000"}', '{"order_id": "o", "order_ts": "2023-01-02 10:00:00"}'
    bad = ['{"order_id": "b"}', '{"order_id": "c", "order_ts": "soon"}', '{"order_id": "d", "order_ts": "2023-01-02 1']
    root = new_run_dir(spark, "t-dedup")
    for records in ([good, good, bad[0], bad[2]], [good.replace(": ", ":"), bad[1], old], [old, old.replace('"o"', '"p"'), good]):
        rows = [(dt.datetime(2023, 5, 3), r) for r in records]
        spark.createDataFrame(rows, "fetch_ts timestamp_ntz, record string").coalesce(1).write.mode("append").parquet(f"{root}/in/delivery_feed.parquet")
    for _ in range(2):  # the second start finds nothing new
        store = TableStore(spark, f"{root}/store")
        stream = streams.read_stream(spark, f"{root}/in", "delivery_feed", max_files=1)
        streams.run_to_end(stream, streams.dedup_batch(store), f"{root}/checkpoint")
        seen = store.read("deliveries_seen").select(F.get_json_object("record", "$.order_id")).collect()
        assert sorted(r[0] for r in seen) == ["a", "o", "p"]
        assert _rows(store.read("quarantine_deliveries"), ["record"]) == sorted((r,) for r in bad)
