"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic (overflow raises instead of
# wrapping), UTC session time zone, AQE for runtime re-planning and skew splits.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "ledgerline") -> SparkSession:
    """Create (or reuse) a session with the warehouse's default settings.

    Without ``shuffle_partitions`` a local session gets 8, and a cluster keeps its own setting."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only in local mode.

    On a cluster the folder named by ``spark.checkpoint.dir`` must be a shared
    file system; it is never replaced by a machine-local folder there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    scratch = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run's tables, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def together(*work: Callable) -> list:
    """Results of several pieces of work that need nothing of each other, so that their jobs run at the same time."""
    with ThreadPoolExecutor(len(work)) as pool:
        return [done.result() for done in [pool.submit(w) for w in work]]
