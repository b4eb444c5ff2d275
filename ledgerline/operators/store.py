"""A folder of versioned Parquet tables with an atomic commit log.

Parquet cannot be updated in place and a table cannot be overwritten while it
is being read, so every write lands in a new folder.  A commit is one small
JSON file naming the current folders of each table together with the load
cursors; it is written under a temporary name and renamed, so a job stopped at
any point leaves either the old state or the new one.  Data is always written
before the commit that publishes it, which makes a rerun after a stop
harmless.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir, together


#: A table appended to in so many folders is written anew as one.
MOST_FOLDERS = 64


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._state = self._load_state()

    # -- commit log -------------------------------------------------------
    def _state_dir(self):
        return self._Path(f"{self.root}/_commits")

    def _load_state(self) -> dict[str, Any]:
        d = self._state_dir()
        if not self._fs.exists(d):
            return {"seq": 0, "tables": {}, "cursors": {}}
        best = None
        for status in self._fs.listStatus(d):
            name = status.getPath().getName()
            if name.startswith("commit-") and name.endswith(".json"):
                seq = int(name[len("commit-"):-len(".json")])
                if best is None or seq > best[0]:
                    best = (seq, status.getPath())
        if best is None:
            return {"seq": 0, "tables": {}, "cursors": {}}
        stream = self._fs.open(best[1])
        try:
            raw = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(raw)

    def commit(self, tables: dict[str, str | list[str]] | None = None, cursors: dict[str, Any] | None = None) -> None:
        """Publish new table folders and cursors in one atomic step."""
        state = {
            "seq": self._state["seq"] + 1,
            "tables": {**self._state["tables"], **(tables or {})},
            "cursors": {**self._state["cursors"], **(cursors or {})},
        }
        d = self._state_dir()
        self._fs.mkdirs(d)
        tmp = self._Path(f"{self.root}/_commits/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(state, default=str).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.root}/_commits/commit-{state['seq']:012d}.json")
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish commit {state['seq']} in {self.root}")
        self._state = state

    # -- tables -------------------------------------------------------------
    def has(self, name: str) -> bool:
        return name in self._state["tables"]

    def read(self, name: str) -> DataFrame | None:
        folders = self.folders(name)
        return self.spark.read.parquet(*folders) if folders else None

    def folders(self, name: str) -> list[str]:
        """The folders that hold a table; none if nobody wrote it yet."""
        current = self._state["tables"].get(name, [])
        return [current] if isinstance(current, str) else current

    def stage(self, name: str, df: DataFrame, *by: str) -> str:
        """Write ``df`` to a new folder for ``name``; it is not visible until
        committed.  Rows that differ in the columns ``by`` lie in folders of their own."""
        path = f"{self.root}/{name}/v-{self._state['seq'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return path

    def stage_more(self, name: str, df: DataFrame) -> list[str]:
        """Write the rows of ``df`` beside those that ``name`` has; like
        ``stage``, the result is visible once committed.  What is written
        follows the size of ``df``, not of the table."""
        current = self.folders(name)
        if len(current) >= MOST_FOLDERS:
            return [self.stage(name, self.read(name).unionByName(df))]
        return [*current, self.stage(name, df)]

    def publish(self, path: str, df: DataFrame) -> None:
        """Write ``df`` to a folder that others watch, where it appears as a whole; if it is there already, do nothing."""
        target = self._Path(path)
        if not self._fs.exists(target):
            staged = self._Path(self.stage("publishing", df))
            self._fs.mkdirs(target.getParent())
            if not self._fs.rename(staged, target):
                raise RuntimeError(f"could not publish {path}")

    def write(self, name: str, df: DataFrame, cursors: dict[str, Any] | None = None) -> DataFrame:
        """Write a new version of ``name`` and commit it with ``cursors``."""
        path = self.stage(name, df)
        self.commit({name: path}, cursors)
        return self.read(name)

    # -- cursors ------------------------------------------------------------
    def cursor(self, name: str, default: Any = None) -> Any:
        return self._state["cursors"].get(name, default)

    @property
    def cursors(self) -> dict[str, Any]:
        return dict(self._state["cursors"])


def write_tables(spark: SparkSession, name: str, rows: DataFrame, **beside: DataFrame) -> DataFrame:
    """Write the table ``name`` in a new store, and beside it tables such as those of rejected
    rows, all in one commit.  Returns the first table."""
    store = TableStore(spark, new_run_dir(spark, name.replace("_", "-")))
    tables = {name: rows, **beside}
    folders = together(*(lambda t=t, df=df: store.stage(t, df) for t, df in tables.items()))
    store.commit(dict(zip(tables, folders, strict=True)))
    return store.read(name)
