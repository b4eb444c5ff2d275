"""Keyed tables kept as appended changes.

A load appends what it adds, changes or removes, each row with the number of the load, and
the newest row of a key counts.  So a load writes as much as it changes, however large the
table is, and what each load did can be read from the table.  Looking up some keys sends
those keys to the table, not the table to them.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .latest import pick_per_key
from .store import TableStore

ADDED, CHANGED, REMOVED, KEPT = "added", "changed", "removed", "kept"


def newest(log: DataFrame, keys: list[str], of: DataFrame | None = None) -> DataFrame:
    """The rows that a log's table has: all, or those of some keys."""
    rows = log if of is None else log.join(of.select(*keys).distinct(), keys, "left_semi")
    return pick_per_key(rows, keys, ["load"]).where(F.col("change") != REMOVED).drop("load", "change")


class Load:
    """One load into a table store.

    It sees its own writes at once.  Others see them after ``commit``, all together and with
    the cursors, so a load that stops half-way has done nothing.
    """

    def __init__(self, store: TableStore, number: int):
        self.store, self.number = store, number
        self._staged: dict[str, str | list[str]] = {}

    def read(self, name: str, schema: str) -> DataFrame:
        """A table's rows, with none if nobody wrote it yet."""
        spark, folders = self.store.spark, self._staged.get(name) or self.store.folders(name)
        if not folders:
            # The limit tells the optimizer that there are no rows, and it leaves out the joins with them.
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*([folders] if isinstance(folders, str) else folders))

    def append(self, name: str, rows: DataFrame) -> None:
        self._staged[name] = self.store.stage_more(name, rows)

    def replace(self, name: str, rows: DataFrame) -> None:
        self._staged[name] = self.store.stage(name, rows)

    def keep(self, name: str, rows: DataFrame, *by: str) -> DataFrame:
        """Rows that are read several times, written once; each reader takes only the columns that it
        needs and, where it filters on the columns ``by``, only the rows."""
        return self.store.spark.read.schema(rows.schema).parquet(self.store.stage(f"work/{name}", rows, *by))

    def log(self, name: str, schema: str) -> DataFrame:
        return self.read(name, f"{schema}, change string, load int")

    def mine(self, name: str, schema: str) -> DataFrame:
        """What this load has done to a table."""
        return self.log(name, schema).where(F.col("load") == self.number)

    def record(self, name: str, schema: str, keys: list[str], rows: DataFrame, scope: DataFrame | None = None, old: DataFrame | None = None) -> None:
        """Append how ``rows`` differ from the table.

        ``scope`` names keys, or part of a key, for which ``rows`` is all there is: what the
        table has beyond them is removed.  A caller that has read the table's rows of these keys
        already gives them as ``old`` instead.  Without either nothing is removed.
        """
        values = [c for c in rows.columns if c not in keys]
        how = "left" if scope is None and old is None else "full"
        if old is None:
            log = self.log(name, schema)
            if scope is not None and set(scope.columns) != set(keys):
                scope = log.join(scope.distinct(), scope.columns, "left_semi")
            old = newest(log, keys, rows if scope is None else rows.select(*keys).union(scope.select(*keys)))
        both = rows.select(*keys, F.struct(*values).alias("_new")).join(old.select(*keys, F.struct(*values).alias("_old")), keys, how)
        change = F.when(F.col("_old").isNull(), ADDED).when(F.col("_new").isNull(), REMOVED).when(~F.col("_new").eqNullSafe(F.col("_old")), CHANGED)
        kept = F.coalesce("_new", "_old")
        changed = both.withColumn("change", change).where("change is not null")
        self.append(name, changed.select(*keys, *(kept[c].alias(c) for c in values), "change", F.lit(self.number).alias("load")))

    def commit(self, cursors: dict[str, Any]) -> None:
        self.store.commit(self._staged, cursors)
