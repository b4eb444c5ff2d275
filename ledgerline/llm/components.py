"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .worktables import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``links`` (a, b) to (id, component): the smallest id reachable from each linked id.

    Each pass takes the smallest label among an id's neighbours and then jumps to
    that label's own label, so the number of passes grows with the logarithm of a
    component's width.  Labels stay in tables; only a count of changes is read.
    """
    both = tables.save(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = tables.save(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        best = labels.join(near, labels["id"] == near["a"]).select("id", "component", F.least("component", "near").alias("best"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        step = best.join(jump, best["best"] == jump["via"], "left").select("id", F.col("component").alias("was"), F.least("best", "beyond").alias("component"))
        step = tables.save(step, "labels")
        labels = step.select("id", "component")
        if step.where("was != component").isEmpty():
            return labels
