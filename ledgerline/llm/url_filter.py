"""Allow or block URLs by host and path rules.

Each URL is expanded into its host's suffixes, each with the path prefixes that
rules may name.  Expressions and rules meet by the first bytes of their digests,
which keeps the join's key short; the full digests confirm, and of the rules that
fit a URL the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .worktables import WorkTables

#: Hexadecimal digits of a digest that serve as the join key: 32 bits.
PREFIX = 8
#: Rules up to this many are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What stands after the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all hosts below
    it, if the URL's path starts with the rule's.  The longest fitting rule wins;
    of equally long ones the one with the longer host, then ``block``.  Without a
    rule the verdict is ``otherwise``.  A null URL, or one without ``://``, has an
    empty host and path, which no rule fits; rules with a null or empty host are ignored,
    and a null path fits all.
    """
    known = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")).where("rule_host != '' and rule_verdict is not null")
    known = known.withColumn("full", digest(F.col("rule_host"), F.col("rule_path"))).withColumn("short", F.substring("full", 1, PREFIX))
    known = WorkTables(pages.sparkSession, "url-filter").save(known.distinct(), "rules")
    # Only expressions that have the shape of a rule can meet one.
    shape = known.agg(F.count("*"), F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)), F.collect_set(F.length("rule_path"))).first()
    few, labels, lengths = shape[0] <= BROADCAST_ROWS, shape[1], F.array(*(F.lit(n) for n in sorted(shape[2]))).cast("array<int>")

    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.monotonically_increasing_id().alias("row"))
    parts = F.split("host", r"\.")
    count = F.least(F.size(parts), F.lit(labels))
    hosts = F.transform(F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")), lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    tried = F.filter(F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.struct(h.alias("h"), p.alias("p"), digest(h, p).alias("d"))))), lambda e: e["h"] != "")
    tried = urls.select("*", F.explode_outer(tried).alias("e")).withColumn("short", F.substring("e.d", 1, PREFIX))
    met = tried.join(F.broadcast(known) if few else known, "short", "left")
    fits = (F.col("e.d") == F.col("full")) & (F.col("e.h") == F.col("rule_host"))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block")
    rule = F.when(fits, F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max_by(rule, F.when(fits, rank)).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
