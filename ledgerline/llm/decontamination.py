"""Benchmark passages in documents, found with DataFrame functions only.

A document's windows have as many words as a benchmark item, and start at every word.
Each gets a SimHash fingerprint of its weighted shingles.  Fingerprints within ``RADIUS``
bits of an item's agree in one of ``BLOCKS`` blocks up to ``RADIUS // BLOCKS`` bits, so
equal blocks, with that many bits changed on the item's side, bring all of them together.
The exact similarity of the weighted shingles then decides, over all windows of the document.

A window similar to an item has at least ``SIMILARITY`` of its shingles.  So only windows
with so many shingles of items of their length get a fingerprint; no other can be similar.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .worktables import WorkTables, texts_by_id

SHINGLE, SIMILARITY = 5, 0.8
#: At similarity 0.8, fingerprints differ in 9.5 bits on average, and in more than RADIUS about 5 times in a million.
BITS, BLOCKS, RADIUS = 64, 8, 23
#: Benchmark shingles up to this many are sent to every executor (some 30 MB); more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_at(words: str, places: Column, width: int) -> Column:
    """(place, shingle hash) for each place, counted from 0."""
    one = lambda i: F.struct(i.alias("place"), F.xxhash64(*(F.get(F.col(words), i + k) for k in range(width))).alias("shingle"))
    return F.transform(places, one)


def all_shingles(words: str, widths: tuple[int, ...] = (SHINGLE,)) -> Column:
    """The shingles of each width at every place."""
    some = lambda width: F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.concat(*(shingles_at(words, some(width), width) for width in widths))


def whole_shingles(words: str) -> Column:
    """All shingles of a passage; one with fewer than SHINGLE words has one shingle, all of it."""
    short = lambda width: F.when(F.size(words) == width, shingles_at(words, F.array(F.lit(0)), width))
    return F.coalesce(*(short(k) for k in range(1, SHINGLE)), all_shingles(words))


def weighted(passages: DataFrame, key: list[str]) -> DataFrame:
    """(key, shingle, weight): how often a passage has each shingle."""
    return passages.select(*key, F.explode(whole_shingles("words")).alias("s")).groupBy(*key, F.col("s.shingle").alias("shingle")).agg(F.count("*").alias("weight"))


def fingerprints(shingles: DataFrame, key: list[str]) -> DataFrame:
    """(key, fingerprint): bit b is set if the weight of shingles with that bit is over half."""
    signed = lambda b: F.sum(F.when(F.shiftright("shingle", b).bitwiseAND(F.lit(1)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"bit_{b}")
    sums = shingles.groupBy(*key).agg(*(signed(b) for b in range(BITS)))
    bits = (F.when(F.col(f"bit_{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(BITS))
    return sums.select(*key, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def blocks(changes: int) -> Column:
    """(block, value) for each block of the fingerprint, also with up to so many of its bits changed."""
    width = BITS // BLOCKS
    flips = [sum(1 << k for k in bits) for n in range(changes + 1) for bits in combinations(range(width), n)]
    value = lambda b: F.shiftrightunsigned("fingerprint", b * width).bitwiseAND(F.lit((1 << width) - 1))
    one = lambda b: F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(b).alias("block"), value(b).bitwiseXOR(flip).alias("value")))
    return F.flatten(F.array(*(one(b) for b in range(BLOCKS))))


def covered(ranges: DataFrame, key: list[str]) -> DataFrame:
    """(key, first_word, common): how many ranges ``r`` of window starts hold a start, where that number changes."""
    ends = F.array(F.struct(F.col("r.first").alias("first_word"), F.lit(1).alias("change")), F.struct((F.col("r.last") + 1).alias("first_word"), F.lit(-1).alias("change")))
    changes = ranges.where("r.first <= r.last").select(*key, F.explode(ends).alias("e")).groupBy(*key, "e.first_word").agg(F.sum("e.change").alias("change"))
    return changes.withColumn("common", F.sum("change").over(Window.partitionBy(*key).orderBy("first_word")))


def promising_windows(hits: DataFrame) -> DataFrame:
    """(doc_id, n_words, first_word) of windows with enough shingles of items of their length; ``hits`` has the place of each."""
    key = ["doc_id", "n_words", "length"]
    there, last = F.col("n_words") - F.least("n_words", F.lit(SHINGLE)) + 1, F.greatest(F.lit(0), F.col("length") - F.col("n_words"))
    holds = F.struct(F.greatest(F.lit(0), F.col("place") - there + 1).alias("first"), F.least("place", last).alias("last"))
    common = covered(hits.select(*key, holds.alias("r")), key)
    until = F.lead("first_word").over(Window.partitionBy(*key).orderBy("first_word"))
    enough = common.withColumn("until", until).where(F.col("common") >= SIMILARITY * there)
    return enough.select("doc_id", "n_words", F.explode(F.sequence("first_word", F.col("until") - 1)).alias("first_word"))


def best_windows(places: DataFrame) -> DataFrame:
    """The most similar window per document and item, from the sorted ``places`` of each shingle they share.

    A place counts for the windows that hold it, unless they hold as many earlier
    places of the same shingle as the item has.
    """
    pair = ["doc_id", "item", "n_words", "length"]
    width = F.least("n_words", F.lit(SHINGLE))
    there, last = F.col("n_words") - width + 1, F.greatest(F.lit(0), F.col("length") - F.col("n_words"))
    starts = lambda place, i: F.struct(
        F.greatest(F.lit(0), place - there + 1, F.get("places", i - F.col("weight").cast("int")) + 1).alias("first"), F.least(place, last).alias("last"),
    )
    common = covered(places.select(*pair, F.explode(F.transform("places", starts)).alias("r")), pair)
    here = F.least(there, F.col("length") - width + 1)
    similar = common.withColumn("similarity", F.col("common") / (here + there - F.col("common"))).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return similar.groupBy("doc_id", "item").agg(best).select("doc_id", "item", "best.*")


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word, n_words, similarity.

    Of several windows the most similar counts, then the first.  Documents without
    such a passage have no row, nor have null and empty texts; items without words
    are found nowhere.  Every item counts, also those that share an id or have none:
    an item is an id, or null, with its words.  Documents without an id are left out
    and a repeated one counts once, with its smallest text.
    """
    tables = WorkTables(documents.sparkSession, "decontamination")
    named = benchmark.select(benchmark[item_col].cast("long").alias("item_id"), words(benchmark[item_text_col].cast("string")).alias("words")).where(F.size("words") > 0)
    named = tables.save(named.distinct(), "named-items")
    # Saved, so that each passage keeps its number.
    items = tables.save(named.select("words").distinct().select(F.monotonically_increasing_id().alias("item"), "words", F.size("words").alias("n_words")), "items")
    widths = tuple(sorted(items.agg(F.collect_set(F.least("n_words", F.lit(SHINGLE)))).first()[0])) or (SHINGLE,)
    shingles = tables.save(weighted(items, ["item", "n_words"]), "item-shingles")
    small = F.broadcast if shingles.count() <= BROADCAST_ROWS else lambda df: df

    texts = texts_by_id(documents, id_col, text_col).select("doc_id", words(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    places = texts.select("doc_id", "length", F.explode(all_shingles("words", widths)).alias("s")).select("doc_id", "length", "s.*")
    hits = tables.save(places.join(small(shingles.select("shingle").distinct()), "shingle"), "hits")

    sized = hits.join(small(shingles.select("shingle", "n_words").distinct()), "shingle")
    starts = promising_windows(sized).groupBy("doc_id").agg(F.collect_list(F.struct("n_words", "first_word")).alias("starts"))
    window = ["doc_id", "n_words", "first_word"]
    laid = texts.join(tables.save(starts, "starts"), "doc_id").select("doc_id", F.col("words").alias("all"), F.explode("starts").alias("w"))
    own = laid.select("doc_id", "w.*", F.slice("all", F.col("w.first_word") + 1, F.col("w.n_words")).alias("words"))
    theirs = fingerprints(shingles, ["item", "n_words"]).select("item", "n_words", F.col("fingerprint").alias("other"), F.explode(blocks(RADIUS // BLOCKS)).alias("b"))
    near = fingerprints(weighted(own, window), window).select("doc_id", "n_words", "fingerprint").distinct().select("*", F.explode(blocks(0)).alias("b")).join(theirs, ["n_words", "b"])
    pairs = tables.save(near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS).select("doc_id", "item").distinct(), "pairs")

    shared = pairs.join(small(shingles), "item").join(hits, ["doc_id", "shingle"])
    found = best_windows(shared.groupBy("doc_id", "item", "n_words", "length", "shingle", "weight").agg(F.sort_array(F.collect_list("place")).alias("places")))
    return found.join(items.join(named, "words").select("item", "item_id"), "item").select("doc_id", "item_id", "first_word", "n_words", "similarity")


def decontamination_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the place of each."""
    return benchmark_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
