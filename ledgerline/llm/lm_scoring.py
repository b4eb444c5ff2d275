"""Log-probabilities of texts under a smoothed n-gram model of the whole corpus.

The model is a weighted automaton.  Its states are histories, the last words seen.  An
n-gram that occurs in training is an arc from its history; a word that no arc takes
follows the state's failure arc to the history without its first word.  One walk from
left to right carries the state and adds up the weights.

The model grows with the corpus, so no task holds it whole.  Texts are packed into
slices.  A slice sends the keys of its own n-grams to buckets, which add up the counts
of all slices and answer each one.  A slice then has every arc that its texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .repeats import planes
from .text_arrays import BASE, LOWER_HASH, mix, slices, span_hashes, text_bytes, word_spans
from .worktables import WorkTables, texts_by_id

ORDER = 3
SLICE = 2 << 20
BUCKETS_PER_PARTITION = 4
#: Follows each text; as the first word of a history it marks the start of one.
END = np.uint64(2)
#: A history seen c times counts as if SCALE * c ** GROWTH more words had followed it, dealt by the
#: shorter history: about as many as there are different followers by Heaps' law.
SCALE, GROWTH = 1.0, 0.9
#: Bits of a key that are sent beside its bucket's number.
KEY_BITS = 40
PACKED = "slice long, doc_id array<long>, train array<boolean>, ends array<long>, text binary"
COUNTS = "slice long, bucket int, packed binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as slices of about SLICE bytes, named by their first document."""
    for batch in (part for whole in batches for part in slices(whole, limit=SLICE)):
        data, ends = text_bytes(batch.column("text"))
        ids = batch.column("doc_id")
        lists = [pa.array([x], pa.list_(kind)) for x, kind in ((ids.to_numpy(), pa.int64()), (batch.column("train").to_numpy(zero_copy_only=False), pa.bool_()), (ends, pa.int64()))]
        text = pa.array([zstandard.ZstdCompressor(level=1).compress(data.tobytes())], pa.binary())
        yield pa.RecordBatch.from_arrays([ids.slice(0, 1), *lists, text], names=[c.split()[0] for c in PACKED.split(", ")])


class Tokens:
    """The tokens of a slice in one row, after an END that starts the first text."""

    def __init__(self, text: bytes, ends: np.ndarray, order: int):
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(text) if ends[-1] else b"", np.uint8)
        first, last, rows = word_spans(data, ends)
        self.last = rows[1:] + np.arange(1, len(rows))  # where each text's END is
        words = np.full(self.last[-1] + 1, END)
        inside = np.ones(len(words), bool)
        inside[0] = inside[self.last] = False
        words[inside] = span_hashes(data, first, last, LOWER_HASH)
        # How many tokens a history can have here, back to the END before the text.
        start = np.zeros(len(words), np.int64)
        start[self.last[:-1] + 1] = self.last[:-1]
        self.reach = np.arange(len(words)) - np.maximum.accumulate(start)
        keys = [words]
        for _ in range(1, order):
            keys.append(np.concatenate([words[:1], mix(keys[-1][:-1] * BASE + words[1:])]))
        #: For each length, the key of the n-gram that ends at each token: 63 bits.
        self.keys = [k >> np.uint64(1) for k in keys]

    def ending(self, length: int) -> np.ndarray:
        """Whether an n-gram of this length ends at each token."""
        return self.reach >= length - 1 if length > 1 else np.ones(len(self.reach), bool)

    def distinct(self, length: int, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of this length in order of their keys, and how often each is in training texts."""
        learn = np.append(False, np.repeat(train, np.diff(self.last, prepend=0)))  # the first END belongs to no text
        here = self.ending(length)
        both = np.sort(self.keys[length - 1][here] << np.uint64(1) | learn[here])
        key = both >> np.uint64(1)
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        return key[first], np.add.reduceat((both & np.uint64(1)).astype(np.int64), first)


def _tokens(row: dict, order: int) -> tuple[Tokens, np.ndarray]:
    return Tokens(row["text"], np.array(row["ends"]), order), np.array(row["train"], np.bool_)


def _edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the keys starts; a bucket holds a range of keys."""
    return np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) * _width(buckets))


def _width(buckets: int) -> np.uint64:
    return np.uint64((1 << 63) // buckets + 1)


def _ask(order: int, buckets: int):
    """Send each bucket the keys and counts of a slice's n-grams, all of one length after those of another."""
    width = _width(buckets)
    shift = np.uint64(max(0, int(width).bit_length() - KEY_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            tokens, train = _tokens(row, order)
            grams = [tokens.distinct(n, train) for n in range(1, order + 1)]
            edges = [_edges(keys, buckets) for keys, _ in grams]
            packed = []
            for b in range(buckets):
                mine = [(keys[e[b] : e[b + 1]], count[e[b] : e[b + 1]]) for (keys, count), e in zip(grams, edges, strict=True)]
                sizes = np.array([len(keys) for keys, _ in mine])
                near = [np.diff((keys - np.uint64(b) * width) >> shift, prepend=np.uint64(0)) for keys, _ in mine]
                parts = [planes(sizes), planes(np.concatenate(near)), planes(np.concatenate([c for _, c in mine]))]
                packed.append(zstandard.ZstdCompressor(level=1).compress(b"".join(parts)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(buckets, row["slice"])), pa.array(np.arange(buckets), pa.int32()), pa.array(packed, pa.binary())], names=["slice", "bucket", "packed"])

    return run


def _numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)


def _unplane(data: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(data[: 8 * size].reshape(8, size).T).view("<i8")[:, 0]


def _answer(order: int):
    """Add up a bucket's counts over all slices and give each slice the sums of its own n-grams."""

    def run(table: pa.Table) -> pa.Table:
        asked = []
        for packed in table.column("packed"):
            data = _numbers(packed.as_py())
            sizes = _unplane(data, order)
            total = int(sizes.sum())
            near, count = _unplane(data[8 * order :], total), _unplane(data[8 * (order + total) :], total)
            ends = np.cumsum(sizes)
            asked.append((np.split(near, ends[:-1]), np.split(count, ends[:-1])))
        answers, tokens, types = [[] for _ in asked], 0, 0
        for n in range(order):
            keys = np.concatenate([np.cumsum(near[n]) for near, _ in asked])
            _, which = np.unique(keys, return_inverse=True)
            total = np.bincount(which, weights=np.concatenate([count[n] for _, count in asked])).astype(np.int64)
            if n == 0:
                tokens, types = int(total.sum()), int((total > 0).sum())
            for mine, part in zip(answers, np.split(total[which], np.cumsum([len(near[n]) for near, _ in asked])[:-1]), strict=True):
                mine.append(part)
        packed = [zstandard.ZstdCompressor(level=1).compress(planes(np.concatenate(mine))) for mine in answers]
        once = np.arange(len(packed)) == 0
        return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"), "packed": pa.array(packed, pa.binary()), "tokens": once * tokens, "types": once * types})

    return run


class Automaton:
    """The arcs that the tokens of a slice can take, by where they are taken."""

    def __init__(self, tokens: Tokens, counts: list[np.ndarray], total: int):
        """``counts`` has for each length how often the n-gram that ends at a token is in training; ``total``
        is what a word's count is out of."""
        size, order = len(tokens.reach), len(counts)
        self.reach = tokens.reach
        #: ``arc[k]``: weight of a token's arc from a history of k tokens; ``known[k]``: whether there is one.
        self.arc, self.known = np.zeros((order, size)), np.array([c > 0 for c in counts])
        #: ``fail[k]``: weight of the failure arc of the history of k tokens before a token.
        self.fail = np.zeros((order, size))
        chance = (counts[0] + 1) / total
        self.arc[0] = np.log10(chance)
        for k in range(1, order):
            seen = np.append(0, counts[k - 1][:-1]).astype(float)
            more = SCALE * np.maximum(seen, 1) ** GROWTH
            self.fail[k] = np.where(seen > 0, np.log10(more / (seen + more)), 0)
            chance = np.where((seen > 0) & tokens.ending(k + 1), (counts[k] + more * chance) / (seen + more), chance)
            self.arc[k] = np.log10(chance)

    def walk(self) -> np.ndarray:
        """The log-probability of each token, from left to right.

        A state is told by how many tokens of history it holds.  The text is cut into lanes, which
        take their steps together.  A lane starts so many tokens early that its state is right.
        """
        order, size = self.arc.shape
        early = order - 1
        width = int(size**0.5) + 1
        starts = np.arange(1, size, width)
        score, held = np.zeros(size), np.zeros(len(starts), np.int64)
        for step in range(-early, width):
            live = (starts + step >= 0) & (starts + step < size)
            at, state = (starts + step)[live], np.minimum(held[live], self.reach[(starts + step)[live]])
            weight = np.zeros(len(at))
            for k in range(order - 1, 0, -1):
                stuck = (state == k) & ~self.known[k, at]
                weight[stuck] += self.fail[k, at[stuck]]
                state[stuck] -= 1
            weight += self.arc[state, at]
            if step >= 0:
                score[at] = weight
            held[live] = np.minimum(state + self.known[state, at], order - 1)
        return score


def _score(order: int, total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            tokens, train = _tokens(row, order)
            grams = [tokens.distinct(n, train)[0] for n in range(1, order + 1)]
            edges = np.diff([_edges(keys, len(row["answers"])) for keys in grams])
            sums: list[list[np.ndarray]] = [[] for _ in grams]
            for b, answer in enumerate(sorted(row["answers"], key=lambda a: a["bucket"])):
                every = _unplane(_numbers(answer["packed"]), int(edges[:, b].sum()))
                for mine, part in zip(sums, np.split(every, np.cumsum(edges[:-1, b])), strict=True):
                    mine.append(part)
            counts = []
            for n, keys in enumerate(grams):
                here = tokens.ending(n + 1)
                counts.append(np.zeros(len(here), np.int64))
                counts[n][here] = np.concatenate(sums[n])[np.searchsorted(keys, tokens.keys[n][here])]
            machine = Automaton(tokens, counts, total)
            first = np.append(0, tokens.last[:-1]) + 1
            add = lambda x: np.add.reduceat(x, first)
            columns = (np.array(row["doc_id"]), np.diff(tokens.last, prepend=0), add((counts[0] > 0).astype(np.int64)), add(machine.arc[0]), add(machine.walk()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in SCORES.split(", ")])

    return run


def score_texts(documents: DataFrame, train: Column, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words, A-Z in lower case, and an end; null and empty texts have just the end.
    The model learns from documents for which ``train``, a condition on ``doc_id``, is true.
    ``score`` is the log10 probability of the text, ``base_score`` the one that single words
    give with one added to each count.  ``n_known`` counts tokens that occur in training and
    ``train_tokens`` those learned from.  Rows without an id are left out and a repeated id
    counts once, with its smallest text.
    """
    tables = WorkTables(documents.sparkSession, "lm-scoring")
    texts = texts_by_id(documents, id_col, text_col).withColumn("train", F.coalesce(train, F.lit(False)))
    buckets = BUCKETS_PER_PARTITION * max(1, texts.rdd.getNumPartitions())
    packed = tables.save(texts.mapInArrow(_pack, PACKED), "slices")
    asked = packed.mapInArrow(_ask(order, buckets), COUNTS)
    answers = tables.save(asked.groupBy("bucket").applyInArrow(_answer(order), f"{COUNTS}, tokens long, types long"), "counts")
    learned = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("types"), F.lit(0)).alias("types")).first()
    by_slice = answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "packed")).alias("answers"))
    scores = packed.join(by_slice, "slice").mapInArrow(_score(order, learned["tokens"] + learned["types"] + 1), SCORES)
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(learned["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of all ids, which the model does not learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def language_model_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log-probability under a model of six sevenths of them."""
    scores = score_texts(read_table(spark, source_dir, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
