"""Language of documents by a linear-chain conditional random field over words.

A word is a run of letters.  Its features are the character n-grams around each
of its bytes, its first and last three bytes, and its entry in a lexicon of known
words; learned transitions between the labels of neighbouring words let a word
that says little follow its context.  The forward-backward algorithm gives each
word's label probabilities, also in texts that switch between languages, and a
document takes the language with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_arrays import BYTE_HASH, mix, slices, span_hashes, text_bytes
from .worktables import texts_by_id

#: Training reads at most so many labelled documents a language, and from each one stretch of so many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 400, 1000
#: Rows of the weight table that n-grams and affixes are hashed to.
BUCKETS = 1 << 16
#: Bytes of text in one forward-backward pass: many texts share each of its steps.
PASS_BYTES = 16 << 20
EPOCHS, BATCH, RATE = 6, 64, 0.2
UNKNOWN = "und"

#: ASCII letters in lower case; bytes of other scripts as they are; all else 0.
LETTER = np.zeros(256, np.uint64)
LETTER[97:123] = np.arange(97, 123)
LETTER[65:91] = np.arange(97, 123)
LETTER[128:] = np.arange(128, 256)
FOLDED_HASH = BYTE_HASH[LETTER.astype(np.int64)]


@dataclass
class Words:
    """Features of the words of some texts: hashed ones for each byte of a word and for each word."""

    rows: np.ndarray  # offsets of each text's words
    hashes: np.ndarray
    first: np.ndarray  # each word's first place in by_byte
    by_byte: np.ndarray
    by_word: np.ndarray


def words_of(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    letters = LETTER[data]
    inside = letters > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(data) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    near = lambda k, ok: np.where(ok, np.roll(letters, -k), np.uint64(0)) if len(data) else letters
    three = near(-1, before) << np.uint64(16) | letters << np.uint64(8) | near(1, after)
    after_2 = after & np.concatenate((after[1:], [False])) if len(data) else after
    four = three << np.uint64(8) | near(2, after_2) | np.uint64(1 << 40)
    bucket = lambda x: (mix(x) % np.uint64(BUCKETS)).astype(np.int32)
    hashed = lambda a, b, seed: bucket(span_hashes(data, a, b, FOLDED_HASH) + np.uint64(seed))
    return Words(
        np.searchsorted(starts, offsets), span_hashes(data, starts, ends, FOLDED_HASH), np.cumsum(ends - starts) - (ends - starts),
        np.stack([bucket(three[inside]), bucket(four[inside])], axis=1), np.stack([hashed(starts, np.minimum(starts + 3, ends), 1), hashed(np.maximum(ends - 3, starts), ends, 2)], axis=1),
    )


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # BUCKETS x labels
    lexicon: np.ndarray  # hashes of known words, in order
    known: np.ndarray  # a row for each, and one of zeros for all other words
    moves: np.ndarray  # labels x labels: log weight of a label after another

    def entry(self, hashes: np.ndarray) -> np.ndarray:
        """The row of ``known`` for each word."""
        at = np.minimum(np.searchsorted(self.lexicon, hashes), max(0, len(self.lexicon) - 1))
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon)) if len(self.lexicon) else np.zeros(len(hashes), np.int64)

    def scores(self, words: Words) -> np.ndarray:
        """Words x labels: what each word's own features say, as weights of at most 1."""
        if not len(words.hashes):
            return np.zeros((0, len(self.labels)), np.float32)
        at = self.weights[words.by_byte[:, 0]]
        at += self.weights[words.by_byte[:, 1]]
        out = np.add.reduceat(at, words.first, axis=0) + self.weights[words.by_word].sum(axis=1) + self.known[self.entry(words.hashes)]
        return np.exp(out - out.max(axis=1, keepdims=True))


def marginals(own: np.ndarray, rows: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over all texts at once: each word's label probabilities.

    Step t handles word t of every text that has one; texts go from long to short,
    so those are always the first.
    """
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = rows[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(steps), side="left")
    step = np.exp(moves - moves.max()).astype(own.dtype)
    out = np.empty_like(own)
    for t in range(steps):
        at = starts[: live[t]] + t
        now = own[at] * (last[: live[t]] @ step) if t else own[at]
        last = now / now.sum(axis=1, keepdims=True)
        out[at] = last
    later = np.ones((len(sizes), own.shape[1]), own.dtype)
    for t in range(steps - 1, -1, -1):
        at = starts[: live[t]] + t
        if t + 1 < steps:
            n = live[t + 1]
            back = (own[at[:n] + 1] * later[:n]) @ step.T
            later[:n] = back / back.sum(axis=1, keepdims=True)
        both = out[at] * later[: live[t]]
        out[at] = both / both.sum(axis=1, keepdims=True)
    return out


def train(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit the field on a bounded sample.

    Training sequences splice stretches of different texts together, so that the
    transitions are learned from text that does switch languages.
    """
    labels = sorted(set(languages))
    words = words_of(pa.array(texts, pa.string()))
    seen, times = np.unique(words.hashes, return_counts=True)
    lexicon, k = seen[times > 1], len(labels)
    model = LanguageModel(labels, np.zeros((BUCKETS, k), np.float32), lexicon, np.zeros((len(lexicon) + 1, k), np.float32), np.zeros((k, k), np.float32))
    truth = np.repeat([labels.index(x) for x in languages], np.diff(words.rows))
    entry, random = model.entry(words.hashes), np.random.default_rng(seed)
    spans = np.append(words.first, len(words.by_byte))
    stretches = [(a, min(a + 15, end)) for start, end in zip(words.rows[:-1], words.rows[1:], strict=True) for a in range(start, end, 15)]
    squares = [np.full(x.shape, 1e-2, np.float32) for x in (model.weights, model.known, model.moves)]
    for _ in range(EPOCHS):
        random.shuffle(stretches)
        for i in range(0, len(stretches), 4 * BATCH):
            group = stretches[i : i + 4 * BATCH]
            at = np.concatenate([np.arange(a, b) for a, b in group])
            rows = np.cumsum([0, *(sum(b - a for a, b in group[j : j + 4]) for j in range(0, len(group), 4))])
            bytes_at = np.concatenate([np.arange(spans[a], spans[b]) for a, b in group])
            sizes = spans[at + 1] - spans[at]
            batch = Words(rows, words.hashes[at], np.cumsum(sizes) - sizes, words.by_byte[bytes_at], words.by_word[at])
            own = model.scores(batch).astype(np.float64) + 1e-12
            found, gold = marginals(own, rows, model.moves), truth[at]
            off = found.copy()
            off[np.arange(len(at)), gold] -= 1
            each = np.repeat(np.arange(len(at)), sizes)
            into = np.concatenate([batch.by_byte.T.ravel(), batch.by_word.T.ravel()])
            source = np.concatenate([each, each, np.arange(len(at)), np.arange(len(at))])
            gather = lambda where, what, n: np.stack([np.bincount(where, off[what, c], n) for c in range(k)], axis=1)
            known = gather(entry[at], np.arange(len(at)), len(lexicon) + 1)
            known[-1] = 0
            inner = np.setdiff1d(np.arange(1, len(at)), rows)
            pair = found[inner - 1][:, :, None] * np.exp(model.moves) * own[inner][:, None, :]
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            moved = pair.sum(axis=0)
            np.subtract.at(moved, (gold[inner - 1], gold[inner]), 1)
            for x, g, s in zip((model.weights, model.known, model.moves), (gather(into, source, BUCKETS), known, moved), squares, strict=True):
                s += g * g
                x -= (RATE * g / np.sqrt(s)).astype(np.float32)
    return model


def labelled_sample(documents: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages of at most SAMPLE_ROWS documents a language, SAMPLE_BYTES of each from a place that differs by document."""
    labelled = documents.where("doc_id is not null and text is not null and lang is not null")
    languages = [r[0] for r in labelled.select("lang").distinct().collect()]
    chosen = None
    for language in languages:
        some = labelled.where(F.col("lang") == language).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        return [], []
    place = F.greatest(F.lit(0), F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - SAMPLE_BYTES))).cast("int") + 1
    rows = labelled.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "lang", F.substring("text", place, F.lit(SAMPLE_BYTES)).alias("text"))
    got = sorted(rows.collect())
    return [r["text"] for r in got], [r["lang"] for r in got]


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=PASS_BYTES)):
            # Features take many times the room of the text, so their scores are made in small slices.
            own, sizes = [np.zeros((0, len(model.labels)), np.float32)], []
            for part in slices(batch):
                words = words_of(part.column("text"))
                own.append(model.scores(words) + np.float32(1e-12))
                sizes.append(np.diff(words.rows))
            size = np.concatenate(sizes)
            rows = np.concatenate(([0], np.cumsum(size)))
            share = np.zeros((batch.num_rows, len(model.labels)))
            if rows[-1]:
                found, full = marginals(np.concatenate(own), rows, model.moves), np.flatnonzero(size)
                share[full] = np.add.reduceat(found, rows[:-1][full], axis=0, dtype=np.float64) / size[full, None]
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False) & (size > 0)
            best = pa.array(model.labels, pa.string()).take(pa.array(share.argmax(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(pa.array(lettered), best, UNKNOWN), pa.array(np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def predict_language(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: doc_id, lang_pred, score (the share of words in that language).

    ``training`` has doc_id, text and lang.  Null texts and texts without letters
    get ``und`` and 0, as do all if nothing is labelled.  Rows without an id are left out and a
    repeated id counts once, with its smallest text.
    """
    texts = texts_by_id(documents, id_col, text_col)
    sample, languages = labelled_sample(training)
    if not sample:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(_predict(train(sample, languages)), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all ids, which training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def language_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    return predict_language(documents, documents.where(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
