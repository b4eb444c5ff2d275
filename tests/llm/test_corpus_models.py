"""Language-model scores, ranked search and periodic runs against plain versions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lexical_search, lm_scoring
from ledgerline.llm.lexical_search import search_documents
from ledgerline.llm.lm_scoring import score_texts
from ledgerline.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, terms string, train boolean, slice long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _texts():
    """Made-up texts: copies, repeated lines, one word over and over, and odd ones."""
    draw = random.Random(8)
    words = ["la", "Li", "lo", "mé,", "tu", "ri.", "x1", "x1-y", "ß"]
    some = lambda n: " ".join(draw.choices(words, range(9, 0, -1), k=n))
    line = some(9)
    texts = [None, "", " \t\n", "la", "one two", "la " * 300, "\n".join([line] * 5), f"{some(20)} {line} {line} {line} la", some(2000)]
    return dict(enumerate(texts + [some(draw.randrange(1, 60)) for _ in range(40)] + [some(30)] * 3))


def _frame(spark, texts):
    """With columns whose names the operators use inside, a row without an id and a repeated id."""
    rows = [(i, t, "x", False, 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _model(texts, order):
    """Chances from counts of all n-grams, as a function of a word and what comes before it."""
    counts = Counter()
    for t in texts:
        tokens = ["<", *_lower(t).split(), "<"]
        counts.update(tuple(tokens[i - n + 1 : i + 1]) for i in range(1, len(tokens)) for n in range(1, order + 1) if n <= i + 1)
    total, types = (f([c for g, c in counts.items() if len(g) == 1]) for f in (sum, len))

    def chance(word, before):
        if not before:
            return (counts[(word,)] + 1) / (total + types + 1)
        lower, seen = chance(word, before[1:]), counts[before]
        more = lm_scoring.SCALE * seen**lm_scoring.GROWTH
        return (counts[(*before, word)] + more * lower) / (seen + more) if seen else lower

    return chance, total, {g[0] for g in counts if len(g) == 1}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_follow_from_counts(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "SLICE", 500)
    texts = _texts()
    chance, total, known = _model([t for i, t in texts.items() if i % 3], order)
    got = {r["doc_id"]: r for r in score_texts(_frame(spark, texts), F.col("doc_id") % 3 != 0, order).collect()}
    assert set(got) == set(texts)
    for i, t in texts.items():
        tokens = ["<", *_lower(t).split(), "<"]
        spots = range(1, len(tokens))
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(spots), sum(tokens[k] in known for k in spots), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(chance(tokens[k], ())) for k in spots))
        assert r["score"] == pytest.approx(sum(math.log10(chance(tokens[k], tuple(tokens[max(0, k - order + 1) : k]))) for k in spots))


def test_chances_of_all_words_add_up_to_one():
    chance, _, known = _model([t for t in _texts().values()], 3)
    for before in ((), ("la",), ("<", "la"), ("lo", "la")):
        assert sum(chance(w, before) for w in [*known, "never seen"]) == pytest.approx(1)


def test_scoring_without_rows_or_training(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert score_texts(none, F.lit(True)).collect() == []
    (only,) = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(None).cast("boolean")).collect()
    assert (only["train_tokens"], only["n_known"], only["score"]) == (0, 0, 0.0)


def _ranked(items, texts, size):
    terms = {i: Counter(TERM.findall(_lower(t))) for i, t in texts.items()}
    length = {i: c.total() for i, c in terms.items() if c}
    n, total = len(length), sum(length.values())
    out = []
    for item, text in items.items():
        scores = Counter()
        for term in TERM.findall(_lower(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in terms.values()) + 1)))
            for i in length:
                norm = 75 + 25 * length[i] * n // total
                scores[i] += weight * (10**9 * terms[i][term] // (1000 * terms[i][term] + 12 * norm))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:size]
        out += [(item, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [30, 64 << 10])
def test_best_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    texts = _texts()
    items = {0: "X1 la la", 1: None, 2: "...", 3: "nowhere", 4: "tu mé tu", 5: "y", **{k: t for k, t in texts.items() if k > 20}}
    asked = spark.createDataFrame([*((i, t, 1) for i, t in items.items()), (None, "la", 1)], "item_id long, text string, doc_id int")
    got = search_documents(asked, _frame(spark, texts), 5).collect()
    assert sorted(tuple(r) for r in got) == _ranked(items, texts, 5)


def test_search_of_many_documents_leaves_nodes_out(spark, monkeypatch):
    draw = random.Random(2)
    texts = {i: " ".join(draw.choices([f"w{i % 7}{k}" for k in range(30)], k=20)) for i in range(1500)}
    items = {i: texts[i] for i in range(40)}
    monkeypatch.setattr(lexical_search, "CELLS", 100_000)
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    got = search_documents(frame(items, "item_id"), frame(texts, "doc_id"), 3).collect()
    assert sorted(tuple(r) for r in got) == _ranked(items, texts, 3)


def test_search_of_nothing(spark):
    items, none = spark.createDataFrame([(1, "la")], "item_id long, text string"), spark.createDataFrame([], SCHEMA)
    assert search_documents(items, none).collect() == []
    assert search_documents(items.limit(0), _frame(spark, _texts())).collect() == []


def _runs(words, least):
    """All runs, by comparing the words at each distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((a, n, q) for (a, n), q in found.items())


@pytest.mark.parametrize("least", [4, 12])
def test_runs_are_those_of_a_plain_search(spark, least):
    texts = {i: t for i, t in _texts().items() if len(t or "") < 5000}
    draw = random.Random(4)
    texts |= {100 + k: " ".join(draw.choices("ab", k=draw.randrange(80))) for k in range(300)}
    got = {r["doc_id"]: r for r in periodic_runs(_frame(spark, texts), least).collect()}
    assert set(got) == set(texts)
    for i, t in texts.items():
        words = (t or "").split()
        runs = _runs(words, least)
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["runs"]]) == (len(words), runs)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_periodic_text(spark):
    line = " ".join(f"w{k}" for k in range(11))
    got = periodic_runs(spark.createDataFrame([(1, f"{line} " * 20_000), (2, "la " * 200_000)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r["runs"][0]) for r in got] == [(0, 220_000, 11), (0, 200_000, 1)]
    assert [r["collapsed"] for r in got] == [line, "la"]


def test_runs_of_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
