"""Duplicate search against plain versions that compare everything."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import near_dedup, repeats, suffix_dedup
from ledgerline.llm.decontamination import benchmark_passages
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, part string, id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Made-up texts: copies, near copies, shared passages, one word over and over, and odd ones."""
    draw = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mé", "Tu", "ri") for b in ("na", "so", "vi", "ß", "po")]
    some = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base, passage = some(120), some(30)
    texts = [base, base, base.replace(" ", "  \n"), base + " " + some(3), some(4) + " " + base, None, None, "", " \t", "one", "one", "a b", "la " * 70, some(6000)]
    texts += [f"{some(20)} {passage} {some(draw.randrange(40))}" for _ in range(12)] + [some(50) for _ in range(10)]
    return dict(enumerate(texts))


def _frame(spark, texts):
    """With columns whose names the operators use inside, a row without an id and a repeated id."""
    rows = [(i, t, "x", 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None)], SCHEMA).repartition(3)


def test_exact(spark):
    texts, groups = _texts(), {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(_frame(spark, texts)).collect()} == want


@pytest.mark.parametrize("percent", [80, 85])
def test_near(spark, percent):
    sets = {}
    for i, t in _texts().items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a & b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(_frame(spark, _texts()), percent).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_estimate_from_sketches():
    """Against the definition, for sets below and above the size of a sketch, equal ones and strangers."""
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 400, np.uint64)
    sets = [np.unique(np.concatenate([base[:n], draw.integers(0, 2**63, extra, np.uint64)])) for n in (1, 5, 60, 64, 400) for extra in (0, 1, 20, 100)]
    want = np.zeros((len(sets), len(sets)), bool)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            small = set(np.union1d(a[: near_dedup.SKETCH], b[: near_dedup.SKETCH])[: near_dedup.SKETCH].tolist())
            common = small & set(a[: near_dedup.SKETCH].tolist()) & set(b[: near_dedup.SKETCH].tolist())
            want[i, j] = common and len(common) >= 0.6 * len(small)
    assert 0 < want.sum() < want.size
    assert (near_dedup.estimated(sets, sets, 0.6) == want).all()


def test_near_copies_that_miss_each_other(spark, monkeypatch):
    """Many variants around the threshold meet in every list; small blocks make them meet across blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(300)]
    texts = {}
    for i in range(90):
        words = list(base)
        for k in draw.sample(range(300), draw.choice([1, 4, 6, 8])):
            words[k] = f"x{i}-{k}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(296)} for i, t in texts.items()}
    least = {i: i for i in sets}
    for _ in range(8):
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 85).collect()}
    assert len(set(least.values())) > 20 and got == least


@pytest.fixture(params=[(32, 2000), (1, 2000), (32, 1), (0, 0)])
def crowding(request, monkeypatch):
    """Results must not depend on which windows are compared as strings and which are counted one by one."""
    monkeypatch.setattr(repeats, "CROWDED_SLICE", request.param[0])
    monkeypatch.setattr(repeats, "CROWDED_BUCKET", request.param[1])


def test_passages_of_words(spark, crowding):
    texts, seen = {i: WORD.findall(t or "") for i, t in _texts().items()}, {}
    for i, w in texts.items():
        for k in range(len(w) - 11):
            seen.setdefault(tuple(w[k : k + 12]), []).append((i, k))
    gone = {(i, k + n) for places in seen.values() if len(places) > 1 for i, k in places for n in range(12)}
    want = {i: (len(w), " ".join(x for k, x in enumerate(w) if (i, k) not in gone)) for i, w in texts.items()}
    assert {r["doc_id"]: (r["n_words"], r["kept_text"]) for r in remove_repeated_passages(_frame(spark, _texts()), 12).collect()} == want


def test_strings_of_bytes(spark, crowding):
    seen, want = {}, {}
    for i, t in sorted(_texts().items()):
        data = (t or "").encode()
        gone = {k + n for k in range(len(data) - 49) if seen.setdefault(data[k : k + 50], i) < i for n in range(50)}
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    got = remove_repeated_bytes(_frame(spark, _texts())).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_benchmark(spark):
    texts = _texts()
    # Two made-up items out of the documents, in other letters and punctuation, one short, one blank, one found nowhere.
    items = {1: texts[0].replace("k", "K").replace(" ", ", ")[:400], 2: texts[30], 3: "one", 4: " ", 5: "nowhere to be found at all in these texts"}
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_passages(_frame(spark, texts), frame).collect()}
    assert got == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 1), (30, 2), (9, 3), (10, 3)}


def test_benchmark_items_that_share_an_id_or_have_none(spark):
    # Made-up items as of several benchmarks that each count from 0, one row twice and one text under two ids.
    rows = [(0, "a b c d e f"), (0, "g h i j k l"), (0, "g h i j k l"), (1, "A b, c d e f"), (None, "m n o p q r")]
    texts = spark.createDataFrame([(1, "x a b c d e f"), (2, "g h i j k l x"), (3, "m n o p q r")], "doc_id long, text string")
    got = benchmark_passages(texts, spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert Counter((r["doc_id"], r["item_id"], r["first_word"]) for r in got) == Counter([(1, 0, 1), (1, 1, 1), (2, 0, 0), (3, None, 0)])


def test_edited_benchmark_passages(spark):
    """Every window of every document counts: passages with words changed, added or repeated, or with halves swapped."""
    draw = random.Random(11)
    some = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    # Made-up items, some with one word over and over, and documents around the threshold of similarity.
    items = {i: some(draw.randrange(9, 60)) + ["la"] * draw.choice([0, 0, 12]) for i in range(40)} | {40: some(3)}
    texts = {}
    for i in range(205):
        w = list(items[i % 41])
        edit, k = i // 41 % 5, draw.randrange(len(w))
        w = [w[:k] + some(1) + w[k + 1 :], w[:k] + some(2) + w[k:], w[k:] + w[:k], w[: len(w) - len(w) // 9], w + ["la"] * 9][edit]
        texts[i] = some(draw.choice([0, 30])) + w + some(draw.choice([0, 30]))

    def bag(w):
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4)))

    want = {}
    for d, w in texts.items():
        for i, item in items.items():
            if set(w) & set(item):
                there, n = bag(item), len(item)
                windows = [(k, bag(w[k : k + n])) for k in range(max(1, len(w) - n + 1))]
                similarity, first = max(((here & there).total() / (here | there).total(), -k) for k, here in windows)
                if similarity >= 0.8:
                    want[d, i] = (-first, n, similarity)
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_words"], r["similarity"]) for r in benchmark_passages(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert len(want) > 80 and got == want


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_keep_their_size(spark, monkeypatch):
    """Much text in one partition is still dealt to many buckets, as a task holds one in memory."""
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1000)
    texts = spark.createDataFrame([(i, "é" * 500) for i in range(50)] + [(50, None)], "doc_id long, text string").coalesce(1)
    assert repeats.bucket_count(texts) == 50


def test_strings_are_sorted_in_little_memory():
    """However many strings a bucket has, they are sorted in small blocks."""
    draw, number = np.random.default_rng(5), np.arange(20000)
    texts = [t.tobytes() for t in draw.integers(97, 123, (len(number), 70), np.uint8)]
    found = repeats.Stretches(number, number * 0, number * 0 + 21, number.astype(np.uint64), number.astype(np.uint64), number < 0, texts)
    judge = suffix_dedup._judge(50)
    tracemalloc.start()
    assert sum(batch.num_rows for batch in judge(found)) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
