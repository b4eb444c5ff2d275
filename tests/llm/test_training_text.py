"""Languages, URLs, conversations and token sequences: accuracy and exact round trips."""

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from ledgerline.llm.chat_format import format_conversations, parse, read_masked
from ledgerline.llm.language_id import held_out, predict_language
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.packing_plan import plan
from ledgerline.llm.token_shards import permuted, read_records, write_token_shards
from ledgerline.llm.tokens import END_OF_TEXT, encode, encoding, tokenizer_path
from ledgerline.llm.url_filter import judge_urls
from ledgerline.sources.tables import read_table
from tests.compare import data_dir

#: Made-up texts, some null, empty or long.
TEXTS = {1: "The cat sat.", 2: None, 3: "", 4: "Où est-il ? " * 900, 5: "x " * 1023, 6: "12,5 %\n\n", 7: "one <|endoftext|> two"}


def _ids(text):
    return np.array([*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, END_OF_TEXT], "<u4")


def test_language_of_documents_that_training_never_saw(spark):
    documents = read_table(spark, data_dir("sf0.001"), "documents")
    odd = spark.createDataFrame([(-1, None), (-2, "12 ... 7"), (-3, "")], "doc_id long, text string")
    got = predict_language(documents.select("doc_id", "text").union(odd), documents.where(~held_out()))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got.collect()}
    assert found[-1] == found[-2] == found[-3] == ("und", 0.0)
    unseen = documents.where(held_out()).select("doc_id", "lang").collect()
    assert np.mean([found[r["doc_id"]][0] == r["lang"] for r in unseen]) > 0.95


def test_pipeline_keeps_texts_of_several_languages(spark):
    documents = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text", "lang")
    by_lang = {r["lang"]: r["text"].split()[:40] for r in documents.where("length(text) > 400").collect()}
    # A made-up text that takes its words from all languages in turn, and one without words.
    mixed = " ".join(w for words in zip(*by_lang.values(), strict=False) for w in words)
    odd = spark.createDataFrame([(-1, mixed, None), (-2, "12 ... 7", None)], documents.schema)
    kept = known_language(spark, documents.union(odd), "").where("doc_id < 0").collect()
    assert [r["doc_id"] for r in kept] == [-1]


def test_plan_places_every_piece():
    draw = random.Random(5)
    lengths = Counter(min(1024, int(draw.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    bins = plan(dict(lengths), 1024)
    placed = Counter()
    for b in bins:
        assert sum(b.lengths) <= 1024
        for n in b.lengths:
            placed[n] += b.count
    assert placed == lengths
    assert sum(b.count for b in bins) <= 1.02 * sum(n * c for n, c in lengths.items()) / 1024


def test_packed_sequences_have_no_gaps_and_hold_all_ids(spark):
    rows = pack_documents(spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends[r["sequence_id"]] == r["offset"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    for i, text in TEXTS.items():
        ids = _ids(text)
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[a : a + n]) == crc for _, a, n, crc in pieces)


def test_ids_of_special_names_and_long_white_space():
    # Made-up texts.
    for text in ("<|endoftext|>", "a<|endoftext|> b <|endoftext", f"a{' ' * 1_000_000}b", "\n" * 1_000_001 + "b"):
        assert np.array_equal([*encode(text, encoding(tokenizer_path())), END_OF_TEXT], _ids(text))


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 1000, 4096, 5000):
        assert sorted(permuted(np.arange(size), size, 9).tolist()) == list(range(size))


def test_shards_hold_all_tokens(spark):
    index = write_token_shards(spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(2), length=64)
    rows = index.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    read = [read_records(r["folder"], r["shard"], r["record"], 1, 64)[0][: r["n_tokens"]] for r in rows]
    assert Counter(np.concatenate(read).tolist()) == Counter(x for t in TEXTS.values() for x in _ids(t).tolist())
    assert all(zlib.crc32(ids.astype("<u2").tobytes()) == r["ids_crc32"] for ids, r in zip(read, rows, strict=True))


def test_conversations_read_back(spark):
    # Made-up turns full of control strings, with nulls and a repeated row.
    talks = {1: [("user", "hi <|endoftext|>"), ("assistant", " \\<|x\n"), ("assistant", "é<\\|")], 2: [("assistant", None)], 3: [(None, "a"), ("user", "b"), ("user", "b")]}
    rows = [(c, k if c != 3 else min(k, 1), role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    got = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame([*rows, (None, 0, "user", "lost")], "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        assert parse(got[c]["text"]) == [(role or "", text or "") for role, text in turns]
        assert read_masked(got[c]["input_ids"], got[c]["loss_mask"]) == "".join(text or "" for role, text in turns if role == "assistant")


def test_longest_rule_wins(spark):
    # Made-up rules and URLs.
    rules = spark.createDataFrame([("b.org", "/", "block"), ("a.b.org", "/x", "allow"), ("org", "/x/y", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://b.org/", "http://A.b.org/xy?q", "https://c.a.b.org/x/y/z", "http://xb.org/x/", "http://b.org", "b.org/", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    free = (None, "allow")
    assert got == {0: ("b.org/", "block"), 1: ("a.b.org/x", "allow"), 2: ("a.b.org/x", "allow"), 3: free, 4: free, 5: free, 6: free, 7: free}
