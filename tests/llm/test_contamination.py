"""Benchmark passages against a plain search, on made-up texts."""

import random
import re

from lexiscore.llm.contamination import find_benchmark_passages, remove_benchmark_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(10, len(w))
        windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
        for k in range(len(own) - size + 1 if w else 0):
            if tuple(own[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add("" if item_id is None else str(item_id))
    return len(own), len(hit), sorted(found)


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "é", "naïve", "x1", "42", "word", "Other", "ÉCOLE", "fin"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".", "\n"]) for _ in range(n))
    items = [(i, prose(rng.choice([3, 9, 10, 11, 30]))) for i in range(12)] + [(12, None), (13, ""), (14, "..."), (None, prose(20)), (3, prose(14)), (15, "unique")]
    texts = [None, "", "!!!", "the", "unique", "not Unique, no"]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        cut = item.split(" ")
        texts.append(f"{prose(rng.randrange(30))} {' '.join(cut[rng.randrange(3) :]).upper()} {prose(rng.randrange(30))}")
    texts += texts[-3:] + [prose(30_000)]
    return items, list(enumerate(texts))


def test_passages_equal_a_plain_search(spark):
    items, docs = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(i, t, "kept", -1) for i, t in docs], "doc_id long, text string, extra string, N_words int")
    expected = {i: plain_search(t, items) for i, t in docs}
    for block in (8 << 20, 300):  # one block, and many
        rows = find_benchmark_passages(documents, benchmark, block_bytes=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows} == expected
        assert {r["extra"] for r in rows} == {"kept"} and len(rows) == len(docs)


def test_clean_documents_stay(spark):
    items, docs = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id long, text string, n_words int")
    kept = remove_benchmark_documents(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, t in docs if not plain_search(t, items)[1]]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(documents, nothing).first()["n_hit"] == 0
    assert find_benchmark_passages(documents.limit(0), nothing).count() == 0
