"""The back-off model against its textbook definition, on made-up texts."""

import math
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lexiscore.llm.exchange import questions, unpack
from lexiscore.llm.katz import ALONE, Known, Totals, _share, count_keys, discounts, score_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or "")), "</s>"]


def textbook(rows):
    train = [tokens(t) for _, t, use in rows if use]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<s>", *t], t, strict=False))
    before = words + Counter({"<s>": len(train)})
    n, v = sum(words.values()), len(words)
    ratios = [discounts([sum(c == r for c in x.values()) for r in range(1, 7)]) for x in (words, pairs)]
    cut = lambda c, d: c * (d[c] if c <= 5 else 1)
    chance = {w: cut(c, ratios[0]) / n for w, c in words.items()}
    chance[None] = 1 - sum(chance.values())
    after = {}
    for (h, w), c in pairs.items():
        after.setdefault(h, {})[w] = cut(c, ratios[1])

    def given(h, w):
        w = w if w in words else None
        if h not in after:
            return chance[w]
        total = before[h] + (abs(sum(after[h].values()) - before[h]) < 1e-6)
        if w in after[h]:
            return after[h][w] / total
        return (1 - sum(after[h].values()) / total) * chance[w] / (1 - sum(chance[x] for x in after[h]))

    for h in ["<s>", "a", "b", "never"]:
        assert math.isclose(sum(given(h, w) for w in chance), 1, rel_tol=1e-9)
    out = {}
    for i, text, _ in rows:
        t = tokens(text)
        score = sum(math.log10(given(h, w)) for h, w in zip(["<s>", *t], t, strict=False))
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        out[i] = (len(t), sum(w in words for w in t), n, round(base, 6), round(score, 6))
    return out


@pytest.mark.parametrize("block_tokens", [2_000_000, 400])
def test_scores_equal_the_definition(spark, block_tokens):
    rng = random.Random(2)
    vocabulary = [*"abcdefgh", "É", "Über", "x.", *(f"rare{i}" for i in range(300))]
    weights = [40] * 8 + [9, 9, 9] + [1] * 300
    texts = [None, "", " \n ", "A b", "never seen", *(" ".join(rng.choices(vocabulary, weights, k=rng.randrange(60))) for _ in range(150))]
    rows = [(i, t, i % 4 != 0 if i else None) for i, t in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "training", block_tokens=block_tokens).collect()
    got = {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6), round(r["score"], 6)) for r in found}
    expected = textbook(rows)
    assert len(found) == len(rows) and all(got[i] == pytest.approx(expected[i], abs=2e-6) for i in expected)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "some words", False)], "doc_id long, text string, training boolean")
    assert score_texts(rows, "training").first()["score"] == 0
    assert score_texts(rows.limit(0), "training").count() == 0


def test_blocks_ask_only_about_words_that_others_have():
    asked = [q for block, words in ((1, [5, 7]), (2, [7])) for q in questions("word", block, np.array(words, np.uint64), 1, np.ones(len(words), np.uint32))]
    found = [unpack(x.as_py(), np.int64) for x in count_keys(pa.Table.from_pylist(asked)).column("found")]
    assert [(x & ALONE > 0).tolist() for x in found] == [[True, False], [False]]

    totals = Totals(9, 3, np.full(6, 0.5), np.full(6, 0.5), 0.1)
    pairs = SimpleNamespace(left=np.array([0, 1, 2]), right=np.array([1, 2, 0]))
    yes, no = np.ones(3, bool), np.zeros(3, bool)
    known = Known(pairs, np.array([1, 2, 2]), np.array([1, 2, 0]), no, no, np.array([True, False, False]), np.full(3, 0.2))
    assert _share(known, totals).ask.tolist() == [False, False, True]  # alone, nothing new, a pair that training lacks
    assert _share(known._replace(own_words=yes), totals).ask.tolist() == [False, True, True]
