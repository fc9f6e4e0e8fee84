"""Removed passages against a search for every passage, on made-up texts."""

import random
from collections import Counter

import pytest

from lexiscore.llm.repeats import find_repeats, remove_repeats

LENGTH = 40


def plain_removal(rows):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[k : k + LENGTH] for t in texts for k in range(len(t) - LENGTH + 1))
    out = {}
    for (i, _), t in zip(rows, texts, strict=True):
        gone = [False] * len(t)
        for k in range(len(t) - LENGTH + 1):
            if times[t[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = [True] * LENGTH
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


def made_up(seed=9):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abé \nß") for _ in range(n))
    shared = [prose(n) for n in (30, 38, 45, 60, 90, 300)]
    texts = [None, "", "x" * 39, "x" * 500, "ab" * 60, prose(39)]
    for _ in range(120):
        parts = [rng.choice([prose(rng.randrange(60)), rng.choice(shared), rng.choice(shared)[rng.randrange(20) :]]) for _ in range(rng.randrange(1, 5))]
        texts.append("".join(parts))
    texts += texts[8:12] + [prose(30_000)]
    return [(i, t) for i, t in enumerate(rng.sample(texts, len(texts)))]


@pytest.mark.parametrize("crowded", [5_000, 5])
def test_removal_equals_a_full_search(spark, crowded):
    rows = made_up()
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, KEPT int").repartition(4)
    found = find_repeats(frame, length=LENGTH, anchor=16, crowded=crowded).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
    assert len(found) == len(rows) and got == plain_removal(rows)


def test_equal_hashes_remove_nothing(spark):
    # made-up texts: polynomial hashes modulo 2**64 can't tell a Thue-Morse word from its inverse
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    inverse = word.translate(str.maketrans("ab", "ba"))
    rng = random.Random(4)
    starts = ["".join(rng.choices("cdefgh", k=76)) for _ in range(12)]
    rows = [(2 * i + k, start + end) for i, start in enumerate(starts) for k, end in enumerate((word, inverse))]
    rows += [(100, "copy" * 275), (101, "copy" * 275)]
    for parts in (1, 5):
        found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts), length=1100, anchor=16).collect()
        assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 1100 * (i >= 100) for i, _ in rows}


def test_documents_keep_their_columns(spark):
    passage = "a passage that is longer than two hundred bytes, é, " * 5
    rows = [(1, "before " + passage, "x", 3), (2, passage + " after", None, None), (3, None, "z", 1), (4, "clean", "z", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_bytes int")
    kept = remove_repeats(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"]: (r["text"].strip(), r["lang"], r["n_bytes"]) for r in kept.collect()} == {1: ("before", "x", 3), 2: ("after", None, None), 3: ("", "z", 1), 4: ("clean", "z", 1)}
    assert remove_repeats(frame.limit(0)).count() == 0


def test_halves_of_characters_join_into_no_letter(spark):
    # what repeats begins with the last byte of a letter and ends with the first byte of another
    shared = "".join(f"{i} made up " for i in range(30))
    rows = [(1, f"begin ũ{shared}è stop"), (2, f"other é{shared}é end")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == ["begin  stop", "other  end"]
