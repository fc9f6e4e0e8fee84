"""Near duplicates against all pairs, on made-up texts."""

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lexiscore.llm import jaccard
from lexiscore.operators.components import connected_components
from lexiscore.llm.jaccard import near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up(seed=6):
    rng = random.Random(seed)
    vocabulary = [f"W{i}é" for i in range(400)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    line = prose(12)
    texts = [None, "", " \n", "a b", "A  b", "a b c d e", "a b c", "", None]
    for n in (6, 30, 80, 80):  # copies with a few changed words each, some of copies
        family = [prose(n)]
        for _ in range(40):
            copy = list(rng.choice(family))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            family.append(copy if rng.random() < 0.7 else copy + prose(rng.randrange(15)))
        texts += [" ".join(x) for x in family]
    texts += [" ".join(prose(rng.randrange(5)) + line + prose(rng.randrange(25))) for _ in range(60)]  # a common line
    texts += [" ".join(prose(50)) for _ in range(40)] + [" ".join(prose(20_000))]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    rows = made_up()
    frame = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, key int").repartition(5)
    found = near_duplicates(frame).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_duplicates(spark.createDataFrame([(4, None)], "doc_id long, text string")).first()["component_id"] == 4


def test_components_of_chains(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, 105), (105, 103), (103, 103)]
    links = [rng.sample(x, 2) for x in rng.sample(links, len(links))]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 103: 100, 105: 100}


@given(st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)))
def test_sketches_never_differ_more_than_their_sets(common, one, other):
    first, second = (jaccard.parity_sketch(np.array(sorted(common | x), dtype=np.uint64)) for x in (one, other))
    assert np.bitwise_count((first ^ second).view(np.uint64)).sum() <= len((common | one) ^ (common | other))
