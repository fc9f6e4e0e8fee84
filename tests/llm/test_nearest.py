"""Neighbours against brute force, with odd vectors among made-up ones."""

import numpy as np

from lexiscore.llm.nearest import nearest_in_sample, nearest_neighbours, search_block

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, every, k):
    good = [(i, np.array(v, dtype=np.float64)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 24]
    ids = np.array([i for i, _ in good])
    unit = np.stack([v / np.linalg.norm(v) for _, v in good])
    out = {}
    for i, v in zip(ids, unit, strict=True):
        if i % every == 0:
            score = np.round(unit @ v, 9)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def test_recall_and_ties(spark):
    rng = np.random.default_rng(8)
    made_up = np.concatenate([rng.normal(size=(1500, 24)), np.repeat(rng.normal(size=(1, 24)), 700, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made_up[rng.permutation(len(made_up))])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(5000 + 10 * i, v, 0) for i, v in enumerate(odd)] + [(None, [1.0] * 24, 0)]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", list_rows=200).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    expected = brute_force(rows, 10, 5)
    assert found.keys() == expected.keys()
    assert sum(len(set(found[q]) & set(expected[q])) for q in found) >= 0.9 * 5 * len(found)
    copies = [q for q, near in expected.items() if near[4][1] > 0.999999]
    assert copies and all(found[q] == expected[q] for q in copies)


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [2.0, 0.0], 0)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").orderBy("rank").collect()
    assert [(r["vec_id"], r["rank"]) for r in found] == [(2, 1), (1, 2)] and found[0]["score"] == 1.0
    assert nearest_neighbours(spark.createDataFrame(rows, SCHEMA).limit(0), "vec_id = 0").count() == 0


def test_vectors_beyond_known_neighbours_are_left_out():
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    rotation, queries = np.linalg.qr(np.random.default_rng(4).normal(size=(32, 32)))[0], vectors[:50]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    place, score = nearest_in_sample(unit[:50], unit[:1000], 4)
    assert all(set(p) == set(np.argsort(-unit[:1000] @ q)[:4]) for p, q in zip(place, unit[:50], strict=True))
    found = search_block(vectors[1000:], queries, 4, rotation, 2 - 2 * score.min(axis=1))
    assert all((cosines > least - 1e-4).all() for (_, cosines), least in zip(found, score.min(axis=1), strict=True))
    nearest = [set(np.argsort(-unit[1000:] @ q)[:4]) for q in unit[:50]]
    near = [{i for i in best if unit[1000 + i] @ q > least} for best, q, least in zip(nearest, unit[:50], score.min(axis=1), strict=True)]
    assert sum(len(a & set(at)) for a, (at, _) in zip(near, found, strict=True)) >= 0.95 * sum(map(len, near))
