"""Exact search against brute force, with odd vectors among made-up ones."""

import math

import numpy as np
import pytest

from lexiscore.llm import top_products
from lexiscore.llm.top_products import largest_products

SCHEMA = "vec_id long, embedding array<double>, score int"


def brute_force(rows, every, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for q, v in {i: v for i, v in sorted(good, reverse=True)}.items():
        if q % every == 0:
            scores = sorted((-min(max(sum(a * b for a, b in zip(v, w)), -(2**63)), 2**63 - 1), i) for i, w in good if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found_in(spark, rows, condition, k=5):
    return sorted(tuple(r) for r in largest_products(spark.createDataFrame(rows, SCHEMA).repartition(3), condition, k).collect())


@pytest.mark.parametrize("block_rows", [64, 4096])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 40)
    rng = np.random.default_rng(3)
    made_up = np.concatenate([rng.normal(size=(500, 40)) * rng.exponential(size=(500, 1)), np.repeat(rng.normal(size=(1, 40)), 250, axis=0)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made_up[rng.permutation(len(made_up))])]
    odd = [None, [], [0.0] * 40, [float("nan")] * 40, [1.0, None], [float("inf")] * 40, [3.0, -2.0], [0.5] * 45]
    rows += [(5000 + 10 * i, v, 0) for i, v in enumerate(odd)] + [(None, [1.0] * 40, 0), (7, [9.0] * 40, 1), (7, [9.0] * 40, 1)]
    assert found_in(spark, rows, "vec_id % 10 = 0") == brute_force(rows, 10, 5)


def test_large_numbers_few_and_no_vectors(spark):
    for large in (2.0**20, 2.0**30):
        rows = [(0, [large, 1.0], 0), (1, [large, 1.0], 0), (2, [large, 2.0], 0), (3, [-(2.0**50), 0.0], 0)]
        assert found_in(spark, rows, "vec_id = 0", 2) == brute_force(rows, 100, 2)
    assert found_in(spark, rows[:1], "vec_id = 0") == []
    empty = spark.createDataFrame(rows, SCHEMA).limit(0)
    assert largest_products(empty, "vec_id = 0").count() == 0
