"""Influence against the solution of the linear equations, on made-up reposts."""

import numpy as np

from lexiscore.plans.influence import repost_influence

SCHEMA = "author_id long, original_id long"


def solved(rows):
    ids = sorted({i for row in rows for i in row if i is not None})
    place = {i: k for k, i in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for a, b in {(a, b) for a, b in rows if b is not None and a != b}:
        matrix[place[b], place[a]] = 1
    reposted = matrix.sum(axis=0)
    spread = np.where(reposted > 0, matrix / np.maximum(reposted, 1), 1 / len(ids))
    influence = np.linalg.solve(np.eye(len(ids)) - 0.85 * spread, np.full(len(ids), 0.15 / len(ids)))
    return {i: (influence[k], matrix[k].sum()) for i, k in place.items()}


def test_equals_the_solved_equations(spark):
    rng = np.random.default_rng(6)
    rows = [(int(a), int(b)) for a, b in rng.zipf(1.5, (300, 2)) % 80]
    rows += [(i, 7) for i in range(100, 200)] + [(5, None), (300, None), (301, 301), (7, 8), (8, 7), (8, 7)]
    found = repost_influence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = solved(rows)
    assert len(found) == len(expected) and abs(sum(r["influence"] for r in found) - 1) < 1e-9
    assert all(abs(r["influence"] - expected[r["author_id"]][0]) < 1e-9 * expected[r["author_id"]][0] + 1e-12 for r in found)
    assert all(r["n_reposters"] == expected[r["author_id"]][1] for r in found)


def test_no_authors(spark):
    assert repost_influence(spark.createDataFrame([], SCHEMA)).count() == 0
