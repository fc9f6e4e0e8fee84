"""Manifests against plain trees built in one process."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lexiscore.llm import merkle

SCHEMA = "id long, part string, text string, place int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def plain_tree(nodes):
    """The top node and, for each leaf, its siblings from the bottom up."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    proofs[i] += [nodes[j] for j in run if j != k]
        nodes, under = [digest(*[nodes[k] for k in run]) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault("" if row[1] is None else "=" + row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    trees = {g: (leaves := [x[2] for x in sorted(found)], plain_tree(leaves)) for g, found in groups.items()}
    order = sorted(trees, key=lambda g: g.encode())
    root, tops = plain_tree([trees[g][1][0] for g in order])
    return sorted((x, trees[g][1][0], root, digest(*proof, *tops[k])) for k, g in enumerate(order) for x, proof in zip(trees[g][0], trees[g][1][1], strict=True))


@pytest.mark.parametrize("levels_apart", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, tmp_path, levels_apart):
    sizes = {"a": 1, "b": 3, "é": 4, "Z": 28, None: 2, "hot": 300}
    rows = [(i, group, f"made up {i}\n", i, "x") for group, n in sizes.items() for i in range(n)]
    rows += [(7, "hot", "made up 7\n", 7, "x"), (None, "hot", None, None, None), (5, "a", "", 0, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("digest", merkle.row_digest("id", "part", "text"))
    merkle.write_manifest(table, str(tmp_path / "m"), "part", "id", "digest", levels_apart)
    proofs = merkle.read_proofs(spark, str(tmp_path / "m"), levels_apart)
    found = proofs.select("leaf", "subroot", "root", merkle.proof_digest().alias("p"), merkle.folded_root("leaf").alias("r"), merkle.folded_root(F.sha2("text", 256)).alias("wrong")).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["p"]) for r in found) == expected(rows)
    assert all(r["r"] == r["root"] != r["wrong"] for r in found)


def test_empty_table_and_single_row(spark, tmp_path):
    table = spark.createDataFrame([(1, "a", "x", 1, "t")], SCHEMA).select("id", "part", merkle.row_digest("id").alias("digest"))
    merkle.write_manifest(table.limit(0), str(tmp_path / "none"), "part", "id", "digest")
    assert merkle.read_proofs(spark, str(tmp_path / "none")).count() == 0
    merkle.write_manifest(table, str(tmp_path / "one"), "part", "id", "digest")
    row = merkle.read_proofs(spark, str(tmp_path / "one")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1") and row["path"] == []
