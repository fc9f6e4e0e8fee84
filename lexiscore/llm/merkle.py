"""A Merkle manifest of a table: one digest for each group of rows, one for all, and a proof for each row.

The digests of a group's rows, in order, are the leaves of a tree in which every
``ARITY`` consecutive nodes make one node of the next level.  The groups' digests
are the leaves of one more such tree, whose last node is the root.

A manifest stores only every few levels.  A stored row is an aligned subtree: the
consecutive nodes below one node of the next stored level.  To prove a row, the
nodes in between are computed again from the stored ones of its subtree, the
siblings on the way up are handed out, and the rest is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexiscore.session import checked_broadcast

ARITY = 3
LEVELS_APART = 6  # levels between stored ones: a subtree has at most 3**6 nodes
PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values of a row: ``-`` for null, otherwise the length in UTF-8 bytes, ``:`` and the value."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def parents(nodes: list[str]) -> list[str]:
    """The next level: the digest of every ``ARITY`` consecutive nodes, of fewer at the end."""
    return [sha256("".join(nodes[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]


def levels_up(width: int, levels_apart: int) -> int:
    """How many levels lie between a stored level of ``width`` nodes and the next, which may be the last."""
    up = 0
    while width > 1 and up < levels_apart:
        width, up = -(-width // ARITY), up + 1
    return up


def subtree_paths(nodes: list[str], up: int) -> list[list[dict[str, str]]]:
    """For each node, the joined siblings left and right of its way up through ``up`` levels."""
    levels = [nodes]
    for _ in range(up - 1):
        levels.append(parents(levels[-1]))
    steps = [[{"left": "".join(level[k - k % ARITY : k]), "right": "".join(level[k + 1 : k - k % ARITY + ARITY])} for k in range(len(level))] for level in levels]
    return [[steps[j][i // ARITY**j] for j in range(up)] for i in range(len(nodes))]


def _numbered(leaves: DataFrame, path: str) -> DataFrame:
    """Write the leaves in order to ``path`` and read them back with their ``place`` in their tree and its ``width``.

    The rows are sorted by range, so a large tree spreads over many tasks.  A
    task's first place follows from how many leaves the tasks before it hold.
    """
    spark = leaves.sparkSession
    order = ["tree", "key", "node"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return rows.join(checked_broadcast(starts), ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _subtrees(nodes: DataFrame, levels_apart: int) -> DataFrame:
    """The aligned subtrees of a level: ``tree``, ``width``, ``subtree`` (the place of its top node) and its ``members`` in order."""
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "width", "place")])))
    subtree = F.floor(F.col("place") / ARITY**levels_apart).alias("subtree")
    return nodes.groupBy("tree", "width", subtree).agg(members.alias("members"))


def _tops(subtrees: DataFrame, levels_apart: int) -> DataFrame:
    """The next stored level: the top node of every subtree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, widths = [], []
            for width, nodes in zip(batch.column("width").to_pylist(), batch.column("nodes").to_pylist(), strict=True):
                up = levels_up(width, levels_apart)
                for _ in range(up):
                    nodes = parents(nodes)
                tops.append(nodes[0])
                widths.append(-(-width // ARITY**up))
            yield pa.RecordBatch.from_arrays([batch.column("tree"), pa.array(widths, pa.int64()), batch.column("subtree"), pa.array(tops, pa.string())], names=["tree", "width", "place", "node"])

    return subtrees.select("tree", "width", "subtree", F.col("members.node").alias("nodes")).mapInArrow(run, "tree string, width long, place long, node string")


def _write_forest(leaves: DataFrame, path: str, levels_apart: int) -> tuple[DataFrame, int]:
    """Store every few levels of the trees; the last level holds each tree's top node.  Returns it and the number of levels."""
    spark = leaves.sparkSession
    nodes, level = _numbered(leaves, f"{path}/leaves"), 0
    while True:
        _subtrees(nodes, levels_apart).write.parquet(f"{path}/level={level}")
        stored = spark.read.parquet(f"{path}/level={level}")
        if not stored.where("width > 1").limit(1).count():
            return stored.select("tree", F.explode("members.node").alias("node")), level + 1
        nodes, level = _tops(stored, levels_apart), level + 1


def write_manifest(rows: DataFrame, path: str, group: str, key: str, digest: str, levels_apart: int = LEVELS_APART) -> None:
    """Write the manifest of ``rows`` to the new folder ``path``.

    ``digest`` is the column with each row's digest (see ``row_digest``); the
    rows of a ``group`` are ordered by ``key``, nulls first, then by digest, so
    repeated rows each have a leaf.  Groups are ordered by their UTF-8 bytes,
    the null group first.  All other columns are stored with the leaves.
    """
    carried = [F.col(f"`{c}`") for c in rows.columns if c not in (group, key, digest)]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("node"), *([F.struct(*carried).alias("carried")] if carried else []))
    tops, levels = _write_forest(leaves, f"{path}/groups", levels_apart)
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node")
    _, top_levels = _write_forest(tops, f"{path}/root", levels_apart)
    rows.sparkSession.createDataFrame([(levels, top_levels)], "groups int, root int").coalesce(1).write.json(f"{path}/levels")


def _paths(spark: SparkSession, path: str, levels: int, above: DataFrame, carried: list[str], levels_apart: int) -> DataFrame:
    """Every leaf of the trees at ``path`` with its siblings up to the top, then those in ``above`` (a row for each tree)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        for batch in batches:
            rows = zip(batch.column("nodes").to_pylist(), batch.column("width").to_pylist(), strict=True)
            found = [subtree_paths(nodes, up) if (up := levels_up(width, levels_apart)) else [[] for _ in nodes] for nodes, width in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "paths"])

    above = above.withColumn("subtree", F.lit(0).cast("long"))
    for level in reversed(range(levels)):
        stored = spark.read.parquet(f"{path}/level={level}").withColumn("nodes", F.col("members.node"))
        kept = stored.select("tree", "subtree", "width", "nodes", "members")
        proved = kept.mapInArrow(run, StructType([*kept.schema, *spark.createDataFrame([], f"paths array<{PATH}>").schema]))
        members = proved.join(above, ["tree", "subtree"]).select("tree", *carried, F.explode(F.arrays_zip("members", "paths")).alias("m"), "path")
        above = members.select("tree", *carried, F.concat("m.paths", "path").alias("path"), F.col("m.members").alias("leaf"), F.col("m.members.place").alias("subtree"))
        if level:
            above = above.drop("leaf")
    return above


def read_proofs(spark: SparkSession, path: str, levels_apart: int = LEVELS_APART) -> DataFrame:
    """A proof for every row of a manifest.

    ``key``, ``leaf`` (its digest), ``subroot`` of its group, ``root``, and ``path``:
    for each level from the leaf to the root, the digests left and right of its
    own in the run that is hashed.  The other stored columns follow.  An empty
    table has no proofs.
    """
    levels = spark.read.schema("groups int, root int").json(f"{path}/levels").first()
    root = spark.read.parquet(f"{path}/root/level={levels['root'] - 1}").select("tree", F.col("members")[0]["node"].alias("root"), F.array().cast(PATH).alias("path"))
    groups = _paths(spark, f"{path}/root", levels["root"], root, ["root"], levels_apart)
    above = groups.select(F.col("leaf.key").alias("tree"), F.col("leaf.node").alias("subroot"), "root", "path")
    rows = _paths(spark, f"{path}/groups", levels["groups"], above, ["subroot", "root"], levels_apart)
    carried = ["leaf.carried.*"] if "carried" in rows.schema["leaf"].dataType.names else []
    return rows.select("leaf.key", F.col("leaf.node").alias("leaf"), "subroot", "root", "path", *carried)


def folded_root(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a row's digest and the siblings of its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
