"""Nearest neighbours by cosine: probe the closest lists, and drop candidates early.

Every vector belongs to the list of its closest centre.  A query looks through
the lists whose centres are closest to it.  There the vectors are unit vectors in
randomly rotated coordinates, held in blocks of columns.  After each block, the
partial distance of a candidate estimates its whole distance; a candidate whose
estimate is significantly beyond the neighbours found so far is abandoned.  The
scores of the others are computed in double precision from the original vectors.
Every query is compared with the sample first, so that it has near neighbours, and
can abandon most candidates, before it looks into any list.

Centres, and the number of lists needed for the wanted recall, are fitted on a
bounded sample.  All vectors are indexed.  Equal vectors are searched once, and
each list is split into blocks, so no task holds more than ``BLOCK_ROWS`` vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.session import ensure_checkpoint_dir

LIST_ROWS = 4_000  # each query is sent to every list it looks through, so more and smaller lists cost more
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8_192
COLUMNS = 16  # of a column block
FEW = 20  # once only one in so many candidates is left, the others' columns aren't looked at any more
SIGNIFICANCE = 2.1  # standard errors by which an estimate must exceed the limit


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, lists: int, neighbours: int, recall: float, rounds: int = 10) -> tuple[np.ndarray, int]:
    """Centres for the lists, and how many of them queries must probe to reach ``recall`` in the sample."""
    rng = np.random.default_rng(11)
    centres = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(rounds if lists > 1 else 0):
        own = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        full = np.linalg.norm(sums, axis=1) > 1e-9
        centres[full] = sums[full] / np.linalg.norm(sums[full], axis=1, keepdims=True)
    own = np.argmax(sample @ centres.T, axis=1)
    queries = np.arange(min(len(sample), 500))
    near = sample[queries] @ sample.T
    near[queries, queries] = -2
    best = np.argsort(-near, axis=1)[:, :neighbours]
    order = np.argsort(np.argsort(-(sample[queries] @ centres.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, own[best], axis=1).ravel()) + 1
    return centres, int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))])


def nearest_in_sample(queries: np.ndarray, sample: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest sample vectors of each query, by their place in the sample, and their cosines; all are unit vectors."""
    neighbours = min(neighbours, len(sample))
    best, score = [np.zeros((0, neighbours), np.int64)], [np.zeros((0, neighbours))]
    for start in range(0, len(queries), 256):
        near = queries[start : start + 256] @ sample.T
        best.append(np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours])
        score.append(np.take_along_axis(near, best[-1], axis=1))
    return np.concatenate(best), np.concatenate(score)


def search_block(vectors: np.ndarray, queries: np.ndarray, neighbours: int, rotation: np.ndarray, known: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, candidates that include its nearest vectors with near certainty, and their cosines.

    ``known`` are squared distances within which each query has enough neighbours
    already; vectors beyond them are left out.
    """
    exact, wanted = _unit(vectors), _unit(queries)
    turned, sought = (exact @ rotation).astype(np.float32), (wanted @ rotation).astype(np.float32)
    size = turned.shape[1]
    limit = known = np.full(len(sought), np.inf, dtype=np.float32) if known is None else known.astype(np.float32)
    best = np.full((len(sought), neighbours), np.inf, dtype=np.float32)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(turned), 512):
        part = turned[start : start + 512]
        query = candidate = partial = None
        far, alive = np.zeros((len(sought), len(part)), dtype=np.float32), True
        for begin in range(0, size, COLUMNS):
            end = min(begin + COLUMNS, size)
            a, b = sought[:, begin:end], part[:, begin:end]
            bound = limit * (end / size) * (1 + SIGNIFICANCE / math.sqrt(end)) ** 2 if end < size else limit + np.float32(1e-5)
            if query is None:
                far += (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
                alive &= far <= bound[:, None]
                if end == size or np.count_nonzero(alive) * FEW <= alive.size:
                    query, candidate = np.nonzero(alive)
                    partial = far[query, candidate]
            else:
                partial = partial + ((a[query] - b[candidate]) ** 2).sum(1)
                near = partial <= bound[query]
                query, candidate, partial = query[near], candidate[near], partial[near]
        found.append((query, candidate + start, partial))
        order = np.lexsort((partial, query))
        own, first, count = np.unique(query[order], return_index=True, return_counts=True)
        row, k = np.repeat(np.arange(len(own)), count), np.arange(len(query)) - np.repeat(first, count)
        new = np.full((len(own), neighbours), np.inf, dtype=np.float32)
        new[row[k < neighbours], k[k < neighbours]] = partial[order][k < neighbours]
        best[own] = np.sort(np.concatenate([best[own], new], axis=1), axis=1)[:, :neighbours]
        limit = np.minimum(known, best[:, -1])
    query, candidate, partial = (np.concatenate(x) for x in zip(*found, strict=True))
    near = partial <= limit[query] + 1e-5
    query, candidate = query[near], candidate[near]
    order = np.argsort(query, kind="stable")
    query, candidate = query[order], candidate[order]
    edges = np.searchsorted(query, np.arange(len(sought) + 1))
    return [(c := candidate[lo:hi], exact[c] @ wanted[i]) for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    neighbours: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    recall: float = 0.97,
    list_rows: int = LIST_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The nearest rows of each query row (SQL condition ``is_query`` over ``vec_id``), itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id.  Vectors that are null, zero,
    of another length than most, or that hold null or non-finite components take
    no part, nor do rows without an id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    lengths = usable.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], f"query_id {usable.schema[0].dataType.simpleString()}, rank int, vec_id {usable.schema[0].dataType.simpleString()}, score double")
    size, n = lengths[0]
    usable = usable.where(F.size("v") == size).withColumn("key", F.xxhash64("v"))
    queries = usable.where(F.expr(is_query))

    # equal vectors: only the smallest ids can be among the nearest
    order = Window.partitionBy("key", "v").orderBy("vec_id")
    smallest = usable.withColumn("k", F.row_number().over(order)).where(F.col("k") <= neighbours + 1)
    distinct = smallest.groupBy("key", "v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("rep", F.col("ids")[0])
    distinct = distinct.checkpoint()

    n = distinct.count()
    sample = distinct.orderBy("key").limit(sample_rows).select("rep", "v").toPandas()
    sample_ids, sample = pa.array(sample["rep"]), _unit(np.stack(sample["v"].to_list()))
    lists = min(math.ceil(n / list_rows), max(1, sample_rows // 20))
    centres, probes = fit_lists(sample, lists, neighbours, recall)

    kind = usable.schema["vec_id"].dataType.simpleString()

    def assign(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = _unit(batch.column("v").flatten().to_numpy().reshape(-1, size))
                    closest = np.argsort(-(own @ centres.T), axis=1, kind="stable")[:, :most].astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(closest), pa.list_(pa.int32()))], names=[*batch.schema.names, "lists"])

        return run

    schema = f"rep {kind}, v array<double>, lists array<int>"
    indexed = distinct.select("rep", "v").mapInArrow(assign(1), schema).select("rep", "v", F.col("lists")[0].alias("list")).checkpoint()
    sizes = {r["list"]: r["n"] for r in indexed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row for each centre
    blocks = F.array(*[F.lit(math.ceil(sizes.get(i, 1) / BLOCK_ROWS)) for i in range(lists)])
    own = queries.join(distinct, ["key", "v"]).select("vec_id", "rep", "v")
    asked = own.select("rep", "v").distinct()

    def compare_with_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, score = nearest_in_sample(_unit(batch.column("v").flatten().to_numpy().reshape(-1, size)), sample, neighbours + 1)
                edges = pa.array(np.arange(len(best) + 1) * best.shape[1], pa.int32())
                # with too few neighbours, any distance will do
                known = 2 - 2 * score.min(axis=1) if best.shape[1] > neighbours else np.full(len(best), np.inf)
                columns = [pa.ListArray.from_arrays(edges, sample_ids.take(pa.array(best.ravel()))), pa.ListArray.from_arrays(edges, pa.array(score.ravel())), pa.array(known)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "near", "scores", "known"])

    asked = asked.mapInArrow(compare_with_sample, f"rep {kind}, v array<double>, near array<{kind}>, scores array<double>, known double").checkpoint()
    query_blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    probed = asked.select("rep", "v", "known").mapInArrow(assign(probes), f"rep {kind}, v array<double>, known double, lists array<int>").withColumn("list", F.explode("lists")).drop("lists")
    probed = probed.withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("list")) - 1))).withColumn("query_block", F.pmod(F.xxhash64("rep"), F.lit(query_blocks)))
    held = indexed.withColumn("block", F.pmod(F.xxhash64("rep"), F.get(blocks, F.col("list"))).cast("int"))
    held = held.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and vectors.num_rows:
            matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size)
            ids, asking = vectors.column("rep").to_numpy(), queries.column("rep").to_numpy()
            for i, (at, score) in enumerate(search_block(matrix(vectors), matrix(queries), neighbours + 1, rotation, queries.column("known").to_numpy())):
                best = np.lexsort((ids[at], -score))[: neighbours + 1]
                out.append((np.full(len(best), asking[i]), ids[at[best]], score[best]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (queries.schema.field("rep").type, queries.schema.field("rep").type, pa.float64()), strict=True)], names=["query", "rep", "score"])

    cell = ["list", "block", "query_block"]
    near = probed.groupBy(cell).cogroup(held.groupBy(cell)).applyInArrow(search, f"query {kind}, rep {kind}, score double")
    ranked = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    in_sample = asked.select(F.col("rep").alias("query"), F.explode(F.arrays_zip("near", "scores")).alias("x")).select("query", "x.near", "x.scores")
    near = near.union(in_sample).groupBy("query", "rep").agg(F.max("score").alias("score"))
    near = near.withColumn("k", ranked("query", F.desc("score"), "rep")).where(F.col("k") <= neighbours + 1)
    near = near.join(distinct.select("rep", "ids"), "rep").select("query", "score", F.explode("ids").alias("vec_id"))
    near = near.withColumn("k", ranked("query", F.desc("score"), "vec_id")).where(F.col("k") <= neighbours + 1)
    near = own.select(F.col("vec_id").alias("query_id"), F.col("rep").alias("query")).join(near, "query").where(F.col("query_id") != F.col("vec_id"))
    near = near.withColumn("rank", ranked("query_id", F.desc("score"), "vec_id")).where(F.col("rank") <= neighbours)
    return near.select("query_id", "rank", "vec_id", "score")
