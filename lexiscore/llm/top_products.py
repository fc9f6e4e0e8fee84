"""Exact largest inner products by branch and bound over blocks of dimensions.

Vectors are turned into integers, so all scores are exact.  They lie in blocks,
dimension by dimension.  A query adds up its products a few dimensions at a time.
What the other dimensions can still add is at most the product of the lengths that
both vectors have left there, so after each step only candidates that can still
reach the best ones found so far are kept and compacted.

Blocks hold vectors of about equal length, and a query sees the longest first.
It passes over a block whose longest vector can't reach its best ones.  A task
reads one span of blocks in turn for one block of queries, so it holds one of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.session import ensure_checkpoint_dir

BLOCK_ROWS = 4_096
QUERY_ROWS = 16_384
SPAN_BLOCKS = 256
MOST_TASKS = 50_000
DIMENSIONS = 16  # added up at a time
AT_ONCE = 256  # queries that add up together while most candidates are left
EXACT = float(2**53)  # whole numbers up to here are exact in double precision
LONGEST = 2**63 - 1
CELL = "cell long, longest double, ids array<long>, numbers array<double>"


def lengths_left(numbers: np.ndarray) -> np.ndarray:
    """For each step and vector (a column of ``numbers``), the length of what comes after the step, rounded up."""
    squares = np.array([(numbers[k : k + DIMENSIONS] ** 2).sum(axis=0) for k in range(0, len(numbers), DIMENSIONS)])
    after = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.concatenate([after[1:], np.zeros_like(after[:1])])) * (1 + 1e-9)


def candidates_in_reach(queries: np.ndarray, queries_left: np.ndarray, block: np.ndarray, block_left: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query (a column), the candidates whose product is at least its limit, and the products.

    While many candidates are left, the queries add up together; then each goes on with its own survivors.
    """
    score, reach = 0, np.ones((queries.shape[1], block.shape[1]), dtype=bool)
    steps = list(enumerate(range(0, len(block), DIMENSIONS)))
    while steps and 4 * np.count_nonzero(reach) > reach.size:
        step, k = steps.pop(0)
        score = score + queries[k : k + DIMENSIONS].T @ block[k : k + DIMENSIONS]
        reach = score + queries_left[step][:, None] * block_left[step] >= limits[:, None]
    for i, limit in enumerate(limits):
        alive = np.flatnonzero(reach[i])
        own = score[i, alive]
        for step, k in steps:
            own = own + queries[k : k + DIMENSIONS, i] @ block[k : k + DIMENSIONS, alive]
            kept = own + queries_left[step, i] * block_left[step, alive] >= limit
            alive, own = alive[kept], own[kept]
        yield alive, own


class Search:
    """The best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray, neighbours: int) -> None:
        self.ids, self.numbers, self.neighbours = ids, numbers, neighbours
        self.left = lengths_left(numbers)
        self.lengths = np.sqrt((numbers**2).sum(axis=0)) * (1 + 1e-9)
        self.limits = np.full(len(ids), -np.inf)
        self.best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids]

    def look_through(self, ids: np.ndarray, numbers: np.ndarray) -> None:
        left, longest = lengths_left(numbers), np.sqrt((numbers**2).sum(axis=0)).max()
        queries = self.numbers
        if len(numbers) * np.abs(queries).max() * np.abs(numbers).max() >= EXACT:
            queries, numbers = (np.frompyfunc(int, 1, 1)(x) for x in (queries, numbers))  # integers without bound
        asking = np.flatnonzero(self.lengths * longest >= self.limits)
        for k in range(0, len(asking), AT_ONCE):
            some = asking[k : k + AT_ONCE]
            for i, (at, score) in zip(some, candidates_in_reach(queries[:, some], self.left[:, some], numbers, left, self.limits[some]), strict=True):
                other = ids[at] != self.ids[i]
                if other.any():
                    found, scores = np.append(self.best[i][0], ids[at[other]]), np.append(self.best[i][1], np.clip(score[other], -LONGEST - 1, LONGEST))
                    order = np.lexsort((found, -scores))[: self.neighbours]
                    self.best[i] = found[order], scores[order]
                    if len(order) == self.neighbours:
                        last = float(scores[order[-1]])
                        self.limits[i] = last - 1e-15 * abs(last)  # a larger integer may have been rounded up

    def result(self) -> pa.RecordBatch:
        query = np.repeat(self.ids, [len(ids) for ids, _ in self.best])
        scores = [int(x) for _, own in self.best for x in own]
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in self.best)])), pa.array(scores, pa.int64())], names=["query_id", "vec_id", "score"])


def largest_products(vectors: DataFrame, is_query: str, neighbours: int = 5, scale: float = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The rows with the largest integer inner products with each query row (SQL condition ``is_query`` over ``vec_id``).

    A component ``x`` counts as ``floor(scale * x)``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.  Rows
    with the query's own id are no candidates.  Vectors that are null or hold null
    or non-finite components take no part, nor do rows without an id; where lengths
    differ, missing components count as 0.  An id that several query rows have is
    answered once, for the least vector.  Scores beyond 64 bits count as the nearest
    64-bit number.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & finite)
    usable = usable.select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    usable = usable.withColumn("length", F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    asked = usable.where(F.expr(is_query)).groupBy("vec_id").agg(F.min("v").alias("v"))
    n, width = usable.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    n, width, n_asked = max(n, 1), max(width or 1, 1), asked.count()

    def columns_of(lists: pa.ListArray) -> np.ndarray:
        """Vectors as columns, filled up with zeros."""
        numbers = np.zeros((len(lists), width))
        numbers[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
        return np.ascontiguousarray(numbers.T)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK_ROWS):
                own = batch.slice(k, BLOCK_ROWS)
                numbers = columns_of(own.column("v"))
                row = [[part], [own.column("length")[0].as_py()], [own.column("vec_id").to_numpy()], [numbers.ravel()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, (pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64())), strict=True)], names=["cell", "longest", "ids", "numbers"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, running = None, [], None
        for batch in batches:
            for k in range(batch.num_rows):
                number, ids, numbers = batch.column("cell")[k].as_py(), batch.column("ids").slice(k, 1).flatten(), batch.column("numbers").slice(k, 1)
                if number != cell:
                    if running:
                        yield running.result()
                    cell, waiting, running = number, [], None
                if batch.column("longest")[k].as_py() == float("inf"):
                    waiting.append((ids.to_numpy(), columns_of(numbers)))
                elif waiting or running:
                    running = running or Search(*(np.concatenate(x, axis=-1) for x in zip(*waiting, strict=True)), neighbours)
                    waiting = []
                    running.look_through(ids.to_numpy(), numbers.flatten().to_numpy().reshape(width, -1))
        if running:
            yield running.result()

    # vectors of about equal length share a block; the hash keeps many equal lengths from sharing a task
    by_length = usable.repartitionByRange(math.ceil(n / BLOCK_ROWS), F.desc("length"), F.xxhash64("vec_id")).sortWithinPartitions(F.desc("length"))
    blocks = by_length.mapInArrow(pack, CELL).checkpoint()

    # a cell is a block of queries and a span of candidates; in a task, its queries come first, then the longest vectors
    query_blocks = math.ceil(max(n_asked, 1) / QUERY_ROWS)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = max(math.ceil(n / BLOCK_ROWS / SPAN_BLOCKS), min(math.ceil(n / BLOCK_ROWS), math.ceil(parts / query_blocks)))
    cells, tasks = query_blocks * spans, min(query_blocks * spans, MOST_TASKS)
    every = lambda first, count, step: F.explode(F.sequence(first.cast("long"), first + F.lit((count - 1) * step), F.lit(step).cast("long"))).alias("cell")
    held = blocks.select(every(F.col("cell") % spans, query_blocks, spans), "longest", "ids", "numbers")
    asking = asked.select(every(F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)) * spans, spans, 1), F.lit(float("inf")).alias("longest"), F.array("vec_id").alias("ids"), F.col("v").alias("numbers"))
    dealt = held.unionByName(asking).repartitionById(tasks, (F.col("cell") % tasks).cast("int")).sortWithinPartitions("cell", F.desc("longest"))
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
