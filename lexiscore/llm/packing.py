"""Pack documents into as few sequences of a fixed number of tokens as best fit finds.

Best fit puts each document, longest first, into the fullest sequence that still
has room.  Documents of one length are alike, and so are gaps of one size; so
the rounds match whole classes, sorted by size: all documents of a length look
up the next larger gap class, the n-th document takes the n-th gap, the gaps
shrink, and what is left looks again.  A plan has as many classes as a sequence
has tokens, however many documents there are.  The documents then find their
places from their rank among those of their length, each in its own task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.llm.arrow_text import spread
from lexiscore.llm.tokens import encoder
from lexiscore.session import scratch_path

SEQUENCE_TOKENS = 4096


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go, from their counts.

    Rows of ``(length, first_rank, first_sequence, offset)``: from that rank on,
    documents of the length go to consecutive sequences, up to the next row.
    """
    gaps: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences; sorted
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                new = -(-left // (capacity // length))
                gaps.append((capacity, opened, new))
                opened += new
            room, first, n = gaps.pop(at)
            taken = min(n, left)
            rows.append((length, rank, first, capacity - room))
            if taken < n:
                insort(gaps, (room, first + taken, n - taken))
            if room > length:
                insort(gaps, (room - length, first, taken))
            rank, left = rank + taken, left - taken
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_into_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Token pieces of at most ``capacity``, numbered within their task among those of their length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first_row, ids, offsets in encoder(tokenizer, end_id).encode(batch.column(1)):
                lengths = np.diff(offsets)
                row, piece = spread(-(-lengths // capacity))
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                begin = offsets[row] + start
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * b : 4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                times = np.bincount(length, minlength=capacity + 1)
                place = np.empty(len(length), dtype=np.int64)
                place[order] = spread(times)[1]
                place += seen[length]
                seen += times
                columns = [batch.column(0).take(pa.array(first_row + row)), piece.astype(np.int32), start, length, np.array(crc, dtype=np.int64), np.full(len(row), part, dtype=np.int32), place]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, place long"
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    A document is its text's ids and ``end_id`` (null text: only that).  Only one
    longer than ``capacity`` is cut.  Returns one row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``.  Repeated rows are
    packed once each; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    cut = cut_into_pieces(documents, tokenizer, end_id, capacity, doc_id, text)
    cut.write.parquet(path)
    pieces = spark.read.schema(cut.schema).parquet(path)

    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most `capacity` rows
    plan = spark.sparkContext.broadcast(plan_best_fit(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = plan.value.T
        base = np.concatenate([[0], np.cumsum([counts.get(n, 0) for n in range(capacity + 1)])])
        keys = base[lengths] + ranks
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, base[length] + rank, side="right") - 1
            found = [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(starts, ["length", "part"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
