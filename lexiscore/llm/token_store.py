"""Store token ids so that any of them can be read without decoding its neighbours.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every
id; a continuation bitmap says which ids go on, and their next chunks stand
side by side in the next level.  A directory with the number of ones before each
64-bit word of the bitmap gives an id's place there: the rank of its bit.

Documents are written in ascending order of their ids, in segments of about a
million tokens, one segment a row; Spark's writer commits them to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscore.llm.tokens import encoder

SEGMENT_TOKENS = 1 << 20
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SCHEMA = "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, levels array<struct<chunks:binary,more:binary,ranks:binary>>"


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of the given ids."""
    levels = []
    while len(ids):
        rest = ids >> 8
        goes_on = rest > 0
        bits = np.zeros(-(-len(ids) // 64) * 64, dtype=bool)
        bits[: len(ids)] = goes_on
        more = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(more).astype(np.uint32)
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": (np.cumsum(ones, dtype=np.uint32) - ones).tobytes()})
        ids = rest[goes_on]
    return levels


def ids_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at the given places of a segment, in any order."""
    out = np.zeros(len(places), dtype=np.uint32)
    left = np.arange(len(places))
    for depth, level in enumerate(levels):
        out[left] |= np.frombuffer(level["chunks"], dtype=np.uint8)[places].astype(np.uint32) << np.uint32(8 * depth)
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        more = np.frombuffer(level["more"], dtype=np.uint64)[word]
        goes_on = (more >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(more & ((np.uint64(1) << bit) - np.uint64(1)))
        places = (np.frombuffer(level["ranks"], dtype=np.uint32)[word] + below)[goes_on].astype(np.int64)
        left = left[goes_on]
        if not len(left):
            break
    return out


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    partitions: int | None = None,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Encode every text and write its ids, an end id last, to the new folder ``path``.

    Null texts count as empty.  Rows with one document id stay apart, ordered by
    their texts; null ids come first.
    """
    partitions = partitions or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0

        def full() -> pa.RecordBatch:
            row = [[part], [segment], [size], [doc_ids], [[len(x) for x in ids]], [encode_ids(np.concatenate(ids))]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(LEVEL)]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types, strict=True)], names=["part", "segment", "n_tokens", "doc_ids", "lengths", "levels"])

        for batch in batches:
            of = batch.column(0).to_pylist()
            for first_row, found, offsets in encoder(tokenizer, end_id).encode(batch.column(1)):
                for k in range(len(offsets) - 1):
                    doc_ids.append(of[first_row + k])
                    ids.append(found[offsets[k] : offsets[k + 1]])
                    size += len(ids[-1])
                    if size >= segment_tokens:
                        yield full()
                        doc_ids, ids, size, segment = [], [], 0, segment + 1
        if ids:
            yield full()

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(partitions, "doc_id", F.crc32(F.col("text").cast("binary"))).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SCHEMA).parquet(path)
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = totals.select("part", F.coalesce(F.sum("n").over(before().orderBy("part")), F.lit(0)).alias("before_part"))
    inside = segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(before("part").orderBy("segment")), F.lit(0)).alias("before_segment"))
    starts = inside.join(parts, "part").select("part", "segment", (F.col("before_part") + F.col("before_segment")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = ids_at(row["levels"], np.arange(row["n_tokens"]))
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                texts = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), texts], names=["doc_id", "start", "n_tokens", "ids"])

    return segments.join(starts, ["part", "segment"]).select("start", "n_tokens", "doc_ids", "lengths", "levels").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
