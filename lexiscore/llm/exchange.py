"""Ask tables that are split by key hash, from blocks of packed records.

A block sends each of its distinct keys once, sorted and compressed, to the
table parts that hold them.  A part answers every block in the order of its
questions.  So a key that a third of all records share costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lexiscore.llm.arrow_text import text_chunks

ZSTD = pa.Codec("zstd", 1)
BLOCK_BYTES = 16 << 20
QUESTION = "kind string, shard int, block long, keys binary, values array<binary>"
ANSWER = "kind string, shard int, block long, found binary, totals array<long>"


def pack(x: np.ndarray) -> bytes:
    """Compress an array byte by byte of its values; sorted integers as differences."""
    if x.dtype == np.uint64 and len(x):
        x = np.concatenate([x[:1], np.diff(x)])
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return len(x).to_bytes(8, "little") + (ZSTD.compress(planes.tobytes(), asbytes=True) if len(x) else b"")


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.zeros(0, dtype)
    planes = np.frombuffer(ZSTD.decompress(data[8:], n * size), dtype=np.uint8).reshape(size, n)
    x = np.ascontiguousarray(planes.T).view(dtype).ravel()
    return np.cumsum(x, dtype=np.uint64) if dtype is np.uint64 else x


def map_rows(frame: DataFrame, work: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Rows made from each row, one row at a time, as rows are large here."""
    to_arrow = to_arrow_schema(frame.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = list(work(batch.slice(k, 1).to_pylist()[0]))
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=to_arrow)

    return frame.mapInArrow(run, schema)


def part_edges(keys: np.ndarray, shards: int) -> list[tuple[int, int]]:
    """Where the sorted keys of each table part begin and end."""
    edges = np.searchsorted(keys, np.array([-(-(s << 64) // shards) for s in range(1, shards)], dtype=np.uint64)).tolist()
    return list(zip([0, *edges], [*edges, len(keys)], strict=True))


def questions(kind: str, block: int, keys: np.ndarray, shards: int, *values: np.ndarray) -> Iterator[dict]:
    """One row for each table part that holds some of the sorted keys."""
    for shard, (low, high) in enumerate(part_edges(keys, shards)):
        if low < high:
            yield {"kind": kind, "shard": shard, "block": block, "keys": pack(keys[low:high]), "values": [pack(v[low:high]) for v in values]}


def answers_to(answers: list[dict], kind: str, dtype: type) -> np.ndarray:
    own = sorted((a for a in answers if a["kind"] == kind), key=lambda a: a["shard"])
    return np.concatenate([np.zeros(0, dtype), *(unpack(a["found"], dtype) for a in own)])


def asked_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All keys asked for: the distinct ones, where each first occurs, which one each is, and the edges of the blocks."""
    keys = [unpack(k.as_py(), np.uint64) for k in table.column("keys")]
    distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return distinct, first, which, np.cumsum([0, *map(len, keys)])


def answer_table(table: pa.Table, found: np.ndarray, edges: np.ndarray, totals: list[int]) -> pa.Table:
    parts = [pack(found[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    sums = [totals] + [None] * (len(parts) - 1)
    columns = [table.column("kind"), table.column("shard"), table.column("block"), pa.array(parts, pa.binary()), pa.array(sums, pa.list_(pa.int64()))]
    return pa.table(columns, names=["kind", "shard", "block", "found", "totals"])


def by_block(answers: DataFrame) -> DataFrame:
    """The answers that each block gets, in one row."""
    return answers.groupBy("block").agg(F.collect_list(F.struct("kind", "shard", "found")).alias("answers"))


SPEAKS = np.uint32(1 << 31)


def add_counts(table: pa.Table) -> pa.Table:
    """The total count of every key asked for; ``SPEAKS`` is set for the first asker of each key."""
    distinct, first, which, edges = asked_keys(table)
    asked = np.concatenate([unpack(v.as_py()[0], np.uint32) for v in table.column("values")])
    found = np.minimum(np.bincount(which, asked, len(distinct)), SPEAKS - np.uint32(1)).astype(np.uint32)[which]
    found[first] |= SPEAKS
    return answer_table(table, found, edges, [])


def dealt_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that joins on the key it is dealt out by don't move it again."""
    conf = frame.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan doesn't tell how its rows are dealt out
    try:
        return frame.checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def text_blocks(documents: DataFrame, text: str, columns: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Checkpointed rows of about ``block_bytes`` of text each: ``block``, ``rows`` (the given columns), ``lengths`` and ``texts``.

    The texts are compressed and null ones empty.  The result is dealt out by
    ``block``, so joining answers to it moves only the answers.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, bytes, np.ndarray]] = []
        size, number = 0, TaskContext.get().partitionId() << 32

        def full() -> pa.RecordBatch:
            own = pa.concat_arrays([i for i, _, _ in held])
            data = np.frombuffer(b"".join(x for _, x, _ in held), dtype=np.uint8)
            lengths = np.concatenate([n for _, _, n in held])
            columns = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([lengths], pa.list_(pa.int64())), pa.array([pack(data)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["block", "rows", "lengths", "texts"])

        for batch in batches:
            for first_row, end_row, data, offsets in text_chunks(batch.column(1)):
                held.append((batch.column(0).slice(first_row, end_row - first_row), data.tobytes(), np.diff(offsets)))
                size += len(data)
                if size >= block_bytes:
                    yield full()
                    held, size, number = [], 0, number + 1
        if held:
            yield full()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt_checkpoint(rows.mapInArrow(run, f"block long, rows array<{kind}>, lengths array<long>, texts binary").repartition(parts, "block"))


def block_texts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block's texts and their edges."""
    return unpack(row["texts"], np.uint8), np.concatenate([[0], np.cumsum(np.array(row["lengths"], dtype=np.int64))])
