"""Vectorised work on text columns inside Arrow batches.

The operators see texts as runs of UTF-8 bytes.  ``text_chunks`` hands out a
column in pieces of about a megabyte, so the working arrays stay small whatever
the size of a batch; a single longer text forms a piece of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

CHUNK_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95  # odd, so that its powers have inverses modulo 2**64
BYTE_CODES = np.random.default_rng(2024).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, bytes, offsets)`` pieces of a string column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, dtype=width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 4096)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Polynomial hashes of all prefixes of ``data`` (one more entry than bytes)."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    up, _ = powers(len(data) + 1)
    np.cumsum(codes[data] * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``: equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(prefixes))
    return (prefixes[ends] - prefixes[starts]) * down[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits (one to one)."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * MIX
    return h ^ (h >> np.uint64(29))


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text the index of its first word (one more entry).

    ``in_word`` tells for each byte value whether it belongs to words; no word crosses texts.
    """
    inside = in_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with A-Z in lower case, and each text's first word index."""
    starts, ends, first = word_spans(data, offsets, in_word)
    return mixed(span_hashes(prefix_hashes(data, BYTE_CODES[LOWER]), starts, ends)), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    n = max(0, len(words) - length + 1)
    out = words[:n].copy()
    for k in range(1, length):
        out = out * MIX + words[k : k + n]
    return mixed(out)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with ``counts`` members each: the row of every member, and its place in the row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def with_text_results(df: DataFrame, text: str, schema: str, work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Append to every row what ``work`` returns for the text column of its batch.

    An input column named like a new one (in any case) is replaced by it; all
    other columns pass through unchanged, and so does every row.
    """
    added = _parse_datatype_string(schema)
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in taken or f.name == text]
    clash = text.lower() in taken
    out = StructType([f for f in kept if not (clash and f.name == text)] + list(added))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i, name in enumerate(names) if not (clash and name == text)]
            new = [pa.array(x) if isinstance(x, np.ndarray) else x for x in work(batch.column(names.index(text)))]
            yield pa.RecordBatch.from_arrays(columns + new, names=out.names)

    return df.select(*[df[f"`{name}`"] for name in names]).mapInArrow(run, out)
