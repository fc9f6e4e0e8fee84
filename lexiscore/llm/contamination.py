"""Find benchmark passages in documents by a prefix-filtered join.

A benchmark item is a set of windows of consecutive words.  A document contains
a window only if it contains all of the window's shingles, so it is enough to
look for the rarest one (the necessary prefix for full containment).  Rarity is
counted over all documents.  A shingle found at a position fixes where the
window would start; the window must fit into the document there, and its words
are then compared one by one.

The benchmark is small beside the corpus.  It is read in blocks of bounded size,
each of which is sent to the tasks; the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.arrow_text import MIX, run_hashes, spread, text_chunks, with_text_results, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22

IN_WORD = np.zeros(256, dtype=bool)  # digits, letters and everything beyond ASCII
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True


class Keys(NamedTuple):
    """Sorted shingle hashes of one length, with a bitmap that rules out most others."""

    length: int
    hashes: np.ndarray
    bitmap: np.ndarray


class Windows(NamedTuple):
    """Distinct windows: words (padded), lengths, and the items each occurs in."""

    words: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: list[str]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MIX) >> np.uint64(64 - FILTER_BITS)


def _keys(length: int, hashes: np.ndarray) -> Keys:
    bitmap = np.zeros(1 << FILTER_BITS, dtype=bool)
    bitmap[_slots(hashes)] = True
    return Keys(length, np.unique(hashes), bitmap)


def _found(words: np.ndarray, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words where a key's shingle begins, and the index of the key."""
    hashes = run_hashes(words, keys.length)
    at = np.flatnonzero(keys.bitmap[_slots(hashes)])
    key = np.searchsorted(keys.hashes, hashes[at])
    same = keys.hashes[np.minimum(key, len(keys.hashes) - 1)] == hashes[at]
    return at[same], key[same]


def _windows(ids: list[str], texts: list[str | None], size: int) -> Windows:
    """All windows of the items, each distinct one once."""
    rows: dict[bytes, set[str]] = {}
    for first_row, end_row, data, offsets in text_chunks(pa.array(texts, pa.string())):
        words, first = word_hashes(data, offsets, IN_WORD)
        for row in range(first_row, end_row):
            own = words[first[row - first_row] : first[row - first_row + 1]]
            for k in range(max(1, len(own) - size + 1) if len(own) else 0):
                rows.setdefault(own[k : k + size].tobytes(), set()).add(ids[row])
    lengths = np.array([len(k) // 8 for k in rows], dtype=np.int64)
    words = np.zeros((len(rows), size), dtype=np.uint64)
    for i, k in enumerate(rows):
        words[i, : lengths[i]] = np.frombuffer(k, dtype=np.uint64)
    members = [sorted(x) for x in rows.values()]
    return Windows(words, lengths, np.cumsum([0, *map(len, members)]), [x for m in members for x in m])


def _shingles(windows: Windows, shingle: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By shingle length: the windows with such shingles and the hashes of all shingles of each."""
    for n in np.unique(windows.lengths):
        length = min(shingle, int(n))
        of = np.flatnonzero(windows.lengths == n)
        own = windows.words[of, :n]
        hashes = np.stack([run_hashes(own[:, k : k + length].ravel(), length)[::length] for k in range(n - length + 1)], axis=1)
        yield length, of, hashes


def _count(documents: DataFrame, text: str, keys: list[Keys]) -> dict[int, np.ndarray]:
    """How often each key's shingle occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(k.hashes), dtype=np.int64) for k in keys]
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words, _ = word_hashes(data, offsets, IN_WORD)
                for total, k in zip(totals, keys, strict=True):
                    total += np.bincount(_found(words, k)[1], minlength=len(total))
        for i, total in enumerate(totals):
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(at), pa.array(total[at])], names=["keys", "key", "n"])

    counts = documents.select(text).mapInArrow(run, "keys long, key long, n long").groupBy("keys", "key").agg(F.sum("n").alias("n"))
    out = {k.length: np.zeros(len(k.hashes), dtype=np.int64) for k in keys}
    for row in counts.collect():  # at most one row for each shingle of a benchmark block
        out[keys[row["keys"]].length][row["key"]] = row["n"]
    return out


def _scan(documents: DataFrame, text: str, windows: Windows, shingle: int) -> DataFrame:
    """Append ``n_words``, ``hit_spans`` and ``item_ids`` for one block of the benchmark."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for length, of, hashes in _shingles(windows, shingle):
        by_length.setdefault(length, []).append((of, hashes))
    every = [_keys(n, np.concatenate([h.ravel() for _, h in x])) for n, x in by_length.items()]
    counts = _count(documents, text, every) if every else {}
    plan = []  # the rarest shingle of each window, where it stands in it, and the windows by shingle
    for k in every:
        of, rarest, place = [], [], []
        for rows, hashes in by_length[k.length]:
            column = np.argmin(counts[k.length][np.searchsorted(k.hashes, hashes)], axis=1)
            of, place = [*of, rows], [*place, column]
            rarest.append(hashes[np.arange(len(rows)), column])
        of, rarest, place = map(np.concatenate, (of, rarest, place))
        order = np.argsort(rarest, kind="stable")
        prefix = _keys(k.length, rarest)
        plan.append((prefix, np.searchsorted(rarest[order], prefix.hashes), np.searchsorted(rarest[order], prefix.hashes, side="right"), of[order], place[order]))
    shared = documents.sparkSession.sparkContext.broadcast((windows, plan))

    def work(column: pa.Array) -> list[pa.Array]:
        windows, plan = shared.value
        n_words = np.zeros(len(column), dtype=np.int64)
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
        items: list[list[str]] = [[] for _ in range(len(column))]
        for first_row, end_row, data, offsets in text_chunks(column):
            words, first = word_hashes(data, offsets, IN_WORD)
            n_words[first_row:end_row] = np.diff(first)
            starts, which = [], []
            for prefix, low, high, of, place in plan:
                at, key = _found(words, prefix)
                pair, k = spread(high[key] - low[key])
                member = low[key][pair] + k
                start, window = at[pair] - place[member], of[member]
                row = np.searchsorted(first, at[pair], side="right") - 1
                fits = (start >= first[row]) & (start + windows.lengths[window] <= first[row + 1])
                start, window = start[fits], window[fits]
                same = np.ones(len(start), dtype=bool)
                for i in range(windows.words.shape[1]):
                    inside = i < windows.lengths[window]
                    same &= ~inside | (words[np.where(inside, start + i, 0)] == windows.words[window, i])
                starts.append(start[same])
                which.append(window[same])
            start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
            if not len(start):
                continue
            window = np.concatenate(which)
            row = np.searchsorted(first, start, side="right") - 1
            order = np.lexsort((start, row))
            for r, s, w in zip(row[order].tolist(), start[order].tolist(), window[order].tolist(), strict=True):
                own, begin = spans[first_row + r], s - int(first[r])
                end = begin + int(windows.lengths[w])
                if own and begin <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], end)
                else:
                    own.append({"start": begin, "end": end})
            pairs = np.unique(np.stack([row, window], axis=1), axis=0)
            for r, w in pairs.tolist():
                items[first_row + r] += windows.items[windows.first_item[w] : windows.first_item[w + 1]]
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(n_words), pa.array(spans, span), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))]

    return with_text_results(documents, text, "n_words long, hit_spans array<struct<start:int,end:int>>, item_ids array<string>", work)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that repeat a window of a benchmark item.

    Appended columns: ``n_words``; ``hit_spans``, the word ranges covered by
    windows (they may overlap when the benchmark took several blocks); ``n_hit``,
    the number of words in them; ``item_ids``, the items whose windows occur, as
    sorted strings.  An item with fewer words than a window is one window; one
    without words has none.  Null texts have no words; a null item id counts as
    the empty string, and items with one id count as one.  Other columns stay,
    except those named like a result.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("body"))
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    out = documents
    spans, ids = [], []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(blocks)) == k).collect()  # bounded by block_bytes
        out = _scan(out, text, _windows([r["id"] for r in rows], [r["body"] for r in rows], window), shingle)
        if k + 1 < blocks:
            out = out.withColumnsRenamed({"hit_spans": f"hit_spans_{k}", "item_ids": f"item_ids_{k}"})
            spans.append(f"hit_spans_{k}")
            ids.append(f"item_ids_{k}")
    if spans:
        out = out.withColumns({"hit_spans": F.concat("hit_spans", *spans), "item_ids": F.array_sort(F.array_distinct(F.concat("item_ids", *ids)))}).drop(*spans, *ids)
    places = F.flatten(F.transform("hit_spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    return out.withColumn("n_hit", F.size(F.array_distinct(places)).cast("long"))


def remove_benchmark_documents(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """Keep the documents without any benchmark passage, with their own columns."""
    names = documents.columns
    plain = documents.toDF(*[f"column_{i}" for i in range(len(names))])
    marked = find_benchmark_passages(plain, benchmark, f"column_{names.index(text)}", **options)
    return marked.where(F.size("item_ids") == 0).select(plain.columns).toDF(*names)
