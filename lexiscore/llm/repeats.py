"""Remove passages that occur more than once in a corpus, byte by byte.

A passage of ``length`` bytes is repeated if it also starts anywhere else.  Equal
passages have equal anchors: the 64-byte stretch in them whose hash is smallest.
So passages are compared only where the same anchor occurs again, and neighbours
that share an anchor travel together as one stretch of text.

Stretches around an anchor that differ are compared by a suffix sort.  Prefix
hashes and a binary search give the common extension of two suffixes in a few
steps, whatever their length, and a merge sort needs nothing else.  Suffixes that
share a whole passage end up side by side; their bytes are compared as well, and
so are those of stretches that occur again as a whole.  So a collision of hashes
removes nothing, but for anchors in very many places, whose passages are compared
by their hashes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.arrow_text import mixed, prefix_hashes, span_hashes, spread
from lexiscore.llm.exchange import ANSWER, QUESTION, SPEAKS, add_counts, answer_table, answers_to, asked_keys, block_texts, by_block, map_rows, pack, part_edges, questions, text_blocks, unpack
from lexiscore.session import ensure_checkpoint_dir

LENGTH = 200
ANCHOR = 64
CROWDED = 5_000  # places of one anchor beyond which its passages are compared by their hashes, over all table parts
CHUNK = 1 << 18  # bytes of text hashed at a time; the hashes take some sixty times as much


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def whole_characters(data: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The bytes of all UTF-8 characters of which some bytes are ``cut``, so that the rest can't join into others."""
    begins = data & 0xC0 != 0x80
    return np.logical_or.reduceat(cut, np.flatnonzero(begins))[np.cumsum(begins) - 1]


class Stretches:
    """Runs of passages in one text that have the same anchor.

    ``start`` and ``end`` are their bytes, ``before`` the bytes ahead of the
    anchor, ``key`` the anchor's hash and ``whole`` that of the stretch.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> None:
        empty = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
        found, row = [empty], 0
        while row < len(ends) - 1:
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK, side="right")) - 1)
            if ends[last] - ends[row] >= length:
                found.append(self._of(data[ends[row] : ends[last]], ends[row : last + 1] - ends[row], length, anchor, ends[row]))
            row = last
        self.start, self.end, self.before, self.key, self.whole = (np.concatenate(x) for x in zip(*found, strict=True))

    @staticmethod
    def _of(data: np.ndarray, ends: np.ndarray, length: int, anchor: int, base: int) -> list[np.ndarray]:
        prefixes = prefix_hashes(data)
        at = np.arange(len(data) - anchor + 1)
        hashes = mixed(span_hashes(prefixes, at, at + anchor))
        # half of the hash decides, then the place: the first one in the passage
        low = np.uint64(0xFFFFFFFF)
        least = sliding_minimum(hashes & ~low | at.astype(np.uint64), length - anchor + 1)
        passages = np.ones(len(data) + 1, dtype=bool)  # those that don't cross the end of a text
        row, k = spread(np.minimum(length - 1, np.diff(ends)))
        passages[ends[row + 1] - 1 - k] = False
        passages = np.flatnonzero(passages[: len(least)])
        least = least[passages]
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else np.zeros(0, np.int64)
        start, end = passages[first], passages[np.append(first[1:], len(least)) - 1 if len(first) else first] + length
        place = (least[first] & low).astype(np.int64)
        whole = mixed(span_hashes(prefixes, start, end) + (place - start).astype(np.uint64))
        return [start + base, end + base, place - start, hashes[place], whole]


def common_extension(prefixes: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``limit``."""
    same = np.zeros(len(a), dtype=np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        more = np.minimum(step, limit - same)
        x, y = a + same, b + same
        same += np.where(span_hashes(prefixes, x, x + more) == span_hashes(prefixes, y, y + more), more, 0)
        step //= 2
    return same


def sort_suffixes(data: np.ndarray, prefixes: np.ndarray, suffixes: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """Merge sort of the suffixes within each group (given in order) by their first ``limit`` bytes."""
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, side="right") - first
    data = np.append(data, np.uint8(0))
    order, width = suffixes.copy(), 1
    while width < size.max(initial=0):
        use = np.flatnonzero(size > width)
        begin, place, n = first[use], use - first[use], size[use]
        run = place // width
        left = run % 2 == 0
        low = np.minimum(np.where(left, run + 1, run - 1) * width, n)  # the neighbouring run
        top = np.minimum(low + width, n)
        start = low.copy()
        own = order[use]
        while (searching := np.flatnonzero(low < top)).size:
            middle = (low[searching] + top[searching]) // 2
            other, mine = order[begin[searching] + middle], own[searching]
            same = common_extension(prefixes, other, mine, limit)
            a, b = data[other + same], data[mine + same]
            ahead = np.where(same == limit, ~left[searching], a < b)
            low[searching] = np.where(ahead, middle + 1, low[searching])
            top[searching] = np.where(ahead, top[searching], middle)
        to = begin + run // 2 * 2 * width + place % width + low - start
        order[to] = own
        width *= 2
    return order


def repeated_passages(data: np.ndarray, keys: np.ndarray, sizes: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """For every passage of the stretches laid end to end in ``data``, whether it also stands in another one."""
    prefixes = prefix_hashes(data)
    stretch, k = spread(sizes - length + 1)
    suffix = (np.cumsum(sizes) - sizes)[stretch] + k
    anchors = np.unique(keys, return_inverse=True)[1][stretch] * (length + 1) + before[stretch] - k  # equal passages agree in this
    found = np.zeros(len(suffix), dtype=bool)
    order = np.argsort(anchors, kind="stable")
    group = anchors[order]
    several = np.zeros(len(order), dtype=bool)
    several[1:] = group[1:] == group[:-1]
    several[:-1] |= several[1:]
    order, group = order[several], group[several]
    ranked = sort_suffixes(data, prefixes, suffix[order], group, length)
    beside = np.flatnonzero(group[1:] == group[:-1])
    beside = beside[common_extension(prefixes, ranked[beside], ranked[beside + 1], length) == length]
    of = np.full(len(data) + 1, -1, dtype=np.int32)
    of[suffix] = np.arange(len(suffix))
    for part in np.array_split(beside, len(beside) // 20_000 + 1):
        a, b = ranked[part], ranked[part + 1]
        same = (data[a[:, None] + np.arange(length)] == data[b[:, None] + np.arange(length)]).all(axis=1)
        found[of[a[same]]] = found[of[b[same]]] = True
    return found


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` bytes from ``a`` on equal those from ``b`` on."""
    same = np.ones(len(a), dtype=bool)
    for part in np.array_split(np.arange(len(a)), int(sizes.sum()) // CHUNK + 1):
        span, k = spread(sizes[part])
        same[part[span[data[a[part][span] + k] != data[b[part][span] + k]]]] = False
    return same


def compare_copies(table: pa.Table) -> pa.Table:
    """Answer each block which of its stretches occur again as a whole, byte by byte."""
    distinct, first, which, edges = asked_keys(table)
    values = [v.as_py() for v in table.column("values")]
    counts, sizes = (np.concatenate([unpack(v[i], np.uint32) for v in values]).astype(np.int64) for i in (0, 1))
    data = np.concatenate([unpack(v[2], np.uint8) for v in values])
    begin, other = np.cumsum(sizes) - sizes, first[which]
    same = sizes == sizes[other]
    same &= same_bytes(data, begin, begin[other], np.where(same, sizes, 0))
    times = np.bincount(which[same], counts[same], len(distinct))
    return answer_table(table, (np.where(same, times[which], counts) > 1).astype(np.uint8), edges, [])


def compare_stretches(table: pa.Table, length: int) -> pa.Table:
    """Answer each block which passages of its stretches also stand in another stretch.

    Only stretches with one anchor can have a passage in common, so about a
    megabyte of them is compared at once.
    """
    values = [v.as_py() for v in table.column("values")]
    keys = np.concatenate([unpack(k.as_py(), np.uint64) for k in table.column("keys")])
    sizes, before = (np.concatenate([unpack(v[i], np.uint32) for v in values]).astype(np.int64) for i in (0, 1))
    data = np.concatenate([unpack(v[2], np.uint8) for v in values])
    del values
    passages = sizes - length + 1
    begin, first = np.cumsum(sizes) - sizes, np.cumsum(passages) - passages
    found = np.zeros(int(passages.sum()), dtype=np.uint8)
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    filled = np.cumsum(sizes[order])[new] // CHUNK
    cuts = np.append(new[np.concatenate([[True], filled[1:] != filled[:-1]])], len(order))
    for low, high in zip(cuts, cuts[1:], strict=False):
        part = order[low:high]
        stretch, k = spread(sizes[part])
        here = repeated_passages(data[begin[part][stretch] + k], keys[part], sizes[part], before[part], length)
        stretch, k = spread(passages[part])
        found[first[part][stretch] + k] = here
    edges = np.cumsum([0, *(len(unpack(k.as_py(), np.uint64)) for k in table.column("keys"))])
    return answer_table(table, found, np.append(first, len(found))[edges], [])


def find_repeats(documents: DataFrame, text: str = "text", columns: list[str] | None = None, length: int = LENGTH, anchor: int = ANCHOR, crowded: int = CROWDED, as_text: bool = False) -> DataFrame:
    """Take every byte out of the texts that a passage of ``length`` bytes found anywhere else covers.

    Passages lie within one text; they may overlap and are judged on the texts as
    given.  Returns the given columns (default: all but the text) of each row and
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``,
    the bytes that stay (``as_text``: as a string, without characters of which a
    part is gone).  A given column with such a name is replaced.  Null texts
    count as empty.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    columns = [c for c in (columns or documents.columns) if c.lower() not in new and (columns or c != text)]
    plain = documents.select(F.col(text).alias("text"), *[F.col(c).alias(f"column_{i}") for i, c in enumerate(columns)])
    blocks = text_blocks(plain.withColumn("row", F.lit(0)), "text", [*plain.columns[1:], "row"])
    shards = max(1, blocks.count())

    def read(row: dict) -> tuple[np.ndarray, np.ndarray, Stretches]:
        data, ends = block_texts(row)
        return data, ends, Stretches(data, ends, length, anchor)

    def ask(row: dict) -> Iterator[dict]:
        own = read(row)[2]
        for kind, keys in (("anchor", own.key), ("whole", own.whole)):
            distinct, counts = np.unique(keys, return_counts=True)
            yield from questions(kind, row["block"], distinct, shards, counts.astype(np.uint32))

    def judged(own: Stretches, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which stretches seem to occur again as a whole, and which must be compared, by bytes or (crowded) by hashes."""
        (_, at), (_, first, which) = np.unique(own.key, return_inverse=True), np.unique(own.whole, return_index=True, return_inverse=True)
        places = (answers_to(answers, "anchor", np.uint32) & ~SPEAKS)[at]
        found = answers_to(answers, "whole", np.uint32)[which]
        times = found & ~SPEAKS
        speaks = (found >= SPEAKS) & (first[which] == np.arange(len(which)))
        differ = np.flatnonzero(speaks & (places > times))
        by_bytes = differ[places[differ] <= crowded]
        return np.flatnonzero(times > 1), by_bytes[np.argsort(own.key[by_bytes], kind="stable")], differ[places[differ] > crowded]

    def copies(data: np.ndarray, own: Stretches, again: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One stretch for each hash, which of them each stretch belongs to, and whether it has the same bytes."""
        _, first, which = np.unique(own.whole[again], return_index=True, return_inverse=True)
        speakers = again[first]
        other, sizes = speakers[which], own.end[again] - own.start[again]
        same = sizes == own.end[other] - own.start[other]
        same &= same_bytes(data, own.start[again], own.start[other], np.where(same & (again != other), sizes, 0))
        return speakers, which, same

    def windows(data: np.ndarray, own: Stretches, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages of crowded stretches and their hashes."""
        stretch, k = spread(own.end[which] - own.start[which] - length + 1)
        at = own.start[which][stretch] + k
        keys = np.zeros(len(at), dtype=np.uint64)
        for part in np.array_split(np.arange(len(which)), len(which) // 2_000 + 1):
            if len(part):
                sizes = own.end[which[part]] - own.start[which[part]]
                row, j = spread(sizes)
                prefixes = prefix_hashes(data[own.start[which[part]][row] + j])
                inside = np.flatnonzero((stretch >= part[0]) & (stretch <= part[-1]))
                place = (np.cumsum(sizes) - sizes)[stretch[inside] - part[0]] + k[inside]
                keys[inside] = mixed(span_hashes(prefixes, place, place + length))
        return at, keys

    def ask_again(row: dict) -> Iterator[dict]:
        data, _, own = read(row)
        again, by_bytes, rest = judged(own, row["answers"])
        speakers, of, same = copies(data, own, again)
        times = np.bincount(of[same], minlength=len(speakers)).astype(np.uint32)
        for shard, (low, high) in enumerate(part_edges(own.whole[speakers], shards)):
            if low < high:
                which = speakers[low:high]
                sizes = own.end[which] - own.start[which]
                stretch, k = spread(sizes)
                values = [times[low:high], sizes.astype(np.uint32), data[own.start[which][stretch] + k]]
                yield {"kind": "copies", "shard": shard, "block": row["block"], "keys": pack(own.whole[which]), "values": [pack(v) for v in values]}
        for shard, (low, high) in enumerate(part_edges(own.key[by_bytes], shards)):
            if low < high:
                which = by_bytes[low:high]
                sizes = own.end[which] - own.start[which]
                stretch, k = spread(sizes)
                values = [sizes.astype(np.uint32), own.before[which].astype(np.uint32), data[own.start[which][stretch] + k]]
                yield {"kind": "bytes", "shard": shard, "block": row["block"], "keys": pack(own.key[which]), "values": [pack(v) for v in values]}
        distinct, counts = np.unique(windows(data, own, rest)[1], return_counts=True)
        yield from questions("hash", row["block"], distinct, shards, counts.astype(np.uint32))

    def take_out(row: dict) -> Iterator[dict]:
        data, ends, own = read(row)
        answers = row["answers"] or []
        again, by_bytes, rest = judged(own, answers)
        _, of, same = copies(data, own, again)
        again = again[same & (answers_to(answers, "copies", np.uint8) > 0)[of]]
        stretch, k = spread(own.end[by_bytes] - own.start[by_bytes] - length + 1)
        found = (own.start[by_bytes][stretch] + k)[answers_to(answers, "bytes", np.uint8) > 0]
        at, keys = windows(data, own, rest)
        times = (answers_to(answers, "hash", np.uint32) & ~SPEAKS)[np.unique(keys, return_inverse=True)[1]] if len(keys) else np.zeros(0)
        found = np.concatenate([found, at[times > 1]])
        begins, stops = np.concatenate([own.start[again], found]), np.concatenate([own.end[again], found + length])
        order = np.argsort(begins, kind="stable")
        begins, stops = begins[order], np.maximum.accumulate(stops[order])
        apart = np.concatenate([[True], begins[1:] > stops[:-1]])[: len(begins)]
        steps = np.zeros(len(data) + 1, dtype=np.int8)
        steps[begins[apart]] = 1
        steps[stops[np.append(np.flatnonzero(apart)[1:] - 1, len(stops) - 1)[: apart.sum()]]] = -1
        gone = np.cumsum(steps, dtype=np.int8)[:-1].view(bool)
        for other, low, high in zip(row["rows"], ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            cut = gone[low:high]
            n = int(np.count_nonzero(cut))
            spans = int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum()) if n else 0
            if n and as_text:
                cut = whole_characters(data[low:high], cut)
            kept = (data[low:high][~cut] if n else data[low:high]).tobytes()
            yield other | {"n_bytes": high - low, "n_removed": n, "n_spans": spans, "kept": kept.decode() if as_text else kept}

    counted = map_rows(blocks, ask, QUESTION).groupBy("kind", "shard").applyInArrow(add_counts, ANSWER).checkpoint()
    asked = map_rows(blocks.join(by_block(counted), "block"), ask_again, QUESTION).checkpoint()
    compared = asked.where("kind = 'bytes'").groupBy("kind", "shard").applyInArrow(lambda table: compare_stretches(table, length), ANSWER)
    copied = asked.where("kind = 'copies'").groupBy("kind", "shard").applyInArrow(compare_copies, ANSWER)
    crowds = asked.where("kind = 'hash'").groupBy("kind", "shard").applyInArrow(add_counts, ANSWER)
    answers = by_block(counted.union(compared).union(copied).union(crowds))
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in plain.schema[1:])
    out = map_rows(blocks.join(answers, "block", "left"), take_out, f"{kinds}row int, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    return out.select(*plain.columns[1:], *new).toDF(*columns, *new)


def remove_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents with their repeated passages taken out of the text.

    A character of which only some bytes were repeated goes as a whole.  A null text becomes empty.
    """
    names = documents.columns
    plain = documents.toDF(*[f"c{i}" for i in range(len(names))])
    own = f"c{names.index(text)}"
    found = find_repeats(plain, own, length=length, as_text=True)
    return found.withColumn(own, F.col("kept")).select(*plain.columns).toDF(*names)
