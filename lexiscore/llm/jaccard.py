"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

1. How many documents hold each shingle is counted over the whole corpus.  A
   document can only have a partner if enough of its shingles occur elsewhere;
   most documents drop out here.
2. Documents with equal sets become one class.  In each class the shingles are
   ordered by rarity; two similar sets must share one of the first few (the
   prefix).  Classes with the same prefix and size form a group, and only groups
   are listed under the shingles of their prefix.
3. Every class is first compared with the central class of each of its lists, which
   links most of a large group of near copies without comparing all of its pairs.  Then
   the pairs whose members aren't connected yet are expanded and verified, so
   every link between documents that would otherwise be apart is found.  A short
   parity sketch of each set bounds from below in how many shingles two sets
   differ; pairs that differ too much for certain are never made.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.arrow_text import mixed, run_hashes, spread, word_hashes
from lexiscore.llm.exchange import ANSWER, QUESTION, SPEAKS, add_counts, answers_to, block_texts, by_block, dealt_checkpoint, map_rows, questions, text_blocks, unpack
from lexiscore.llm.katz import IN_WORD
from lexiscore.operators.components import connected_components
from lexiscore.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH_BITS = 512
COUNTED = np.uint64(2**64 - 2**16)  # part of a hash by which shingles are counted; sharing it can only make one look more common


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin.

    A text with fewer words has one shingle of all its words.
    """
    words, first = word_hashes(data, offsets, IN_WORD)
    counts = np.diff(first)
    row, k = spread(np.maximum(counts - size + 1, 0))
    hashes = [run_hashes(words, size)[first[row] + k]]
    rows = [row]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            rows.append(short)
            hashes.append(mixed(run_hashes(words, n)[first[short]] + np.uint64(n)))
    row, every = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(every)
    order = order[np.argsort(row[order].astype(np.uint16 if len(counts) < 65536 else np.int64), kind="stable")]
    row, every = row[order], every[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (every[1:] != every[:-1])
    return every[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of the hashes falls on each of ``SKETCH_BITS`` places, as 64-bit integers.

    Each hash in only one of two sets flips one bit, so two sketches differ in at
    most as many bits as the sets differ in hashes.
    """
    places = (hashes % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def _sets(row: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
    data, ends = block_texts(row)
    every, firsts, done = [], [np.zeros(1, np.int64)], 0
    step = max(1, len(ends) * (1 << 20) // max(1, len(data)))  # about a megabyte at once
    for k in range(0, len(ends) - 1, step):
        edges = ends[k : k + step + 1]
        hashes, first = shingle_sets(data[edges[0] : edges[-1]], edges - edges[0], size)
        every.append(hashes)
        firsts.append(first[1:] + done)
        done += len(hashes)
    return np.concatenate(every) if every else np.zeros(0, np.uint64), np.concatenate(firsts)


def described_sets(blocks: DataFrame, doc_id: str, kind: str, size: int, percent: int) -> DataFrame:
    """Each document's set: ``n_shingles``, a 128-bit ``key`` of the whole set and, where a partner is possible, its ``prefix``, the ``shared`` shingles and their ``sketch``."""
    shards = max(1, blocks.count())

    def ask(row: dict) -> Iterator[dict]:
        keys, counts = np.unique(_sets(row, size)[0] & COUNTED, return_counts=True)
        yield from questions("shingle", row["block"], keys, shards, counts.astype(np.uint32))

    def describe(row: dict) -> Iterator[dict]:
        hashes, first = _sets(row, size)
        counts = answers_to(row["answers"] or [], "shingle", np.uint32) & ~SPEAKS
        often = counts[np.unique(hashes & COUNTED, return_inverse=True)[1]] if len(hashes) else counts
        sums = np.concatenate([[0], np.cumsum(often > 1)])
        other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(7)))])
        same = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        for place, (own, low, high) in enumerate(zip(row["rows"], first[:-1].tolist(), first[1:].tolist(), strict=True)):
            n = high - low
            found = {"block": row["block"], "place": place, "doc_id": own[doc_id], "n_shingles": n, "key": None, "prefix": None, "shared": None, "common": None, "sketch": None}
            needed = -(-percent * n // 100)
            if n and sums[high] - sums[low] >= needed:
                own, df = hashes[low:high], often[low:high]
                rare = np.lexsort((own, df))[: n - needed + 1]
                found["key"] = (same[high] - same[low]).tobytes() + (other[high] - other[low]).tobytes()
                found["prefix"] = own[rare[df[rare] > 1]].view(np.int64).tolist()
                found["shared"] = own[df > 1].view(np.int64).tolist()
                found["sketch"] = parity_sketch(own[df > 1]).tolist()
                found["common"] = float(np.log(df).mean())
            yield found

    answers = by_block(map_rows(blocks, ask, QUESTION).groupBy("kind", "shard").applyInArrow(add_counts, ANSWER))
    return map_rows(blocks.join(answers, "block", "left"), describe, f"block long, place int, doc_id {kind}, n_shingles long, key binary, prefix array<long>, shared array<long>, common double, sketch array<long>")


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets are similar enough."""
    side = lambda x: classes.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"shared_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select(pairs.columns)


def _prefix_lists(classes: DataFrame) -> DataFrame:
    """The classes under each ``shingle`` of their prefix that other groups have too, and under their group if it has several."""
    grouped = classes.select("key", "n", F.size("shared").alias("s"), "common", "prefix", F.xxhash64("n", "prefix").alias("group"))
    groups = grouped.groupBy("group").agg(F.min("prefix").alias("prefix"), F.count(F.lit(1)).alias("members"))
    lists = groups.select("group", "members", F.explode(F.concat("prefix", F.array("group"))).alias("shingle"))
    own = F.max(F.when(F.col("shingle") == F.col("group"), F.col("members")))
    useful = lists.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups"), own.alias("members")).where("groups > 1 or members > 1")
    lists = lists.join(useful, "shingle", "left_semi").select("shingle", "group")
    return lists.join(grouped.drop("prefix"), "group").select("shingle", "key", "n", "s", "common")


def _centre_pairs(listed: DataFrame, near: Callable[[str, str], str]) -> DataFrame:
    """Each class with the most central class of its lists."""
    # the text that most others were copied from has the most common shingles: it is its lists' centre
    centres = listed.groupBy("shingle").agg(F.max_by(F.struct("common", "key", "n", "s"), "common").alias("first"), F.count(F.lit(1)).alias("k")).where("k > 1")
    pairs = listed.join(centres, "shingle").where(f"key != first.key and {near('', 'first.')}")
    return pairs.groupBy("key").agg(F.max_by("first.key", "first.common").alias("b")).select(F.col("key").alias("a"), "b")


def _pairs_left(listed: DataFrame, components: DataFrame, classes: DataFrame, near: Callable[[str, str], str], percent: int) -> DataFrame:
    """Pairs that share a list and may be similar, but lie in different components, ``from`` and ``to``."""
    parts = listed.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed_lists = parts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = parts.join(mixed_lists.select("shingle"), "shingle").join(classes.select("key", "sketch"), "key")
    one = left.select("shingle", F.struct("component", "key", "n", "s", "sketch").alias("x"))
    two = one.select("shingle", F.col("x").alias("y"))
    # shingles that occur nowhere else are differences for certain; the sketches count some of the others
    bits = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_BITS // 64))
    alike = f"{100 + percent} * (x.n - x.s + y.n - y.s + {bits}) <= {100 - percent} * (x.n + y.n)"
    pairs = one.join(two, (one["shingle"] == two["shingle"]) & F.expr(f"x.component < y.component and {near('x.', 'y.')} and {alike}"))
    return pairs.selectExpr("x.key as a", "y.key as b", "x.component as from", "y.component as to").distinct()


def _components(blocks: DataFrame, doc_id: str, kind: str, size: int, percent: int) -> DataFrame:
    """The set size of every document, and ``first``: the smallest document it is connected with (null: none but itself)."""
    sets = described_sets(blocks, doc_id, kind, size, percent).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "block", "place")).alias("first")
    classes = sets.where("key is not null").groupBy("key").agg(F.min(F.struct("n_shingles", "common", "prefix", "shared", "sketch")).alias("s"), first)
    classes = dealt_checkpoint(classes.select("key", F.col("s.n_shingles").alias("n"), "s.common", "s.prefix", "s.shared", "s.sketch", "first"))
    listed = _prefix_lists(classes).checkpoint()

    # two sets have no more in common than the shingles of either that occur elsewhere at all
    near = lambda a, b: f"{100 + percent} * least({a}s, {b}s) >= {percent} * ({a}n + {b}n)"
    components = connected_components(_verified(_centre_pairs(listed, near), classes, percent).checkpoint())
    found = _verified(_pairs_left(listed, components, classes, near, percent), classes, percent)
    joined = connected_components(found.select(F.col("from").alias("a"), F.col("to").alias("b")).distinct().checkpoint())

    own = classes.select("key", "first").join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("node", F.coalesce("component", "key")).drop("component")
    own = own.join(joined, "node", "left").select("key", "first", F.coalesce("component", "node").alias("component"))
    smallest = own.groupBy("component").agg(F.min("first").alias("first"))
    named = own.select("key", "component").join(smallest, "component").select("key", "first")
    return sets.select("block", "place", "doc_id", "n_shingles", "key").join(named, "key", "left")


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs without white space, with A-Z in lower case.  Returns one row
    for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links can reach.  A document with fewer words has one
    shingle; one without words, or with a null text, is linked with nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = _components(text_blocks(documents, text, [doc_id]), doc_id, documents.schema[doc_id].dataType.simpleString(), size, percent)
    return found.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all its columns.

    Of repeated rows one stays.  Documents without words all stay, and a null text stays null.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    names = [f"column_{i}" for i in range(len(documents.columns))]
    plain = documents.toDF(*names)
    own_id, own_text = (names[documents.columns.index(c)] for c in (doc_id, text))
    plain = plain.withColumn("no_text", F.isnull(own_text))
    others = [c for c in plain.columns if c != own_text]
    blocks = text_blocks(plain, own_text, others)
    found = _components(blocks, own_id, plain.schema[own_id].dataType.simpleString(), size, percent)
    stay = found.where("first is null or (first.block = block and first.place = place)").groupBy("block").agg(F.collect_list("place").alias("stay"))

    def keep(row: dict) -> Iterator[dict]:
        data, ends = block_texts(row)
        raw = data.tobytes()
        for k in sorted(row["stay"]):
            own = row["rows"][k]
            yield own | {own_text: None if own["no_text"] else raw[ends[k] : ends[k + 1]].decode()}

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    return map_rows(blocks.join(stay, "block"), keep, schema).select(*names).toDF(*documents.columns)
