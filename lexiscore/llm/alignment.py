"""Align the tokens of two tokenizers: which ids of one stand for which ids of the other, and how often.

Both tokenizers cut the same bytes.  Places where tokens of both end cut a text
into groups, and the last tokens of a group are linked.  Most groups hold one
token of each with the same bytes.  For these, a precomputed array maps each id of
the first tokenizer to the second's, and counting them takes one vector as long as
the vocabulary.  Only the links of other groups are shuffled as pairs of ids.

Every text is encoded once; its links are stored until all are counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from lexiscore.llm.arrow_text import CHUNK_BYTES
from lexiscore.session import checked_broadcast, ensure_checkpoint_dir, scratch_path

SPACE = "▁"  # stands for a space in the second vocabulary
# how a byte-level tokenizer cuts a text before it joins bytes
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 500_000  # characters; the faster library of the two gives up on white space twice as long
LOW = 2**32 - 1
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, mapped array<int>, others array<long>"


def byte_of_character() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: printable ones for themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Encodes with a byte-level vocabulary (a, a ``tokenizers`` file) and a sentencepiece model (b), and aligns their tokens."""

    def __init__(self, path_a: str, path_b: str) -> None:
        with open(path_a, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        code = byte_of_character()
        ranks = {bytes(code[c] for c in token): i for token, i in vocabulary.items()}  # ids follow the order of the merges
        self.a = Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_of_long = Tokenizer.from_file(path_a)
        self.a_of_long.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        plain = [not (self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_byte(i)) for i in range(len(pieces))]
        self.bytes_b = [p.replace(SPACE, " ").encode() if plain[i] else bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else b"" for i, p in enumerate(pieces)]
        ids = {x: i for i, x in enumerate(self.bytes_b) if x and not plain[i]} | {x: i for i, x in enumerate(self.bytes_b) if plain[i]}
        self.same_bytes = np.array([ids.get(x, -1) for x in bytes_a], dtype=np.int64)
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in table]) for table in (bytes_a, self.bytes_b))
        self.size = max(len(bytes_a), len(pieces))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The tokens of both for a text after a space, which the second adds by itself; none unless both spell it."""
        if text:
            a = self.a.encode_ordinary(f" {text}") if len(text) < LONG_TEXT else self.a_of_long.encode(f" {text}", add_special_tokens=False).ids
            b = self.b.encode(text)
            if b"".join(map(self.bytes_b.__getitem__, b)) == f" {text}".encode():
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The groups and links of each text."""
        ids = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(x[k]) for x in ids]) for k in (0, 1))
        a, b = (np.array([i for x in ids for i in x[k]], dtype=np.int64) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        is_end = np.zeros((2, (ends_a[-1] if len(a) else 0) + 1), dtype=bool)
        is_end[0, ends_a], is_end[1, ends_b] = True, True
        closes_a, closes_b = is_end[1, ends_a], is_end[0, ends_b]
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)

        # the groups as text, each with its tokens of a, then those of b
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + self.size * closes_a
        order[np.arange(len(b)) + last_a[group_b] + 1] = b + 2 * self.size * closes_b
        lists = lambda counts, values: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)
        groups = pc.binary_join(lists(n_a + n_b, self.written.take(pa.array(order))), "")
        digests = [sha256(g[:-1].encode()).hexdigest() if g else "" for g in groups.to_pylist()]

        link_a, link_b = a[last_a], b[last_b]
        text = np.repeat(np.arange(len(texts)), n_a)[last_a]
        mapped = self.same_bytes[link_a] == link_b
        count = lambda which: np.bincount(text[which], minlength=len(texts))
        return {
            "n_a": pa.array(n_a, pa.int64()),
            "n_b": pa.array(n_b, pa.int64()),
            "n_groups": pa.array(count(slice(None)), pa.int64()),
            "groups_sha256": pa.array(digests, pa.string()),
            "mapped": lists(count(mapped), pa.array(link_a[mapped], pa.int32())),
            "others": lists(count(~mapped), pa.array((link_a << 32 | link_b)[~mapped])),
        }


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner for two tokenizer files, made on first use."""
    return Aligner(path_a, path_b)


def _aligned(rows: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every text (columns ``doc_id`` and ``text``) and store the links; repeated rows stay apart by their ``row``."""
    spark = rows.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(path_a, path_b)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            edges = np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=0)).tolist()
            for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if start < end:
                    part = batch.slice(start, end - start)
                    found = own.align(part.column("text").to_pylist())
                    yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *found.values()], names=["row", "doc_id", *found])

    path = scratch_path(spark, "aligned")
    rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, ALIGNED).write.parquet(path)
    return spark.read.schema(ALIGNED).parquet(path)


def _counted(aligned: DataFrame, same_bytes: np.ndarray, size_b: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """How often each id of the first tokenizer is linked to that of the same bytes, the highest count of
    each id of the second, and the other links: ``pair`` (both ids in one number), ``n`` and ``best``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same_bytes), dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["a_id", "n"])

    mapped, highest = np.zeros(len(same_bytes), dtype=np.int64), np.zeros(size_b, dtype=np.int64)
    totals = aligned.select("mapped").mapInArrow(count, "a_id long, n long").groupBy("a_id").agg(F.sum("n").alias("n"))
    for row in totals.collect():  # at most the first vocabulary
        mapped[row["a_id"]] = row["n"]
    met = np.flatnonzero(mapped)
    np.maximum.at(highest, same_bytes[met], mapped[met])
    others = aligned.select(F.explode("others").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    b_id = F.col("pair").bitwiseAND(LOW).cast("int").alias("b_id")
    for row in others.groupBy(b_id).agg(F.max("n").alias("n")).collect():  # at most the second vocabulary
        highest[row["b_id"]] = max(highest[row["b_id"]], row["n"])
    of_b = aligned.sparkSession.createDataFrame([(int(i), int(highest[i])) for i in np.flatnonzero(highest)], "b_id int, highest long")
    best = others.select("pair", "n", b_id).join(F.broadcast(of_b), "b_id")
    return mapped, highest, best.select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def count_links(documents: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """How often tokens of both tokenizers are linked: ``a_id``, ``b_id``, ``n``, and ``best`` for the highest counts of a ``b_id``."""
    ensure_checkpoint_dir(documents.sparkSession)
    own = aligner(path_a, path_b)
    aligned = _aligned(documents.select(F.lit(0).cast("long").alias("doc_id"), F.col(text).alias("text")), path_a, path_b)
    mapped, highest, others = _counted(aligned, own.same_bytes, len(own.bytes_b))
    rows = [(int(a), int(b), int(mapped[a]), bool(mapped[a] == highest[b])) for a in np.flatnonzero(mapped) for b in [own.same_bytes[a]]]
    regular = documents.sparkSession.createDataFrame(rows, "a_id int, b_id int, n long, best boolean")
    return regular.unionByName(others.select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(LOW).cast("int").alias("b_id"), "n", "best"))


def align_texts(documents: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text fit together.

    Returns a row for each input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links that are the most frequent of their
    second id), ``count_sum`` (how often the links occur in all texts, summed) and
    ``groups_sha256``.  Texts that are null, empty or not spelled alike by both
    tokenizers have no tokens: zeros and an empty digest.  Repeated rows stay apart.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    own = aligner(path_a, path_b)
    aligned = _aligned(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), path_a, path_b)
    mapped, highest, others = _counted(aligned, own.same_bytes, len(own.bytes_b))
    is_best = mapped == highest[own.same_bytes]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("mapped")
            ids, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(values[ids]))[ends])) for values in (is_best.astype(np.int64), mapped)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], names=[*batch.schema.names[:-1], "n_best", "count_sum"])

    columns = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    found = aligned.select(*columns, "mapped").mapInArrow(look_up, ALIGNED.split(", mapped")[0] + ", n_best long, count_sum long")
    more = aligned.select("row", F.explode("others").alias("pair")).join(checked_broadcast(others), "pair")
    more = more.groupBy("row").agg(F.sum("n").alias("more_sum"), F.count_if("best").alias("more_best"))
    plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return found.join(more, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")
