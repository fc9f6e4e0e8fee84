"""Score texts with a Katz back-off model of words and word pairs.

A pair seen in training has its Good-Turing discounted count over that of its
first word.  The mass so freed goes to the words not seen after the first word,
in proportion to their own (also discounted) probability; the weight of each
first word makes its probabilities sum to one.

Texts are packed into blocks.  A block asks the count tables, which are split by
key hash, only once for each of its distinct words and pairs, so a frequent word
costs one entry a block, not one a text.  Answers come back in the order of the
questions.  Three such exchanges give the counts, the back-off weights and then
the scores; nothing grows on the driver but one row of totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.arrow_text import MIX, mixed, text_chunks, word_hashes
from lexiscore.llm.exchange import ANSWER, QUESTION, answer_table, answers_to, asked_keys, by_block, dealt_checkpoint, map_rows, pack, questions, unpack
from lexiscore.session import ensure_checkpoint_dir

BLOCK_TOKENS = 2_000_000
DISCOUNTED = 5  # counts up to this one are discounted
BEGIN, END = np.uint64(1), np.uint64(2)  # stand for words before and after the text
SMOOTHING = 0.1  # of the plain word model that scores are compared with
SPEAKER = np.int64(1 << 62)  # added to a count for the one block that speaks for its key
ALONE = np.int64(1 << 61)  # added to the count of a word that no other block has

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[32, *range(9, 14)]] = False


class Totals(NamedTuple):
    """What the whole model needs to know about its training texts."""

    tokens: int
    words: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    unknown: float  # probability left for all unknown words together


def by_frequency(often: np.ndarray) -> np.ndarray:
    """The places of a vocabulary's words, most frequent first; texts written in these ranks compress well."""
    return np.argsort(-often.astype(np.int64), kind="stable")


class Block:
    """Texts as places in their sorted vocabulary, and their distinct pairs sorted by key."""

    def __init__(self, row: dict) -> None:
        self.words = unpack(row["words"], np.uint64)
        self.tokens = by_frequency(unpack(row["often"], np.uint32))[unpack(row["tokens"], np.uint32)]
        self.lengths = np.array(row["lengths"], dtype=np.int64)
        self.training = np.array(row["training"], dtype=bool)
        first = np.cumsum(self.lengths) - self.lengths
        before = np.concatenate([[0], self.tokens[:-1]])
        before[first] = np.searchsorted(self.words, BEGIN)
        pairs, which = np.unique(before << 32 | self.tokens, return_inverse=True)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        keys = mixed(self.words[left] * MIX + self.words[right])
        order = np.argsort(keys)
        self.before, self.keys, self.left, self.right = before, keys[order], left[order], right[order]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.pair = rank[which]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in the training texts."""
        use = np.repeat(self.training, self.lengths)
        words = np.bincount(self.tokens[use], minlength=len(self.words))
        words[np.searchsorted(self.words, BEGIN)] = self.training.sum()
        return words.astype(np.uint32), np.bincount(self.pair[use], minlength=len(self.keys)).astype(np.uint32)


def _blocks(documents: DataFrame, text: str, doc_id: str, training: str, block_tokens: int) -> DataFrame:
    kind = documents.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        ids, flags, size, number = [], [], 0, TaskContext.get().partitionId() << 32

        def full() -> pa.RecordBatch:
            hashes = np.concatenate([h for h, _ in held])
            words, tokens = np.unique(np.append(hashes, BEGIN), return_inverse=True)
            often = np.bincount(tokens[:-1], minlength=len(words)).astype(np.uint32)
            rank = np.empty(len(words), dtype=np.uint32)
            rank[by_frequency(often)] = np.arange(len(words), dtype=np.uint32)
            lengths = np.concatenate([n for _, n in held])
            row = [[number], [pa.concat_arrays(ids).to_pylist()], [np.concatenate(flags)], [lengths], [pack(words)], [pack(often)], [pack(rank[tokens[:-1]])]]
            types = [pa.int64(), pa.list_(ids[0].type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types, strict=True)], names=["block", "doc_ids", "training", "lengths", "words", "often", "tokens"])

        for batch in batches:
            for first_row, end_row, data, offsets in text_chunks(batch.column(2)):
                hashes, first = word_hashes(data, offsets, IN_WORD)
                hashes = np.maximum(hashes, END + np.uint64(1))
                lengths = np.diff(first) + 1
                tokens = np.full(len(hashes) + len(lengths), END)
                tokens[np.arange(len(hashes)) + np.repeat(np.arange(len(lengths)), lengths - 1)] = hashes
                held.append((tokens, lengths))
                ids.append(batch.column(0).slice(first_row, end_row - first_row))
                flags.append(batch.column(1).slice(first_row, end_row - first_row).to_numpy(zero_copy_only=False).astype(bool))
                size += len(tokens)
                if size >= block_tokens:
                    yield full()
                    held, ids, flags, size, number = [], [], [], 0, number + 1
        if held:
            yield full()

    rows = documents.select(F.col(doc_id).alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("training"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"block long, doc_ids array<{kind}>, training array<boolean>, lengths array<long>, words binary, often binary, tokens binary")


def count_keys(table: pa.Table) -> pa.Table:
    """Total count of every key asked for; ``SPEAKER`` is added for one of those that ask for the key, ``ALONE`` for the only one that asks for a word."""
    distinct, first, which, edges = asked_keys(table)
    asked = np.concatenate([unpack(v.as_py()[0], np.uint32) for v in table.column("values")])
    counts = np.bincount(which, asked, len(distinct)).astype(np.int64)
    found = counts[which]
    found[first] += SPEAKER
    if table.column("kind")[0].as_py() == "word":
        found[(np.bincount(which) == 1)[which]] += ALONE
    real = counts[distinct != BEGIN]
    often = np.bincount(np.minimum(real, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return answer_table(table, found, edges, [int(real.sum()), int((real > 0).sum()), *often.tolist()])


def discounts(often: list[int]) -> np.ndarray:
    """Katz's Good-Turing discount ratios for counts 0 to ``DISCOUNTED`` from how many keys have each count.

    Where the counts of a small table give no ratio between 0 and 1, half an
    occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 1)
    once = often[0]
    common = (DISCOUNTED + 1) * often[DISCOUNTED] / once if once else 1
    for r in range(1, DISCOUNTED + 1):
        ratio = ((r + 1) * often[r] / (r * often[r - 1]) - common) / (1 - common) if often[r - 1] and common != 1 else 0
        out[r] = ratio if 0 < ratio < 1 else (r - 0.5) / r
    return out


def discounted(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Counts after the discount."""
    return counts * ratios[np.where(counts <= DISCOUNTED, counts, 0)]


class Known(NamedTuple):
    """A block with its counts, the words and pairs it speaks for, and the probability of each of its words."""

    block: Block
    words: np.ndarray
    pairs: np.ndarray
    own_words: np.ndarray
    own_pairs: np.ndarray
    alone: np.ndarray
    chance: np.ndarray


def _known(row: dict, totals: Totals) -> Known:
    block = Block(row)
    words, pairs = (answers_to(row["answers"], kind, np.int64) for kind in ("word", "pair"))
    own_words, own_pairs = words >= SPEAKER, pairs >= SPEAKER
    alone = words & ALONE > 0
    words, pairs = words & (ALONE - 1), pairs & (ALONE - 1)
    chance = discounted(words, totals.word_discounts) / max(1, totals.tokens)
    if totals.tokens and not _freed(totals):
        chance *= totals.tokens / (totals.tokens + 1)
    chance[words == 0] = totals.unknown
    return Known(block, words, pairs, own_words, own_pairs, alone, chance)


def _freed(totals: Totals) -> bool:
    return totals.unknown != 1 / (totals.tokens + 1)


def free_after(missing: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """What is free after first words, from the occurrences left there and the probability of the words seen there."""
    return np.where(missing < 1e-6, -1, missing) / np.maximum(1 - chance, 1e-300)


class Share(NamedTuple):
    """What a block knows of the occurrences left after each of its words and of the probability of the words seen there.

    ``unseen`` tells after which words it has a pair that training lacks, and
    ``ask`` which words it must ask about: not those that no other block has, nor
    those of which it knows nothing new and needs only a sign that it can tell.
    """

    missing: np.ndarray
    chance: np.ndarray
    unseen: np.ndarray
    ask: np.ndarray


def _share(known: Known, totals: Totals) -> Share:
    left, n = known.block.left, len(known.words)
    own, counts = known.own_pairs & (known.pairs > 0), discounted(known.pairs, totals.pair_discounts)
    taken = np.bincount(left[own], counts[own], n)
    chance = np.bincount(left[own], known.chance[known.block.right[own]], n)
    unseen = np.bincount(left[known.pairs == 0], minlength=n) > 0
    surely_free = np.bincount(left, known.pairs - counts, n) > 1e-3
    silent = ~known.own_words & (np.bincount(left[own], minlength=n) == 0) & ~unseen & surely_free
    return Share(known.words * known.own_words - taken, chance, unseen, (known.words > 0) & ~known.alone & ~silent)


def weigh_keys(table: pa.Table) -> pa.Table:
    """What is free after each first word asked for, as a multiple of the probability of the words not seen there.

    It is in occurrences of the first word.  Where no count was discounted, one
    more occurrence is free, and the answer is negative.  Those who have seen all
    pairs of their texts only need its sign, and get 1 or -1.
    """
    distinct, _, which, edges = asked_keys(table)
    missing, chance = (np.bincount(which, np.concatenate([unpack(v.as_py()[i], np.float64) for v in table.column("values")]), len(distinct)) for i in range(2))
    free = free_after(missing, chance)
    needed = np.concatenate([unpack(v.as_py()[2], np.uint8) for v in table.column("values")])
    return answer_table(table, np.where(needed, free[which], np.sign(free)[which]), edges, [])


def score_texts(
    documents: DataFrame,
    training: str,
    text: str = "text",
    doc_id: str = "doc_id",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``training`` (SQL) holds.

    Words are runs without white space, A-Z in lower case; each text ends with an
    end token.  All unknown words together have the probability that discounting
    leaves.  Returns the id as ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies alone)
    and ``score``.  Null texts count as empty, and a null condition as false.
    Without training texts every token is unknown and has probability one.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kind = documents.schema[doc_id].dataType.simpleString()
    out = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = dealt_checkpoint(_blocks(documents, text, doc_id, training, block_tokens).repartition(parts, "block"))
    shards = max(1, blocks.count())

    def ask(row: dict) -> Iterator[dict]:
        block = Block(row)
        words, pairs = block.counts()
        yield from questions("word", row["block"], block.words, shards, words)
        yield from questions("pair", row["block"], block.keys, shards, pairs)

    counted = map_rows(blocks, ask, QUESTION).groupBy("kind", "shard").applyInArrow(count_keys, ANSWER)
    # dealt out like the blocks, the counts stay where they are in both joins below
    counted = dealt_checkpoint(counted.groupBy("block").agg(F.collect_list(F.struct("kind", "shard", "found", "totals")).alias("answers")))
    sums = counted.select(F.explode("answers").alias("a")).select("a.kind", F.posexplode("a.totals").alias("k", "n")).groupBy("kind", "k").agg(F.sum("n").alias("n")).collect()  # 14 rows
    found = {(r["kind"], r["k"]): r["n"] for r in sums}
    of = {name: [found.get((name, k), 0) for k in range(DISCOUNTED + 3)] for name in ("word", "pair")}
    tokens, words, *often = of["word"]
    ratios = discounts(often)
    unknown = sum((1 - ratios[r]) * r * often[r - 1] for r in range(1, DISCOUNTED + 1)) / max(1, tokens)
    totals = Totals(tokens, words, ratios, discounts(of["pair"][2:]), (unknown or 1 / (tokens + 1)) if tokens else 1.0)

    def ask_weights(row: dict) -> Iterator[dict]:
        known = _known(row, totals)
        missing, chance, unseen, ask = _share(known, totals)
        yield from questions("weight", row["block"], known.block.words[ask], shards, missing[ask], chance[ask], unseen[ask].astype(np.uint8))

    weighed = map_rows(blocks.join(counted, "block"), ask_weights, QUESTION).groupBy("kind", "shard").applyInArrow(weigh_keys, ANSWER)

    def score(row: dict) -> Iterator[dict]:
        known = _known(row, totals)
        block = known.block
        share = _share(known, totals)
        free = np.where(known.alone, free_after(share.missing, share.chance), 1.0)
        free[share.ask] = answers_to(row["weights"] or [], "weight", np.float64)
        weight = np.where(known.words > 0, free / np.maximum(known.words + (free < 0), 1), 1.0)
        before, pairs, count = block.before, known.pairs[block.pair], known.words[block.tokens]
        with np.errstate(divide="ignore"):
            seen = np.log10(discounted(pairs, totals.pair_discounts)) - np.log10(known.words + (weight < 0))[before]
            rare = np.log10(np.abs(weight))[before] + np.log10(known.chance)[block.tokens]
        base = np.log10((count + SMOOTHING) / (totals.tokens + SMOOTHING * (totals.words + 1)))
        first = np.cumsum(block.lengths) - block.lengths
        sums = [np.add.reduceat(x, first).tolist() for x in ((count > 0).astype(np.int64), base, np.where(pairs > 0, seen, rare))]
        for doc, n, n_known, base_score, own in zip(row["doc_ids"], block.lengths.tolist(), *sums, strict=True):
            yield {"doc_id": doc, "n_tokens": n, "n_known": n_known, "train_tokens": totals.tokens, "base_score": base_score, "score": own}

    weights = by_block(weighed).withColumnRenamed("answers", "weights")
    return map_rows(blocks.join(counted, "block").join(weights, "block", "left"), score, out)
