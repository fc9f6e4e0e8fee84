"""Token stores and packed sequences against the tokenizer library itself, on made-up texts."""

import bisect
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiscore.llm.packing import pack_documents, plan_best_fit
from lexiscore.llm.token_store import encode_ids, ids_at, read_tokens, write_tokens
from lexiscore.session import scratch_path

TEXTS = [None, "", " ", "Hello, wörld!\n\nIt's  42\tdays — ÉCOLE x y", "á ́b <|endoftext|> ΣΑΣ İ", "日本語 text", "same text", "same text", "lots of words " * 3000]
TEXTS += ["<|ENDOFTEXT|> a <|EndOfText|>", "J\u030c H\u0331 T\u0308 W\u030a Y\u030a", "Plain PLAIN It's IT'S End."]


def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(path):
    own = Tokenizer.from_file(path)
    return [np.array([*own.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for t in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids = expected(file)
    documents = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string")
    path = scratch_path(spark, "test-tokens")
    write_tokens(documents, path, file, 1, partitions=3, segment_tokens=20)
    rows = read_tokens(spark, path).orderBy("doc_id").collect()
    assert [bytes(r["ids"]) for r in rows] == [x.tobytes() for x in reversed(ids)]
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(x) for x in reversed(ids)])[:-1].tolist()]


def test_any_id_is_read_alone():
    rng = np.random.default_rng(5)
    ids = (rng.integers(0, 2**32, 5000, dtype=np.uint64) >> rng.integers(0, 32, 5000, dtype=np.uint64)).astype(np.uint32)
    levels = encode_ids(ids)
    places = rng.permutation(5000)
    assert (ids_at(levels, places) == ids[places]).all()
    assert ids_at(levels, np.array([77]))[0] == ids[77]


@pytest.mark.parametrize("capacity", [16, 4096])
def test_packing(spark, capacity):
    ids = expected(word_file())
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack_documents(documents, word_file(), 1, capacity).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for i, x in enumerate(ids):
        for k in range(0, len(x), capacity):
            r = pieces.pop((i, k // capacity))
            assert (r["start"], r["length"], r["ids_crc32"]) == (k, len(x[k : k + capacity]), zlib.crc32(x[k : k + capacity].tobytes()))
    assert not pieces
    check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in rows], capacity)
    assert pack_documents(documents.limit(0), word_file(), 1).count() == 0


def check_sequences(places, capacity):
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= capacity
    return len(ends)


def test_plan_uses_as_few_sequences_as_best_fit():
    rng = random.Random(1)
    counts = {n: rng.randrange(1, 200) for n in rng.sample(range(1, 1001), 300)}
    plan = plan_best_fit(counts, 1000).tolist()
    places = []
    for length, n in counts.items():
        own = [r for r in plan if r[0] == length] + [[length, n, 0, 0]]
        for (_, rank, sequence, offset), after in zip(own, own[1:], strict=False):
            places += [(sequence + k, offset, length) for k in range(after[1] - rank)]
    assert len(places) == sum(counts.values())
    rooms: list[int] = []  # best fit, one document after the other
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 1000) - length)
    assert check_sequences(places, 1000) == len(rooms)
