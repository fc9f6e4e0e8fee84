"""Alignments against plain code that encodes each whole text."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lexiscore.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "  ", "a ", " a", "a  b", "a   b \n\n  c", "\n", "x\x00y z", "a▁b", "     x", "　 　 y   z", "é é İ", "日本語 の テキスト", "\U0001f600 \U0001f600‍ x", "<|endoftext|> <s> </s> <0x41>", "it's  5,000.00%  'll", "\r\n \t x", "w" * 5000, "tail   "]


def plain(rows):
    """Every text's groups and links, found byte by byte."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    code = alignment.byte_of_character()
    out, counts = [], Counter()
    for i, text in rows:
        groups, links, ids_a, ids_b = [], [], [], []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            spelled_a = [bytes(code[c] for c in a.id_to_token(t)) for t in ids_a]
            spelled_b = [bytes([int(b.id_to_piece(t)[1:-1], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids_b]
            if b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
                ends_a, ends_b = (np.cumsum([len(x) for x in s]).tolist() for s in (spelled_a, spelled_b))
                at_a = at_b = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
                    groups.append(",".join(map(str, ids_a[at_a:to_a])) + "|" + ",".join(map(str, ids_b[at_b:to_b])))
                    links.append((ids_a[to_a - 1], ids_b[to_b - 1]))
                    at_a, at_b = to_a, to_b
            else:
                ids_a = ids_b = []
        counts.update(links)
        out.append((i, len(ids_a), len(ids_b), groups, links))
    best = {}
    for (_, token), n in counts.items():
        best[token] = max(best.get(token, 0), n)
    table = [(i, n_a, n_b, len(g), len(k), sum(counts[x] == best[x[1]] for x in k), sum(counts[x] for x in k), sha256(";".join(g).encode()).hexdigest() if g else "") for i, n_a, n_b, g, k in out]
    return table, {(*pair, n, n == best[pair[1]]) for pair, n in counts.items()}


def test_equals_whole_texts(spark, sf_small):
    texts = [r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    rng = np.random.default_rng(1)
    made_up = ["".join(rng.choice(list("ab é\n .,'1 ”日"), 30)) for _ in range(300)]
    rows = list(enumerate(texts + ODD + made_up)) + [(3, "a b"), (3, "a b"), (None, "c")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pair string").repartition(4)
    table, counts = plain(rows)
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, alignment.align_texts(frame, A, B).collect()), key=key) == sorted(table, key=key)
    assert {tuple(r) for r in alignment.count_links(frame, A, B).collect()} == counts


def test_no_texts(spark):
    frame = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r) for r in alignment.align_texts(frame, A, B).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.align_texts(frame.limit(0), A, B).count() == 0
