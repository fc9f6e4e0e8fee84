"""Token ids of text columns, with a tokenizer file of the ``tokenizers`` library.

Encoding a word takes microseconds and texts repeat their words, so where the
tokenizer treats words apart, each distinct word is encoded once and its ids
are remembered in the worker process.  A closing full stop or comma is taken off
first where it makes no difference to the tokenizer.  Where the tokenizer lowers
its texts, so are words of plain letters, but no others: control tokens are told
by their case, and a combining mark may join a small letter but not its capital.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lexiscore.llm.arrow_text import spread

REMEMBERED_WORDS = 1_000_000
CHUNK_ROWS = 2_500
WORDS_AT_ONCE = 100  # a call for many words costs half as much a word as one for each
PROBES = ("a", "word", "It's", "42.5", "x—ÿ", "é!", "tokens", "日本")


class TextEncoder:
    """Encodes texts as the library does, without special tokens, plus one end id for each text."""

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        apart = [i for probe in PROBES for i in self._ids([probe])[0].tolist()]
        self.by_word = all(self._ids([gap.join(PROBES)])[0].tolist() == apart for gap in (" ", "\n", " \n "))
        self.any_case = self.by_word and self._lowers_letters()
        ends = [(word, mark) for word in ("a", "word", "it's", "tokens") for mark in (".", ",")]
        self.marks_apart = self.by_word and all(self._ids([word + mark])[0].tolist() == self._ids([f"{word} {mark}"])[0].tolist() for word, mark in ends)
        self.known: dict[str, bytes] = {}

    def _lowers_letters(self) -> bool:
        """Whether words of plain letters get the same ids in lower case."""
        normalizer = self.tokenizer.normalizer
        controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        return normalizer is not None and normalizer.normalize_str(ascii_letters) == ascii_letters.lower() and not any(c.isalpha() for c in controls)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _ids_of_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, found by where in a line of words the tokens begin."""
        lines = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        encoded = self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
        for line, found in zip(lines, encoded, strict=True):
            ids = np.array(found.ids, dtype=np.uint32).tobytes()
            begins = np.array([begin for begin, _ in found.offsets], dtype=np.int64)
            after = np.cumsum([len(word) + 1 for word in line])
            cuts = (4 * np.searchsorted(begins, after)).tolist()
            yield from (ids[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True))

    def _distinct(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for k in range(0, len(new), 10_000):
            part = new[k : k + 10_000]
            self.known.update(zip(part, self._ids_of_words(part), strict=True))
        return [self.known[w] for w in words]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first_row, ids, offsets)`` for stretches of rows; null counts as the empty text."""
        for first_row in range(0, len(column), CHUNK_ROWS):
            texts = pc.fill_null(column.slice(first_row, CHUNK_ROWS), "")
            if self.by_word:
                texts = pc.replace_substring(texts, "\n", " ")
                if self.marks_apart:
                    texts = pc.replace_substring_regex(texts, r"([A-Za-z])([.,])( |$)", r"\1 \2\3")
                lists = pc.split_pattern(texts, " ")
                words = lists.flatten().dictionary_encode()
                which = words.indices.to_numpy()
                spelled = words.dictionary
                if self.any_case:
                    spelled = pc.if_else(pc.match_substring_regex(spelled, "^[A-Za-z]+$"), pc.ascii_lower(spelled), spelled)
                distinct = self._distinct(spelled.to_pylist())
                of_text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
            else:
                which = of_text = np.arange(len(texts))
                distinct = [x.tobytes() for x in self._ids(texts.to_pylist())]
            flat = np.frombuffer(b"".join(distinct), dtype=np.uint32)
            lengths = np.array([len(x) // 4 for x in distinct], dtype=np.int64)
            starts = np.cumsum(lengths) - lengths
            word, k = spread(lengths[which])
            row = of_text[word]
            ids = np.full(len(word) + len(texts), self.end_id, dtype=np.uint32)
            ids[np.arange(len(word)) + row] = flat[starts[which[word]] + k]
            yield first_row, ids, np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)) + 1)])


@cache
def encoder(path: str, end_id: int) -> TextEncoder:
    """The worker's encoder for a tokenizer file, made on first use."""
    return TextEncoder(path, end_id)
