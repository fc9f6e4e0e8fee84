"""Tell the language of a text by the rank order of its most frequent n-grams.

Each language has a profile: the most frequent n-grams (one to three bytes of
lower-case letters, words set apart by one space) of its training texts, ranked
by frequency.  A text gets such a profile too.  Its distance to a language is
how far its n-grams are out of place there; an n-gram that the language's profile
lacks counts as far as possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.arrow_text import spread, text_chunks, with_text_results

PROFILE_SIZE = 400
UNKNOWN = "und"

TO_LETTERS = np.full(256, 32, dtype=np.uint8)  # what isn't a letter becomes a space
TO_LETTERS[97:123] = np.arange(97, 123)
TO_LETTERS[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts: the text of each, and its bytes as a number below 2**24."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    text = TO_LETTERS[data]
    keep = np.ones(len(text), dtype=bool)
    keep[1:] = (text[1:] != 32) | (text[:-1] != 32) | (row[1:] != row[:-1])
    text, row = text[keep].astype(np.uint32), row[keep]
    pairs = text[:-1] << 8 | text[1:]
    triples = pairs[:-1] << 8 | text[2:]
    one, two, three = text != 32, row[:-1] == row[1:], row[:-2] == row[2:]
    return np.concatenate([row[one], row[:-1][two], row[:-2][three]]), np.concatenate([text[one], pairs[two], triples[three]])


def _ranked(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``size`` most frequent n-grams of each text: text, n-gram and rank (ties by n-gram)."""
    row, gram = _grams(data, offsets)
    keys = row.astype(np.uint64) << np.uint64(24) | gram
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    bits = 40 - max(1, (len(offsets) - 1).bit_length())
    rare = np.uint64((1 << bits) - 1) - np.minimum(counts, (1 << bits) - 1).astype(np.uint64)
    keys = keys[first]
    order = (keys >> np.uint64(24)) << np.uint64(bits + 24) | rare << np.uint64(24) | keys & np.uint64(0xFFFFFF)
    order.sort()
    row = (order >> np.uint64(bits + 24)).astype(np.int64)
    _, rank = spread(np.bincount(row, minlength=len(offsets) - 1))
    top = rank < size
    return row[top], (order[top] & np.uint64(0xFFFFFF)).astype(np.int64), rank[top]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ranked n-grams of each language, counted over all rows with a text and a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            found = []
            for first_row, _, data, offsets in text_chunks(pc.utf8_lower(batch.column(1))):
                row, gram = _grams(data, offsets)
                keys = codes[first_row + row] << np.uint64(24) | gram
                found.append(np.unique(keys, return_counts=True))
            keys, inverse = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True) if found else (np.zeros(0, np.uint64), [])
            counts = np.bincount(inverse, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64) if len(keys) else np.zeros(0, np.int64)
            names = langs.dictionary.take(pa.array((keys >> np.uint64(24)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([names, pa.array((keys & np.uint64(0xFFFFFF)).astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = counts.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, size)["gram"].alias("grams"))
    return {r["lang"]: r["grams"] for r in best.collect()}  # `size` numbers for each language


def predict_language(documents: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (1: the profiles agree, 0: they share nothing).

    A null text, one without letters, or any text when there are no profiles has
    the language ``und`` and score 0.  Ties go to the first language by name.
    """
    langs = sorted(profiles)
    known = np.unique([g for grams in profiles.values() for g in grams]).astype(np.int64)
    ranks = np.full((len(langs), len(known) + 1), -1, dtype=np.int64)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def work(column: pa.Array) -> list[pa.Array]:
        pred = np.full(len(column), UNKNOWN, dtype=object)
        score = np.zeros(len(column))
        for first_row, end_row, data, offsets in text_chunks(pc.utf8_lower(column)) if langs else ():
            row, gram, rank = _ranked(data, offsets, size)
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            at[known[at] != gram] = len(known)
            n = np.bincount(row, minlength=end_row - first_row)
            far = np.empty((len(langs), len(n)))
            for i in range(len(langs)):
                there = ranks[i, at]
                far[i] = np.bincount(row, np.where(there < 0, size, np.abs(there - rank)), len(n))
            best = np.argmin(far, axis=0)
            letters = np.add.reduceat(np.append(np.isin(TO_LETTERS[data], np.arange(97, 123)), False), offsets[:-1]) * (np.diff(offsets) > 0)
            for k in np.flatnonzero(n):
                if letters[k] or any(map(str.isalpha, column[first_row + int(k)].as_py())):
                    pred[first_row + k] = langs[best[k]]
                    score[first_row + k] = 1 - far[best[k], k] / (n[k] * size)
        return [pa.array(pred, pa.string()), pa.array(score)]

    return with_text_results(documents, text, "lang_pred string, score double", work)


def held_out(doc_id: str, parts: int) -> Column:
    """Whether a document is kept apart for testing: the CRC-32 of its id as text is divisible by ``parts``.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == 0
