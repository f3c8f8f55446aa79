"""Language of a text by rank-order profiles of character n-grams.

A profile lists a language's most frequent trigrams by rank. A text is compared
with each profile by the out-of-place distance: for each of the text's most
frequent trigrams, how far its rank there is from its rank in the profile, and
the greatest distance if the profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryspell.llm.words import text_bytes

RANKS = 300
"""Trigrams in a profile, and those of a text that are compared."""

SAMPLE = 6000
"""Labelled documents that each language's profile is learned from, about. More don't change the first ranks."""

SLICE = 2 << 20

UNKNOWN = "und"

# Letters in lower case and every byte of other alphabets; all else separates words.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[128:] = np.arange(128, 256)
for _i in range(26):
    _LETTER[ord("a") + _i] = _LETTER[ord("A") + _i] = ord("a") + _i


def _trigrams(data: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, trigram and count of all distinct trigrams, with a space at either end of a word."""
    n = len(spans) - 1
    # A space before and after each text keeps its trigrams apart from its neighbours'.
    place = np.arange(len(data)) + 2 * np.repeat(np.arange(n), np.diff(spans)) + 1
    chars = np.full(len(data) + 2 * n, 0x20, np.uint8)
    chars[place] = _LETTER[data]
    text = np.repeat(np.arange(n), np.diff(spans) + 2)
    if len(chars) < 3:
        return (np.zeros(0, np.int64),) * 3
    a, b, c = chars[:-2].astype(np.int64), chars[1:-1], chars[2:]
    whole = b != 0x20
    keys = (text[1:-1] << 24 | a << 16 | b.astype(np.int64) << 8 | c)[whole]
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    found = keys[new]
    return found >> 24, found & 0xFFFFFF, np.diff(np.append(new, len(keys)))


def _ranked(text: np.ndarray, gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first `RANKS` trigrams of each text by count, ties by value, with their ranks."""
    order = np.lexsort((gram, -count, text))
    text, gram = text[order], gram[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    top = rank < RANKS
    return text[top], gram[top], rank[top]


def _slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes = langs.indices.to_numpy()
        for at, to, data, spans in _slices(batch.column(1)):
            text, gram, count = _trigrams(data, spans)
            keys, where = np.unique(codes[at:to][text].astype(np.int64) << 24 | gram, return_inverse=True)
            total = np.bincount(where, count, len(keys)).astype(np.int64)
            lang = langs.dictionary.take(pa.array(keys >> 24))
            yield pa.RecordBatch.from_arrays([lang, pa.array(keys & 0xFFFFFF), pa.array(total)], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> dict[str, list[int]]:
    """The profile of every language in ``docs (doc_id, text, lang)``; rows without text or lang don't count.

    Of each language about `sample` documents are read, chosen by a hash of their
    ids, or all if it has no more: a rare language is learned as well in a large table.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    counts = chosen.select("lang", "text").mapInArrow(_counts, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = counts.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, RANKS).alias("top"))
    return {row.lang: [x.gram for x in row.top] for row in top.collect()}


def _nearest(profiles: dict[str, list[int]]) -> Callable:
    langs = sorted(profiles)
    grams = np.unique(np.array([g for x in profiles.values() for g in x] or [0], np.int64))
    place = np.full((len(langs), len(grams) + 1), -1, np.int64)
    for i, lang in enumerate(langs):
        place[i, np.searchsorted(grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for at, to, data, spans in _slices(batch.column(1)) if langs else ():
                text, gram, rank = _ranked(*_trigrams(data, spans))
                where = np.searchsorted(grams, gram)
                where[np.append(grams, -1)[where] != gram] = len(grams)
                ranks = np.bincount(text, minlength=to - at)
                far = np.empty((len(langs), to - at))
                for i in range(len(langs)):
                    there = place[i, where]
                    far[i] = np.bincount(text, np.where(there < 0, RANKS, np.abs(there - rank)), to - at)
                best = far.argmin(axis=0)
                lang[at:to] = np.array(langs, object)[best]
                score[at:to] = 1 - far.min(axis=0) / np.maximum(ranks * RANKS, 1)
            lang[~letters], score[~letters] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return nearest


def predict_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row's whole text.

    The score is 1 for a text that orders its trigrams as the profile does, 0 for
    one that shares none. A null text, or one without a letter, is `und` with
    score 0. Of equally near languages the first in the alphabet wins.
    """
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), "text", letter.alias("letter"))
    return rows.mapInArrow(_nearest(profiles), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A third of the ids, which no model learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
