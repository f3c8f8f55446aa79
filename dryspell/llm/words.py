"""Words of whole texts as arrays: byte spans and 64-bit hashes, a few megabytes of text at a time.

A word is a run of bytes other than space and the control characters tab to
carriage return. Those bytes never occur inside a multi-byte UTF-8 character, so
words can be found in the bytes of a column as Arrow holds them, without a
Python string per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Text bytes handled at once. One longer document makes a slice of its own."""

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64; those for an ordinary slice are kept."""
    if len(_CACHE.get(base, ())) < n:
        table = _powers(base, max(n, SLICE_BYTES + 1))
        if n > SLICE_BYTES + 1:
            return table
        _CACHE[base] = table
    return _CACHE[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, equal wherever the runs are equal."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of the documents of one slice, in order.

    `rows` are the documents' positions in the batch, `first[i]:first[i + 1]` the
    words of the i-th of them, `start` and `end` byte offsets into `data`.
    """

    rows: range
    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """For each word, the index of its document in the slice."""
        return np.repeat(np.arange(len(self.rows)), self.counts())

    def hashes(self, lower: bool = False) -> np.ndarray:
        return rolling((_BYTE_LOWER if lower else _BYTE)[self.data], self.start, self.end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and each row's offsets in them. Null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    spans = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), spans


def row_groups(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have at most `limit` bytes together, or one row."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def word_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """Split a column of texts into slices of at most `limit` bytes, or one document."""
    data, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        own = data[offsets[at] : offsets[to]]
        spans = offsets[at : to + 1] - offsets[at]
        space = np.ones(len(own) + 1, bool)
        space[:-1] = _SPACE[own]
        begins = ~space
        begins[1:] &= space[:-1]
        ends = space.copy()
        ends[0] = False
        ends[1:] &= ~space[:-1]
        # A text may end without a space before the next one starts.
        inner = spans[1:-1]
        joined = inner[(inner > 0) & (inner < len(own))]
        joined = joined[~space[joined] & ~space[joined - 1]]
        begins[joined] = True
        ends[joined] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        yield Words(range(at, to), own, spans, np.searchsorted(start, spans), start, end)
        at = to


def shingle_hashes(words: Words, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct runs of `size` words, and where each document's begin.

    A document of fewer words has its whole sequence as its only run; one without
    words has none. Within a document the hashes are sorted.
    """
    counts = words.counts()
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    document = np.repeat(np.arange(len(counts)), runs)
    first = np.concatenate([[0], np.cumsum(runs)])
    start = words.first[document] + np.arange(len(document)) - first[document]
    end = np.minimum(start + size, words.first[document + 1])
    found = rolling(words.hashes(lower), start, end)
    order = np.lexsort((found, document))
    found, document = found[order], document[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (document[1:] != document[:-1])
    found, document = found[new], document[new]
    return found, np.searchsorted(document, np.arange(len(counts) + 1))
