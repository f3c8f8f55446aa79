"""Passages that several documents share, found with a sparse suffix array.

A full suffix array has an entry for every word of the corpus. This one keeps the
suffixes that start at minimisers: of every 26 neighbouring runs of 25 words, the
run with the smallest hash. The choice depends on the words alone, so a passage of
50 words has an entry at the same place in all documents that hold it. Entries
that no other document shares are dropped before any text is moved. The rest is
sorted by the text that follows. Neighbours from different documents share the
longest passages; matches with the nearest few documents on either side are
extended word by word to the right and the left. A document farther off may share a
passage that begins earlier and ends sooner, so all windows of 50 words around an entry
are looked up as well: within a task, or, for a seed with more entries than a task
compares, by a grouping over all tasks.
Passages longer than an entry's surroundings are the union of the matches in them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.llm.words import BASE, Words, mix, powers, rolling, word_slices
from dryspell.plans.context import keep

SEED = 25
"""Words that two entries share at least, and the words compared on either side."""

SHORTEST = 50
"""Words in the shortest passage reported: a passage of so many always holds a whole window of seeds."""

NEAREST = 4
"""Other documents, on either side in the sorted order, that an entry is compared with."""

HELD = 50_000
"""Entries with the same seed that one task compares as a whole. More of them are spread over tasks."""

PIECE = 10_000
"""Rows whose surrounding words are unfolded at once."""


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document (in the slice) and first word of each minimiser."""
    hashes, owner = words.hashes(), words.document()
    window = SHORTEST - SEED + 1
    if len(hashes) < SHORTEST:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.arange(len(hashes) - SEED + 1)
    runs = rolling(hashes, first, first + SEED)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    whole = np.flatnonzero(owner[: len(views)] == owner[np.arange(len(views)) + SHORTEST - 1])
    # A few windows at a time: each is copied for the comparison.
    place = np.unique(np.concatenate([part + views[part].argmin(axis=1) for part in np.array_split(whole, len(whole) // PIECE + 1)]))
    return runs[place], owner[place], place


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for words in word_slices(batch.column(1)):
            seed, owner, place = _seeds(words)
            columns = [seed.view(np.int64), docs[words.rows.start + owner], (place - words.first[owner]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["seed", "doc_id", "word"])


_SUFFIX_ARROW = pa.schema(
    [("seed", pa.int64()), ("after", pa.binary()), ("before", pa.binary()), ("doc_id", pa.int64()), ("word", pa.int32()), ("first", pa.bool_()), ("spread", pa.bool_())]
)
_SUFFIX = "seed long, after binary, before binary, doc_id long, word int, first boolean, spread boolean"
_SPAN = "doc_id long, begin int, end int, first boolean"
_FOUND = f"{_SPAN}, entry struct<{_SUFFIX}>"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared entries of each document with the words around them, as 32-bit hashes; 0 beyond the text."""
    for batch in batches:
        docs, entries = batch.column("doc_id").to_numpy(), batch.column("entries")
        for words in word_slices(batch.column("text")):
            own = entries[words.rows.start : words.rows.stop]
            flat = own.flatten()
            place = flat.field("word").to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
            begin, end = words.first[owner], words.first[owner + 1]
            at = begin + place
            short = np.maximum(words.hashes().astype(np.uint32), 1)
            side = np.arange(SEED)
            after, before = (at + SEED)[:, None] + side, (at - 1)[:, None] - side
            after = np.where(after < end[:, None], short[np.minimum(after, len(short) - 1)], 0).astype(np.uint32)
            before = np.where(before >= begin[:, None], short[np.maximum(before, 0)], 0).astype(np.uint32)
            fixed = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SEED), len(at), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary()) for x in (after, before)]
            columns = [flat.field("seed"), *fixed, pa.array(docs[words.rows.start + owner]), flat.field("word"), flat.field("first"), flat.field("spread")]
            yield pa.RecordBatch.from_arrays(columns, schema=_SUFFIX_ARROW)


def _common(rows: np.ndarray, i: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common start of `rows` i and other, pair by pair."""
    length = np.empty(len(i), np.int64)
    for at in range(0, len(i), PIECE):
        x, y = rows[i[at : at + PIECE]], rows[other[at : at + PIECE]]
        differ = np.ones((len(x), SEED + 1), bool)
        differ[:, :-1] = (x != y) | (x == 0)
        length[at : at + PIECE] = differ.argmax(axis=1)
    return length


def _union(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping and touching matches of each document as one; `first` if all of them are."""
    if not len(doc):
        return doc, begin, end, first
    order = np.lexsort((begin, doc))
    doc, begin, end, first = doc[order], begin[order], end[order], first[order]
    other = np.concatenate([[True], doc[1:] != doc[:-1]])
    # How far the matches so far reach; each document starts beyond all before it.
    beyond = np.cumsum(other).astype(np.int64) << 32
    reached = np.maximum.accumulate(beyond + end)
    new = np.flatnonzero(np.concatenate([[True], (beyond + begin)[1:] > reached[:-1]]))
    return doc[new], begin[new], np.maximum.reduceat(end, new), np.logical_and.reduceat(first, new)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column), np.uint32).reshape(-1, SEED)


def _spans(rows: pa.Table, begin: int, end: int) -> pa.Table:
    """Matches of the entries from `begin` to `end` with the nearest ones of other documents in sorted `rows`."""
    seed, doc, word, first = (rows[x].to_numpy() for x in ("seed", "doc_id", "word", "first"))
    after, before = _matrix(rows["after"]), _matrix(rows["before"])
    run = np.concatenate([[0], np.cumsum((seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))])
    edge = np.searchsorted(run, np.arange(run[-1] + 2))
    found, settled = [], np.zeros(len(seed), bool)
    for step in (*range(-NEAREST, 0), *range(1, NEAREST + 1)):
        far = run + step
        i = begin + np.flatnonzero((far[begin:end] >= 0) & (far[begin:end] <= run[-1]))
        other = np.zeros(len(seed), np.int64)
        other[i] = edge[far[i]] if step > 0 else edge[far[i] + 1] - 1
        i = i[(seed[other[i]] == seed[i]) & (doc[other[i]] != doc[i])]
        right, left = _common(after, i, other[i]), _common(before, i, other[i])
        settled[i[left + right == 2 * SEED]] = True
        long = left + SEED + right >= SHORTEST
        i, right, left = i[long], right[long], left[long]
        found.append((doc[i], word[i] - left, word[i] + SEED + right, first[i]))

    # With more documents than were compared, or several entries of one side by side, of
    # which only the nearest was, look up all windows around the entries.
    group = np.concatenate([[0], np.cumsum(seed[1:] != seed[:-1])])
    docs = np.diff(np.searchsorted(group[edge[:-1]], np.arange(group[-1] + 2)))
    unsettled = np.zeros(group[-1] + 1, bool)
    unsettled[group[begin:end][~settled[begin:end]]] = True
    several = np.bincount(group) > docs
    among = np.flatnonzero((unsettled & (several | (docs > NEAREST + 1)))[group] & ~rows["spread"].to_numpy())
    if len(among):
        found += _windows(seed[among], doc[among], word[among], first[among], after[among], before[among], (among >= begin) & (among < end))
    columns = _union(*(np.concatenate(x) for x in zip(*found)))
    return pa.table([pa.array(x, t) for x, t in zip(columns, _SPAN_KINDS)], names=["doc_id", "begin", "end", "first"])


def _window_keys(seed: np.ndarray, after: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place of an entry in a window of the shortest length: words before it, the entries with such a window, and its hash."""

    def starts(side: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros((len(side), SEED + 1), np.uint64)
        for k, power in enumerate(powers(BASE, SEED)):
            total[:, k + 1] = total[:, k] + mix(side[:, k].astype(np.uint64) + np.uint64(salt)) * power
        return total, np.where((side == 0).any(axis=1), (side == 0).argmax(axis=1), SEED)

    (right, most_right), (left, most_left) = starts(after, 1 << 32), starts(before, 1 << 33)
    for n in range(SEED + 1):
        m = SHORTEST - SEED - n
        i = np.flatnonzero((n <= most_left) & (m <= most_right))
        yield n, i, mix(mix(left[i, n]) + right[i, m]) + seed[i].view(np.uint64)


def _windows(seed: np.ndarray, doc: np.ndarray, word: np.ndarray, first: np.ndarray, after: np.ndarray, before: np.ndarray, asked: np.ndarray) -> list[tuple]:
    """The windows around the entries that two documents have."""
    found = []
    for n, i, keys in _window_keys(seed, after, before):
        order = np.lexsort((doc[i], keys))
        i, keys = i[order], keys[order]
        edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(i) else np.zeros(1, np.int64)
        several = np.repeat(doc[i[edge[:-1]]] != doc[i[edge[1:] - 1]], np.diff(edge))
        i = i[several & asked[i]]
        found.append((doc[i], word[i] - n, word[i] - n + SHORTEST, first[i]))
    return found


def _spread_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around entries whose seed is spread over tasks."""
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            rows = pa.Table.from_batches([batch.slice(at, PIECE)])
            seed, doc, word, first = (rows[x].to_numpy() for x in ("seed", "doc_id", "word", "first"))
            for n, i, keys in _window_keys(seed, _matrix(rows["after"]), _matrix(rows["before"])):
                columns = [keys.view(np.int64), doc[i], word[i] - n, word[i] - n + SHORTEST, first[i]]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), *_SPAN_KINDS))], names=["window", "doc_id", "begin", "end", "first"])


_SPAN_KINDS = (pa.int64(), pa.int32(), pa.int32(), pa.bool_())


def _to_look_up(rows: pa.Table) -> pa.Table:
    """Entries of spread seeds, but for those between two documents with the same words around: their neighbours stand for them."""
    rows = rows.filter(rows["spread"])
    if len(rows) < 3:
        return rows
    seed, doc, after, before = rows["seed"].to_numpy(), rows["doc_id"].to_numpy(), _matrix(rows["after"]), _matrix(rows["before"])
    same = (seed[1:] == seed[:-1]) & (after[1:] == after[:-1]).all(axis=1) & (before[1:] == before[:-1]).all(axis=1)
    needed = np.ones(len(rows), bool)
    # Three entries of three documents: the middle one is compared with a neighbour in any case.
    needed[1:-1] = ~(same[1:] & same[:-1] & (doc[2:] != doc[1:-1]) & (doc[1:-1] != doc[:-2]))
    return rows.filter(pa.array(needed))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted partition, and the entries whose windows are to be looked up among all partitions."""
    held, known = None, 0

    def out(rows: pa.Table, begin: int, end: int) -> Iterator[pa.RecordBatch]:
        spans = _spans(rows, begin, end)
        yield from spans.append_column("entry", pa.nulls(len(spans), pa.struct(_SUFFIX_ARROW))).to_batches()

    for batch in batches:
        rows = pa.Table.from_batches([batch], _SUFFIX_ARROW)
        for part in _to_look_up(rows).to_batches():
            entry = pa.StructArray.from_arrays(part.columns, fields=list(_SUFFIX_ARROW))
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(part), x) for x in _SPAN_KINDS), entry], names=["doc_id", "begin", "end", "first", "entry"])
        rows = pa.concat_tables([held, rows]) if held else rows
        seed, doc = rows["seed"].to_numpy(), rows["doc_id"].to_numpy()
        same = int(np.argmax(seed == seed[-1]))
        if len(rows) - same < HELD:
            # The last seed's entries wait for what follows them.
            if same > known:
                yield from out(rows, known, same)
                rows, known = rows.slice(same), 0
            held = rows
            continue
        # Of a very long run, only the last few documents' entries wait. As many
        # before them, already compared, stay as their neighbours.
        change = np.flatnonzero((seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])) + 1
        if len(change) >= 2 * NEAREST and change[-NEAREST] > known:
            done, start = int(change[-NEAREST]), int(change[-2 * NEAREST])
            yield from out(rows, known, done)
            rows, known = rows.slice(start), done - start
        held = rows
    if held:
        yield from out(held, known, len(held))


def repeated_passages(docs: DataFrame, held: int = HELD) -> DataFrame:
    """Passages of 50 words or more that occur in two documents or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are compared
    as they are; the white space between them is not. Returns a row for each
    longest stretch of such passages in a document: ``doc_id``, ``begin`` and
    ``end`` (the numbers of its first word and of the one after it, from 0),
    ``n_words``, and ``original``, true if no document with a smaller id has any of
    it, so that removing all other stretches leaves one copy. A document without
    such a passage has no row, and neither has a null text. Rows without a doc_id
    are left out; rows that repeat a doc_id with the same text count once. Different
    texts under one doc_id are documents of their own, each with its own rows; for
    `original`, hashes take the place of their ids. A seed with `held`
    entries or more (at most ``HELD``) is spread over tasks; the result is the same.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    text = F.xxhash64("text")
    clashes = keep(docs.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most")).where("least < most").select(F.col("doc_id").alias("shared_id")))
    if clashes.isEmpty():
        return _passages(docs, held)
    own = F.when(F.col("shared_id").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    named = docs.join(clashes, F.col("doc_id") == F.col("shared_id"), "left").select(own.alias("doc_id"), "text", "shared_id")
    names = keep(named.where("shared_id is not null").select(F.col("doc_id").alias("own_id"), "shared_id").distinct())
    found = _passages(named.select("doc_id", "text"), held)
    found = found.join(names, F.col("doc_id") == F.col("own_id"), "left")
    return found.select(F.coalesce("shared_id", "doc_id").alias("doc_id"), "begin", "end", "n_words", "original")


def _passages(docs: DataFrame, held: int) -> DataFrame:
    """The passages of documents whose ids each stand for one text."""
    entries = keep(docs.mapInArrow(_entries, "seed long, doc_id long, word int"))
    # Written first, so that the join can split a seed that very many documents share.
    shared = entries.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.count("*") >= held).alias("spread"))
    shared = keep(shared.where("least < most"))
    entry = F.struct("seed", "word", (F.col("doc_id") == F.col("least")).alias("first"), "spread")
    chosen = entries.join(shared, "seed").select("doc_id", entry.alias("entry"))
    chosen = chosen.groupBy("doc_id").agg(F.collect_list("entry").alias("entries"))
    texts = docs.dropDuplicates(["doc_id"]).join(chosen, "doc_id")
    order = ["seed", "after", "before", "doc_id"]
    suffixes = texts.select("doc_id", "text", "entries").mapInArrow(_suffixes, _SUFFIX)
    # Only the entries of a spread seed may lie in several partitions.
    ordered = suffixes.repartitionByRange("seed", *(F.when(F.col("spread"), F.col(x)) for x in order[1:])).sortWithinPartitions(*order)
    found = keep(ordered.mapInArrow(_neighbours, _FOUND))
    spans = found.where("entry is null").drop("entry")

    windows = found.where("entry is not null").select("entry.*").mapInArrow(_spread_windows, f"window long, {_SPAN}")
    common = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    # Written first as well: a window may be as frequent as its seed.
    common = keep(common.where("least < most").select("window"))
    spans = spans.unionByName(windows.join(common, "window").select(*spans.columns))

    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "first")).alias("spans"))
    return spans.mapInArrow(_merged, "doc_id long, begin int, end int, n_words int, original boolean")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching matches of each document."""
    for batch in batches:
        spans = batch.column(1)
        docs = np.repeat(batch.column(0).to_numpy(), np.diff(spans.offsets.to_numpy()))
        doc, begin, end, first = _union(docs, *(x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten()))
        columns = [doc, begin, end, end - begin, first]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["doc_id", "begin", "end", "n_words", "original"])
