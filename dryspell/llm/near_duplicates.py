"""Documents whose word shingles overlap, found with a blocked sparse matrix product.

Rows of the incidence matrix are documents, columns are shingles (runs of five
words), and the overlap of two documents is an entry of the matrix times its
transpose. Only a few entries can reach the wanted Jaccard similarity, and
bounds from set sizes show which before any overlap is counted:

1. Blocks of columns are counted apart. A shingle that no other document has
   can't be part of an overlap, so a document with too many of those has no
   partner, whatever the others hold. Most documents end here.
2. Equal sets are represented by one document. Of each document left, only its
   rarest columns are kept: as many as it could lack and still match, plus one.
   Two similar documents share one of these.
3. Each such column names one document as its hub: the one with the fewest
   shingles of its own. Documents are compared with their hubs first, and then,
   in blocks, those that no hub matched with the rest of the hub's documents.
   A group of many copies thus costs one comparison per copy, not one per pair.
4. Links become groups by connected components.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.llm.components import components
from dryspell.llm.words import mix, shingle_hashes, word_slices
from dryspell.plans.context import keep

BLOCK_BYTES = 24 << 20
"""Text bytes per block of columns: about four million shingles, which one task counts in memory."""

PART = 1_500_000
"""Shingles that a task gathers before it deals them out to the blocks."""

FREQUENT = 2000
"""A column is frequent if more than one document in so many has it. There are at most
this many times the mean number of shingles of a document, whatever the corpus holds."""

COMPARED = 128
"""Documents in a block of the product's left side; the right side's blocks hold four times as many."""

COLUMNS = 4_000_000
"""Shingles per block of columns when the representatives are counted."""


def _columns(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Column numbers: the block in the upper half, 32 bits of the hash in the lower."""
    block = (hashes >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)
    return block << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _digest(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits for each document's set, equal for equal sets."""
    out = np.zeros((len(first) - 1, 2), np.uint64)
    for k, salt in enumerate((0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes ^ np.uint64(salt)), out=total[1:])
        out[:, k] = total[first[1:]] - total[first[:-1]]
    return out


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def _schema(**kinds: pa.DataType) -> tuple[pa.Schema, str]:
    """An Arrow schema and the same as Spark writes it."""
    names = {pa.int64(): "long", pa.binary(): "binary"}
    return pa.schema(list(kinds.items())), ", ".join(f"{k} {names[t]}" for k, t in kinds.items())


_LONG, _BINARY = pa.int64(), pa.binary()
_DEALT = _schema(block=_LONG, part=_LONG, docs=_BINARY, sizes=_BINARY, cols=_BINARY, shared=_BINARY, times=_BINARY)


def _deal(size: int, blocks: int) -> Callable:
    """Texts to the blocks' shares of their shingles. Each part's ids, set sizes and digests go to a block below 0."""

    def part(number: int, ids: list, hashes: list, lengths: list) -> pa.RecordBatch:
        docs, found, n = np.concatenate(ids), np.concatenate(hashes), np.concatenate(lengths)
        first = np.concatenate([[0], np.cumsum(n)])
        rows = [(-1 - number % blocks, number, docs.tobytes(), n.astype(np.uint32).tobytes(), _digest(found, first).tobytes(), b"", b"")]
        cols = _columns(found, blocks)
        ordered = np.sort(cols)
        # A column that two documents of the part share is sent once, however many have it.
        shared, times = np.unique(ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True)
        owner = np.repeat(np.arange(len(docs)), n)
        if len(shared):
            alone = shared[np.minimum(np.searchsorted(shared, cols), len(shared) - 1)] != cols
            cols, owner = cols[alone], owner[alone]
        block = (cols >> np.uint64(32)).astype(np.int64)
        order = np.argsort(block.astype(np.uint16) if blocks < 65536 else block, kind="stable")
        cols, owner, block = cols[order].astype(np.uint32), owner[order], block[order]
        other = (shared >> np.uint64(32)).astype(np.int64)
        there = np.union1d(block, other)
        bounds = [np.searchsorted(x, there, side) for x in (block, other) for side in ("left", "right")]
        for b, *ends in zip(there.tolist(), *bounds):
            own, also = slice(*ends[:2]), slice(*ends[2:])
            who, count = np.unique(owner[own], return_counts=True)
            share = (who.astype(np.uint32), count.astype(np.uint32), cols[own], shared[also].astype(np.uint32), (times[also] + 1).astype(np.uint32))
            rows.append((b, number, *(x.tobytes() for x in share)))
        return _batch(rows, _DEALT[0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, lengths, held, number = [], [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_slices(batch.column(1)):
                found, first = shingle_hashes(words, size)
                ids.append(docs[words.rows.start : words.rows.stop])
                hashes.append(found)
                lengths.append(np.diff(first))
                held += len(found)
                if held >= PART:
                    yield part(number, ids, hashes, lengths)
                    ids, hashes, lengths, held, number = [], [], [], 0, number + 1
        if ids:
            yield part(number, ids, hashes, lengths)

    return deal


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid)])


_COUNTED = _schema(part=_LONG, docs=_BINARY, sizes=_BINARY, digests=_BINARY, frequent=_BINARY, times=_BINARY)


def _count(least: int) -> Callable:
    """One block's columns: how many each document of a part has alone, and the columns of at least `least` documents."""

    def count(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        if block < 0:
            none = pa.nulls(len(table), _BINARY)
            return pa.Table.from_arrays([table["part"], table["docs"], table["sizes"], table["cols"], none, none], schema=_COUNTED[0])
        cols, sizes = _joined(table["cols"], np.uint32), _joined(table["sizes"], np.uint32).astype(np.int64)
        shared, times = _joined(table["shared"], np.uint32), _joined(table["times"], np.uint32)
        known, inverse = np.unique(np.concatenate([cols, shared]), return_inverse=True)
        in_docs = np.bincount(inverse, np.concatenate([np.ones(len(cols)), times]), len(known)).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(in_docs[inverse[: len(cols)]] == 1)])
        ends = np.cumsum(sizes)
        alone = (total[ends] - total[ends - sizes]).astype(np.uint32)
        edges = np.concatenate([[0], np.cumsum([len(x.as_buffer()) // 4 for x in table["sizes"]])])
        rows = [(part, docs, alone[a:b].tobytes(), None, None, None) for part, docs, a, b in zip(table["part"].to_pylist(), table["docs"].to_pylist(), edges, edges[1:])]
        often = in_docs >= least
        rows.append((None, None, None, None, (known[often].astype(np.int64) | block << 32).tobytes(), in_docs[often].tobytes()))
        return pa.Table.from_batches([_batch(rows, _COUNTED[0])])

    return count


_PROFILE = _schema(doc_id=_LONG, n=_LONG, alone=_LONG, digest=_BINARY)


def _profile(table: pa.Table) -> pa.Table:
    """One part's documents: set size, columns that no other document has, and digest."""
    whole = table.filter(pc.is_valid(table["digests"]))
    docs, n, digests = _joined(whole["docs"], np.int64), _joined(whole["sizes"], np.uint32), _joined(whole["digests"], np.uint8).tobytes()
    blocks = table.filter(pc.is_null(table["digests"]))
    alone = np.bincount(_joined(blocks["docs"], np.uint32), _joined(blocks["sizes"], np.uint32), len(docs)).astype(np.int64)
    digests = pa.array([digests[i : i + 16] for i in range(0, len(digests), 16)], _BINARY)
    return pa.Table.from_arrays([pa.array(docs), pa.array(n.astype(np.int64)), pa.array(alone), digests], schema=_PROFILE[0])


def _sets(size: int) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("shingles", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0)
            for words in word_slices(batch.column(1)):
                found, first = shingle_hashes(words, size)
                data = [found[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([docs[words.rows.start : words.rows.stop], pa.array(np.diff(first)), pa.array(data, pa.binary())], schema=schema)

    return sets


_SPREAD = _schema(block=_LONG, part=_LONG, docs=_BINARY, sizes=_BINARY, cols=_BINARY)


def _spread(blocks: int, groups: int, frequent: np.ndarray) -> Callable:
    """Sets to the shares that `groups` of blocks have of their columns. Frequent columns stay with their part, below 0."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            docs = batch.column("doc_id").to_numpy()
            for at in range(0, len(docs), 2000):
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")[at : at + 2000]]
                owner = np.repeat(np.arange(at, at + len(sets)), [len(x) for x in sets])
                cols = _columns(np.concatenate(sets), blocks)
                group = (cols >> np.uint64(32)).astype(np.int64) * groups // blocks
                if len(frequent):
                    often = frequent[np.minimum(np.searchsorted(frequent, cols), len(frequent) - 1)] == cols
                    group[often] = -1 - number % groups
                order = np.argsort(group, kind="stable")
                cols, owner, group = cols[order], owner[order], group[order]
                there, first = np.unique(group, return_index=True)
                rows = []
                for g, i, j in zip(there.tolist(), first, [*first[1:], len(group)]):
                    who, count = np.unique(owner[i:j], return_counts=True)
                    rows.append((g, number, docs[who].tobytes(), count.tobytes(), cols[i:j].tobytes()))
                yield _batch(rows, _SPREAD[0])
                number += 1

    return spread


_RARE = _schema(part=_LONG, docs=_BINARY, sizes=_BINARY, shared=_BINARY, cols=_BINARY)


def _rare(frequent: np.ndarray, times: np.ndarray) -> Callable:
    """One group of blocks: of each document's columns, those that others have too, with the number of documents."""

    def rare(table: pa.Table) -> pa.Table:
        cols = _joined(table["cols"], np.int64)
        if table["block"][0].as_py() >= 0:
            _, inverse, seen = np.unique(cols, return_inverse=True, return_counts=True)
            in_docs = seen[inverse]
        else:
            in_docs = times[np.searchsorted(frequent, cols.astype(np.uint64))]
        rows, at = [], 0
        for row in table.select(["part", "docs", "sizes"]).to_pylist():
            sizes = np.frombuffer(row["sizes"], np.int64)
            here = slice(at, at := at + int(sizes.sum()))
            shared = in_docs[here] > 1
            total = np.concatenate([[0], np.cumsum(shared)])
            ends = np.cumsum(sizes)
            pairs = np.stack([in_docs[here][shared], cols[here][shared]], axis=1)
            rows.append((row["part"], row["docs"], row["sizes"], (total[ends] - total[ends - sizes]).tobytes(), pairs.tobytes()))
        return pa.Table.from_batches([_batch(rows, _RARE[0])])

    return rare


def _first(threshold: float) -> Callable:
    """Of each document in a part, its rarest columns: as many as it may lack, less those it has alone, plus one."""
    schema = pa.schema([("col", pa.int64()), ("doc_id", pa.int64()), ("weight", pa.float64())])
    share = (1 - threshold) / (1 + threshold)

    def first(table: pa.Table) -> pa.Table:
        docs, sizes, shared = (_joined(table[x], np.int64) for x in ("docs", "sizes", "shared"))
        pairs = _joined(table["cols"], np.int64).reshape(-1, 2)
        ids, where = np.unique(docs, return_inverse=True)
        n = np.bincount(where, sizes).astype(np.int64)
        alone = n - np.bincount(where, shared).astype(np.int64)
        most = n - np.ceil(threshold * n - 1e-9).astype(np.int64) - alone + 1
        owner = np.repeat(where, shared)
        order = np.lexsort((pairs[:, 1], pairs[:, 0], owner))
        owner, cols = owner[order], pairs[order, 1]
        kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < most[owner]
        owner = owner[kept]
        return pa.Table.from_arrays([pa.array(cols[kept]), pa.array(ids[owner]), pa.array((alone - share * n)[owner])], schema=schema)

    return first


_LINK_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _compare(threshold: float) -> Callable:
    """Links between the left and the right documents of one pair of blocks, as many as join the same groups."""

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        docs, left = table["doc_id"].to_numpy(), table["left"].to_numpy()
        sizes = np.array([len(x) for x in sets])
        distinct, at = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.cumsum(sizes) - sizes
        group, marked, links = np.arange(len(docs)), np.zeros(len(distinct), np.int64), []
        for i in np.flatnonzero(left):
            own = at[first[i] : first[i] + sizes[i]]
            marked[own] = 1
            overlap = np.add.reduceat(marked[at], first)
            marked[own] = 0
            # The epsilon keeps exact ties: 3 of 4 in common is 0.75.
            near = np.flatnonzero(overlap >= threshold * (sizes + sizes[i] - overlap) - 1e-9)
            groups, where = np.unique(group[near], return_index=True)
            for g, j in zip(groups, near[where]):
                if g != group[i]:
                    links.append((docs[i], docs[j]))
            group[np.isin(group, groups)] = group[i]
        return pa.Table.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], schema=_LINK_ARROW)

    return compare


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare, within each task's ``(hub, i, j)``, the left documents with all others."""
    rows = pairs.join(sets, "doc_id").select("hub", "i", "j", "doc_id", "left", "shingles")
    return rows.groupBy("hub", "i", "j").applyInArrow(_compare(threshold), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.75) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of at least `threshold`.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per ``doc_id``: ``n_shingles``, the size of its set of runs of `size` words
    (upper-case A-Z count as lower case), and ``component_id``, the smallest
    doc_id reachable by links. A text of fewer words has its whole sequence as
    one run. A null text, or one without words, has an empty set and no links.
    Rows without a doc_id are left out; of rows that repeat a doc_id, the result
    describes one.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    total, rows = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = total // BLOCK_BYTES + 1

    dealt = docs.mapInArrow(_deal(size, blocks), _DEALT[1])
    counted = keep(dealt.groupBy("block").applyInArrow(_count(max(100, rows // FREQUENT)), _COUNTED[1]))
    often = counted.where("frequent is not null").select("frequent", "times").collect()
    frequent, times = (np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row[k], np.int64) for row in often)]) for k in (0, 1))
    order = np.argsort(frequent)
    frequent, times = frequent[order].astype(np.uint64), times[order]
    profile = counted.where("part is not null").select("part", "docs", "sizes", "digests").groupBy("part").applyInArrow(_profile, _PROFILE[1])
    profile = keep(profile.groupBy("doc_id").agg(F.max(F.struct("n", "digest", "alone")).alias("p")).select("doc_id", "p.*"))

    able = profile.where((F.col("n") > 0) & (F.col("alone") <= (1 - threshold) * F.col("n") + 1e-9))
    classes = keep(able.groupBy("digest", "n").agg(F.min("doc_id").alias("rep")))
    chosen = docs.join(classes.select(F.col("rep").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    sets = keep(chosen.mapInArrow(_sets(size), "doc_id long, n long, shingles binary"))

    groups = (classes.agg(F.sum("n")).first()[0] or 0) // COLUMNS + 1
    spread = sets.mapInArrow(_spread(blocks, min(groups, blocks), frequent), _SPREAD[1])
    shared = spread.groupBy("block").applyInArrow(_rare(frequent, times), _RARE[1])
    columns = keep(shared.groupBy("part").applyInArrow(_first(threshold), "col long, doc_id long, weight double"))

    hubs = columns.groupBy("col").agg(F.min(F.struct("weight", "doc_id")).alias("hub"), F.count("*").alias("docs")).where("docs > 1")
    # The weights of two similar documents add up to 0 at most, and the hub's is the least.
    near = columns.join(hubs, "col").where("weight + hub.weight <= 1e-6")
    groups = keep(near.select(F.col("hub.doc_id").alias("hub"), "doc_id").distinct())

    ids = F.col("doc_id")
    sizes = groups.groupBy("hub").agg(F.count("*").alias("docs")).where("docs > 1")
    right = (4 * COMPARED, F.xxhash64("doc_id"))
    dealt = groups.join(sizes, "hub").withColumn("parts", F.ceil(F.col("docs") / right[0]).cast("int"))
    dealt = dealt.withColumn("j", F.pmod(right[1], F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    others = dealt.where(ids != F.col("hub")).select("hub", F.lit(0).alias("i"), "j", "doc_id", F.lit(False).alias("left"))
    first = dealt.where(ids == F.col("hub")).select("hub", F.lit(0).alias("i"), F.explode(every).alias("j"), "doc_id", F.lit(True).alias("left"))
    linked = keep(_links(others.unionAll(first), sets, threshold))

    found = linked.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"))
    apart = keep(dealt.where(ids != F.col("hub")).join(found, ["hub", "doc_id"], "left_anti"))
    again = apart.groupBy("hub").agg(F.count("*").alias("left_docs"))
    again = again.withColumn("left_parts", F.ceil(F.col("left_docs") / COMPARED).cast("int"))
    lefts = apart.join(again, "hub").select(
        "hub", F.pmod(F.xxhash64("doc_id", F.lit(1)), "left_parts").cast("int").alias("i"), F.explode(every).alias("j"), "doc_id", F.lit(True).alias("left")
    )
    rights = dealt.join(again, "hub").where(ids != F.col("hub")).select(
        "hub", F.explode(F.sequence(F.lit(0), F.col("left_parts") - 1)).alias("i"), "j", "doc_id", F.lit(False).alias("left")
    )
    more = _links(lefts.unionAll(rights), sets, threshold)

    grouped = components(linked.unionAll(more)).select(F.col("node").alias("rep"), "component")
    classes = classes.join(grouped, "rep", "left").select("digest", "n", F.coalesce("component", "rep").alias("component"))
    return profile.join(classes, ["digest", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
