"""Exact duplicates of a new batch, screened by the filters of an immutable snapshot.

A snapshot is written once: a table of its texts' digests with the size of each
group of copies, and for every bucket of digests a binary fuse filter of about
nine bits per digest. A batch's digests are first grouped among themselves. Only
those that a filter lets through (all that the snapshot has, and one in 256 of
the others) are looked up in the snapshot's exact table, and there the bytes of
both texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryspell.llm.words import mix
from dryspell.plans.context import keep

BUCKET = 100_000
"""Digests per filter, about: one task builds or reads a filter in a few megabytes."""


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots, in consecutive segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    start = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    inner = [h & mask, (h >> np.uint64(18)) & mask, mix(h) & mask]
    slots = np.stack([(start + np.uint64(k)) * np.uint64(segment) + x for k, x in enumerate(inner)], axis=1)
    return slots.astype(np.int64), (mix(h ^ np.uint64(0x5BF03635)) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """Seed, segment length and fingerprints of a binary fuse filter of distinct 64-bit keys.

    Slots that a single key uses are peeled off, again and again, until every key
    has one. Filled in reverse order, a key's three slots combine to its
    fingerprint. A seed for which the peeling gets stuck is replaced.
    """
    n = max(len(keys), 2)
    segment = min(1 << int(log(n) / log(3.33) + 2.25), 1 << 18)
    size = int(n * max(1.125, 0.875 + 0.25 * log(1e6) / log(n)))
    segments = max(1, -(-size // segment) - 2) + 1
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, segment, segments)
        used = np.bincount(slots.ravel(), minlength=(segments + 2) * segment)
        owner = np.zeros(len(used), np.int64)
        np.bitwise_xor.at(owner, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        peeled, single = [], np.flatnonzero(used == 1)
        while len(single):
            who, where = np.unique(owner[single], return_index=True)
            peeled.append((who, single[where]))
            gone = slots[who].ravel()
            np.subtract.at(used, gone, 1)
            np.bitwise_xor.at(owner, gone, np.repeat(who, 3))
            gone = np.unique(gone)
            single = gone[used[gone] == 1]
        if sum(len(who) for who, _ in peeled) == len(keys):
            table = np.zeros(len(used), np.uint8)
            for who, slot in reversed(peeled):
                table[slot] = 0
                table[slot] = prints[who] ^ np.bitwise_xor.reduce(table[slots[who]], axis=1)
            return seed, segment, table.tobytes()
    raise ValueError("the keys of a filter must be distinct")


def passes_filter(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """True for every key of the filter, and for about one other key in 256."""
    cells = np.frombuffer(table, np.uint8)
    slots, prints = _places(keys, seed, segment, len(cells) // segment - 2)
    return np.bitwise_xor.reduce(cells[slots], axis=1) == prints


def _keys(table: pa.Table) -> np.ndarray:
    return np.array([int.from_bytes(x.as_py()[:8], "little") for x in table["digest"]], np.uint64)


def _build(table: pa.Table) -> pa.Table:
    seed, segment, cells = build_filter(np.unique(_keys(table)))
    return pa.table({"bucket": table["bucket"][:1], "seed": [seed], "segment": [segment], "cells": pa.array([cells], pa.binary())})


def _screen(batch: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters):
        return batch.select(["digest"]).slice(0, 0)
    seed, segment, cells = (filters[x][0].as_py() for x in ("seed", "segment", "cells"))
    return batch.select(["digest"]).filter(pa.array(passes_filter(_keys(batch), seed, segment, cells)))


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count_distinct("doc_id").alias("group_size"))


@dataclass(frozen=True)
class Snapshot:
    """Tables of an immutable snapshot of documents."""

    docs: DataFrame
    groups: DataFrame
    """``digest, keep_id, group_size, bucket``"""
    filters: DataFrame
    """``bucket, seed, segment, cells``"""
    bucket: Callable[[], Column]


def snapshot(docs: DataFrame, digests: DataFrame | None = None, batch: int = 0) -> Snapshot:
    """Write the exact table and the filters of ``docs (doc_id, text)``.

    `batch` is the number of documents that one batch is expected to bring. A small
    snapshot gets as many filters as a large batch needs to be screened in parts.
    """
    groups = keep(_groups(digests if digests is not None else _digests(docs)))
    buckets = max(groups.count(), batch) // BUCKET + 1

    def bucket() -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")

    groups = groups.withColumn("bucket", bucket())
    filters = keep(groups.select("bucket", "digest").groupBy("bucket").applyInArrow(_build, "bucket int, seed long, segment long, cells binary"))
    return Snapshot(docs, groups, filters, bucket)


def exact_duplicates(batch: DataFrame, known: Snapshot, digests: DataFrame | None = None) -> DataFrame:
    """``digest, keep_id, group_size`` of each distinct text of a batch and its snapshot together.

    Texts are equal when their bytes are; a null text counts as empty. The
    largest doc_id of a group stays. Rows without a doc_id are left out, and
    repeated rows count once.
    """
    own = keep(_groups(digests if digests is not None else _digests(batch)))
    asked = own.select("digest", known.bucket().alias("bucket"))
    likely = asked.groupBy("bucket").cogroup(known.filters.groupBy("bucket")).applyInArrow(_screen, "digest binary")
    old = known.groups.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    met = keep(likely.join(own, "digest").join(old, "digest"))

    def texts(docs: DataFrame, key: str) -> DataFrame:
        wanted = met.select(F.col(key).alias("doc_id"), "digest")
        return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).join(wanted, "doc_id").select("digest", "text")

    # Both texts of a digest meet as one row each; a single distinct value means equal bytes.
    both = texts(batch, "keep_id").unionAll(texts(known.docs, "old_id"))
    equal = both.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("digest")
    same = keep(met.join(equal, "digest").select("digest", F.greatest("keep_id", "old_id").alias("keep_id"), (F.col("group_size") + F.col("old_size")).alias("group_size")))
    matched = same.select("digest")
    return (
        same.unionByName(own.join(matched, "digest", "left_anti"))
        .unionByName(known.groups.select("digest", "keep_id", "group_size").join(matched, "digest", "left_anti"))
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document's group of equal texts, the later half of the ids screened against the earlier.

    Returns one row per doc_id: ``keep_id`` (the group's largest doc_id, which
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the text in UTF-8.
    Reads ``doc_id`` and ``text``; other columns are ignored, and so are rows
    without a doc_id. A null text counts as empty. Of rows that repeat a doc_id
    with different texts, each text has a row.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    digests = keep(_digests(docs).distinct())
    low, high, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    old = F.col("doc_id") < F.lit(((low or 0) + (high or 0)) // 2)
    known = snapshot(docs.where(old), digests.where(old), rows)
    groups = exact_duplicates(docs.where(~old), known, digests.where(~old))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
