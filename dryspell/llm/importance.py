"""Importance resampling: draw documents that resemble a target set of texts.

Texts are compared by their runs of one and two words, hashed into buckets. A
bucket's gain says how much commoner it is in the target texts than in all
documents. A document weighs the mean gain of its runs. Random noise is added to
the weights, and those with the highest sums are drawn: this draws without
replacement, in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryspell.llm.words import row_groups, text_bytes
from dryspell.plans.context import keep

BUCKETS = 10_000

_LETTERS = [*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
_PLAIN = bytes(byte if byte in _LETTERS else byte + 32 if 0x41 <= byte <= 0x5A else 0x20 for byte in range(256))
"""What each byte of a text becomes: A-Z small letters, other ASCII marks a space."""


def scanner(longest: int = 2) -> list[regex.Pattern]:
    """For each length, a pattern of that many words. Scanned with overlaps, it finds a run at every word."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]


def buckets(data: bytes, patterns: list[regex.Pattern], n_buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """The bucket of each run of words in a text, and the number of words."""
    plain = regex.sub(rb" +", b" ", data.translate(_PLAIN))
    found = [np.fromiter((crc32(run[0]) for run in pattern.finditer(plain, overlapped=True)), np.int64) for pattern in patterns]
    return np.concatenate(found) % n_buckets, len(found[0])


def _scan(longest: int, n_buckets: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = scanner(longest)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for at, to in row_groups(offsets):
                spans = zip(offsets[at:to].tolist(), offsets[at + 1 : to + 1].tolist())
                found = [buckets(data[a:b].tobytes(), patterns, n_buckets) for a, b in spans]
                features = pa.array([runs.astype(np.uint32 if n_buckets > 1 << 16 else np.uint16).tobytes() for runs, _ in found], pa.binary())
                words = pa.array([n for _, n in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:to], words, features], names=["doc_id", "n_words", "features"])

    return scan


def _features(column: pa.Array, n_buckets: int) -> list[np.ndarray]:
    return [np.frombuffer(row, np.uint32 if n_buckets > 1 << 16 else np.uint16) for row in column.to_pylist()]


def _tally(n_buckets: int) -> Callable:
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for runs in _features(batch.column(0), n_buckets):
                total += np.bincount(runs, minlength=n_buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    return tally


def _weigh(gains: np.ndarray) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features(batch.column(2), len(gains))
            sizes, weights = [len(runs) for runs in found], [int(gains[runs].sum()) // max(len(runs), 1) for runs in found]
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _counted(scanned: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs. One number per bucket comes to the Spark driver."""
    rows = scanned.select("features").mapInArrow(_tally(n_buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(n_buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target texts to that in all."""
    s, t, n = float(everywhere.sum()), float(target.sum()), len(target)
    ratios = [(a + 1.0) * (s + n) / ((b + 1.0) * (t + n)) for a, b in zip(target.tolist(), everywhere.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel value, drawn from a hash of the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.log(-F.log(uniform)) * -1000)


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, 1 for the first row in `order`. Each task sorts one range of the rows and numbers it by itself."""
    row = F.monotonically_increasing_id()
    # Within a task these ids go up by one; the task's own number stands in their upper bits.
    sorted_rows = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row))
    task = F.shiftright("row", 33)
    sizes = sorted_rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = sizes.select("task", before.alias("ahead"))
    rank = F.col("ahead") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return sorted_rows.withColumn("task", task).join(F.broadcast(ahead), "task").withColumn("rank", rank).select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, n_buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Draw `percent` of the documents of at least `least_words` words, favouring those like `target`'s texts.

    Returns a row per document: ``doc_id``, ``n_features`` (runs of one to
    `longest` words), ``weight``, ``score`` (weight plus noise) and ``rank`` among
    those drawn, null for others. Ties go to the smaller doc_id, a null id being
    the smallest. Null texts have no words and weigh 0. Rows that share an id get
    the same noise. Other columns are ignored.
    """
    scan, schema = _scan(longest, n_buckets), "doc_id long, n_words long, features binary"
    texts = target.select(F.lit(None).cast("long"), F.col("text")).mapInArrow(scan, schema)
    scanned = keep(docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(scan, schema))
    gains = bucket_gains(_counted(scanned, n_buckets), _counted(texts, n_buckets))
    weighed = scanned.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    able = F.col("n_words") >= least_words
    ranked = numbered(scored.where(able), F.desc("score"), F.asc("doc_id"))
    drawn = F.col("rank") <= F.lit(ranked.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
