"""Mix sources to target weights by weighted fair queueing.

Every document of a source waits in a shuffled queue, as often as it may be
repeated. A place in the queue finishes at a virtual time: the words of its
source up to and including it, divided by the source's target. Serving the
places of all queues in order of their finish times takes from each source in
proportion to its target at any moment; the mix ends when the budget is spent.

No queue passes through one task. Running totals are summed per stretch of the
queue first, then within each stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dryspell.plans.context import keep

STRETCH = 2_000
"""Documents in one stretch of a queue, about; a task sorts one stretch at a time."""


def n_words(text: Column) -> Column:
    """Number of runs of bytes other than space and the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """``source, source_size, docs, target`` for ``sizes (source, size)``.

    Sources in code point order, null last, weigh `weights`, repeating. Targets
    share the sum of all sizes by weight. None exceeds `repeats` times its
    source's size; what is beyond goes to the others, again by weight.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # One row per source from here on.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*map(F.lit, weights))
    found = found.withColumn("weight", F.element_at(cycle, (rank % len(weights) + 1).cast("int")).cast("double"))
    most = F.col("source_size") * F.lit(float(repeats))
    # Sources reach their limits in order of limit per weight. If all before one are at
    # theirs, it gets `share` per weight; the first for which that is no more than its own
    # limit sets the level for itself and all that follow.
    limit = most / F.col("weight")
    order = Window.orderBy(limit, F.asc_nulls_last("source"))
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    found = found.withColumn("share", share)
    level = F.min(F.when(F.col("share") <= limit, F.struct(limit.alias("limit"), "share"))).over(every)["share"]
    target = F.least(most, level * F.col("weight"))
    return found.select("source", "source_size", "docs", target.alias("target"))


def _place(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. The
    budget is the number of words of all documents. Returns a row per document:
    ``size``, ``source_size`` and ``target`` in words, ``copies`` (0 to
    `repeats`) and ``taken``, the words taken with repeats counted. A null source
    is a source of its own. Documents without words are never taken. The order of
    a queue depends on doc_id and `seed` only, so reruns agree; rows that share a
    doc_id are queued by size.
    """
    return _served(docs, weights, repeats, seed).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _served(docs: DataFrame, weights: tuple[int, ...], repeats: int, seed: int) -> DataFrame:
    """``mix_sources`` with each document's source and place in the queue."""
    sizes = keep(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words(F.col("text")).alias("size")))
    targets = keep(source_targets(sizes, weights, repeats))

    queued = sizes.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    queued = queued.withColumn("place", _place(F.col("doc_id"), seed)).withColumn(
        "stretch", F.floor(F.col("place") / F.lit(float(1 << 52)) * F.ceil(F.col("docs") / STRETCH))
    )
    key = ["source", "stretch"]
    totals = queued.groupBy(*key).agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("stretch").alias("part"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy(*key).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("ahead") + F.sum("size").over(inside)
    queued = queued.join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part")))
    queued = keep(queued.select("source", "doc_id", "size", "source_size", "target", "place", reached.alias("reached")))

    def finish(turn: Column) -> Column:
        return (F.col("reached") + turn * F.col("source_size")) / F.col("target")

    # Where the budget ends: first among slices of virtual time, then within one slice.
    budget, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    slices = rows // STRETCH + 100
    turns = queued.where("size > 0 and target > 0").select("size", "place", "doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), finish)).alias("finish"))
    turns = turns.withColumn("slice", F.floor(F.col("finish") * slices))
    running = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    served = turns.where("finish <= 2").groupBy("slice").agg(F.sum("size").alias("words")).withColumn("served", F.sum("words").over(running))
    last = served.where(F.col("served") > budget).orderBy("slice").select("slice", F.col("served") - F.col("words")).first()
    end = (float(repeats), 1 << 52)
    if last:
        running = Window.orderBy("finish", "place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        inside = turns.where(F.col("slice") == last[0]).withColumn("served", last[1] + F.sum("size").over(running))
        cut = inside.where(F.col("served") > budget).orderBy("finish", "place").select("finish", "place").first()
        end = (cut[0], cut[1])

    def taken(turn: int) -> Column:
        at = finish(F.lit(turn))
        return F.coalesce(((at < end[0]) | ((at == end[0]) & (F.col("place") < end[1]))).cast("int"), F.lit(0))

    copies = sum((taken(turn) for turn in range(1, repeats)), taken(0))
    copies = F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0)
    return queued.select("source", "place", "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: the documents that it takes, each as often as it takes them.

    A queue is served from its front, so the last document served in each turn tells
    for every other whether it is taken. Texts thus meet a row per source and stay
    where they are. One without a doc_id is queued by a hash of its text. Rows that
    agree in source, doc_id and size are taken equally often.
    """
    named = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    queue = F.struct("place", "doc_id", "size")
    served = _served(docs.select(named.alias("doc_id"), "text", "source"), weights, repeats, seed)
    turns = [F.max(F.when(F.col("copies") > turn, queue)).alias(f"last_{turn}") for turn in range(repeats)]
    last = keep(served.groupBy("source").agg(*turns))

    rows = docs.select(F.struct("*").alias("doc"), named.alias("doc_id"), F.col("source").cast("string").alias("own"), n_words(F.col("text")).alias("size"))
    rows = rows.where("size > 0").withColumn("place", _place(F.col("doc_id"), seed)).join(last, F.col("own").eqNullSafe(F.col("source")))
    taken = F.filter(F.array(*(F.col(f"last_{turn}") for turn in range(repeats))), lambda end: queue <= end)
    return rows.select("doc", F.explode(taken)).select("doc.*")
