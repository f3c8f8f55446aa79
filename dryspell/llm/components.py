"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.plans.context import keep


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``: the smallest node reachable.

    Each round points every node at its smallest neighbour, follows those
    pointers to their ends and replaces links by links between the ends. At
    least half of a component's nodes vanish per round, so the number of rounds
    grows with the logarithm of the largest component. Self links and repeated
    links do no harm; an empty table gives an empty table.
    """
    nodes = None
    links = keep(links.select("a", "b").where("a <> b").distinct())
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("end")))
        while True:
            onward = ends.select(F.col("node").alias("end"), F.col("end").alias("next"))
            further = keep(ends.join(onward, "end").select("node", F.col("next").alias("end"), (F.col("next") < F.col("end")).alias("moved")))
            ends = further.select("node", "end")
            if further.where("moved").isEmpty():
                break
        if nodes is None:
            nodes = ends.withColumnRenamed("end", "component")
        else:
            onward = ends.select(F.col("node").alias("component"), "end")
            nodes = keep(nodes.join(onward, "component", "left").select("node", F.coalesce("end", "component").alias("component")))
        a = ends.select(F.col("node").alias("a"), F.col("end").alias("c"))
        b = ends.select(F.col("node").alias("b"), F.col("end").alias("d"))
        moved = links.join(a, "a").join(b, "b").where("c <> d")
        links = keep(moved.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes
