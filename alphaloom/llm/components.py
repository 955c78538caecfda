"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.texts import stage
from alphaloom.session import cut_lineage

#: A node with one in so many links is busy, so there are at most so many busy nodes.
BUSY_ONE_IN = 1_000


def _join_lowest(links: DataFrame, lowest: DataFrame, count: int) -> DataFrame:
    """``links`` (node, other), at most ``count``, with the ``lowest`` of their node.

    Busy nodes are joined by broadcast, where their links lie; only the others are shuffled.
    """
    busy = links.groupBy("node").count().where(F.col("count") * BUSY_ONE_IN >= count).select("node")
    marked = links.join(F.broadcast(lowest.join(F.broadcast(busy), "node")), "node", "left")
    others = marked.where(F.col("lowest").isNull()).drop("lowest").join(lowest, "node")
    return marked.where(F.col("lowest").isNotNull()).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a long, b long).

    ``component`` is the smallest node reachable.  Alternates two steps until nothing
    changes: every node hands its larger neighbours, then its smaller ones, over to the
    smallest node it knows.  Both need only minima per node, which combine before the
    shuffle, so a node with very many links never gathers them in one task.  The links
    of each turn are written as a table, whose size Spark knows.  Links with a null end or
    between a node and itself are ignored.
    """
    links = cut_lineage(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before = None
    while True:
        count, check = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**40)).first()
        if (count, check) == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = (count, check)
        # Larger neighbours of a node move to the smallest node it knows.
        known = links.union(links.select("low", "low"))
        lowest = cut_lineage(known.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest")))
        upward = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        moved = cut_lineage(
            _join_lowest(upward, lowest, count).select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct()
        )
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        lowest = cut_lineage(moved.groupBy("node").agg(F.min("other").alias("lowest")))
        links = stage(
            _join_lowest(moved, lowest, count)
            .select(F.explode(F.array("node", "other")).alias("high"), F.col("lowest").alias("low"))
            .where("high <> low")
            .distinct(),
            "links",
        )
