"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Nodes without an edge to another node are not returned.

    Each round links all larger neighbours of a node to its smallest neighbour, then
    does the same for smaller neighbours. This shortens paths by half or more, so a
    chain of n nodes takes about log n rounds. A round only exchanges edges, whose
    number never grows; each is stored, so a lost executor costs one round at most.
    """
    def smallest(links: DataFrame) -> DataFrame:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        return links.join(low.select("a", F.least("a", "low").alias("low")), "a")

    def content(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = materialize(edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"))
                             .where("a <> b").distinct(), "links")
    before, now = None, content(links)
    while now != before:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Links now point from a larger node to a smaller one.
        lowest = smallest(large)
        small = (lowest.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b")))
                       .where("a <> b").distinct())
        links = materialize(small, "links")
        before, now = now, content(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
