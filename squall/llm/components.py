"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.texts import Scratch


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Move links so that each node's neighbours hang on the smallest among them and itself.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only at the smaller ones.
    Minima come from a partial aggregate and a join, which adaptive execution splits for a node of very
    many links; no task gathers all links of a node.
    """
    ends = links
    if both_ways:
        ends = links.union(links.select(F.col("dst"), F.col("src")))
    smallest = ends.groupBy("src").agg(F.min(F.least("src", "dst")).alias("low"))
    joined = ends.join(smallest, "src")
    if both_ways:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(smallest)
    return moved.where("src <> dst").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link and is not the smallest.

    ``links`` has src > dst.  Each round hangs nodes on ever smaller neighbours until only stars are left; the
    number of rounds grows with the logarithm of the longest chain.  No links give no rows.
    """
    links = scratch.save(links, "links")
    state = None
    while True:
        count, digest = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if count == 0 or (count, digest) == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = count, digest
        wide = scratch.save(_to_smallest(links, both_ways=True), "links")
        scratch.drop(links)
        links = scratch.save(_to_smallest(wide, both_ways=False), "links")
        scratch.drop(wide)
