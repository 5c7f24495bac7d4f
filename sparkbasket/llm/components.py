"""Connected components of a large graph, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbasket.sources.workspace import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component, which names it.

    ``links`` has ``a`` and ``b``; their order, repeats and links to oneself don't matter.  Each round
    points every node's larger neighbours, then its smaller ones, at the smallest node near it, until
    nothing changes; a chain of n nodes takes about log n rounds.  Every round is written to the
    shared folder, so a lost executor costs one round at most.  A node with very many links is
    aggregated on the map side and joined as a split partition.  The joins are merge joins: a broadcast
    of each round's nodes would pile up in the driver's memory.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = last = None
    while True:
        edges = materialize(edges, "components")
        if last is not None:
            discard(last)
        last = edges
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = (larger.join(lowest.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
