"""Who reaches whom in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize


def reachable(edges: DataFrame) -> DataFrame:
    """``a, b, steps``: every two different nodes of which the first reaches the second along ``edges`` (``a, b``).

    ``steps`` is the length of the shortest way.  Each round joins the ways found last with all ways known,
    which doubles their length, so a chain of n nodes takes about log n rounds.  Circles, repeated edges,
    edges to oneself and nulls are allowed.
    """
    known = materialize(edges.where("a <> b").select("a", "b").distinct().withColumn("steps", F.lit(1)), "ways")
    newest = known
    while not newest.isEmpty():
        further = known.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("steps").alias("more"))
        longer = newest.join(further, "b").where("a <> c").groupBy("a", F.col("c").alias("b")).agg(F.min(F.col("steps") + F.col("more")).alias("steps"))
        newest = materialize(longer.join(known, ["a", "b"], "left_anti"), "longer-ways")
        known = known.union(newest)
    return known
