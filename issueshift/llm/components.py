"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per node: rows ``(node, component)`` for ``links(a, b)``.

    Links are rewired in turns, larger neighbours to a node's smallest one and then nodes to
    their smallest smaller neighbour, until every component is a star around its smallest node.
    The number of turns grows with the logarithm of the longest chain.  Each turn is written to
    the shared folder.  Components and nodes of any size are spread over all tasks: minima are
    combined before the shuffle, and joins on a busy node can be split.
    Nodes with an equal pair only, and that smallest node itself, have no row.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    while True:
        ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            stars.select("b", F.lit(0), F.lit(1)))
        unfinished = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                      .filter("up > 1 or up + down > 1"))
        if unfinished.isEmpty():  # every node has one link, to one that has none of its own
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        stars = materialize(wide.join(low, "a").filter("b != low").select("b", "low").union(low).toDF("a", "b").distinct())
