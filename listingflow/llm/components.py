"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.session import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that it reaches, of every node of the links (a, b).

    Each turn links every node's larger neighbours, and then its smaller ones and itself, to its
    smallest neighbour. The links become stars after about as many turns as the logarithm of the
    longest path. Links are only grouped and joined, and each turn's are written to the checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(saved)
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a")
        links = moved.select("a", F.col("m").alias("b")).union(moved.where("b <> m").select("b", "m")).distinct().transform(saved)
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
