"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node it knows.  The graph shrinks to stars within a number of
    rounds that grows with the logarithm of its size.  Minima are aggregated
    before the shuffle and joined back, so a node may have any number of links.
    """
    pair = lambda x, y: F.struct(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))

    def tie(edges: DataFrame, smaller: bool) -> DataFrame:
        both = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        tied = both.join(least, "a")
        if smaller:
            new = tied.select(F.explode(F.array(pair(F.col("b"), F.col("least")), pair(F.col("a"), F.col("least")))).alias("e"))
        else:
            new = tied.where("b > a").select(pair(F.col("b"), F.col("least")).alias("e"))
        return new.select("e.*").where("a <> b").distinct()

    edges = links.select(pair(F.col("a"), F.col("b")).alias("e")).select("e.*").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        edges = tie(tie(edges, False), True).checkpoint()
        mark = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())
        if mark == state:
            break
        state = mark
    leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
