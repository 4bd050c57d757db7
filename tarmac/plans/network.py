"""The route network as a graph: airports are nodes, flights are edges.

Every algorithm first reduces the flights to one weighted edge per directed
route, a table bounded by the number of airport pairs however many flights
there are, and then iterates joins and aggregates over that edge list.
Lineage is cut with ``DataFrame.checkpoint`` (reliable, in the session's
checkpoint folder) so the plans stay short and a lost executor only costs
the current step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_root


def route_edges(flights: DataFrame, flown_only: bool = False) -> DataFrame:
    """Directed edges ``(src, dst, w)``: flights per (Origin, Dest), both non-NULL."""
    rows = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    if flown_only:
        rows = rows.where(F.col("Cancelled") == 0)
    return rows.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def airport_pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-8, check_every: int = 3,
                     broadcast_limit: int = 2_000_000) -> DataFrame:
    """Weighted PageRank of airports; dangling airports spread their rank evenly.

    Iterates ``x <- (1-d)/N + d * P^T x`` without the dangling term and
    normalises once at the end: that fixed point, scaled to sum 1, is exactly
    the PageRank with uniform redistribution of dangling rank, and needs no
    per-iteration scalar sent back from the cluster.

    The transition table gets a zero-weight self-edge per node (so every node
    is a destination) and is hash-partitioned by destination once; each
    iteration is then one broadcast join with the rank vector and an
    aggregate by destination that needs no shuffle.  The rank vector is
    broadcast only when the node count, known exactly, is below
    ``broadcast_limit``; otherwise the join shuffles.  Convergence (largest
    relative change below ``tol``) is checked, and the ranks checkpointed,
    every ``check_every`` iterations.
    """
    spark = flights.sparkSession
    work_root(spark)
    edges = route_edges(flights).checkpoint()
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("airport"), F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p")))
        .repartition("dst")
        .checkpoint()
    )
    base = (1.0 - damping) / n
    small = n <= broadcast_limit

    def step(ranks: DataFrame) -> DataFrame:
        side = F.broadcast(ranks) if small else ranks
        return (
            trans.join(side, trans["src"] == side["id"])
            .groupBy("dst")
            .agg((F.lit(base) + damping * F.sum(F.col("x") * F.col("p"))).alias("x"))
            .withColumnRenamed("dst", "id")
        )

    ranks = nodes.select("id", F.lit(1.0 / n).alias("x"))
    for i in count(1):  # each step shrinks the error by the damping factor
        new = step(ranks)
        if i % check_every == 0:
            new = new.checkpoint()
            delta = (
                new.alias("a").join(ranks.alias("b"), "id")
                .agg(F.max(F.abs(F.col("a.x") - F.col("b.x")) / F.col("a.x"))).first()[0]
            )
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    ranks = ranks.checkpoint()
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select(F.col("id").alias("airport"), (F.col("x") / F.lit(total)).alias("rank"))


def route_components(flights: DataFrame) -> DataFrame:
    """Connected components of the undirected route network.

    Label propagation: every airport starts with its own code and repeatedly
    takes the smallest label among itself and its neighbours until nothing
    changes; the label is then the smallest code of its component.  Rounds
    grow with the network's diameter (a few for a route network).
    """
    spark = flights.sparkSession
    work_root(spark)
    directed = route_edges(flights).select("src", "dst")
    edges = directed.union(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.checkpoint()
    labels = _nodes(edges).select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offered = edges.join(labels, edges["src"] == labels["id"]).groupBy("dst").agg(
            F.min("label").alias("offer")
        )
        new = labels.join(offered, labels["id"] == offered["dst"], "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("changed"),
        ).checkpoint()
        labels = new.select("id", "label")
        if new.where(F.col("changed")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("airport"), F.col("label").alias("component"), "component_size"
    )


def min_hops_from_origin(flights: DataFrame, source: str = "LAS") -> DataFrame:
    """Fewest flown legs from ``source`` to every reachable airport (breadth-first search).

    Each round joins the current frontier with the edge list and keeps
    airports not reached before; it stops when the frontier is empty.
    """
    spark = flights.sparkSession
    work_root(spark)
    edges = route_edges(flights, flown_only=True).select("src", "dst").checkpoint()
    visited = spark.createDataFrame([(source, 0)], "airport string, hops int")
    frontier = visited
    for step in count(1):
        reached = (
            edges.join(frontier, edges["src"] == frontier["airport"])
            .select(F.col("dst").alias("airport")).distinct()
            .join(visited, "airport", "left_anti")
            .select("airport", F.lit(step).cast("int").alias("hops"))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    return visited
