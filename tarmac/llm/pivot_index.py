"""Near-duplicate vectors by a pivot-permutation index.

Some vectors serve as reference points, the pivots.  Every vector is described
by its nearest pivots in order.  Inverted lists hold, for each pivot, the vectors
that name it; two vectors are compared if they share enough pivots, and linked
if their cosine is large enough.  The smallest pivot they share compares them,
so that a link counts once.

Vectors within half the linking angle of one pivot are linked for certain.  Such a
ball is counted, not compared, however many vectors it holds.  Its members meet
the other vectors that come near enough to the ball to have a link into it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.graph import components
from tarmac.session import work_root
from tarmac.sources import read_table

COSINE = 0.9
# A vector's description names so many pivots, and near-duplicates share at least so many.
NAMED, SHARED = 8, 2
# The pivots grow with the root of the table, so that pivots and lists grow alike; they take 16 MB at most.
PIVOTS_A_ROOT, LEAST_PIVOTS, MOST_PIVOT_VALUES = 4, 256, 1 << 22
# Vectors of one list that a task holds at a time.
PART = 4096


def unit_rows(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.zeros((len(vectors), size))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)  # squares of very large and small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spaced(rows: np.ndarray, cosine: float) -> np.ndarray:
    """``rows`` without those that lie within ``cosine`` of an earlier one that stays."""
    kept = np.empty((0, rows.shape[1]))
    for some in np.array_split(rows, -(-len(rows) // 512)):
        some = some[(some @ kept.T).max(axis=1, initial=-1) < cosine]
        near = np.tril(some @ some.T >= cosine, -1)
        stays = np.ones(len(some), bool)
        for at in np.flatnonzero(near.any(axis=1)):
            stays[at] = not near[at][stays].any()
        kept = np.vstack([kept, some[stays]])
    return kept


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the smallest place that the pairs (``a``, ``b``) connect it with."""
    least = np.arange(count)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


class Found:
    """Links of one task: how many each vector has, and enough of them to connect what they connect."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.links = ids, np.zeros(len(ids), np.int64)
        self.least = np.arange(len(ids))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.links += np.bincount(a, minlength=len(self.ids)) + np.bincount(b, minlength=len(self.ids))
        so_far = np.arange(len(self.ids))
        self.least = joined(len(self.ids), np.concatenate([a, so_far]), np.concatenate([b, self.least]))

    def table(self) -> pa.Table:
        some = np.flatnonzero(self.links)
        return pa.table([self.ids[some], self.ids[self.least[some]], self.links[some]], names=["id", "tie", "links"])


RESULT = "id bigint, tie bigint, links bigint"


def compare(group: pa.Table, size: int, cosine: float, able: Callable[[np.ndarray, np.ndarray], np.ndarray],
            rightful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """Links between the vectors of ``group``.

    ``able`` takes places and gives a matrix of pairs to compare; ``rightful``
    says which of the linked pairs count here.
    """
    found, rows = Found(group["vec_id"].to_numpy()), unit_rows(group["vector"], size)
    for some in np.array_split(np.arange(len(rows)), -(-len(rows) // 256)):
        a, b = np.nonzero(able(some, np.arange(len(rows))))
        a = some[a]
        for start in range(0, len(a), 1 << 16):
            x, y = a[start:start + (1 << 16)], b[start:start + (1 << 16)]
            linked = np.einsum("ij,ij->i", rows[x], rows[y]) >= cosine
            x, y = x[linked], y[linked]
            count = rightful(x, y)
            found.add(x[count], y[count])
    return found.table()


def in_parts(entries: DataFrame, roaming: str) -> DataFrame:
    """``entries`` with ``part``: lists too long for one task are dealt out so that whoever has to meet does so once.

    Rows where ``roaming`` is true go to a share of their own for every other
    share; the rest stay in their part and meet the roaming rows there.
    """
    shares = lambda condition: F.greatest(F.ceil(F.count_if(condition) / PART), F.lit(1)).cast("int")
    sizes = entries.groupBy("list").agg(shares(~F.expr(roaming)).alias("own_parts"), shares(F.expr(roaming)).alias("roaming_parts"))
    dealt = entries.join(sizes, "list")
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.expr(roaming), F.col("roaming_parts")).otherwise(F.col("own_parts"))).cast("int")
    count = F.when(F.expr(roaming), F.col("own_parts")).otherwise(F.col("roaming_parts"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.withColumn("part", F.when(F.expr(roaming), F.struct(F.col("other").alias("a"), F.col("own").alias("b")))
                            .otherwise(F.struct(F.col("own").alias("a"), F.col("other").alias("b")))).drop("own_parts", "roaming_parts", "other")


def links(vectors: DataFrame, cosine: float = COSINE) -> tuple[DataFrame, DataFrame]:
    """How many links each vector has (``id``, ``links``), and links that connect all that are connected (``a``, ``b``).

    ``vectors`` has distinct ``vec_id`` and non-zero, finite ``vector``.
    """
    found = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    size = found.size or 1
    wanted = min(max(int(PIVOTS_A_ROOT * found.n**0.5), LEAST_PIVOTS), max(MOST_PIVOT_VALUES // size, LEAST_PIVOTS))
    mark = F.xxhash64("vec_id", F.lit(7))
    drawn = vectors.orderBy(mark, "vec_id").limit(wanted).select("vector").toArrow()  # a bounded sample
    half = np.arccos(cosine) / 2
    # Pivots keep their distance, so that a large group of close vectors has one, not its share of them.
    pivots = spaced(unit_rows(drawn["vector"], size), np.cos(half)) if len(drawn) else np.zeros((1, size))
    named, enough = min(NAMED, len(pivots)), min(SHARED, len(pivots))
    inside, reach = np.cos(half) + 1e-9, np.cos(3 * half) - 1e-9

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                near = unit_rows(some["vector"], size) @ pivots.T
                first = np.argpartition(-near, named - 1, axis=1)[:, :named]
                first = np.take_along_axis(first, np.argsort(-np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1)
                home = np.where(near[np.arange(len(near)), first[:, 0]] >= inside, first[:, 0], -1)
                close = near >= reach
                close[np.arange(len(near)), home] &= home < 0  # a ball's own members are no visitors
                offsets = np.concatenate([[0], np.cumsum(close.sum(axis=1))])
                lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"], some["vector"], pa.array(home, pa.int32()),
                     lists(np.arange(len(near) + 1) * named, first.ravel()), lists(offsets, np.nonzero(close)[1])],
                    ["vec_id", "vector", "ball", "pivots", "visits"])

    kind = vectors.schema["vector"].dataType.simpleString()
    described = vectors.select("vec_id", "vector").mapInArrow(
        describe, f"vec_id bigint, vector {kind}, ball int, pivots array<int>, visits array<int>").checkpoint()

    # Vectors outside all balls, in the inverted lists of their pivots.
    posted = described.where("ball < 0").withColumn("list", F.explode("pivots"))
    both = F.explode(F.array(F.lit(False), F.lit(True)))
    posted = in_parts(posted.select("list", "vec_id", "vector", "pivots", both.alias("asks")), "asks")

    def by_pivots(group: pa.Table) -> pa.Table:
        own = group["pivots"].combine_chunks().flatten().to_numpy().reshape(-1, named)
        ids, asks, here = group["vec_id"].to_numpy(), group["asks"].to_numpy(), group["list"][0].as_py()
        bits = np.zeros((len(own), 4), np.uint64)
        for column in own.T:  # pivots that fall on one bit make a pair share too few, so a spare bit counts for each
            bits[np.arange(len(own)), column & 3] |= np.uint64(1) << ((column >> 2) & 63).astype(np.uint64)
        spare = named - np.bitwise_count(bits).sum(axis=1).astype(np.int64)

        def able(some: np.ndarray, every: np.ndarray) -> np.ndarray:
            shared = np.zeros((len(some), len(every)), np.int64)
            for word in bits.T:
                shared += np.bitwise_count(word[some][:, None] & word)
            shared += np.minimum(spare[some][:, None], spare)
            return (shared >= enough) & asks[some][:, None] & ~asks & (ids[some][:, None] < ids)

        def rightful(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            same = own[x][:, :, None] == own[y][:, None, :]
            least = np.where(same.any(axis=2), own[x], len(pivots)).min(axis=1, initial=len(pivots))
            return (same.sum(axis=(1, 2)) >= enough) & (least == here)

        return compare(group, size, cosine, able, rightful)

    # Balls with the vectors that come near them.
    members = described.where("ball >= 0").select(F.col("ball").alias("list"), "vec_id", "vector", "ball", F.lit(False).alias("visitor"))
    visitors = described.select(F.explode("visits").alias("list"), "vec_id", "vector", "ball", F.lit(True).alias("visitor"))
    near_balls = in_parts(members.unionByName(visitors), "visitor")

    def by_balls(group: pa.Table) -> pa.Table:
        ball, visitor, here = group["ball"].to_numpy(), group["visitor"].to_numpy(), group["list"][0].as_py()
        # Members of two balls visit each other's; the smaller ball compares them.
        able = lambda some, every: (visitor & ((ball < 0) | (ball > here)))[some][:, None] & ~visitor
        return compare(group, size, cosine, able, lambda x, y: np.ones(len(x), bool))

    compared = (posted.groupBy("list", "part").applyInArrow(by_pivots, RESULT)
                .unionByName(near_balls.groupBy("list", "part").applyInArrow(by_balls, RESULT))).checkpoint()
    balls = members.groupBy("ball").agg(F.min("vec_id").alias("tie"), (F.count("*") - 1).alias("links"))
    certain = members.select("ball", F.col("vec_id").alias("id")).join(F.broadcast(balls), "ball")  # a row for each pivot at most
    every = compared.unionByName(certain.select("id", "tie", "links")).where("links > 0").checkpoint()
    return (every.groupBy("id").agg(F.sum("links").alias("links")),
            every.where("id <> tie").select(F.col("id").alias("a"), F.col("tie").alias("b")))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """Groups of vectors whose cosine is ``cosine`` or more: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Returns one row for each id: the number of other vectors linked to it, the
    smallest id reachable by links, and whether that is its own.  Links that share
    too few pivots are missed; of vectors exactly at 0.9 that is about one pair in a
    hundred, of closer ones fewer.

    Vectors that are null, zero or hold a null or non-finite number have no
    links.  Shorter vectors count as filled up with zeros.  Rows without an id
    are left out; of rows that repeat an id, the greatest vector counts.  An
    empty table gives an empty result; other columns are ignored.
    """
    work_root(embeddings.sparkSession)
    kind = embeddings.schema[vector].dataType.simpleString()
    values = F.col(vector) if kind == "array<float>" else F.col(vector).cast("array<double>")
    rows = (embeddings.select(F.col(vec_id).cast("bigint").alias("vec_id"), values.alias("vector")).where("vec_id is not null")
            .groupBy("vec_id").agg(F.max("vector").alias("vector")).checkpoint())
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    counts, ties = links(rows.where(finite & F.exists("vector", lambda x: x != 0)), cosine)
    named = components(ties).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left").join(named, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def near_duplicates_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-duplicates among all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
