"""Approximate nearest neighbours by shifted Hilbert curves.

Vectors are projected to a few dimensions, several times with another rotation
and shift, and each time ordered along a Hilbert curve.  Vectors that are close
mostly stand close in one of the orders.  Spark sorts every order by ranges of
keys and gives each vector its place.  A query is compared with the vectors
around its own place in each order, and the best of all orders are merged and
ranked by the exact measure.

How far around depends on the vectors, and not on how many there are: it is the
number of places that holds the wanted share of the true neighbours.  That is
measured on a fixed number of queries, for which all rows are searched, and so is
the number of orders that takes the fewest comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import work_root
from tarmac.sources import read_table

NEAREST = 20
# The numbers of orders to choose from.
CURVES = (1, 2, 4, 8, 16)
DIMENSIONS, BITS = 8, 7
RECALL = 0.95
# The index is fitted on at most so many vectors and so many queries.
FIT_VECTORS, FIT_QUERIES = 20_000, 100
# Vectors in a row of an order, and queries, that a task compares at a time.
LEAST_CELL, MOST_CELL, QUERIES = 1024, 1 << 16, 4096


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole numbers of ``bits`` bits."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the turns and flips of the curve, from the largest cube down
        for axis in x:
            flip = (axis & level) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & (level - 1))
            x[0] ^= np.where(flip, level - 1, swap)
            axis ^= swap
        level >>= 1
    for before, axis in zip(x[:-1], x[1:], strict=True):  # Gray code
        axis ^= before
    turned = np.zeros_like(x[0])
    level = top
    while level > 1:
        turned ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turned
    keys = np.zeros(len(points), np.uint64)
    for bit in reversed(range(bits)):
        for axis in x:
            keys = (keys << np.uint64(1)) | ((axis >> bit) & 1).astype(np.uint64)
    return keys


@dataclass
class Curves:
    """Several shifted Hilbert orders."""

    longest: float  # of all vectors
    turns: np.ndarray
    shifts: np.ndarray
    low: float
    width: float

    @classmethod
    def fit(cls, vectors: np.ndarray, longest: float, seed: int = 0) -> Curves:
        draw = np.random.default_rng(seed)
        size = vectors.shape[1] + 1
        turns = draw.normal(size=(CURVES[-1], size, DIMENSIONS))
        turns /= np.linalg.norm(turns, axis=1, keepdims=True)
        curves = cls(longest, turns, draw.random((CURVES[-1], DIMENSIONS)), 0.0, 1.0)
        curves.low, high = np.quantile(curves.lifted(vectors, False) @ turns, [0.001, 0.999])
        curves.width = max(high - curves.low, 1e-12)
        return curves

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with one more component, so that near points have large inner products.

        Candidates all get the same length by it; queries keep their direction only.
        """
        sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors / sizes, np.zeros_like(sizes)])
        return np.hstack([vectors, np.sqrt(np.maximum(self.longest**2 - sizes**2, 0))]) / self.longest

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The key of each vector in each order."""
        lifted = self.lifted(vectors, query)
        grid = 1 << BITS
        return np.stack([hilbert_keys(np.clip(((lifted @ turn - self.low) / self.width + shift) / 2 * grid, 0, grid - 1))
                         for turn, shift in zip(self.turns, self.shifts, strict=True)], axis=1)


def matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of doubles; a shorter one is filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(-1, size)
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query the places of its ``k`` best vectors: query places, vector places, exact scores.

    Equal scores go by the smaller id.  A query is never its own neighbour.
    """
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    few = min(k, len(ids))
    # All that may tie with the last place stay until the exact scores are known.
    last = np.partition(scores, len(ids) - few, axis=1)[:, len(ids) - few]
    slack = 1e-9 * np.abs(np.where(np.isfinite(scores), scores, 0)).max(axis=1)
    of, at = np.nonzero((scores >= (last - slack)[:, None]) & (scores > -np.inf))
    exact = np.einsum("ij,ij->i", queries[of], vectors[at])
    order = np.lexsort((ids[at], -exact, of))
    of, at, exact = of[order], at[order], exact[order]
    stays = np.arange(len(of)) - np.searchsorted(of, of) < k
    return of[stays], at[stays], exact[stays]


def usable(embeddings: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows that can take part."""
    kind = embeddings.schema[vector].dataType.simpleString()
    kept = F.col(vector) if kind == "array<float>" else F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col(vec_id).cast("bigint").alias("vec_id"), kept.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest(embeddings: DataFrame, every: int = 20, k: int = NEAREST, recall: float = RECALL,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows whose id is divisible by ``every``.  Equal scores go by
    the smaller id.  Vectors that are null, zero or hold a null or non-finite
    number take no part, nor do rows without an id.  Shorter vectors count as
    filled up with zeros.  Rows that repeat an id and vector count once.  An
    empty table gives an empty result; other columns are ignored.
    """
    spark = embeddings.sparkSession
    work_root(spark)
    rows = usable(embeddings, vec_id, vector)
    # Of equal vectors, those with the smallest ids come first for every query: no more than k and itself matter.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    is_query = F.col("vec_id") % every == 0
    queries = rows.distinct().where(is_query).withColumn("query", F.lit(True))
    candidates = (rows.distinct().withColumn("_nth", F.row_number().over(alike)).where(f"_nth <= {k + 1}")
                  .drop("_nth").withColumn("query", F.lit(False)))
    points = (candidates.unionByName(queries)
              .withColumn("point", F.xxhash64("vec_id", "vector", "query")).checkpoint())
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    found = points.agg(F.max(F.size("vector")).alias("size"), F.max(F.when(~F.col("query"), F.sqrt(squares))).alias("longest"),
                       F.count_if(~F.col("query")).alias("n")).first()
    if not found.n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    mark = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30))
    share = min(1.0, FIT_VECTORS / found.n)
    sample = points.where(~F.col("query") & (mark < int(share * (1 << 30)) + 1)).select("vector").toArrow()
    places = ordered(points, Curves.fit(matrix(sample["vector"], found.size), found.longest), found.size, found.n)
    asked = points.where("query").orderBy(mark, "vec_id").limit(FIT_QUERIES).select("vec_id", "vector", "point").toArrow()
    curves, reach = window(points, places, asked, found.size, found.n, k, recall)

    # Every order is cut into cells; a query goes to all cells that its window touches.
    width = min(max(reach, LEAST_CELL), MOST_CELL)
    cell = lambda place: F.floor(F.least(F.greatest(place, F.lit(0)), F.lit(found.n - 1)) / width).cast("int")
    placed = (
        places.where(F.col("curve") < curves).select("point", "curve", F.explode(
            F.when(F.col("query"), F.sequence(cell(F.col("place") - reach), cell(F.col("place") + reach)))
            .otherwise(F.array(cell(F.col("place"))))).alias("cell"))
        .join(points, "point")
    )
    # Cells with many queries are compared in parts, each with all vectors of the cell.
    parts = placed.groupBy("curve", "cell").agg(
        F.ceil(F.greatest(F.count_if("query"), F.lit(1)) / QUERIES).cast("int").alias("parts"))
    dealt = placed.join(parts, ["curve", "cell"]).withColumn("part", F.explode(
        F.when(F.col("query"), F.array(F.pmod("point", "parts").cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))

    def compare(group: pa.Table) -> pa.Table:
        asks, ids = group["query"].to_numpy(), group["vec_id"].to_numpy()
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if asks.any() and not asks.all():
            vectors = matrix(group["vector"], found.size)
            others, other_ids = vectors[~asks], ids[~asks]
            where = np.flatnonzero(asks)
            for some in np.array_split(where, -(-len(where) * len(others) // (1 << 21))):
                of, at, scores = best(vectors[some], ids[some], others, other_ids, k)
                results.append((ids[some][of], other_ids[at], scores))
        return pa.table([np.concatenate(column) for column in zip(*results, strict=True)],
                        names=["query_id", "vec_id", "score"])

    pairs = dealt.select("curve", "cell", "part", "vec_id", "vector", "query").groupBy("curve", "cell", "part").applyInArrow(
        compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def ordered(points: DataFrame, curves: Curves, size: int, count: int) -> DataFrame:
    """The ``place`` of every ``point`` in each ``curve``; a query's place is that of the next candidate."""

    def key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.column("query").to_numpy(zero_copy_only=False)
            vectors = matrix(batch.column("vector"), size)
            keys = np.empty((len(asks), CURVES[-1]), np.uint64)
            for kind in (True, False):
                keys[asks == kind] = curves.keys(vectors[asks == kind], kind)
            every = pa.array(np.repeat(np.arange(len(asks)), CURVES[-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(CURVES[-1], dtype=np.int32), len(asks))), pa.array(keys.view(np.int64).ravel()),
                 batch.column("point").take(every), batch.column("query").take(every)], ["curve", "key", "point", "query"])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            candidates = ~batch.column("query").to_numpy(zero_copy_only=False)
            place = before + np.cumsum(candidates) - candidates
            before += int(candidates.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("curve"), batch.column("point"), batch.column("query"), pa.array(np.full(len(place), part, np.int32)),
                 pa.array(place)], ["curve", "point", "query", "part", "place"])

    # Points that share a key are told apart by their hash, so that no range has to hold them all.
    numbered = (points.select("vector", "point", "query").mapInArrow(key, "curve int, key bigint, point bigint, query boolean")
                .repartitionByRange("curve", "key", "point").sortWithinPartitions("curve", "key", "point")
                .mapInArrow(number, "curve int, point bigint, query boolean, part int, place bigint").checkpoint())
    sizes = sorted(numbered.groupBy("part").agg(F.count_if(~F.col("query")).alias("n")).collect())  # a row for each range
    begin = np.cumsum([0, *(n for _, n in sizes)])
    offsets = points.sparkSession.createDataFrame([(part, int(n)) for (part, _), n in zip(sizes, begin, strict=False)], "part int, begin bigint")
    return numbered.join(F.broadcast(offsets), "part").select(
        "curve", "point", "query", (F.col("place") + F.col("begin") - F.col("curve").cast("bigint") * count).alias("place"))


def window(points: DataFrame, places: DataFrame, asked: pa.Table, size: int, count: int, k: int, recall: float) -> tuple[int, int]:
    """How many orders to search, and how many places to each side, for the share ``recall`` of the true neighbours."""
    if not len(asked):
        return 1, 0
    query_ids, queries = asked["vec_id"].to_numpy(), matrix(asked["vector"], size)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, at, scores = best(queries, query_ids, matrix(batch.column("vector"), size), batch.column("vec_id").to_numpy(), k)
            yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(scores), batch.column("point").take(pa.array(at))], ["of", "score", "point"])

    order = Window.partitionBy("of").orderBy(F.desc("score"), "point")
    true = (points.where("not query").mapInArrow(search, "of bigint, score double, point bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("of", "point").toPandas())
    wanted = points.sparkSession.createDataFrame([(int(p),) for p in {*true["point"], *asked["point"].to_pylist()}], "point bigint")
    place = places.join(F.broadcast(wanted), "point").select("curve", "point", "place").toPandas().drop_duplicates(["point", "curve"])
    place = place.pivot(index="point", columns="curve", values="place")
    own = place.loc[asked["point"].to_numpy()[true["of"]]].to_numpy()
    gaps = np.minimum.accumulate(np.abs(place.loc[true["point"]].to_numpy() - own), axis=1)
    # A window of more than k places to each side always holds k others, or all.
    reach = {curves: max(int(np.quantile(gaps[:, curves - 1], recall, method="higher")), k + 1) for curves in CURVES}
    return min(reach.items(), key=lambda option: option[0] * min(2 * option[1] + 1, count))


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all ``embeddings``."""
    return nearest(read_table(spark, folder, "embeddings"))
