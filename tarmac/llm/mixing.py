"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a share of all words, each document of a source an expected
number of copies.  Whole copies are certain.  For the fraction that is left,
documents are ranked by their random odds divided by their inclusion odds, and
taken in that order until the words the source still needs are reached: a
sample of fixed size with unequal inclusion probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import flat_bytes, pieces, word_spans
from tarmac.llm.columns import unused
from tarmac.session import work_root
from tarmac.sources import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# The ranking of a source is cut into this many slices, each ranked by itself.
SLICES = 1024


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``words`` (runs of bytes that are no white space)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            _, _, counts = word_spans(*flat_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(counts, pa.int64())],
                ["doc_id", "source", "words"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.col("source").cast("string").alias("source"),
                        F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, source string, words bigint")


def share_out(groups: DataFrame, by: list[str], total: str, weight: str, cap: str, out: str) -> DataFrame:
    """Share ``total`` among the rows of each ``by`` in proportion to ``weight``.

    No row gets more than its ``cap``; what it can't take goes to the others by
    their weights.  With rows in order of cap over weight, the level at which
    sharing stops is the highest of the levels reached with all earlier rows full.
    """
    order = Window.partitionBy(*by).orderBy(F.try_divide(cap, weight))
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        groups.withColumn("_level", F.try_divide(F.col(total) - full, open_weight))
        .withColumn("_level", F.max("_level").over(Window.partitionBy(*by)))
        .withColumn(out, F.coalesce(F.least(F.col(cap), F.col(weight) * F.col("_level")), F.lit(0.0)))
        .drop("_level")
    )


def source_targets(counts: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Words that each source shall give: ``source``, ``source_size``, ``target``.

    Sources by code point, null last, weigh ``weights`` in turn.  Together they
    give as many words as there are; none gives over ``most`` times its own.
    The windows without a key see one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = (
        counts.groupBy("source").agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()).cast("double"))
    )
    return share_out(sizes, [], "total", "weight", "cap", "target").select("source", "source_size", "target")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
        preference: Column | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted of its source), ``copies`` and ``taken`` (``copies * size``).
    ``preference`` is a positive number made from ``words``, of few distinct
    values: a document with twice the preference gets twice the expected copies,
    up to ``most``.  By default all are equal.

    The draw depends on ``seed`` and ``doc_id`` only, so a rerun agrees.  Null
    and empty texts have size 0 and take no words.  A null source is a source.
    Rows that repeat a ``doc_id`` are drawn each; equal ranks go by ``doc_id``
    and size.  An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    counts = word_counts(docs).withColumn(
        "preference", (F.lit(1.0) if preference is None else preference).cast("double")).checkpoint()
    targets = source_targets(counts, weights, most)
    levels = (
        counts.groupBy("source", "preference").agg(F.sum("words").cast("double").alias("level_size"))
        .withColumnRenamed("source", "of")
    )
    levels = levels.join(targets, levels["of"].eqNullSafe(targets["source"])).drop("of")
    levels = (
        levels.withColumn("weight", F.col("level_size") * F.col("preference"))
        .withColumn("cap", F.col("level_size") * float(most))
    )
    levels = (
        share_out(levels, ["source"], "target", "weight", "cap", "given")
        .withColumn("expected", F.least(F.coalesce(F.try_divide("given", "level_size"), F.lit(0.0)),
                                        F.lit(float(most))))
        .withColumn("whole", F.floor("expected"))
        .withColumn("chance", F.col("expected") - F.col("whole"))
        .withColumn("left_over", F.sum(F.col("chance") * F.col("level_size")).over(Window.partitionBy("source")))
        .withColumn("open", F.sum(F.when(F.col("chance") > 0, F.col("level_size"))).over(Window.partitionBy("source")))
        .withColumn("mean_chance", F.coalesce(F.try_divide("left_over", "open"), F.lit(0.0)))
        .select(F.col("source").alias("of"), F.col("preference").alias("level"), "source_size", "target",
                "whole", "chance", "left_over", "mean_chance")
    )
    same = counts["source"].eqNullSafe(levels["of"]) & (counts["preference"] == levels["level"])
    ranked = counts.join(levels, same).drop("of", "level")

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    odds = lambda p: p / (1 - p)
    ranked = ranked.withColumn("rank_by", F.when(F.col("chance") > 0, odds(uniform) / odds(F.col("chance"))))
    # Where a document stands in its source, about: the slices get about as many rows each.
    scaled = F.col("rank_by") * odds(F.col("mean_chance"))
    ranked = ranked.withColumn("slice", F.floor(scaled / (1 + scaled) * SLICES))
    slices = (
        ranked.where("slice is not null").groupBy("source", "slice").agg(F.sum("words").alias("slice_words"))
        .select(F.col("source").alias("of"), F.col("slice").alias("at"),
                (F.sum("slice_words").over(Window.partitionBy("source").orderBy("slice"))
                 - F.col("slice_words")).alias("earlier"))
    )
    within = Window.partitionBy("source", "slice").orderBy("rank_by", "doc_id", "words")
    before = F.sum("words").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    drawn = (
        ranked.where("slice is not null")
        .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("before", before + F.col("earlier"))
        .withColumn("extra", (F.col("before") + F.col("words") / 2 <= F.col("left_over")).cast("int"))
    )
    certain = ranked.where("slice is null").withColumn("extra", F.lit(0))
    kept = ["doc_id", "source", "words", "source_size", "target", "whole", "extra"]
    copies = (F.col("whole") + F.col("extra")).cast("int")
    return certain.select(kept).unionByName(drawn.select(kept)).select(
        "doc_id", "source", F.col("words").alias("size"), "source_size", "target",
        copies.alias("copies"), (copies * F.col("words")).alias("taken"))


# A fragment of fewer words is half as likely to be taken as a longer document.
FRAGMENT_WORDS = 64


def prefer_longer() -> Column:
    return F.when(F.col("words") < FRAGMENT_WORDS, 1.0).otherwise(2.0)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every document as often as the mix takes it; columns of any name stay as they are."""
    own, times, copy = (unused(docs, name) for name in ("id_taken", "times", "copy"))
    taken = mix(docs, preference=prefer_longer()).where("copies > 0").select(
        F.col("doc_id").alias(own), F.col("copies").alias(times)).distinct()
    repeated = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(own)))
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(own, times, copy)


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all ``documents``: one row per document with the words it gives."""
    return mix(read_table(spark, folder, "documents"), preference=prefer_longer())
