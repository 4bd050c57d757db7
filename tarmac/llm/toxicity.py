"""Severity of toxic texts by cumulative-link ordinal regression.

Grades are ordered.  For every grade k above the lowest, the chance that a text
has at least grade k is a logistic function of one score less a threshold of k.
All thresholds share the score's weights, so what separates mild from clean
texts also helps to separate severe from mild ones.  Each labelled text becomes
one yes-or-no example for every threshold, and one logistic regression fits
weights and thresholds together.  A text that is only known to have some grade at
least gives examples for the thresholds up to that grade.

Features are the words of a text and their first letters, hashed.  Most
weights end up at zero, so a text is scored by the few words that matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.batches import flat_bytes, mixed, pieces, span_hashes, word_spans
from tarmac.session import work_root
from tarmac.sources import read_table

FEATURES = 1 << 18
# Besides the whole word, its first bytes are features: these many.
STARTS = (4, 5, 6, 7)
# The model is fitted on about so many graded comments and labelled documents, drawn by a hash of their ids.
FIT_COMMENTS, FIT_DOCUMENTS = 20_000, 8_000
PENALTY = 3e-4
FIT_STEPS = 50
# The value of a threshold's own feature: large, so that the penalty hardly pulls thresholds together.
THRESHOLD = 30.0
TOXIC = 0.5
BATCH_BYTES = 2 << 20

NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words of ``texts``, one row a word and -1 where it has fewer, and the text of each word."""
    raw, offsets = flat_bytes(pc.utf8_lower(texts))
    starts, ends, counts = word_spans(raw, offsets, NOT_LETTERS)
    found = np.full((len(starts), 1 + len(STARTS)), -1, np.int32)
    found[:, 0] = span_hashes(raw, starts, ends) % FEATURES
    for column, size in enumerate(STARTS, 1):
        longer = np.flatnonzero(ends - starts > size)
        hashes = span_hashes(raw, starts[longer], starts[longer] + size)
        found[longer, column] = mixed(hashes + np.uint64(size)) % FEATURES
    return found, np.repeat(np.arange(len(counts)), counts)


def feature_counts(found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and dampened count of every feature that a text has, in order."""
    keys = (text[:, None] * FEATURES + found)[found >= 0]
    keys, times = np.unique(keys, return_counts=True)
    return keys // FEATURES, keys % FEATURES, np.log1p(times)


@dataclass
class Severity:
    """Shared weights and the threshold of every grade above the lowest."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """For each text the chance of at least each grade above the lowest."""
        found, text = word_features(texts)
        found[(found < 0) | (self.weights[found] == 0)] = -1
        some = (found >= 0).any(axis=1)
        of, feature, value = feature_counts(found[some], text[some])
        score = np.bincount(of, self.weights[feature] * value, len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def fit(labelled: DataFrame, penalty: float = PENALTY) -> Severity:
    """A model of ``labelled``: ``text`` and ``grade``, a whole number; rows with a null grade are left out.

    Rows where ``or_more`` is true, if there is such a column, have at least their grade.
    """
    or_more = F.col("or_more") if "or_more" in labelled.columns else F.lit(False)
    labelled = labelled.where("grade is not null").select("text", "grade", or_more.alias("or_more"))
    grades = [r.grade for r in labelled.select("grade").distinct().orderBy("grade").collect()]
    if len(grades) < 2:
        return Severity(grades or [0], np.zeros(FEATURES), np.zeros(0))
    steps = len(grades) - 1

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            of, feature, value = feature_counts(*word_features(batch.column("text")))
            ends = np.cumsum(np.bincount(of, minlength=batch.num_rows))
            for step in range(steps):  # each text once for every threshold, which is a feature of its own
                offsets = pa.array(np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]), pa.int32())
                indices = np.insert(feature, ends, FEATURES + step)
                vectors = pa.StructArray.from_arrays([
                    pa.array(np.zeros(len(ends)), pa.int8()), pa.array(np.full(len(ends), FEATURES + steps), pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(indices, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(np.insert(value, ends, THRESHOLD)))],
                    ["type", "size", "indices", "values"])
                reached = batch.column("grade").to_numpy() >= grades[step + 1]
                known = reached | ~batch.column("or_more").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(reached.astype(float)), vectors], ["label", "features"]).filter(pa.array(known))

    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    data = labelled.mapInArrow(examples, schema).checkpoint()
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=FIT_STEPS).fit(data)
    weights = model.coefficients.toArray()
    thresholds = -(weights[FEATURES:] * THRESHOLD + model.intercept)
    return Severity(grades, weights[:FEATURES], np.maximum.accumulate(thresholds))


def grade(docs: DataFrame, model: Severity) -> DataFrame:
    """Severity of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``severity`` (the expected grade), ``toxic_chance`` (of any
    grade above the lowest) and ``toxic`` (that chance is at least one half), one
    row per row.  Null and empty texts have no words, and score as such.  A model
    of fewer than two grades finds nothing toxic.  An empty table gives an empty
    result; other columns are ignored.
    """
    steps = np.diff(model.grades)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            chances = model.at_least(batch.column("text"))
            any_grade = chances[:, 0] if len(steps) else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.grades[0] + chances @ steps), pa.array(any_grade),
                 pa.array(any_grade >= TOXIC)], ["doc_id", "severity", "toxic_chance", "toxic"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, severity double, toxic_chance double, toxic boolean")


def some_of(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of ``rows``, drawn by a hash of ``key``."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)


def examples_of(comments: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What to learn severity from: ``text``, ``grade`` and ``or_more``.

    ``comments`` (``comment_id``, ``text``, ``severity``) have grades.  ``docs`` are
    only labelled as ``toxic`` or not: clean ones have the lowest grade, the others
    the next one or more.  A text graded or labelled several times counts each time.
    """
    graded = some_of(comments.where("severity is not null"), "comment_id", FIT_COMMENTS).select(
        "text", F.col("severity").alias("grade"), F.lit(False).alias("or_more"))
    drawn = some_of(labels.where("toxic is not null"), "doc_id", FIT_DOCUMENTS).select("doc_id", "toxic")
    # At most about FIT_DOCUMENTS rows: the texts stay where they are.
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("grade"), (F.col("toxic") > 0).alias("or_more"))
    return graded.unionByName(labelled)


def severity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of all ``documents``, learned from ``graded_comments`` and ``labels``."""
    work_root(spark)
    docs, comments, labels = (read_table(spark, folder, name) for name in ("documents", "graded_comments", "labels"))
    return grade(docs, fit(examples_of(comments, docs, labels)))
