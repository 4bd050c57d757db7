"""Collocations: phrases whose words occur together far more often than apart.

Only phrases that reach a least number of occurrences matter, and most phrases
of a corpus don't.  A first pass over the texts finds the ones that may: every
batch of texts sends a summary of its phrases to each hash partition, where the
summaries are merged by the Misra-Gries rule.  A merged summary has a bounded
number of counters, yet keeps every phrase that is frequent enough.  What it
keeps becomes a bitmap of fixed size.  A second pass counts the phrases that the
bitmap lets through, word for word; a phrase let through by chance costs time,
never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import flat_bytes, groups, mixed, pieces, span_hashes, span_strings, word_spans
from tarmac.session import work_root
from tarmac.sources import read_table

UNKNOWN = "und"
LEAST = 10
MOST_WORDS = 3
# A phrase goes if a longer one that holds it has at least this share of its occurrences.
COVERED_PERCENT = 50
REPORTED = 2000

BATCH_BYTES = 4 << 20
# Counters of a summary, and phrases counted by each.  With four a counter lacks three occurrences at most.
COUNTERS = 1 << 19
PHRASES_A_COUNTER = 4
# The bitmap of phrases that may be frequent takes 32 MB.
FILTER_BITS = 28

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[0x20, 0x09]] = True


class Words:
    """All words of a batch of texts in a row, with the piece and the language each belongs to."""

    def __init__(self, batch: pa.RecordBatch):
        raw, offsets = flat_bytes(batch.column("text"))
        self.raw = LOWER[raw]
        self.starts, self.ends, counts = word_spans(self.raw, offsets, ENDS_WORD)
        self.text = np.repeat(np.arange(batch.num_rows), counts)
        self.piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[self.raw]), self.starts) + self.text
        names, bounds = flat_bytes(batch.column("lang"))
        self.hashes = span_hashes(self.raw, self.starts, self.ends)
        self.lang_hashes = span_hashes(names, bounds[:-1], bounds[1:])[self.text]

    def phrases(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words up to ``most``: it, where such phrases start, and their hashes."""
        at, found = np.arange(len(self.starts)), self.lang_hashes
        for size in range(1, most + 1):
            whole = at + size <= len(self.starts)
            at, found = at[whole], found[whole]
            inside = self.piece[at + size - 1] == self.piece[at]
            at, found = at[inside], found[inside]
            found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + size - 1])
            yield size, at, found


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """Misra-Gries counters that never lose a key of ``least`` occurrences or more.

    If there are more counters than ``capacity``, all are lowered together until
    the surplus is gone.  A counter may lack what all were lowered by, so that
    stops below ``least``; from then on the summary grows instead.  That can't
    happen while ``capacity`` exceeds the sum of all counts divided by ``least``.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least = capacity, least
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.lowered = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.room = capacity

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.room -= len(keys)
        if self.room <= 0:
            self.settle()

    def settle(self) -> None:
        columns = zip((self.keys, self.counts), *self.waiting, strict=True)
        self.keys, self.counts = added_up(*(np.concatenate(column) for column in columns))
        self.waiting, self.room = [], max(self.capacity, len(self.keys) // 2)
        surplus = len(self.keys) - self.capacity
        if surplus > 0:
            lower = min(int(np.partition(self.counts, surplus - 1)[surplus - 1]), self.least - 1 - self.lowered)
            self.lowered += lower
            self.counts = self.counts - lower
            stay = self.counts > 0
            self.keys, self.counts = self.keys[stay], self.counts[stay]

    def frequent(self) -> np.ndarray:
        """All keys that may occur ``least`` times or more."""
        self.settle()
        return self.keys[self.counts + self.lowered >= self.least]


def maybe_frequent(texts: DataFrame, least: int, most_words: int, n_words: int, counters: int = COUNTERS) -> np.ndarray:
    """A bitmap over the upper bits of phrase hashes, set for all phrases of at least ``least`` occurrences."""
    share = PHRASES_A_COUNTER * counters
    depth = min(max((n_words * (most_words - 1) // share).bit_length(), 3), FILTER_BITS - 3)
    edges = (np.arange(1, 1 << depth, dtype=np.uint64) << np.uint64(64 - depth))

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            found = [hashes for size, _, hashes in Words(batch).phrases(most_words) if size > 1]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
            full = np.flatnonzero(np.diff(bounds))
            lists = pa.array(np.concatenate([bounds[full], [len(keys)]]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(full), pa.ListArray.from_arrays(lists, pa.array(keys.view(np.int64))),
                 pa.ListArray.from_arrays(lists, pa.array(counts, pa.int32()))], ["part", "phrases", "counts"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None

        def bits() -> pa.RecordBatch:
            flags = np.zeros(1 << (FILTER_BITS - depth), np.uint8)
            flags[(summary.frequent() >> np.uint64(64 - FILTER_BITS)).astype(np.int64) & (len(flags) - 1)] = 1
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(flags).tobytes()])], ["part", "bits"])

        for batch in batches:
            for row in groups([batch], ["part"]):
                if row["part"][0].as_py() != part:
                    if summary:
                        yield bits()
                    part, summary = row["part"][0].as_py(), Summary(counters, least)
                summary.merge(row["phrases"].flatten().to_numpy().view(np.uint64), row["counts"].flatten().to_numpy().astype(np.int64))
        if summary:
            yield bits()

    merged = (texts.mapInArrow(summarise, "part bigint, phrases array<bigint>, counts array<int>")
              .repartition(1 << depth, "part").sortWithinPartitions("part").mapInArrow(merge, "part bigint, bits binary"))
    bitmap = np.zeros((1 << depth, 1 << (FILTER_BITS - depth - 3)), np.uint8)
    for row in merged.collect():  # as large as the bitmap in all
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(texts: DataFrame, most_words: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """Occurrences of phrases by language: ``lang``, ``phrase``, ``words``, ``n``.

    Counts all single words, and the longer phrases that ``bitmap`` lets through.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            words = Words(batch)
            strings = span_strings(words.raw, words.starts, words.ends)
            numbers, names = strings.indices.to_numpy().astype(np.int64), strings.dictionary
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)[words.text]
            for size, at, hashes in words.phrases(most_words if bitmap is not None else 1):
                if size > 1:
                    slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    at = at[(bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1]
                code = lang[at]
                for next_word in range(size):  # numbered anew each time, so that the product stays small
                    _, first, code, n = np.unique(code * len(names) + numbers[at + next_word], return_index=True,
                                                  return_inverse=True, return_counts=True)
                at = at[first]
                parts = [names.take(pa.array(numbers[at + next_word])) for next_word in range(size)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[at])), phrases.cast(pa.string()),
                     pa.array(np.full(len(at), size, np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "words", "n"])

    return (texts.mapInArrow(count, "lang string, phrase string, words int, n bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS, reported: int = REPORTED,
                 covered_percent: int = COVERED_PERCENT, counters: int = COUNTERS) -> DataFrame:
    """The strongest phrases of each language in ``docs`` (``text``, ``lang``).

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line
    breaks, pieces into words at spaces and tabs.  Phrases of two to
    ``most_words`` words with ``least`` occurrences (``a``) or more are scored.
    Cut in two after any word, with ``l`` and ``r`` occurrences of the parts, a
    phrase scores floor(1000000 * a * a / (l * r)) at its weakest cut; of equal
    cuts the first counts.  A phrase goes if a longer one that holds it has
    ``covered_percent`` of its occurrences.

    Returns for each language the ``reported`` best: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    Equal scores go by ``a``, then by the phrase's bytes.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time.  Texts may have any length.  An empty table gives an
    empty result; other columns are ignored.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    # A word takes two bytes with its separator at least, and five or more in most texts.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bitmap = maybe_frequent(texts, least, most_words, size // 5, counters)
    counts = phrase_counts(texts, most_words, bitmap).where((F.col("words") == 1) | (F.col("n") >= least)).checkpoint()

    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least)
    split = F.split("phrase", " ")
    piece = lambda words, start, size: F.array_join(F.slice(words, start, size), " ")
    candidates = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), split.alias("split"))
    part = lambda name, amount: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(amount))
    exact = lambda column: F.col(column).cast("decimal(38,0)")
    scored = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", piece(F.col("split"), F.lit(1), F.col("cut")))
        .withColumn("right", piece(F.col("split"), F.col("cut") + 1, F.col("words") - F.col("cut")))
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .withColumn("product", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
        .withColumn("parts", exact("l") * exact("r"))
        .withColumn("score", F.expr("product div parts"))
        .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    # Every shorter phrase inside a longer one, with the occurrences of the longer one.
    inner_sizes = F.filter(F.sequence(F.lit(2), F.lit(max(most_words - 1, 2))), lambda size: size < F.col("words"))
    covers = (
        candidates.where("words > 2").withColumn("size", F.explode(inner_sizes))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
        .select("lang", piece(F.col("split"), F.col("start"), F.col("size")).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
        .join(F.broadcast(totals), "lang")  # a row for each language
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
