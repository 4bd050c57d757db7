"""Spelling variants: words that differ by one character, found by pivotal bigrams.

One edit can't touch two bigrams that don't overlap.  Of every word two such
bigrams are chosen as its pivots, the rarest pair among the word's rarest
bigrams.  Between them the word is cut in two.  In a word one edit away one half
survives whole: the first one and its pivot as far from the start, or the last
one and its pivot as far from the end.  Bigrams have one order in all words, so a
surviving pivot is among the other word's rarest bigrams, or the same holds the
other way round.  Pivots therefore only meet the rarest bigrams of other words,
at the same place and beside the same characters, in words of about the same
length.  Pairs that share a half are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import flat_bytes, pieces, span_strings, word_spans
from tarmac.session import work_root

SHORTEST = 5
LEAST = 3
# A word is a form of its near word only if that occurs so many times as often.
TIMES = 2
BATCH_BYTES = 4 << 20

# Bytes of ASCII letters, lower-cased; all others are spaces.
LETTERS = np.array([ord(chr(b).lower()) if b < 0x80 and chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


def letter_runs(raw: np.ndarray) -> np.ndarray:
    """``raw`` with A-Z lower-cased and all but letters up to U+00FF blanked."""
    runs = LETTERS[raw]
    lead = np.flatnonzero(raw == 0xC3)  # U+00C0 to U+00FF take this byte and one more
    runs[lead], runs[lead + 1] = 0xC3, raw[lead + 1]
    return runs


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``docs`` (``text``); words are runs of letters up to U+00FF."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            raw, offsets = flat_bytes(batch.column("text"))
            runs = letter_runs(raw)
            starts, ends, _ = word_spans(runs, offsets)
            words = span_strings(runs, starts, ends)
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def rarest(order: list[int]) -> list[int]:
    """Places of a word's bigrams that are no more common than its third rarest, by their ``order``."""
    third = sorted(order)[2]
    return [at for at, rank in enumerate(order) if rank <= third]


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two of ``places`` (ascending) of least total ``cost`` whose bigrams don't overlap."""
    best, chosen, before, waiting = None, None, None, 0
    for at in places:
        while places[waiting] + 2 <= at:  # the cheapest place that ends before this one
            if before is None or cost[places[waiting]] < cost[before]:
                before = places[waiting]
            waiting += 1
        if before is not None and (best is None or cost[before] + cost[at] < best):
            best, chosen = cost[before] + cost[at], (before, at)
    return chosen


def near_pairs(words: DataFrame) -> DataFrame:
    """Both orders of all pairs in ``words`` (``word``, ``n``) that differ by exactly one character: ``word``, ``near``, ``near_n``.

    Every word occurs once and has four characters or more.
    """
    bigram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.col("word").substr(at, F.lit(2))))
    # The letters up to U+00FF form 8,100 bigrams at most.
    common = {row.bigram: row["count"] for row in words.select(bigram.alias("bigram")).groupBy("bigram").count().collect()}
    ranks = {bigram: rank for rank, bigram in enumerate(sorted(common, key=lambda b: (common[b], b)))}

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, of, halves = [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                size = len(word)
                own = [word[at:at + 2] for at in range(size - 1)]
                places = rarest([ranks[b] for b in own])
                for at in places:  # by the characters up to the bigram's end, and by those from its start
                    keys += f"{size} {word[:at + 2]}*", f"{size} *{word[at:]}"
                    halves += None, None
                first, last = pivots(places, [common[b] for b in own])
                cut = min(max(size // 2, first + 2), last)
                for length in (size - 1, size, size + 1):
                    keys += f"{length} {word[:first + 2]}*", f"{length} *{word[last:]}"
                    halves += word[:cut], word[cut:]
                of += [row] * (2 * len(places) + 6)
            found = batch.take(pa.array(of, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(halves, pa.string()), *found.columns],
                                             ["key", "half", "word", "n"])

    placed = words.select("word", "n").mapInArrow(entries, "key string, half string, word string, n bigint").checkpoint()
    one, other = placed.where("half is not null").alias("one"), placed.where("half is null").alias("other")
    whole = F.when(F.endswith("one.key", F.lit("*")), F.startswith("other.word", "one.half")).otherwise(F.endswith("other.word", "one.half"))
    met = one.join(other, (F.col("one.key") == F.col("other.key")) & whole & (F.col("one.word") != F.col("other.word"))
                   & (F.levenshtein("one.word", "other.word", 1) == 1))
    side = lambda a, b: F.struct(F.col(f"{a}.word").alias("word"), F.col(f"{b}.word").alias("near"), F.col(f"{b}.n").alias("near_n"))
    return met.select(F.explode(F.array(side("one", "other"), side("other", "one"))).alias("pair")).select("pair.*").distinct()


def spelling_variants(docs: DataFrame, least: int = LEAST, shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """Words of ``docs`` (``text``) with the more common word that each may be a misspelling of.

    Words are runs of letters up to U+00FF, A-Z lower-cased, with ``shortest``
    characters (four or more) and ``least`` occurrences or more.  Two are near if one character is
    inserted, deleted or replaced.  A word's ``form`` is its near word of most
    occurrences, of equal ones the first in code-point order, if that occurs at
    least ``times`` (two or more) as often.  Following forms to the end gives the ``root``.

    Returns a row for each word: ``word``, ``form``, ``root``, ``n``, ``n_near``
    (its near words) and ``form_n``.  Without a form, ``form`` and ``form_n`` are
    null and the word is its own root.

    Null and empty texts have no words; repeated rows count each time; texts may
    have any length.  An empty table gives an empty result; other columns are
    ignored.
    """
    work_root(docs.sparkSession)
    words = word_counts(docs).where((F.col("n") >= least) & (F.length("word") >= shortest)).checkpoint()
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("top"))
    enough = F.col("top.form_n") >= times * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("top.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(enough, F.col("top.form_n")).alias("form_n")).checkpoint()
    # Occurrences double with each form, so chains are short; every round doubles the steps taken.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
