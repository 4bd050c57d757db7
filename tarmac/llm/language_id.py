"""Language identification by unigram piece models that sum over all segmentations.

The pieces come from a fixed public vocabulary.  Every language gives each
piece a probability.  A word's probability in a language is the sum, over all
ways to cut the word into pieces, of the product of their probabilities; a
forward pass over the word's bytes adds them up.  Expectation maximisation on
labelled documents fits the probabilities, weighting each cut by how likely it
is.  A text gets the language under which its words and the language's own
share are likeliest together.  It is in no language if random letters explain it
far better than any of them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import flat_bytes, pieces, span_hashes, word_spans
from tarmac.session import work_root
from tarmac.sources import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
# The models are fitted on about so many labelled documents of each language, drawn by a hash of their ids.
FIT_DOCUMENTS = 1_500
FIT_PASSES = 3
# No piece is less likely than this: the product over a whole word stays above zero.
LEAST = 1e-7
BATCH_BYTES = 2 << 20
# Bytes of words that are segmented at a time; a longer word goes alone.
SEGMENTED = 1 << 16
# Letters a to z and the space come up like this in random letters; so does a text of random letters.
RANDOM_LETTER, RANDOM_BYTE, RANDOM_TEXT = np.log(1 / 27), np.log(1 / 256), np.log(1e-6)

# Words are runs of ASCII letters and bytes of other characters.
NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


FACTOR = np.uint64(0x9E3779B97F4A7C15)


def piece_code(piece: bytes) -> int:
    """A 64-bit number that stands for ``piece``."""
    code = 0
    for byte in piece:
        code = (code * int(FACTOR) + byte + 1) & (1 << 64) - 1
    return code


def known_pieces(path: str) -> dict[bytes, int]:
    """The vocabulary's lower-case pieces of words and all single bytes, with the row of each from 1 on.

    A piece at the start of a word begins with a space.
    """
    found = {bytes([b]) for b in range(1, 256)}
    with open(path, "rb") as file:
        for line in file:
            token = base64.b64decode(line.split()[0])
            inner = token.removeprefix(b" ")
            if inner and inner == inner.lower() and not any(NOT_LETTERS[b] for b in inner):
                found.add(token)
    return {piece: row for row, piece in enumerate(sorted(found), 1)}


class Pieces:
    """Finds the rows of all pieces in words; 0 stands for none."""

    BITS = 19

    def __init__(self, known: dict[bytes, int]):
        self.longest = max(map(len, known))
        self.codes = np.zeros(len(known) + 1, np.uint64)
        self.codes[list(known.values())] = np.array([piece_code(piece) for piece in known], np.uint64)
        self.slots = np.zeros((2, 1 << self.BITS), np.int32)
        rows = np.arange(1, len(self.codes), dtype=np.int32)
        for k in (0, 1):  # what shares a slot in the first table goes to the second
            self.slots[k][self.slot(self.codes[rows], k)] = rows
            rows = rows[self.slots[k][self.slot(self.codes[rows], k)] != rows]
        self.others = {int(self.codes[row]): row for row in rows}

    def slot(self, codes: np.ndarray, k: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)[k])
        return ((codes ^ (codes >> np.uint64(32))) * factor) >> np.uint64(64 - self.BITS)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        rows = self.slots[0][self.slot(codes, 0)]
        missed = np.flatnonzero(self.codes[rows] != codes)
        again = self.slots[1][self.slot(codes[missed], 1)]
        again[self.codes[again] != codes[missed]] = 0
        rows[missed] = again
        for code, row in self.others.items():
            rows[codes == np.uint64(code)] = row
        return rows

    def __call__(self, letters: np.ndarray) -> np.ndarray:
        """For every byte (first axis) of every word (a column of ``letters``) the pieces that end there, by size."""
        length, words = letters.shape
        begun = np.zeros((length + 1, words), np.uint64)
        for end in range(length):
            begun[end + 1] = begun[end] * FACTOR + letters[end] + np.uint64(1)
        found = np.zeros((length, words, min(self.longest, length)), np.int32)
        power = np.uint64(1)
        for size in range(1, found.shape[2] + 1):
            power = np.multiply(power, FACTOR)
            found[size - 1:, :, size - 1] = self.rows((begun[size:] - begun[:-size] * power).ravel()).reshape(-1, words)
        return found


def distinct_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each distinct word by falling length, and the place of each word among them."""
    _, first, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
    lengths = ends[first] - starts[first]
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return starts[first][order], lengths[order], place[which]


def some_words(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Words of about equal lengths: which, their bytes as columns with a space in front, and their lengths with it."""
    at = 0
    while at < len(starts):
        longest = int(lengths[at])
        # Shorter words are filled up, but not to more than twice their length.
        end = min(at + max(SEGMENTED // (longest + 1), 1), int(np.searchsorted(-lengths, -(longest // 2), side="right")))
        some = slice(at, max(end, at + 1))
        letters = np.full((longest + 1, len(starts[some])), 32, np.uint8)
        letters[1:] = raw[np.minimum(starts[some] + np.arange(longest)[:, None], len(raw) - 1)]
        yield some, letters, lengths[some] + 1
        at = some.stop


def forward(found: np.ndarray, lengths: np.ndarray, chances: np.ndarray,
            keep: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
    """Logarithm of the summed probability of all segmentations of every word, in every language.

    With ``keep``, also how likely a piece of each size is the last one of the bytes so far.
    Words are in order of falling length, so those that reach a byte stand first.
    Sums are kept relative to those before them, so words may have any length.
    """
    longest = found.shape[2]
    logs, kept = np.zeros((len(lengths), chances.shape[1])), []
    before = np.ones((len(lengths), longest, chances.shape[1]))  # the sums some bytes back, over the latest one
    for end, rows in enumerate(found, 1):
        reach, sizes = int(np.searchsorted(-lengths, -end, side="right")), min(end, longest)
        before = before[:reach]
        parts = chances[rows[:reach, :sizes]] * before[:, :sizes]
        total = parts.sum(axis=1)
        logs[:reach] += np.log(total)
        if keep:
            kept.append(parts / total[:, None])
        more = min(sizes + 1, longest)
        before[:, 1:more] = before[:, :more - 1] / total[:, None]
        before[:, 0] = 1
    return logs, kept


def expected_pieces(found: np.ndarray, lengths: np.ndarray, times: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``times`` each, under one language."""
    _, kept = forward(found, lengths, chances[:, None], keep=True)
    cuts = np.zeros((len(found) + 1, len(lengths)))  # how often a piece ends at each byte
    cuts[lengths, np.arange(len(lengths))] = times
    expected = np.zeros(len(chances))
    for end in range(len(found), 0, -1):
        last = kept[end - 1][:, :, 0]
        weight = last * cuts[end, :len(last), None]
        cuts[end - last.shape[1]:end, :len(last)] += weight.T[::-1]
        expected += np.bincount(found[end - 1, :len(last), :last.shape[1]].ravel(), weight.ravel(), len(chances))
    return expected


def fit(labelled: DataFrame, path: str | None = None, shares: dict[str, int] | None = None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, piece probabilities (a row for each piece, a column for each language) and log shares.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are left out.
    The languages' ``shares`` are those of its rows unless given.
    Each pass adds up the expected pieces of every language in Spark.
    """
    known = known_pieces(path or vocabulary_path())
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: (shares or counted)[lang] for lang in counted}
    languages = sorted(shares)
    chances = np.full((len(known) + 1, len(languages)), 1 / (len(known) + 1))
    chances[0] = 0

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found = Pieces(known), {}
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            of = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(of):
                raw, offsets = flat_bytes(pc.utf8_lower(batch.column("text").filter(pa.array(of == lang))))
                starts, ends, _ = word_spans(raw, offsets, NOT_LETTERS)
                if not len(starts):
                    continue
                starts, lengths, which = distinct_words(raw, starts, ends)
                times = np.bincount(which).astype(float)
                for some, letters, sizes in some_words(raw, starts, lengths):
                    more = expected_pieces(find(letters), sizes, times[some], chances[:, languages.index(lang)])
                    found[lang] = found.get(lang, 0) + more
        for lang, counts in found.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(counts[some])],
                ["lang", "piece", "n"])

    for _ in range(FIT_PASSES if languages else 0):
        # At most one row for each piece and language.
        rows = (labelled.mapInArrow(expect, "lang string, piece int, n double")
                .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow())
        column = np.searchsorted(languages, rows["lang"].to_numpy(zero_copy_only=False).astype(str))
        counts = np.zeros_like(chances)
        counts[rows["piece"].to_numpy(), column] = rows["n"].to_numpy()
        chances = np.maximum(counts / np.maximum(counts.sum(axis=0), 1), LEAST)
        chances[0] = 0
    total = sum(shares.values())
    return languages, chances, np.log([shares[lang] / total for lang in languages])


def classifier(model: tuple[list[str], np.ndarray, np.ndarray], path: str | None = None):
    """A function from Arrow batches to (batch, languages, scores, is in a language), for use inside tasks.

    The score is the language's probability given the text, if it is one of the
    model's.  A null text, one without letters, and any text under a model
    without languages get ``und`` and score 0.  Of equally likely languages the
    first by name counts.  A text with letters is in a language unless random letters
    are a million times likelier, and likelier for most of its words too; without
    languages in the model it always is.
    """
    languages, chances, shares = model
    known = known_pieces(path or vocabulary_path())

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array, pa.Array]]:
        find, names = Pieces(known), pa.array([*languages, UNKNOWN])
        for batch in pieces(batches, max_bytes=4 * BATCH_BYTES // max(4, len(languages))):
            raw, offsets = flat_bytes(pc.utf8_lower(batch.column("text")))
            starts, ends, counts = word_spans(raw, offsets, NOT_LETTERS)
            random, strange = np.zeros(batch.num_rows), np.zeros(batch.num_rows, int)
            likely = np.tile(shares, (batch.num_rows, 1))
            if len(starts) and languages:
                begin, lengths, which = distinct_words(raw, starts, ends)
                logs = np.empty((len(lengths), len(languages)))
                for some, letters, sizes in some_words(raw, begin, lengths):
                    logs[some] = forward(find(letters), sizes, chances)[0]
                full, first = counts > 0, np.cumsum(counts) - counts
                likely[full] += np.add.reduceat(logs[which], first[full])
                beyond = np.concatenate([[0], np.cumsum(raw >= 0x80)])
                beyond = beyond[ends] - beyond[starts]
                chance = (ends - starts + 1 - beyond) * RANDOM_LETTER + beyond * RANDOM_BYTE
                random[full] = np.add.reduceat(chance, first[full])
                strange[full] = np.add.reduceat((logs.max(axis=1)[which] < chance).astype(int), first[full])
            speaks = counts > 0
            plain = np.concatenate([[0], np.cumsum((raw >= 97) & (raw <= 122))])[offsets]
            for i in np.flatnonzero(speaks & (np.diff(plain) == 0)):  # are there letters beyond ASCII?
                speaks[i] = any(map(str.isalpha, batch.column("text")[i].as_py()))
            best = np.full(batch.num_rows, len(languages))
            score = np.zeros(batch.num_rows)
            if speaks.any() and languages:
                best[speaks] = likely[speaks].argmax(axis=1)
                score[speaks] = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)[speaks]
                speaks &= (likely.max(axis=1) >= random + RANDOM_TEXT) | (2 * strange <= counts)
            yield batch, names.take(pa.array(best)), pa.array(score), pa.array(speaks)

    return classify


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], path: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``lang_pred`` and ``score``; see :func:`classifier`.

    Rows that repeat get the same answer each; an empty table gives an empty
    result; other columns are ignored.
    """
    classify = classifier(model, path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, languages, scores, _ in classify(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), languages, scores], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The fourth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_documents(docs: DataFrame, size: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A model fitted on labelled documents of ``docs`` that are not held out, about ``size`` of each language."""
    work_root(docs.sparkSession)
    labelled = (docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
                .select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")))
    counts = labelled.groupBy("lang").count().checkpoint()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= F.lit(size << 30) / F.col("count")
    sample = labelled.join(F.broadcast(counts), "lang").where(drawn).select("text", "lang")  # a row for each language
    return fit(sample.checkpoint(), shares=dict(map(tuple, counts.collect())))


def documents_in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language: null, without letters, or random letters.

    A text with letters stays if there was no label to learn a language from.
    """
    classify = classifier(fit_documents(docs))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, speaks in classify(batches):
            yield batch.filter(speaks)

    return docs.mapInArrow(run, docs.schema)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all ``documents``, and which of them were held out."""
    docs = read_table(spark, folder, "documents")
    return predict(docs, fit_documents(docs)).withColumn("held_out", held_out(F.col("doc_id")))
