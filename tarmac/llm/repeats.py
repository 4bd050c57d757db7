"""Passages that repeat across documents, found by sorting suffixes block by block.

A passage is a string of 50 bytes or more that also starts in a document with
a smaller id.  Finding all of them takes the order of all suffixes, as far as
their first 50 bytes tell them apart.  No task sees all text:

* Every 50-byte window has one anchor, the string of 24 bytes in it with the
  smallest hash, so equal windows have equal anchors.  Only windows whose
  anchor is found in different texts go on.
* They are dealt out by anchor, those of a very common anchor by their own text.
  Equal text goes out once from each batch, for its smallest id.  A task holds
  the text around its anchors and sorts the suffixes that start there, one block
  of first letters at a time.
* Suffixes that agree in their first bytes are told apart by ranks computed
  beforehand for a difference cover of all places: whatever two places are
  compared, a few bytes further on both are in the cover.
* Each window is reported to the text of smallest id that has it.  In any other
  text it repeats, so nothing has to be sent to all texts that share a passage.

Exact copies of a text take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import eight_bytes, flat_bytes, groups, mixed, pieces, span_hashes
from tarmac.session import work_root
from tarmac.sources import read_table

PASSAGE = 50
ANCHOR = 24
WORD = 8
# Any two places modulo PERIOD have a step after which both are in COVER.
PERIOD, COVER = 7, (1, 2, 4)
STEP = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                  for b in range(PERIOD)] for a in range(PERIOD)])
BLOCKS = 8
# A task sorts the text of its share of the anchors in so many parts, one after the other.
PARTS = 4
# An anchor that occurs more often has its windows dealt out one by one.
COMMON = 20_000
COMMON_FLAG = np.uint64(1 << 31)
BATCH_BYTES = 2 << 20
PLACE_BITS = np.uint64(28)


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: their text, first place, number, and the anchor's hash."""
    total = len(raw)
    if total < PASSAGE:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    words = eight_bytes(raw)
    count = total - ANCHOR + 1
    hashes = np.zeros(count, np.uint64)
    for start in range(0, ANCHOR, WORD):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[start:start + count]
    hashes = mixed(hashes)
    # With the place in the lower bits, the least number of a window also says where it is; the first place wins ties.
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(count, dtype=np.uint64)
    span, width = PASSAGE - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    windows = np.flatnonzero(text[:total - PASSAGE + 1] == text[PASSAGE - 1:])
    place = (least[windows] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.empty(0, np.int64)
    return text[windows[first]], windows[first], np.diff(np.append(first, len(place))), hashes[place[first]]


def codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """An anchor's upper half and bucket in one number; the bit of COMMON_FLAG stays free."""
    return (hashes >> np.uint64(32) << np.uint64(32)) | (hashes % np.uint64(buckets))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and how long they are."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def unpack(group: pa.RecordBatch, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(group.column(column).to_pylist()), kind)


def shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """For each of ``texts`` (``ident``, ``text``) the anchors that another one has too: ``ident`` and ``codes``.

    The codes of common anchors carry COMMON_FLAG.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            text, _, _, hashes = anchors(*flat_bytes(batch.column("text")))
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, text, upper = bucket[order], text[order], (hashes[order] >> np.uint64(32)).astype(np.uint32)
            ident = batch.column("ident").to_numpy()
            rows = []
            for start, count in zip(*runs(bucket), strict=True):
                own = text[start:start + count]
                at, times = runs(own)
                rows.append((int(bucket[start]), ident[own[at]].tobytes(), times.astype(np.int32).tobytes(),
                             upper[start:start + count].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True) if rows else [[]] * 4, [pa.int32(), *[pa.binary()] * 3], strict=True)],
                ["bucket", "idents", "times", "upper"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bucket"]):
            upper = unpack(group, "upper", np.uint32)
            ident = np.repeat(unpack(group, "idents", np.int64), unpack(group, "times", np.int32))
            order = np.argsort(upper, kind="stable")
            upper, ident = upper[order], ident[order]
            starts, counts = runs(upper)
            several = np.minimum.reduceat(ident, starts) != np.maximum.reduceat(ident, starts)
            found = np.repeat(several, counts)
            common = np.repeat(counts > COMMON, counts)[found]
            upper, ident = upper[found].astype(np.uint64), ident[found]
            own = (upper << np.uint64(32)) | np.uint64(group.column("bucket")[0].as_py()) | (common * COMMON_FLAG)
            order = np.argsort(ident, kind="stable")
            own, ident = own[order], ident[order]
            starts, counts = runs(ident)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ident[starts]), pa.array([own[a:a + n].tobytes() for a, n in zip(starts, counts, strict=True)],
                                                   pa.binary())], ["ident", "codes"])

    return (texts.mapInArrow(send, "bucket int, idents binary, times binary, upper binary")
            .repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(meet, "ident bigint, codes binary"))


def same_windows(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each window of ``text`` that starts in ``starts``, equal for equal windows only.

    ``text`` goes on for at least one more passage behind the last start.
    """
    middle = PASSAGE - WORD
    cover = np.flatnonzero(np.isin(np.arange(len(text) - PASSAGE) % PERIOD, COVER))
    needed = np.zeros(len(text) + 1, np.int32)  # only cover places within the reach of a start are ranked
    np.add.at(needed, starts, 1)
    np.add.at(needed, np.minimum(starts + PERIOD, len(text)), -1)
    cover = cover[np.cumsum(needed)[cover] > 0]
    strings = np.lib.stride_tricks.sliding_window_view(text, middle)[cover]
    ranks = np.zeros(len(text), np.int32)
    ranks[cover] = np.unique(np.ascontiguousarray(strings).view(f"S{middle}").ravel(), return_inverse=True)[1]
    words = eight_bytes(text)
    found = np.zeros(len(starts), np.int64)
    used = 0
    for low in range(0, 256, 256 // BLOCKS):  # one block of suffixes at a time
        rows = np.flatnonzero((text[starts] >= low) & (text[starts] < low + 256 // BLOCKS))
        ends = mixed(words[starts[rows]]) + words[starts[rows] + middle]
        same_ends = np.unique(ends, return_inverse=True)[1]
        while len(rows):
            # Compare all suffixes of a group with its first one; those before and behind it are new groups.
            _, first, group = np.unique(same_ends, return_index=True, return_inverse=True)
            here, there = starts[rows], starts[rows[first]][group]
            step = STEP[here % PERIOD, there % PERIOD]
            mine, other = ranks[here + step], ranks[there + step]
            equal = mine == other
            found[rows[equal]] = used + group[equal]
            used += len(first)
            rows, same_ends = rows[~equal], (2 * group + (mine < other))[~equal]
    return found


def shared_runs(batch: pa.RecordBatch, raw: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """The :func:`anchors` that are among the ``codes`` of their text, and which of them are common."""
    text, start, count, hashes = anchors(raw, offsets)
    known = [np.frombuffer(b"".join(own), np.uint64) for own in batch.column("codes").to_pylist()]
    every = np.concatenate(known)
    wanted = mixed(every & ~COMMON_FLAG) + np.repeat(np.arange(len(known)), [len(k) for k in known]).astype(np.uint64)
    own = mixed(codes(hashes, buckets)) + text.astype(np.uint64)
    found = np.isin(own, wanted)
    common = np.isin(own[found], wanted[(every & COMMON_FLAG) > 0])
    return text[found], start[found], count[found], hashes[found], common


def first_windows(texts: DataFrame, buckets: int) -> DataFrame:
    """Windows of ``texts`` (``doc_id``, ``text``, ``codes``) with a shared anchor that start in no text of smaller id.

    Returns ``doc_id`` and ``windows``: pairs of first place and number, packed.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            raw, offsets = flat_bytes(batch.column("text"))
            text, start, count, hashes, common = shared_runs(batch, raw, offsets, buckets)
            if common.any():
                each = np.where(common, count, 1)
                of = np.repeat(np.arange(len(each)), each)
                start = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)
                text, count, hashes, common = text[of], np.where(common, 1, count)[of], hashes[of], common[of]
                hashes[common] = span_hashes(raw, start[common], start[common] + PASSAGE)
            # Equal text around an anchor stays with the smallest id of the batch.
            ids = batch.column("doc_id").to_numpy()
            same = np.unique(span_hashes(raw, start, start + count + PASSAGE - 1), return_inverse=True)[1]
            least = np.full(len(same), np.iinfo(np.int64).max)
            np.minimum.at(least, same, ids[text])
            first = ids[text] == least[same]
            text, start, count, hashes = text[first], start[first], count[first], hashes[first]
            bucket = (hashes % np.uint64(PARTS * buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rows = []
            for at, number in zip(*runs(bucket[order]), strict=True):
                own = order[at:at + number]
                size = count[own] + PASSAGE - 1
                place = np.arange(size.sum()) + np.repeat(start[own] - (np.cumsum(size) - size), size)
                rows.append((int(bucket[own[0]]), ids[text[own]].tobytes(), (start[own] - offsets[text[own]]).tobytes(),
                             count[own].astype(np.int32).tobytes(), raw[place].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True) if rows else [[]] * 5, [pa.int32(), *[pa.binary()] * 4], strict=True)],
                ["bucket", "ids", "starts", "counts", "around"])

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bucket"]):
            ids, starts = unpack(group, "ids", np.int64), unpack(group, "starts", np.int64)
            counts, around = unpack(group, "counts", np.int32).astype(np.int64), unpack(group, "around", np.uint8)
            size = counts + PASSAGE - 1
            ends = np.cumsum(size)
            # The same text around an anchor takes part once, for its smallest id.
            _, first, which = np.unique(span_hashes(around, ends - size, ends), return_index=True, return_inverse=True)
            least = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(least, which, ids)
            of = np.repeat(np.arange(len(first)), size[first])
            behind = np.cumsum(size[first]) - size[first]
            pool = around[np.arange(len(of)) + ((ends - size)[first] - behind)[of]]
            owner = np.repeat(np.arange(len(first)), counts[first])
            begin = np.cumsum(counts[first]) - counts[first]
            window = np.arange(len(owner)) - begin[owner] + behind[owner]
            same = same_windows(np.concatenate([pool, np.zeros(PASSAGE + PERIOD, np.uint8)]), window)
            smallest = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, same, least[owner])
            # Back to the texts: their windows of which no smaller id has an equal one.
            row = np.repeat(np.arange(len(ids)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = smallest[same[begin[which[row]] + nth]] == ids[row]
            row, place = row[own], (starts[row] + nth)[own]
            order = np.lexsort((place, ids[row]))
            doc, place = ids[row][order], place[order]
            at, number = runs(place - np.arange(len(place)) + (runs_of(doc) << 40))
            packed = np.stack([place[at], number], axis=1)
            each, many = runs(doc[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[at][each]), pa.array([packed[a:a + n].tobytes() for a, n in zip(each, many, strict=True)],
                                                   pa.binary())], ["doc_id", "windows"])

    return (texts.mapInArrow(send, "bucket int, ids binary, starts binary, counts binary, around binary")
            .repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(sort, "doc_id bigint, windows binary"))


def runs_of(values: np.ndarray) -> np.ndarray:
    """The number of the run of equal values that each one is in."""
    starts, counts = runs(values)
    return np.repeat(np.arange(len(starts)), counts)


def inside(starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places are in one of the runs."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(starts + counts, minlength=size + 1))[:-1] > 0


def cut_out(texts: DataFrame, buckets: int) -> DataFrame:
    """``texts`` as removed bytes, spans, and the digest of what is left.

    ``texts`` has ``doc_id``, ``text``, ``codes`` and ``windows``; a window with a
    shared anchor that isn't in ``windows`` repeats a text of smaller id.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            raw, offsets = flat_bytes(batch.column("text"))
            _, start, count, *_ = shared_runs(batch, raw, offsets, buckets)
            first = [np.frombuffer(b"".join(own or []), np.int64).reshape(-1, 2) for own in batch.column("windows").to_pylist()]
            place, number = np.concatenate(first).T
            place = place + np.repeat(offsets[:-1], [len(own) for own in first])
            repeated = np.cumsum(inside(start, count, len(raw)) & ~inside(place, number, len(raw)))
            removed = repeated > np.concatenate([np.zeros(PASSAGE, np.int64), repeated])[:len(raw)]
            rows = []
            for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
                text, gone = raw[begin:end], removed[begin:end]
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                ["doc_id", "n_removed", "n_spans", "kept_sha256"])

    return texts.mapInArrow(run, "doc_id bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """How much of each text of ``docs`` (``doc_id``, ``text``) repeats a text of smaller id.

    A byte is removed if a string of 50 bytes that covers it also starts in a
    document with a smaller id, whatever is removed there.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` (of the
    bytes that are left), one row per row.

    Texts are UTF-8 bytes; a null text is empty.  A row without an id neither
    repeats others nor is repeated.  Rows of one id should hold one text; they
    don't repeat each other.  An empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both joins with the texts take the same exchange; Spark sees that only if the id has a name of its own.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = texts.select(F.col("id").alias("doc_id"), F.octet_length("text").cast("bigint").alias("n_bytes"),
                        F.xxhash64("text").alias("ident"), F.sha2("text", 256).alias("digest")).checkpoint()
    firsts = known.where("doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("ident").alias("ident"))
    idents = texts.where("id is not null").select(F.xxhash64("text").alias("ident"), "text")
    shared = (shared_anchors(idents, buckets).groupBy("ident").agg(F.collect_list("codes").alias("codes"))
              .join(firsts, "ident").select(F.col("first_id").alias("id"), "codes"))
    sharing = texts.join(shared, "id")
    windows = (first_windows(sharing.withColumnRenamed("id", "doc_id"), buckets)
               .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("windows").alias("windows")))
    found = (cut_out(sharing.join(windows, "id", "left").withColumnRenamed("id", "doc_id"), buckets)
             .dropDuplicates(["doc_id"]))
    is_copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_bytes") >= PASSAGE)
    nothing = F.sha2(F.lit(""), 256)
    return (
        known.join(firsts.drop("ident"), "digest", "left").join(found, "doc_id", "left")
        .select("doc_id", "n_bytes",
                F.when(is_copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                F.when(is_copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
                F.when(is_copy, nothing).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))
    )


def repeats_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all ``documents``."""
    return repeated_passages(read_table(spark, folder, "documents"))
