"""Near-duplicate texts: an n-gram Jaccard join by signature trees.

A text is the set of its word shingles.  Equal sets are joined at once.  Of the
others, two can only be linked if they share the smallest hashes of some band;
a pair at the threshold misses all bands with a chance of about 1 in 8 million.
The sets of a band's bucket meet in one task, in a tree whose nodes hold the
combined bitmap of their sets and the range of their sizes.  Two nodes are only
opened if the sets below them can overlap enough, and not if all of them are
connected already.  What remains is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import flat_bytes, groups, mixed, pieces, span_hashes, word_spans
from tarmac.llm.columns import unused
from tarmac.llm.graph import components
from tarmac.session import work_root
from tarmac.sources import read_table

WORDS = 5
PERCENT = 80
BANDS, ROWS = 40, 5
BATCH_BYTES = 2 << 20
# Sets that a leaf of the tree holds.
LEAF = 16
# A bucket whose sets have more shingles in all is split into parts of about so many.
PART_SHINGLES = 2_000_000
# Sets of a split bucket that go to all its parts, to connect them.
PIVOTS = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in a row, and how many each text has.

    A shingle is ``words`` words in a row; a text of fewer words is one shingle.
    """
    raw, offsets = flat_bytes(texts)
    raw = LOWER[raw]
    starts, ends, counts = word_spans(raw, offsets)
    hashes = span_hashes(raw, starts, ends)
    first = np.cumsum(counts) - counts
    amounts = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    at = np.arange(amounts.sum()) + np.repeat(first - (np.cumsum(amounts) - amounts), amounts)
    size = np.repeat(np.minimum(counts, words), amounts)
    found = size.astype(np.uint64)
    for k in range(words):
        some = size > k
        found[some] = mixed(found[some] * np.uint64(0x9E3779B97F4A7C15) + hashes[at[some] + k])
    return found, amounts


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, a ``digest`` of the set and the hashes of its ``bands``."""
    factors = np.random.default_rng(11).integers(0, 1 << 31, (BANDS, ROWS), dtype=np.uint32) * 2 + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            found, amounts = shingles(batch.column("text"), words)
            ends = np.cumsum(amounts)
            sizes, digests = np.zeros(len(amounts), np.int64), np.zeros((len(amounts), 2), np.uint64)
            for i in np.flatnonzero(amounts):
                own = np.unique(found[ends[i] - amounts[i]:ends[i]])
                sizes[i] = len(own)
                digests[i] = own.sum(), mixed(own).sum()
            full = np.flatnonzero(amounts)
            keys = np.zeros((len(amounts), BANDS), np.uint64)
            if len(full):
                high = (found >> np.uint64(32)).astype(np.uint32)
                begin = (ends - amounts)[full]
                for band, row in enumerate(factors):
                    key = np.full(len(full), band, np.uint64)
                    for factor in row:
                        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(high * factor, begin))
                    keys[full, band] = key
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()),
                                             pa.array(keys.view(np.int64).ravel()))
            digest = pa.Array.from_buffers(pa.binary(16), len(digests), [None, pa.py_buffer(digests.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), digest.cast(pa.binary()), lists],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def packed_set(hashes: np.ndarray) -> bytes:
    """The upper six bytes of every hash: enough to tell shingles apart, and a quarter less to send."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_set(packed: pa.Buffer) -> np.ndarray:
    upper = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    hashes = np.zeros((len(upper), 8), np.uint8)
    hashes[:, :6] = upper
    return hashes.view("<u8").ravel()


class SignatureTree:
    """Sets in a tree of bitmaps; finds enough links between them to connect what is connected."""

    def __init__(self, sets: list[np.ndarray], known: np.ndarray, percent: int = PERCENT,
                 host: np.ndarray | None = None):
        """``known`` numbers the sets' components as far as they are known.

        With ``host``, only hosts and others are compared with each other.
        """
        self.sets, self.percent, self.host = sets, percent, host
        self.sizes = np.array([len(s) for s in sets])
        self.parent = list(range(len(sets)))
        _, first, which = np.unique(known, return_index=True, return_inverse=True)
        for at, of in enumerate(first[which].tolist()):
            self.parent[self.root(at)] = self.root(of)
        self.links: list[tuple[int, int]] = []

    def root(self, at: int) -> int:
        parent = self.parent
        while parent[at] != at:
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    def compare(self, a: int, b: int) -> None:
        """Link two sets if they overlap enough and aren't connected yet."""
        x, y = self.sets[a], self.sets[b]
        total = len(x) + len(y)
        if (100 + self.percent) * min(len(x), len(y)) < self.percent * total or self.root(a) == self.root(b):
            return
        if len(x) > len(y):
            x, y = y, x
        shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        if 100 * shared >= self.percent * (total - shared):
            self.parent[self.root(a)] = self.root(b)
            self.links.append((a, b))

    def connect(self) -> list[tuple[int, int]]:
        """Links between the sets, by a traversal of all node pairs that can hold one."""
        if len(self.sets) <= LEAF // 2:
            for b in range(len(self.sets)):
                for a in range(b):
                    self.compare(a, b)
            return self.links
        self.order = np.lexsort(([s[0] for s in self.sets], self.sizes))
        self.build()
        top = len(self.levels) - 1
        waiting = [(top, 0, 0)]
        while waiting:
            level, x, y = waiting.pop()
            if not self.promising(level, x, y):
                continue
            if level:
                below = [(level - 1, a, b) for a in (2 * x, 2 * x + 1) for b in (2 * y, 2 * y + 1)
                         if a <= b < len(self.levels[level - 1][0])]
                # Nodes against themselves come first: they connect what lies close.
                waiting += sorted(below, key=lambda pair: pair[1] == pair[2])
            else:
                self.compare_leaves(x, y)
        return self.links

    def build(self) -> None:
        """Bitmaps of all sets, and the nodes of each level: bitmap, least and largest size, spare."""
        bits = 1 << int(np.clip(4 * self.sizes.mean(), 256, 1 << 16)).bit_length()
        self.maps = np.zeros((len(self.sets), bits // 64), np.uint64)
        for row, at in enumerate(self.order):
            flags = np.zeros(bits, np.uint8)
            flags[self.sets[at] & np.uint64(bits - 1)] = 1
            self.maps[row] = np.packbits(flags).view(np.uint64)
        sizes = self.sizes[self.order]
        # Shingles of a set that share a bit with another one.
        self.spare = sizes - np.bitwise_count(self.maps).sum(axis=1).astype(np.int64)
        node = [self.maps, sizes, sizes, self.spare]
        combine = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        starts = np.arange(0, len(sizes), LEAF)
        self.levels = []
        while True:
            node = [f.reduceat(column, starts) for f, column in zip(combine, node, strict=True)]
            self.levels.append(node)
            if len(starts) == 1:
                return
            starts = np.arange(0, len(starts), 2)

    def promising(self, level: int, x: int, y: int) -> bool:
        """Can sets below two nodes overlap enough, and are some not connected yet?"""
        maps, least, most, spare = self.levels[level]
        shared = int(np.bitwise_count(maps[x] & maps[y]).sum()) + min(spare[x], spare[y])
        overlap = min(most[x], most[y], shared)
        if (100 + self.percent) * overlap < self.percent * (least[x] + least[y]):
            return False
        size = LEAF << level
        members = {*self.order[x * size:(x + 1) * size].tolist(), *self.order[y * size:(y + 1) * size].tolist()}
        one = self.root(next(iter(members)))
        return any(self.root(at) != one for at in members)

    def compare_leaves(self, x: int, y: int) -> None:
        a, b = slice(x * LEAF, (x + 1) * LEAF), slice(y * LEAF, (y + 1) * LEAF)
        shared = np.bitwise_count(self.maps[a][:, None] & self.maps[b]).sum(axis=2).astype(np.int64)
        shared += np.minimum(self.spare[a][:, None], self.spare[b])
        sizes = self.sizes[self.order]
        able = (100 + self.percent) * shared >= self.percent * (sizes[a][:, None] + sizes[b])
        if self.host is not None:
            host = self.host[self.order]
            able &= host[a][:, None] != host[b]
        for i, j in np.argwhere(np.triu(able, 1) if x == y else able):
            self.compare(int(self.order[a][i]), int(self.order[b][j]))


def connect(members: DataFrame, percent: int, hosted: bool = False) -> DataFrame:
    """Links (``a``, ``b``) among the sets that share ``bucket`` and ``part``; if ``hosted``, of a ``host`` and another."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bucket", "part"]):
            ids = group.column("set_id").to_numpy()
            _, first = np.unique(ids, return_index=True)
            if len(first) < 2:
                continue
            packed = group.column("shingles")
            sets = [unpacked_set(packed[int(at)].as_buffer()) for at in first]
            host = group.column("host").to_numpy(zero_copy_only=False)[first] if hosted else None
            links = SignatureTree(sets, group.column("known").to_numpy()[first], percent, host).connect()
            if links:
                a, b = ids[first][np.array(links).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    columns = ["bucket", "part", "set_id", "known", "shingles", *(["host"] if hosted else [])]
    return (members.select(columns).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(run, "a bigint, b bigint"))


def similar_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the different sets of shingles in ``sets``, one row of ``docs`` for each."""
    entries = sets.select(F.explode("bands").alias("bucket"), "set_id", "n_shingles")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("load"),
             F.bit_xor(F.xxhash64("set_id")).alias("who"))
        .where("members > 1")
        # Close texts share many buckets; those with the same members need one look.
        .groupBy("members", "load", "who").agg(F.min("bucket").alias("bucket"))
        .select("bucket", "members", F.ceil(F.col("load") / PART_SHINGLES).cast("int").alias("parts"))
    )
    chosen = entries.join(buckets, "bucket").checkpoint()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=BATCH_BYTES):
            found, amounts = shingles(batch.column("text"), words)
            own = [packed_set(np.unique(some)) for some in np.split(found, np.cumsum(amounts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["set_id", "shingles"])

    wanted = chosen.select(F.col("set_id").alias("doc_id")).distinct()
    packed = (docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
              .mapInArrow(pack, "set_id bigint, shingles binary").checkpoint())
    number = F.pmod(F.xxhash64("set_id", "bucket"), F.lit(1 << 40))
    own_part = F.array(F.pmod(number, F.col("parts")).cast("int"))
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    pivot = (F.col("parts") > 1) & (number < F.lit(PIVOTS << 40) / F.col("members"))
    placed = chosen.withColumn("part", F.explode(F.when(pivot, all_parts).otherwise(own_part)))
    links = connect(placed.withColumn("known", F.col("set_id")).join(packed, "set_id"), percent).checkpoint()

    # Parts of a split bucket are connected by its pivots.  Sets outside its main component meet all other parts.
    split = chosen.where("parts > 1")
    if split.isEmpty():
        return links
    so_far = components(links)
    known = F.coalesce("component", "set_id").alias("known")
    split = split.join(so_far, F.col("set_id") == F.col("id"), "left").select(
        "bucket", "set_id", "n_shingles", "parts", known, own_part[0].alias("own")).checkpoint()
    return links.unionByName(connect(meetings(split).join(packed, "set_id"), percent, hosted=True)).checkpoint()


def meetings(split: DataFrame) -> DataFrame:
    """Who meets whom in split buckets, so that all sets outside the main component meet every set.

    ``split`` has ``bucket``, ``set_id``, ``n_shingles``, ``parts``, the set's ``known``
    component and its ``own`` part.  The sets outside are guests.  They form
    shares of whole parts, as many as keep a share about as small as a part, and
    each pair of a part and a share is one ``part`` of the result.  There the part's
    own sets are the ``host``s; they know each other already.
    """
    main = split.groupBy("bucket", "known").count().groupBy("bucket").agg(F.max_by("known", "count").alias("main"))
    marked = split.join(main, "bucket").withColumn("outside", F.col("known") != F.col("main"))
    shares = marked.where("outside").groupBy("bucket").agg(
        F.least(F.first("parts"), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("shares"))
    placed = marked.join(shares, "bucket").withColumn("share", F.floor(F.col("own") * F.col("shares") / F.col("parts")).cast("int"))
    pair = lambda part, share: (part * F.col("shares") + share).cast("bigint")
    # Of two sets outside, the one of the later share receives the other: they meet once.
    last = F.when(F.col("outside"), F.col("share")).otherwise(F.col("shares") - 1)
    hosts = F.transform(F.sequence(F.lit(0), last), lambda share: pair(F.col("own"), share))
    guests = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: pair(part, F.col("share")))
    met = placed.withColumn("part", F.explode(F.when(F.col("outside"), F.array_union(hosts, guests)).otherwise(hosts)))
    return met.select("bucket", "part", "set_id", "known",
                      (F.floor(F.col("part") / F.col("shares")) == F.col("own")).alias("host"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) whose sets of shingles overlap.

    Two texts are linked if their shared shingles are at least ``percent`` of
    all their shingles.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null, empty and blank texts have no shingles and no links.  A row without an
    id has no links and no component.  Rows that repeat get the same answer
    each; rows of one id should hold one text.  An empty table gives an empty result; other columns are ignored.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = sketches(docs, words).checkpoint()
    sets = (
        sketched.where("doc_id is not null and n_shingles > 0").groupBy("digest", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands")).alias("least"))
        .select("digest", "n_shingles", F.col("least.doc_id").alias("set_id"), "least.bands").checkpoint()
    )
    found = components(similar_sets(docs, sets, words, percent))
    named = (sets.join(found, F.col("set_id") == F.col("id"), "left")
             .select("digest", "n_shingles", F.coalesce("component", "set_id").alias("component_id")))
    return sketched.join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one of smallest id, of every group of near-duplicates.

    Rows without an id are in no group and stay.
    """
    other = unused(docs, "other_id")
    others = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias(other)).distinct()
    return docs.join(others, F.col("doc_id") == F.col(other), "left_anti")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate groups among all ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
