"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern, and each part is merged by itself.
A segment tree over the part's byte positions holds, at every node, the lowest
pair rank below it, leftmost first.  A merge reads the root and then updates
three leaves: the pair that grew, its live left neighbour and the symbol that
went.  So a part of n bytes takes O(n log n) steps, however long it is.

Most parts are short words.  Their trees have the same shape, so many of them
are merged side by side, one merge of each at a time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import pieces
from tarmac.llm.splitting import Splitter
from tarmac.sources import read_table

# The split pattern that the vocabulary was made with, as published.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Parts whose ids a worker remembers; at more it starts afresh.
REMEMBERED = 150_000
# Parts of at most so many bytes are merged side by side, so many at a time.
SHORT = (8, 16, 32)
TOGETHER = 50_000

NO_PAIR = 1 << 62
NO_SHORT_PAIR = np.int32(2**31 - 1)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class ByteBpe(dict):
    """Part of a text -> its ids as packed 32-bit integers, for all parts seen."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = sorted((rank, token) for token, rank in self.ranks.items())
        size = tokens[-1][0] + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(token for _, token in tokens), np.uint8)
        self.split = Splitter(SPLIT)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        # Every pair of tokens that makes a token, as one number, in order.
        self.size = size
        pairs = {
            self.ranks[token[:cut]] * size + self.ranks[token[cut:]]: rank
            for rank, token in tokens for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int32)

    def learn(self, parts: set[str]) -> None:
        """Work out the ids of ``parts`` that are not known yet."""
        if len(self) + len(parts) > REMEMBERED:
            self.clear()
        by_width: dict[int, list[str]] = {width: [] for width in SHORT}
        for part in parts.difference(self):
            data = part.encode()
            if data in self.ranks:
                self[part] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > SHORT[-1]:
                self[part] = np.array(self.merge(data), np.int32).tobytes()
            else:
                by_width[next(w for w in SHORT if len(data) <= w)].append(part)
        for width, short in by_width.items():
            for start in range(0, len(short), TOGETHER):
                some = short[start:start + TOGETHER]
                self.update(zip(some, self.merge_short([part.encode() for part in some], width), strict=True))

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or NO_SHORT_PAIR."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_SHORT_PAIR)

    def merge_short(self, parts: list[bytes], width: int) -> list[bytes]:
        """Packed ids of ``parts``, none of more than ``width`` bytes (a power of two)."""
        count = len(parts)
        n = np.fromiter(map(len, parts), np.int64, count)
        data = np.frombuffer(b"".join(part.ljust(width, b"\0") for part in parts), np.uint8).reshape(count, width)
        place = np.arange(width)
        symbol = np.where(place < n[:, None], self.of_byte[data], -1)
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            """A node holds rank * width + position, so the minimum is the leftmost lowest pair."""
            return np.where(rank == NO_SHORT_PAIR, NO_SHORT_PAIR, rank * np.int32(width) + at.astype(np.int32))

        tree = np.full((count, 2 * width), NO_SHORT_PAIR)
        first = np.where(symbol[:, 1:] >= 0, self.pair_rank(symbol[:, :-1], symbol[:, 1:]), NO_SHORT_PAIR)
        tree[:, width:-1] = leaf(first, place[:-1])
        half = width
        while half > 1:
            tree[:, half // 2:half] = np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2])
            half //= 2
        row = np.arange(count)
        while len(row := row[tree[row, 1] != NO_SHORT_PAIR]):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            end = after[row, gone]
            after[row, at] = end
            before[row, end] = at
            symbol[row, at] = rank
            symbol[row, gone] = -1
            left = before[row, at]
            follows, leads = end < n[row], left >= 0
            right_rank = np.where(follows, self.pair_rank(rank, symbol[row, np.where(follows, end, 0)]), NO_SHORT_PAIR)
            tree[row, width + gone] = NO_SHORT_PAIR
            tree[row, width + at] = leaf(right_rank, at)
            left = np.where(leads, left, at)
            left_rank = self.pair_rank(symbol[row, left], rank)
            tree[row, width + left] = np.where(leads, leaf(left_rank, left), tree[row, width + left])
            for node in (width + gone, width + at, width + left):
                while node[0] > 1:  # all leaves are equally deep
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        live = symbol >= 0
        ids = symbol[live].astype(np.int32).tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def merge(self, part: bytes) -> list[int]:
        """The token ids of one part that is no token itself."""
        ranks = self.ranks
        n = len(part)
        width = 1 << (n - 2).bit_length() if n > 2 else 1
        # A node holds rank * n + position, so the minimum is the leftmost lowest pair.
        tree = [NO_PAIR] * (2 * width)
        for i in range(n - 1):
            rank = ranks.get(part[i:i + 2])
            if rank is not None:
                tree[width + i] = rank * n + i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after = list(range(1, n + 2))  # where the symbol that starts here ends
        before = list(range(-1, n))  # where the symbol left of this one starts
        while tree[1] != NO_PAIR:
            at = tree[1] % n
            gone = after[at]
            end = after[at] = after[gone]
            before[end] = at
            changed = [(gone, NO_PAIR)]
            rank = ranks.get(part[at:after[end]]) if end < n else None
            changed.append((at, NO_PAIR if rank is None else rank * n + at))
            left = before[at]
            if left >= 0:
                rank = ranks.get(part[left:end])
                changed.append((left, NO_PAIR if rank is None else rank * n + left))
            for leaf, value in changed:
                node = width + leaf
                if leaf >= n - 1 or tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    lower = value if value < other else other
                    if tree[node] == lower:
                        break
                    tree[node] = value = lower
        ids, at = [], 0
        while at < n:
            ids.append(ranks[part[at:after[at]]])
            at = after[at]
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        parts = [self.split(text) if text else [] for text in texts]
        self.learn(set().union(*parts))
        return [b"".join(map(self.__getitem__, some)) for some in parts]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids`` in a row."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.pool[shift + np.arange(len(shift))]


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> ByteBpe:
    """The codec of a rank file; a Python worker keeps it from task to task."""
    return ByteBpe(rank_file)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_lists(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    """The ids of every text."""
    ids = bpe.encode(texts.to_pylist())
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decoded_texts(bpe: ByteBpe, lists: pa.ListArray) -> pa.Array:
    """The bytes that every list of ids stands for; none for a null list."""
    counts = np.asarray(lists.value_lengths().fill_null(0))
    ids = np.asarray(lists.flatten())
    sizes = np.concatenate([[0], np.cumsum(bpe.lengths[ids])])
    offsets = sizes[np.concatenate([[0], np.cumsum(counts)])]
    return pa.Array.from_buffers(
        pa.large_binary(), len(lists),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(bpe.decode(ids))]).cast(pa.binary())


def encode(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text of ``docs`` (``doc_id``, ``text``).

    With ``decoded`` there is a third column, the bytes that the ids stand for,
    to check them by.  Special tokens are ordinary text.  Null and empty texts
    have no tokens.  Rows that repeat stay as they are; an empty table gives an
    empty result.  Other columns are ignored.  The vocabulary is read where the
    job is defined.
    """
    vocabulary = read_vocabulary(path or vocabulary_path())
    names = ["doc_id", "token_ids", "decoded"][:2 + decoded]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in pieces(batches):
            lists = token_lists(bpe, batch.column("text"))
            columns = [batch.column("doc_id"), lists, *([decoded_texts(bpe, lists)] if decoded else [])]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, token_ids array<int>" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with ``decoded``, the bytes that the ids stand for."""
    vocabulary = read_vocabulary(path or vocabulary_path())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, decoded_texts(bpe, batch.column("token_ids"))], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id bigint, token_ids array<int>, decoded binary")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Digests of the ids and of the text they decode to, one row per row of ``docs``.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a
    space) and ``decoded_sha256``, both in lowercase hexadecimal.
    """
    return encode(docs, path, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` encoded and decoded again, as digests."""
    return round_trip(read_table(spark, folder, "documents"))
