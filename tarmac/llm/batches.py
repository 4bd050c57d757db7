"""Arrow batches of texts, cut small enough for a task's memory, as flat bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time.  A longer single text forms its own piece.
PIECE_BYTES = 2 << 20


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose ``column`` holds about ``max_bytes`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
        del batch
        pa.default_memory_pool().release_unused()  # workers live on and share an executor's memory


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offsets of each; a null text is empty."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    if texts.null_count and len(texts):
        keep = np.asarray(texts.is_valid().to_numpy(zero_copy_only=False))
        sizes = np.diff(at)
        if (sizes[~keep] > 0).any():  # bytes may lie behind a null
            return flat_bytes(texts.fill_null(b"" if pa.types.is_binary(texts.type) else ""))
    return raw[at[0]:at[-1]], at - at[0]


# Bytes that separate words: the space and the five controls from tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words each text has.

    A word is a run of bytes that are no separators; it ends with its text.
    """
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~separators[raw]
    before = np.empty(len(raw), dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(raw), dtype=bool)
    after[:-1] = inside[1:]
    after[edges[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, counts


def span_strings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The text of every span, each different one stored once."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = raw[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered so that every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def eight_bytes(raw: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each place of ``raw`` on, as little-endian numbers; zeros follow the end."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    return np.ndarray((len(raw) + 1,), "<u8", padded, strides=(1,))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    view, left = eight_bytes(raw), ends - starts
    hashes = left.astype(np.uint64)
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        word = view[at]
        short = left < 8
        word[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[rows] = mixed(hashes[rows] * np.uint64(0x9E3779B97F4A7C15) + word)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the whole-number columns ``keys``; equal ones follow each other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy() for key in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if held and (values[start] != last).any():
                yield held[0] if len(held) == 1 else pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = values[start]
    if held:
        yield held[0] if len(held) == 1 else pa.concat_batches(held)
