"""Repeated passages against a brute-force search of all 50-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tarmac.llm import repeats
from tarmac.llm.batches import groups
from tarmac.llm.repeats import PASSAGE, anchors, repeated_passages, same_windows

SCHEMA = "doc_id long, text string, n_spans string"


def brute_force(rows):
    strings = {doc_id: [text.encode()[i:i + 50] for i in range(len(text.encode()) - 49)] for doc_id, text in rows}
    first = {}
    for doc_id in sorted(strings):
        for string in strings[doc_id]:
            first.setdefault(string, doc_id)
    found = {}
    for doc_id, text in rows:
        data = text.encode()
        gone = [False] * len(data)
        for i, string in enumerate(strings[doc_id]):
            if first[string] < doc_id:
                gone[i:i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def made_up_texts(seed: int = 3):
    """Made-up texts: shared passages, copies, runs of one letter, repeats inside a text."""
    draw = random.Random(seed)
    letters = "abc déx "
    piece = lambda n: "".join(draw.choices(letters, k=n))
    passages = [piece(n) for n in (49, 50, 51, 80, 200)]
    texts = ["".join(draw.choice([piece(draw.randint(0, 90)), draw.choice(passages)]) for _ in range(6)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + "!", "a" * 400, "a" * 49, "a" * 50, "b" + "a" * 300, "", passages[3] * 5, "x"]
    return list(enumerate(texts))


def result(df):
    rows = df.collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def test_removed_bytes_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    assert result(repeated_passages(docs)) == brute_force(rows)


def test_a_common_passage_is_no_single_tasks_work(spark, monkeypatch):
    draw = random.Random(4)
    piece = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage = piece(120)  # made up, in every text, with other text before and behind it
    rows = [(i, piece(70) + passage + piece(70) + passage[:60] * (i % 3)) for i in range(400)]

    def small_groups(batches, keys):
        for group in groups(batches, keys):
            if "around" in group.schema.names:
                assert sum(map(len, group.column("around").to_pylist())) < 50 * len(rows) // 2
            yield group

    monkeypatch.setattr(repeats, "COMMON", 50, raising=False)
    monkeypatch.setattr(repeats, "groups", small_groups)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
        assert result(repeated_passages(docs)) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_equal_windows_get_equal_numbers():
    draw = np.random.default_rng(1)
    text = draw.integers(97, 99, 4000).astype(np.uint8)
    text[1000:1300] = text[:300]
    text[2001:2400] = text[:399]
    text[3000:3200] = 97
    starts = np.arange(len(text) - 2 * PASSAGE)
    numbers = same_windows(text, starts)
    strings = [text[i:i + PASSAGE].tobytes() for i in starts]
    pairs = set(zip(strings, numbers.tolist(), strict=True))
    assert len(pairs) == len(set(strings)) == len(set(numbers.tolist()))


def test_every_window_has_one_anchor():
    raw = np.frombuffer(b"".join(t.encode() for _, t in made_up_texts()), np.uint8)
    sizes = [len(t.encode()) for _, t in made_up_texts()]
    text, start, count, _ = anchors(raw, np.concatenate([[0], np.cumsum(sizes)]))
    windows = np.concatenate([np.arange(a, a + n) for a, n in zip(start, count, strict=True)])
    assert len(windows) == len(set(windows.tolist())) == sum(max(0, s - PASSAGE + 1) for s in sizes)


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abcdefgh ", k=300_000))
    rows = [(1, None), (2, long), (3, "x" + long), (None, long), (5, "short"), (5, "short")]
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans)
           for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    size = len(long)
    assert got == {(1, 0, 0, 0), (2, size, 0, 0), (3, size + 1, size, 1), (None, size, 0, 0), (5, 5, 0, 0)}


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
