"""Byte-level BPE against the tokenizer library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from tarmac.llm import byte_bpe

tiktoken = pytest.importorskip("tiktoken")

# The split pattern as published with the vocabulary.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up for the test: null, empty, blank, long and mixed-script texts.
TEXTS = [
    None, "", " ", "\n\n  \t x", "It's we'll they'd I'M 'tis ''s", "don't   stop  ", "naïve café Übergröße ǅ ɐ",
    "日本語のテキスト と emoji 🙂🙃", "<|endoftext|> is plain text", "12345 ½ ² ٣٤ x9y", "a" * 5000, " " * 3000 + "x",
    "\x85\xa0 wide　spaces", "word" * 400, "é" * 700, "\x00\x01\x7f", "!?" * 333, "Same text", "Same text",
]


def reference():
    with open(byte_bpe.vocabulary_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PUBLISHED, mergeable_ranks=ranks, special_tokens={})


def test_any_characters_match_the_library(spark):
    """Made-up strings of characters from all of Unicode, letters added lately among them."""
    draw = random.Random(5)
    late = "\uA7CB\uA7DC\u1C89\uA7CE\u0558\U00016EA0\U00010D50\U00012550\U00011DE0"
    anything = lambda: chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x110000), draw.randrange(0x250)]))
    texts = ["".join(draw.choice([anything(), draw.choice(late), draw.choice("a1!' ")]) for _ in range(12)) for _ in range(20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = reference()
    got = dict(byte_bpe.encode(docs).select("doc_id", "token_ids").collect())
    assert [text for i, text in enumerate(texts) if got[i] != library.encode_ordinary(text)] == []


def test_ids_match_the_library(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    library = reference()
    got = {r.doc_id: r.token_ids for r in byte_bpe.encode(docs).collect()}
    assert got == {i: library.encode_ordinary(text or "") for i, text in enumerate(TEXTS)}
    back = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(byte_bpe.encode(docs)).collect()}
    assert back == {i: (text or "").encode() for i, text in enumerate(TEXTS)}


def test_digests_and_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = reference()
    for row in byte_bpe.round_trip(docs).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    assert byte_bpe.round_trip(spark.createDataFrame([], "doc_id long, text string")).collect() == []
