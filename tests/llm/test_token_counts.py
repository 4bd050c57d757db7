"""Token counts against the tokenizer library."""

from __future__ import annotations

import random

import pytest

from tarmac.llm import token_counts

tokenizers = pytest.importorskip("tokenizers")

# Made up for the test: null, empty, long, mixed-script and special-looking texts.
TEXTS = [
    None, "", " ", "Hello, World's best!", "it'S WE'LL", "İstanbul ΣΑΣ ΟΔΟΣ", "é combining Å", "日本語 🙂 ok",
    "<|endoftext|> and <|startoftext|>x", "<|other|>", "12345 ½", "a" * 5000, "x " * 4000, "ß ẞ ŉ ǆ Ǆ", "\x00\x01 a", "'s 's's",
    "Same text", "Same text",
]


def test_counts_match_the_library(spark):
    library = tokenizers.Tokenizer.from_file(token_counts.vocabulary_path())
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    for i, text in enumerate(TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (i, rows[i].n_tokens) == (i, want)
        assert rows[i].n_bytes == len((text or "").encode())
        assert rows[i].over_limit == (want > 2048)


def test_any_characters_match_the_library(spark):
    """Made-up strings of characters from all of Unicode, letters added lately and combining marks among them."""
    draw = random.Random(5)
    late = "\uA7CB\uA7DC\u1C89\uA7CE\uA7CF\u0558\U00016EA0\U00010D50\U00012550"
    marks = "\u0301\u0323\u0C3C\u0898\u1ABF\u1715\u0345"
    anything = lambda: chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x20000), draw.randrange(0x250)]))
    texts = ["".join(draw.choice([anything(), draw.choice(late), draw.choice("aE'\u0130"), draw.choice(marks), " "])
                     for _ in range(12)) for _ in range(20_000)]
    library = tokenizers.Tokenizer.from_file(token_counts.vocabulary_path())
    library.no_truncation()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(token_counts.count_tokens(docs).select("doc_id", "n_tokens").collect())
    want = [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [(text, got[i], n) for i, (text, n) in enumerate(zip(texts, want, strict=True)) if got[i] != n] == []


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
