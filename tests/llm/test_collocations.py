"""Collocations against a brute-force count, and the guarantee of the summaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tarmac.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows, least, reported):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        chosen = {p: n for p, n in found.items() if " " in p and n >= least}
        scored = []
        for phrase, a in chosen.items():
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            covered = any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * n >= 50 * a for longer, n in chosen.items())
            if not covered:
                score, _, left, right = min(cuts)
                scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_texts(seed=3):
    """Made-up texts: fixed phrases among random words, with odd spacing, cases, controls and characters."""
    draw = random.Random(seed)
    words = ["new", "York", "city", "hall", "The", "of", "é", "Ünder", "x", "a\x00b", "tax", " ", "\U0001f600"]
    rows = [(None, "en"), ("", "en"), ("...", None), ("new york", None), (" \t ", "de")]
    for _ in range(300):
        text = ""
        for _ in range(draw.randint(1, 30)):
            text += draw.choice(["new  york city", "town\thall", *words]) + draw.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "])
        rows.append((text, draw.choice(["en", "de", None, ""])))
    rows += [("same words again", "en")] * 15 + [("long text of words " * 3000, "de")]
    return rows


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, lang, "clash", i) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    for least, reported in ((10, 2000), (4, 7)):
        expected = brute_force(rows, least, reported)
        assert len(expected) > 10
        assert sorted(map(tuple, c.collocations(docs, least=least, reported=reported).collect())) == expected
        # With few counters the summaries have to forget phrases, but no frequent one.
        assert sorted(map(tuple, c.collocations(docs, least=least, reported=reported, counters=64).collect())) == expected


def test_empty_table(spark):
    result = c.collocations(spark.createDataFrame([], SCHEMA))
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result.collect() == []


def test_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(1)
    for capacity in (5, 50, 400):
        keys = np.concatenate([draw.integers(0, 3000, 4000), np.repeat(np.arange(5000, 5020), 10)]).astype(np.uint64)
        draw.shuffle(keys)
        summary = c.Summary(capacity, 10)
        for some in np.array_split(keys, 37):
            summary.merge(*np.unique(some, return_counts=True))
        values, counts = np.unique(keys, return_counts=True)
        assert set(values[counts >= 10].tolist()) <= set(summary.frequent().tolist())
        if capacity == 400:  # more than all occurrences divided by ten
            assert summary.lowered < 10 and len(summary.keys) <= capacity
