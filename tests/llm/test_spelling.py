"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from tarmac.llm.spelling import pivots, rarest, spelling_variants

SCHEMA = "doc_id long, text string, word string, form int, n string"


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def brute_force(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in runs.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w] or "", root(w), n, len(near[w]), words.get(forms[w], 0)) for w, n in words.items())


def made_up_texts(seed=8):
    """Made-up words, many with one or two characters changed, and repeated characters."""
    draw = random.Random(seed)
    letters = "abcé×"
    base = ["".join(draw.choice(letters) for _ in range(draw.randint(4, 9))) for _ in range(60)] + ["aaaaaa", "ababababab", "straße"]
    texts = [None, "", "12 34", "Ab", "x" * 300, "ĀaaaaaaĀ"]
    for _ in range(4000):
        word = draw.choice(base[:draw.randint(1, len(base))])
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice(letters)]) + word[at + 1:]
        texts.append(draw.choice([word, word.upper().replace("É", "é"), f"{word}-{word}, {word}"]))
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    expected = brute_force(texts)
    assert len(expected) > 300 and sum(row[1] != row[2] and row[1] != "" for row in expected) > 5  # chains of forms
    docs = spark.createDataFrame([(i, text, "clash", i, None) for i, text in enumerate(texts)], SCHEMA)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect()) == expected


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pivots_are_the_cheapest_pair_apart():
    draw = random.Random(4)
    for _ in range(500):
        order = [draw.randint(0, 6) for _ in range(draw.randint(3, 12))]
        places = rarest(order)
        pairs = [(order[a] + order[b]) for a, b in itertools.combinations(places, 2) if b - a >= 2]
        a, b = pivots(places, order)
        assert b - a >= 2 and order[a] + order[b] == min(pairs)
