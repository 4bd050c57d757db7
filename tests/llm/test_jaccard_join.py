"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tarmac.llm import jaccard_join
from tarmac.llm.batches import groups
from tarmac.llm.graph import components

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, percent=80):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(words) < 5:
            return {tuple(words)} - {()}
        return set(zip(*[words[i:] for i in range(5)], strict=False))

    sets = {doc_id: shingles(text) for doc_id, text in rows}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(at):
        return at if parent[at] == at else root(parent[at])

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: (len(s), root(doc_id)) for doc_id, s in sets.items()}


def made_up_texts(seed=5):
    """Made-up texts: families of edited copies, exact copies, short, empty and null ones."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "a b c d e", "A b c d e!", "É b c d e", "é b c d e"]
    for _ in range(30):
        words = draw.choices(vocabulary, k=draw.randint(5, 150))
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 8)):
            copy = list(words)
            for _ in range(draw.randint(0, max(1, len(copy) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy).upper())
    return list(enumerate(texts))


def result(df):
    rows = df.collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(found) == len(rows)
    return found


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert result(jaccard_join.near_duplicates(docs)) == brute_force(rows)


def test_split_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 150)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    rows = made_up_texts(seed=6)
    draw = random.Random(7)
    words = [f"v{i}" for i in range(100)]  # a made-up large family, some of whose members are only linked to few
    rows += [(1000 + i, " ".join(draw.choice(["x", w]) if draw.random() < 0.02 else w for w in words)) for i in range(80)]
    assert result(jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_a_family_of_unlinked_texts_stays_split(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"v{i}" for i in range(300)]  # a made-up template; most texts from it stay just below the threshold
    rows = []
    for i in range(400):
        own = list(words)
        for at in draw.sample(range(300), 8):
            own[at] = f"x{i}y{at}"
        rows += [(2 * i, " ".join(own))] + [(2 * i + 1, " ".join(own) + " end")] * (i % 8 == 0)
    part = 9_000

    def small_groups(batches, keys):
        for group in groups(batches, keys):
            assert sum(map(len, group.column("shingles").to_pylist())) < 6 * 3.5 * part
            yield group

    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    monkeypatch.setattr(jaccard_join, "groups", small_groups)
    assert result(jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_tree_finds_all_components():
    draw = np.random.default_rng(2)
    base = [np.unique(draw.integers(0, 1 << 60, 60).astype(np.uint64)) for _ in range(15)]
    sets = [np.unique(np.concatenate([b[draw.random(len(b)) > 0.07], draw.integers(0, 1 << 60, 3).astype(np.uint64)]))
            for b in base for _ in range(20)]
    tree = jaccard_join.SignatureTree(sets, np.arange(len(sets)))
    tree.connect()
    parent = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(x, sets[j]))
            if 100 * shared >= 80 * (len(x) + len(sets[j]) - shared):
                old, new = parent[i], parent[j]
                parent = [new if p == old else p for p in parent]
    for i in range(len(sets)):
        for j in range(i):
            assert (tree.root(i) == tree.root(j)) == (parent[i] == parent[j])


def test_a_long_text_and_rows_without_id(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, long), (2, long + " end"), (None, long), (3, "other"), (3, "other")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 1), (3, 3), (3, 3)]


def test_empty_table_and_chains(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("copies", [1, 3])
def test_one_document_of_each_group_stays(spark, copies):
    rows = [(i, "a b c d e f g h") for i in range(copies)] + [(10, None), (11, "x y z")]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 10, 11] and kept.columns == ["doc_id", "text"]
