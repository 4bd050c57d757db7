"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import pivot_index

SCHEMA = "vec_id long, embedding array<double>, links string, list int"


def brute_force(rows, cosine=0.9):
    good = {i: np.array(v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids, size = list(good), max(map(len, good.values()))
    matrix = np.zeros((len(ids), size))
    for row, at in zip(matrix, ids, strict=True):
        row[:len(good[at])] = good[at] / np.abs(good[at]).max()
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = (matrix @ matrix.T >= cosine) & ~np.eye(len(ids), dtype=bool)
    least = np.array(ids)
    while True:
        new = np.minimum(least, np.where(linked, least, 1 << 60).min(axis=1))
        if (new == least).all():
            break
        least = new
    result = {i: (0, i) for i, _ in rows}
    return result | {i: (int(n), int(low)) for i, n, low in zip(ids, linked.sum(axis=1), least, strict=True)}


def made_up_vectors(count, seed=2):
    """Random vectors, tight groups of two to many, chains of close ones, and unusable ones."""
    draw = np.random.default_rng(seed)
    base = draw.normal(size=(count, 32))
    near = [v + draw.normal(size=(m, 32)) * spread for v, m, spread in zip(
        base, [300, 150, 40, 7, 2, 2, 2, 2, 1, 1, 60], [0.02, 0.15, 0.3, 0.3, 0.1, 0.2, 0.2, 0.3, 0.3, 0.3, 0.0], strict=False)]
    chain = [base[20] + step * 0.35 * base[21] for step in range(12)]
    rows = np.vstack([base, *near, chain])[draw.permutation(count + 567 + 12)].tolist()
    rows += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0], [1e-200], [1e200, 1e190]]
    return [(i * 3 - 50, v) for i, v in enumerate(rows)]


@pytest.mark.parametrize("part", [pivot_index.PART, 50])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(pivot_index, "PART", part)
    rows = made_up_vectors(1500)
    table = spark.createDataFrame([(i, v, "clash", 0) for i, v in rows], SCHEMA)
    found = pivot_index.near_duplicate_vectors(table).collect()
    expected = brute_force(rows)
    assert len(found) == len(expected) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    links = sum(n for n, _ in expected.values())
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * links > 10_000
    assert sum(r.component_id == expected[r.vec_id][1] for r in found) >= 0.98 * len(found)


def test_pairs_at_the_threshold_are_found(spark):
    draw = np.random.default_rng(5)
    a, b = draw.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9001 * a + np.sqrt(1 - 0.9001**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(np.vstack([a, b]).tolist())], SCHEMA)
    assert pivot_index.near_duplicate_vectors(table).where("n_links = 1").count() >= 0.97 * 8000


def test_few_rows(spark):
    run = lambda rows: sorted(map(tuple, pivot_index.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert run([]) == []
    assert run([(1, None, "", 0)]) == [(1, 0, 1, True)]
    assert run([(4, [1.0, 0.0], "", 0), (4, [1.0, 0.0], "", 0), (2, [5.0, 0.1], "", 0), (None, [1.0], "", 0), (9, [0.0, 1.0], "", 0)]) == [
        (2, 1, 2, True), (4, 1, 2, False), (9, 0, 9, True)]
