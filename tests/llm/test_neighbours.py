"""Hilbert-curve neighbour search: the curve itself, recall against brute force, odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import neighbours
from tarmac.llm.neighbours import hilbert_keys, nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cube_by_single_steps(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = hilbert_keys(grid, bits)
    assert sorted(keys.tolist()) == list(range(len(grid)))
    path = grid[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute_force(ids, vectors, k, every):
    found = {}
    for i in ids:
        if i % every == 0:
            scores = [(-float(np.einsum("i,i->", vectors[i], vectors[j])), j) for j in ids if j != i]
            found[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return found


def test_recall_and_scores(spark):
    draw = np.random.default_rng(3)  # made-up clusters of vectors, of unequal lengths
    centres = draw.normal(size=(12, 16))
    values = (centres[draw.integers(0, 12, 1500)] + 0.4 * draw.normal(size=(1500, 16))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), k=10).collect()
    want = brute_force(range(1500), values.astype(float), 10, 20)
    assert len(got) == 10 * len(want)
    hits = sum(r.vec_id in {j for j, _ in want[r.query_id]} for r in got)
    assert hits / len(got) >= 0.9
    for r in got:
        assert r.score == pytest.approx(float(values[r.query_id].astype(float) @ values[r.vec_id].astype(float)), abs=1e-12)


def test_ties_odd_vectors_and_few_candidates(spark):
    same = [1.0, 2.0]
    odd = [(100, None), (120, [0.0, 0.0]), (140, [1.0, None]), (160, [float("nan"), 1.0]), (180, [float("inf"), 0.0]),
           (None, same), (200, [])]
    rows = [(i, same, "") for i in range(60)] + [(i, v, "") for i, v in odd] + [(61, [-1.0], ""), (0, same, "")]
    got = nearest(spark.createDataFrame(rows, SCHEMA), k=5).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 20, 40)}
    assert found == {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 40: [0, 1, 2, 3, 4]}
    assert len(got) == 15 and {r.score for r in got} == {5.0}
    few = spark.createDataFrame([(0, same, ""), (1, [-1.0], ""), (2, [3.0, 1.0], "")], SCHEMA)
    assert [(r.vec_id, r.score) for r in nearest(few).orderBy("rank").collect()] == [(2, 5.0), (1, -1.0)]


def test_full_lists_and_ties_by_id(spark):
    draw = np.random.default_rng(6)
    queries = [(i * 20, v, "") for i, v in enumerate(draw.normal(size=(19, 8)).tolist())]  # all rows are queries
    got = nearest(spark.createDataFrame(queries, SCHEMA)).groupBy("query_id").count().collect()
    assert sorted(map(tuple, got)) == [(i * 20, 18) for i in range(19)]
    # Different vectors that all score 1 with the query.
    tied = [(0, [1.0, 0.0], "")] + [(i, [1.0, i / 7], "") for i in range(1, 41)]
    got = nearest(spark.createDataFrame(tied, SCHEMA), k=5).where("query_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(1, 6)]


def test_work_follows_the_clusters_not_the_table(spark, monkeypatch):
    """On made-up clusters of fixed size, four times as many vectors need no wider window."""
    chosen = []
    measured = neighbours.window
    monkeypatch.setattr(neighbours, "window", lambda *given: chosen.append(measured(*given)) or chosen[-1])
    draw = np.random.default_rng(9)
    for clusters in (100, 400):
        values = np.repeat(draw.normal(size=(clusters, 16)), 40, axis=0) + 0.02 * draw.normal(size=(clusters * 40, 16))
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        table = spark.createDataFrame([(i, v, "") for i, v in enumerate(values.tolist())], SCHEMA)
        assert nearest(table).count() == clusters * 2 * 20
    work = [curves * (2 * reach + 1) for curves, reach in chosen]
    assert work[1] < 2 * work[0] and work[1] < 16_000 / 20


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], SCHEMA)).collect() == []
    assert nearest(spark.createDataFrame([(1, [1.0], "")], SCHEMA)).collect() == []
