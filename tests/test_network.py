"""PageRank agrees with an exact linear solve of its defining equation."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from tarmac.plans.network import airport_pagerank, min_hops_from_origin, route_components


def exact_pagerank(rows, damping=0.85):
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d in rows:
        w[index[o], index[d]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        if out[a] > 0:
            m[:, a] += damping * w[a, :] / out[a]
        else:
            m[:, a] += damping / n
    rank = np.linalg.solve(np.eye(n) - m, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, rank / rank.sum()))


@pytest.mark.parametrize("folder_fixture", ["sample_dir", "odd_dir"])
def test_pagerank_matches_exact_solution(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    table = pq.read_table(os.path.join(folder, "flights.parquet"), columns=["Origin", "Dest"]).to_pylist()
    rows = [(r["Origin"], r["Dest"]) for r in table if r["Origin"] is not None and r["Dest"] is not None]
    want = exact_pagerank(rows)
    start = time.time()
    got = {r.airport: r.rank for r in airport_pagerank(spark.read.parquet(os.path.join(folder, "flights.parquet"))).collect()}
    print("pagerank seconds", time.time() - start)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v, (k, got[k], v)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_with_dangling_node(spark):
    # Made-up network: C receives flights but sends none.
    rows = [("A", "B"), ("B", "A"), ("A", "C"), ("B", "C"), ("A", "B")]
    df = spark.createDataFrame(rows, "Origin string, Dest string")
    want = exact_pagerank(rows)
    got = {r.airport: r.rank for r in airport_pagerank(df).collect()}
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_long_chain_of_airports(spark):
    # Made-up network: airports in a row, each with flights to the next one only.
    names = [f"A{i:02d}" for i in range(15)]
    flights = spark.createDataFrame([(a, b, 0) for a, b in zip(names, names[1:])], "Origin string, Dest string, Cancelled int")
    assert {(r.airport, r.component, r.component_size) for r in route_components(flights).collect()} == {
        (name, "A00", 15) for name in names}
    assert {r.airport: r.hops for r in min_hops_from_origin(flights, "A00").collect()} == {
        name: i for i, name in enumerate(names)}
