"""Approximate answers stay within their stated error bounds; partitioned writes read back exactly."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import carriers, delays


def _rank_ok(values, v, p, eps=0.01):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (p - eps) * n and below <= (p + eps) * n and v in set(values)


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
def test_approx_delay_quantiles_rank_error(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = pq.read_table(os.path.join(folder, "flights.parquet"), columns=["Origin", "DepDelay"]).to_pylist()
    by = defaultdict(list)
    for r in rows:
        if r["Origin"] is not None and r["DepDelay"] is not None:
            by[r["Origin"]].append(r["DepDelay"])
    got = delays.approx_delay_quantiles(spark.read.parquet(os.path.join(folder, "flights.parquet"))).collect()
    origins = {r["Origin"] for r in rows if r["Origin"] is not None}
    assert {r.Origin for r in got} == origins
    for r in got:
        vals = by.get(r.Origin, [])
        assert r.n == len(vals)
        for p, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            if not vals:
                assert v is None
            else:
                assert _rank_ok(vals, v, p), (r.Origin, p, v)


def test_approx_median_distance_rank_error(spark, mid_dir):
    vals = [r["Distance"] for r in pq.read_table(os.path.join(mid_dir, "flights.parquet"), columns=["Distance"]).to_pylist()
            if r["Distance"] is not None]
    got = delays.approx_median_distance(spark.read.parquet(os.path.join(mid_dir, "flights.parquet"))).first()[0]
    assert _rank_ok(vals, got, 0.5)


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
def test_approx_distinct_tails_error(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = pq.read_table(os.path.join(folder, "flights.parquet"), columns=["UniqueCarrier", "TailNum"]).to_pylist()
    exact = defaultdict(set)
    for r in rows:
        if r["UniqueCarrier"] is not None:
            exact[r["UniqueCarrier"]]
            if r["TailNum"] not in (None, ""):
                exact[r["UniqueCarrier"]].add(r["TailNum"])
    got = {r.UniqueCarrier: r.approx_tails
           for r in carriers.approx_distinct_tails(spark.read.parquet(os.path.join(folder, "flights.parquet"))).collect()}
    assert set(got) == set(exact)
    for c, tails in exact.items():
        n = len(tails)
        if n == 0:
            assert got[c] == 0
        elif n < 40:
            assert abs(got[c] - n) <= 2
        else:
            assert abs(got[c] - n) <= 0.05 * n


def test_partitioned_write_reads_back_exactly(spark, odd_dir):
    out = jobs.flights_partitioned_write(spark, odd_dir)
    src = spark.read.parquet(os.path.join(odd_dir, "flights.parquet"))
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, src.collect()))
    one = out.where((F.col("Year") == 2019) & (F.col("Month") == 3))
    want = src.where((F.col("Year") == 2019) & (F.col("Month") == 3))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, want.collect()))
    # A rerun replaces the content instead of adding to it.
    again = jobs.flights_partitioned_write(spark, odd_dir)
    assert again.count() == src.count()
    assert again.where(F.col("Month").isNull()).count() == src.where(F.col("Month").isNull()).count()
