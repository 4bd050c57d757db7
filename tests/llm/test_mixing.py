"""The source mix against its stated targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tarmac.llm.mixing import mix, mixed_documents, prefer_longer


def made_up(sizes: dict[str | None, list[int]]):
    """Made-up documents: for each source, texts of so many words."""
    rows = []
    for source, counts in sizes.items():
        rows += [(len(rows) + i, " ".join(["wörd"] * n) if n else None, source, 0) for i, n in enumerate(counts)]
    return rows


def targets(sizes: dict[str | None, list[int]], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    """Share the total by weight; what a source can't take goes to the others, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    cap = {s: most * sum(sizes[s]) for s in order}
    target, left = {}, float(sum(map(sum, sizes.values())))
    while True:
        still = [s for s in order if s not in target]
        total = sum(weight[s] for s in still)
        full = [s for s in still if left * weight[s] / total > cap[s]]
        if not full:
            return target | {s: left * weight[s] / total for s in still}
        for s in full:
            target[s] = float(cap[s])
        left -= sum(cap[s] for s in full)


SIZES = {"b": [40, 60, 3] * 60, "a": [5] * 30, None: [100] * 50, "c": [10, 0, 200] * 30, "ä": [7], "empty": [0, 0]}


@pytest.mark.parametrize("preference", [None, prefer_longer])
def test_targets_and_taken_words(spark, preference):
    docs = spark.createDataFrame(made_up(SIZES), "doc_id long, text string, source string, size int")
    rows = mix(docs, preference=preference and preference()).collect()
    assert len(rows) == docs.count()
    want, taken = targets(SIZES), defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sum(SIZES[r.source])
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(SIZES[source])


def test_reruns_agree_and_copies_are_rows(spark):
    docs = spark.createDataFrame(made_up(SIZES), "doc_id long, text string, source string, size int")
    copies = {r.doc_id: r.copies for r in mix(docs, preference=prefer_longer()).collect()}
    assert copies == {r.doc_id: r.copies for r in mix(docs.repartition(5), preference=prefer_longer()).collect()}
    found = defaultdict(int)
    for r in mixed_documents(docs).collect():
        found[r.doc_id] += 1
    assert dict(found) == {d: n for d, n in copies.items() if n}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).collect() == [] and mixed_documents(docs).collect() == []
