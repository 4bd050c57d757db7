"""Exact deduplication against a brute-force grouping."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.llm.exact_dedup import find_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, keep_id string"

# Made up for the test: copies that differ in A-Z case only, nulls, empty and long texts.
TEXTS = ["Same", "same", "SAME ", "École", "école", None, "", "x" * 100_000, "X" * 100_000, "ǅ", "ǆ", "other", "same"]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(norm.encode()).hexdigest())
            for norm, ids in groups.items() for d in ids}


def columns(df):
    return df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def test_groups_match_brute_force(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert {tuple(r) for r in columns(find_copies(docs)).collect()} == expected(rows)


def test_digest_collisions_do_not_merge_texts(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = find_copies(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert {r[:4] for r in map(tuple, columns(found).collect())} == {r[:4] for r in expected(rows)}


def test_state_continues(spark, tmp_path):
    first, second = [(1, "a"), (2, "b")], [(3, "A"), (4, "c")]
    find_copies(spark.createDataFrame(first, "doc_id long, text string"), folder=str(tmp_path)).collect()
    again = find_copies(spark.createDataFrame(second, "doc_id long, text string"), folder=str(tmp_path))
    assert {tuple(r)[:4] for r in columns(again).collect()} == {(3, 3, 2, True), (4, 4, 1, True)}


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
