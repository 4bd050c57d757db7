"""The corpus pipeline on made-up documents with known copies."""

from __future__ import annotations

import hashlib
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_and_drop_what_they_should(spark, tmp_path):
    draw = random.Random(4)
    words = "the house was quiet and then children were running through garden with their friends".split()
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, None, "en", "s0", 0), (101, "12 34 !", "en", "s0", 7), (102, texts[0].upper(), "en", "s1", 1),
             (103, texts[1] + " end", "en", None, 1), (104, "x", None, "s1", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.dtypes == spark.createDataFrame([], schema).dtypes, name
        kept.append(sorted({r.doc_id for r in docs.collect()}))
    everything = [*range(40), 102, 103, 104]
    assert kept[0] == everything
    assert kept[1] == [i for i in everything if i != 0]
    assert kept[2] == [i for i in everything if i not in (0, 103)]
    assert set(kept[3]) <= set(kept[2])
    by_id = {r[0]: r[1] for r in rows}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == set(kept[3])
    assert all(r.decoded_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest() for r in out)
    assert all(len(r.token_ids) == r.n_tokens for r in out)


def test_columns_of_any_name_survive(spark):
    names = ["copies", "_id", "_row", "_copy", "id_taken", "times", "copy", "other_id", "row_key", "Words", "component_id", "keep_id"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    text = "the house was quiet and then the children were running through the garden number"
    docs = spark.createDataFrame([(i, f"{text} {i}" * (i % 3 + 1), "en", "s", 1, *(f"{n} {i}" for n in names)) for i in range(12)], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(row[n] == f"{n} {row.doc_id}" for row in rows for n in names), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 12
