"""Ordinal severity: order of thresholds, held-out accuracy on made-up texts, odd rows."""

from __future__ import annotations

import random

import numpy as np

from tarmac.llm import toxicity


def made_up_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts: grade 1 has one kind of mock insult, grade 2 several of it."""
    draw = random.Random(seed)
    plain = [f"{a}{b}" for a in ("tal", "mon", "ser", "pil", "gra") for b in ("do", "ne", "vi", "ka", "lu", "ros")]
    rows = []
    for i in range(count):
        level = i % 3
        words = draw.choices(plain, k=draw.randint(20, 60)) + [f"zonk{draw.choice(plain)}" for _ in range((0, 2, 12)[level])]
        draw.shuffle(words)
        rows.append((i, " ".join(words), level))
    return rows


def test_grades_of_unseen_texts(spark):
    model = toxicity.fit(spark.createDataFrame(made_up_texts(240, 1), "doc_id long, text string, grade int"))
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    rows = made_up_texts(90, 2)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, grade int, toxic string")
    got = {r.doc_id: r for r in toxicity.grade(docs, model).collect()}
    right = [got[i].toxic == (level > 0) for i, _, level in rows]
    assert np.mean(right) > 0.95
    means = [np.mean([got[i].severity for i, _, level in rows if level == k]) for k in range(3)]
    assert means[0] < 0.3 < 0.6 < means[1] < 1.5 < means[2] <= 2


def test_odd_texts_and_no_labels(spark):
    model = toxicity.fit(spark.createDataFrame(made_up_texts(60, 1), "doc_id long, text string, grade int"))
    texts = [None, "", "12 !", "talne " * 50_000, "é" * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = toxicity.grade(docs, model).collect()
    assert len(got) == 5 and not any(r.toxic for r in got)
    nothing = toxicity.fit(spark.createDataFrame([("a", None)], "text string, grade int"))
    assert [(r.severity, r.toxic) for r in toxicity.grade(docs, nothing).collect()] == [(0.0, False)] * 5
    assert toxicity.grade(docs.limit(0), model).collect() == []


def test_chances_equal_a_plain_cumulative_model():
    weights = np.zeros(toxicity.FEATURES)
    texts = ["zonk zonk mon", "mon", None, "Zonk, bad"]
    feature = {w: int(toxicity.word_features(toxicity.pa.array([w]))[0][0, 0]) for w in ("zonk", "mon", "bad")}
    weights[[feature["zonk"], feature["bad"]]] = 2.0, 0.5
    model = toxicity.Severity([0, 1, 3], weights, np.array([1.0, 2.5]))
    scores = [2 * np.log(3), 0, 0, 2 * np.log(2) + 0.5 * np.log(2)]
    expected = [[1 / (1 + np.exp(t - score)) for t in (1.0, 2.5)] for score in scores]
    assert np.allclose(model.at_least(toxicity.pa.array(texts)), expected)


def test_labels_without_grades_teach_new_words(spark):
    """Documents that are only known to be toxic add their words; the grades still come from the comments."""
    comments = [(i, text, level) for i, text, level in made_up_texts(240, 1)]
    docs = [(i, text.replace("zonk", "blurg"), int(level > 0)) for i, text, level in made_up_texts(240, 3)]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    graded = spark.createDataFrame(comments, "comment_id long, text string, severity int")
    model = toxicity.fit(toxicity.examples_of(graded, table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    unseen = [(i, text.replace("zonk", "blurg"), level) for i, text, level in made_up_texts(90, 4)]
    got = {r.doc_id: r for r in toxicity.grade(spark.createDataFrame(unseen, "doc_id long, text string, level int"), model).collect()}
    assert np.mean([got[i].toxic == (level > 0) for i, _, level in unseen]) > 0.95
