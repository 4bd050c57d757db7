"""Language identification: the sum over segmentations by brute force, odd rows, held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tarmac.llm import language_id as lid

# Made-up labelled sentences.
SENTENCES = {
    "en": "the house was quiet and then the children were running through the garden with their friends",
    "de": "das haus war ruhig und dann liefen die kinder mit ihren freunden durch den schönen garten",
    "fr": "la maison était calme et puis les enfants couraient dans le jardin avec leurs amis français",
}


def made_up_documents(count: int = 240, seed: int = 1) -> list[tuple[int, str, str]]:
    draw = random.Random(seed)
    langs = sorted(SENTENCES)
    return [(i, " ".join(draw.choices(SENTENCES[langs[i % 3]].split(), k=draw.randint(4, 40))).capitalize() + ".",
             langs[i % 3]) for i in range(count)]


def test_forward_sums_all_segmentations():
    words = [b"anan", b"an", b"nnnnnnnnnnnn", b"b", b"banana" * 34, b"bananabanana"]
    chance = {b" a": 0.1, b"a": 0.2, b"n": 0.3, b"an": 0.15, b"nan": 0.05, b" ": 0.25, b"ana": 0.07, b"nn": 0.01, b"b": 0.001,
              b"bananabanana": 0.02}
    known = {piece: row for row, piece in enumerate(chance, 1)}
    chances = np.array([0.0, *chance.values()])[:, None]
    find = lid.Pieces(known)

    def total(word: bytes) -> float:
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * chance.get(word[start:end], 0) for start in range(end)))
        return sums[-1]

    raw = np.frombuffer(b" ".join(words), np.uint8)
    starts, ends, _ = lid.word_spans(raw, np.array([0, len(raw)]), lid.NOT_LETTERS)
    begin, lengths, which = lid.distinct_words(raw, starts, ends)
    logs = np.concatenate([lid.forward(find(letters), sizes, chances)[0] for _, letters, sizes in lid.some_words(raw, begin, lengths)])
    for word, row in zip(words, which, strict=True):
        assert logs[row, 0] == pytest.approx(np.log(total(b" " + word)))
    sizes = np.array([0, *map(len, chance)])
    found = sum(lid.expected_pieces(find(letters), sizes, np.full(len(sizes), 2.0), chances[:, 0])
                for _, letters, sizes in lid.some_words(raw, begin, lengths))
    assert (found * sizes).sum() == pytest.approx(2 * (lengths + 1).sum())  # the pieces cover every byte of both
    # One word by hand: " an" is " a" + "n", " " + "an" or " " + "a" + "n".
    (_, letters, size), = lid.some_words(np.frombuffer(b"an", np.uint8), np.array([0]), np.array([2]))
    whole = 0.1 * 0.3 + 0.25 * 0.15 + 0.25 * 0.2 * 0.3
    assert lid.expected_pieces(find(letters), size, np.ones(1), chances[:, 0])[known[b" a"]] == pytest.approx(0.1 * 0.3 / whole)


def test_whole_vocabulary_is_used():
    known = lid.known_pieces(lid.vocabulary_path())
    assert max(map(len, known)) > 12 and len(known) > 39_000


def test_rare_language_is_learned(spark):
    rows = [(i, t, lang) for i, t, lang in made_up_documents(900) if lang != "fr" or i < 30]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, _, shares = lid.fit_documents(docs, size=8)
    assert languages == ["de", "en", "fr"] and shares[2] < shares[0] - 3  # its true share, not that of the sample
    found = lid.predict(docs, lid.fit_documents(docs, size=8)).where("lang_pred = 'fr'").count()
    assert found >= 9


def test_random_letters_are_no_language(spark):
    draw = random.Random(2)  # made-up strings of random letters
    noise = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 9))) for _ in range(n)) for n in (2, 5, 60)]
    rows = made_up_documents() + [(1000 + i, t, None) for i, t in enumerate([*noise, "x", "The gardens were quieter"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    gone = {r[0] for r in rows} - {r.doc_id for r in lid.documents_in_a_language(docs).collect()}
    assert gone == {1000, 1001, 1002}


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string")
    known = {r.doc_id: r.lang for r in docs.collect()}
    rows = lid.predict(docs, lid.fit_documents(docs)).withColumn("out", lid.held_out(lid.F.col("doc_id"))).collect()
    out = [r for r in rows if r.out]
    assert len(rows) == len(known) and len(out) > 30
    assert sum(r.lang_pred == known[r.doc_id] for r in out) / len(out) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    model = lid.fit(spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string"))
    texts = {0: None, 1: "", 2: "123 !?", 3: "🙂 — …", 4: "the children " * 30_000, 5: "x" * 100_000, 6: "日本語", 7: "A"}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in lid.predict(docs, model).collect()}
    assert [i for i in got if got[i] == ("und", 0.0)] == [0, 1, 2, 3]
    assert got[4][0] == "en" and {got[i][0] for i in (5, 6, 7)} <= {"de", "en", "fr"}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = lid.fit_documents(empty)
    assert lid.predict(empty, model).collect() == []
    docs = spark.createDataFrame([(1, "the house", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in lid.predict(docs, model).collect()] == [(1, "und", 0.0)]


def test_clean_texts_stay_without_labels(spark):
    rows = [(1, "the house", None), (2, None, None), (3, "123 !?", None), (4, "", None), (5, "日本語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in lid.documents_in_a_language(docs).collect()) == [1, 5]
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 4 == 2)  # the only label is held out
    docs = spark.createDataFrame([(held, "the house", "en"), (held + 1, "a garden", None)], docs.schema)
    assert lid.documents_in_a_language(docs).count() == 2
