"""Preference pairs with hand-worked results on made-up conversations."""

from __future__ import annotations

from tarmac.llm.preferences import format_pairs

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"


def conversation(pair_id, side, *turns):
    return [(pair_id, side, i, role, text, "clash") for i, (role, text) in enumerate(turns)]


def written(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_prompt_and_masked_completions(spark):
    start = [("system", "Be kind."), ("user", "Hi?")]
    rows = conversation(1, "chosen", *start, ("assistant", "Hello."), ("user", "Bye."), ("assistant", "Bye!"))
    rows += conversation(1, "rejected", *start, ("assistant", "What."))
    got, = format_pairs(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert (got.pair_id, got.shared_turns, got.usable) == (1, 2, True)
    assert got.prompt == written("system", "Be kind.") + written("user", "Hi?")
    assert [tuple(s) for s in got.chosen] == [
        ("<|im_start|>assistant\n", False), ("Hello.<|im_end|>\n", True), ("<|im_start|>user\n", False),
        ("Bye.<|im_end|>\n", False), ("<|im_start|>assistant\n", False), ("Bye!<|im_end|>\n", True)]
    assert [tuple(s) for s in got.rejected] == [("<|im_start|>assistant\n", False), ("What.<|im_end|>\n", True)]


def test_odd_pairs(spark):
    turns = [("user", "a"), ("assistant", None)]
    rows = conversation(1, "chosen", *turns) + conversation(1, "rejected", *turns)  # equal
    rows += conversation(2, "chosen", *turns)  # one side only
    rows += conversation(3, "chosen", *turns) + conversation(3, "rejected", *turns, ("assistant", "more"))  # a longer one
    rows += conversation(4, "chosen", ("user", "x" * 200_000), ("assistant", "1"))
    rows += conversation(4, "rejected", ("user", "x" * 200_000), ("assistant", "2"))
    rows += conversation(None, "chosen", *turns) + conversation(5, "other", *turns)
    got = {r.pair_id: r for r in format_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.shared_turns, len(r.chosen), len(r.rejected), r.usable) for i, r in got.items()} == {
        1: (2, 0, 0, False), 2: (0, 4, 0, False), 3: (2, 0, 2, False), 4: (1, 2, 2, True)}
    assert got[3].prompt == written("user", "a") + written("assistant", "")


def test_empty_table(spark):
    assert format_pairs(spark.createDataFrame([], SCHEMA)).collect() == []
