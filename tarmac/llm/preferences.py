"""Preference pairs: what two conversations share once, and what differs as masked completions.

A preferred and a rejected conversation mostly begin alike.  Their longest
common run of first turns is rendered once, as the prompt.  The turns after it
become the two completions, cut into segments that say whether a model is
trained on them: what the assistant says is, headers and other turns are not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = "chosen", "rejected"


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``opening``, its role, ``heading_end``, its text, ``closing``."""

    opening: str = "<|im_start|>"
    heading_end: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def heading(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), F.coalesce(turn["role"], F.lit("")), F.lit(self.heading_end))

    def body(self, turn: Column) -> Column:
        return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        """All turns as one text."""
        return F.array_join(F.transform(turns, lambda t: F.concat(self.heading(t), self.body(t))), "")

    def segments(self, turns: Column) -> Column:
        """The turns as (text, trained) segments, which make up their rendered text."""
        segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.flatten(F.transform(turns, lambda t: F.array(
            segment(self.heading(t), F.lit(False)),
            segment(self.body(t), F.coalesce(t["role"] == self.trained_role, F.lit(False))))))


def format_pairs(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each pair of conversations in ``turns``.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn`` (its
    order), ``role`` and ``text``.  Returns ``pair_id``, ``shared_turns``, ``prompt``,
    ``chosen`` and ``rejected`` (arrays of ``text`` and ``trained``), and ``usable``:
    both completions hold something to train on.

    Turns are the same if role and text are; their numbers only order them, and
    a turn without a number comes first.  Turns of equal number go by role and
    text.  Rows that repeat count once.  Null roles and texts are written as
    empty.  A pair of which one side is missing has no shared turns and is not
    usable, nor is a pair of equal conversations.  Rows without a ``pair_id`` or
    of another side are left out.  An empty table gives an empty result; other
    columns are ignored.  A pair of conversations has to fit into one row.
    """
    turn = F.struct("turn", "role", "text")
    of = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))
    pairs = (
        turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(CHOSEN, REJECTED))
        .groupBy("pair_id").agg(of(CHOSEN).alias("a"), of(REJECTED).alias("b"))
    )
    shorter = F.least(F.size("a"), F.size("b"))
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(F.slice(same, F.lit(1), shorter), False)
    pairs = pairs.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = lambda side: template.segments(F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1))))
    trains = lambda side: F.exists(side, lambda s: s["trained"])
    return (
        pairs.select("pair_id", "shared_turns", template.render(F.slice("a", F.lit(1), F.col("shared_turns"))).alias("prompt"),
                     rest("a").alias(CHOSEN), rest("b").alias(REJECTED))
        .withColumn("usable", trains(CHOSEN) & trains(REJECTED))
    )
