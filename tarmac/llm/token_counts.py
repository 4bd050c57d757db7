"""Token counts of texts without tokenizing them to ids.

Every merge of byte-pair encoding joins two symbols to one, so a word of n
bytes has n tokens less its number of merges.  A heap holds the adjacent pairs
by rank and place, a linked list the symbols that are left; the lowest pair is
popped and merged until no known pair remains.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import is_normalized, normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import pieces
from tarmac.llm.splitting import Splitter
from tarmac.sources import read_table

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
# Words whose counts a worker remembers; at more it starts afresh.
REMEMBERED = 500_000

# Combining marks that the library's normaliser doesn't know: it leaves them where they are and joins nothing across.
LATER_MARKS = (
    "\u07FD\u0898-\u089F\u08CA-\u08D3\u09FE\u0C3C\u0D3B-\u0D3C\u0EBA\u1715\u1ABF-\u1ACE\u1DF6-\u1DFA\uA82C"
    "\U00010D24-\U00010D27\U00010EAB-\U00010EAC\U00010EFD-\U00010EFF\U00010F46-\U00010F50\U00010F82-\U00010F85"
    "\U00011070\U0001133B\U0001145E\U00011839-\U0001183A\U0001193D-\U0001193E\U00011943\U000119E0\U00011A34\U00011A47"
    "\U00011A99\U00011D42\U00011D44-\U00011D45\U00011D97\U00011F41-\U00011F42\U00016FF0-\U00016FF1\U0001E08F"
    "\U0001E130-\U0001E136\U0001E2AE\U0001E2EC-\U0001E2EF\U0001E4EC-\U0001E4EF")
# Capitals added to Unicode lately, which str.lower may not know yet, and their small letters.
LATER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
                  0xA7DC: 0x019B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
by_later_mark, later_mark = re.compile(f"([{LATER_MARKS}])").split, re.compile(f"[{LATER_MARKS}]").search
later_capital = re.compile(f"[{''.join(map(chr, LATER_CAPITALS))}]").search


def composed(text: str) -> str:
    """``text`` in normal form C, as the library has it."""
    if is_normalized("NFC", text) and not later_mark(text):
        return text
    return "".join(normalize("NFC", part) for part in by_later_mark(text))


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordCounts(dict):
    """Word -> its number of tokens, worked out when first asked for."""

    def __init__(self, tokenizer_file: bytes):
        super().__init__()
        spec = json.loads(tokenizer_file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        # Symbols as numbers: (left, right) -> (rank, merged symbol).
        self.number = dict(model["vocab"])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        number = self.number
        self.pairs = {(number[a], number[b]): (rank, number[a + b]) for rank, (a, b) in enumerate(pairs)}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = Splitter(split)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        data = word.encode()
        letters = self.letters
        symbols = [self.number[letters[b]] for b in data[:-1]]
        symbols.append(self.number[letters[data[-1]] + self.suffix])
        count = self[word] = len(symbols) - self.merges(symbols)
        return count

    def merges(self, symbols: list[int]) -> int:
        """How many merges byte-pair encoding makes in ``symbols``, which it uses up."""
        pairs, n = self.pairs, len(symbols)
        heap = []
        for at in range(n - 1):
            found = pairs.get((symbols[at], symbols[at + 1]))
            if found:
                heap.append((found[0], at, found[1], at + 1))
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        done = 0
        while heap:
            rank, at, merged, right = heappop(heap)
            # A pair is stale if one of its symbols has changed since it was pushed.
            if symbols[at] < 0 or after[at] != right or pairs.get((symbols[at], symbols[right])) != (rank, merged):
                continue
            symbols[at], symbols[right] = merged, -1
            end = after[at] = after[right]
            done += 1
            if end < n:
                before[end] = at
                if found := pairs.get((merged, symbols[end])):
                    heappush(heap, (found[0], at, found[1], end))
            left = before[at]
            if left >= 0 and (found := pairs.get((symbols[left], merged))):
                heappush(heap, (found[0], left, found[1], at))
        return done

    def tokens(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        if not text:
            return 0
        parts = self.special.split(text) if "<|" in text else [text]
        total = len(parts) - 1
        for part in parts:
            if not part.isascii():
                part = composed(part).replace("Σ", "σ")  # letters change by themselves, also at a word's end
                part = part.translate(LATER_CAPITALS) if later_capital(part) else part
            total += sum(map(self.__getitem__, self.words(part.lower())))
        return total


@lru_cache(maxsize=1)
def counter(tokenizer_file: bytes) -> WordCounts:
    """The counts of a tokenizer file; a Python worker keeps them from task to task."""
    return WordCounts(tokenizer_file)


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per row.  Null and empty texts have 0.
    An empty table gives an empty result; other columns are ignored.  The
    tokenizer file is read where the job is defined.
    """
    with open(path or vocabulary_path(), "rb") as file:
        tokenizer_file = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(tokenizer_file)
        for batch in pieces(batches):
            tokens = [counts.tokens(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = texts.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(read_table(spark, folder, "documents"))
