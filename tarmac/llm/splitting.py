"""Splitting texts by the Unicode patterns of tokenizers."""

from __future__ import annotations

import re

import regex

# The characters below U+0250 that are letters, numbers and white space.
LATIN = {
    r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ",
    r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe",
    r"\s": "\t-\r \x85\xa0",
}

# The tokenizer libraries follow version 16 of Unicode.  Letters and numbers added after it are neither to them.
LATER_LETTERS = (
    "\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    "\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    "\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    "\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    "\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    "\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    "\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    "\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
LATER_NUMBERS = (
    "\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6")


class Splitter:
    """All matches of a pattern made of letters, numbers and white space.

    The standard library's matcher is twice as fast but has no Unicode classes.
    It gets the classes spelled out and takes the texts that have only
    characters below U+0250.  Texts with characters that the tokenizer libraries
    don't know yet get classes without them.
    """

    def __init__(self, pattern: str):
        self.any_text = regex.compile(pattern).findall
        known = pattern.replace(r"\p{L}", rf"[\p{{L}}--[{LATER_LETTERS}]]").replace(r"\p{N}", rf"[\p{{N}}--[{LATER_NUMBERS}]]")
        self.later_text = regex.compile(known, regex.V1).findall
        self.later = re.compile(f"[{LATER_LETTERS}{LATER_NUMBERS}]").search
        latin = pattern.replace(r"\S", r"[^\s]")
        for name, characters in LATIN.items():
            latin = re.sub(rf"(\[[^]]*){re.escape(name)}", lambda m, c=characters: m[1] + c, latin)
            latin = latin.replace(name, f"[{characters}]")
        self.latin_text = re.compile(latin).findall
        self.beyond = re.compile("[^\0-ɏ]").search

    def __call__(self, text: str) -> list[str]:
        if not self.beyond(text):
            return self.latin_text(text)
        return self.later_text(text) if self.later(text) else self.any_text(text)
