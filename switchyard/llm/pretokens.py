"""Fast, exact helpers for tokenising whole texts inside Spark tasks.

A byte-pair tokenizer first splits a text into words ("pre-tokens") and then
merges within each word, so a word always gives the same ids.  The classes
here remember what a word gave.  They only split texts made of characters on
which Python's and the tokenizer's letter classes agree; every other text
goes to the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

# Latin letters of U+00C0 to U+017F; U+0130 lower-cases to two characters.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
COMMON_TEXT = re.compile(f"[\\x09-\\x0d\\x20-\\x7e¡«»¿‐-‧{LETTERS}]*")
SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"

# A match of the usual split patterns never holds white space after another
# character, so a text may be cut in front of such white space.
CUT = re.compile(r"(?<=\S)(?=[ \n\r\t])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_common(text: str) -> bool:
    """Whether the split patterns of this module equal the tokenizer's on ``text``."""
    return "<|" not in text and COMMON_TEXT.fullmatch(text) is not None


def cut_long(text: str, size: int = 1 << 16) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters that tokenise independently."""
    start = 0
    while len(text) - start > size:
        found = CUT.search(text, start + size)
        if found is None:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def byte_alphabet() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: visible
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordMemory(dict):
    """Word -> what ``compute(word)`` gave, for at most ``limit`` words.

    ``fixed`` entries are always kept; the others are forgotten together when
    the limit is reached.
    """

    def __init__(self, compute: Callable[[str], object], fixed: dict | None = None,
                 limit: int = 1_000_000):
        super().__init__(fixed or {})
        self.compute, self.fixed, self.limit = compute, fixed or {}, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit + len(self.fixed):
            self.clear()
            self.update(self.fixed)
        value = self[word] = self.compute(word)
        return value
