"""Accent folding of Latin letters to plain ASCII.

The single-letter table is derived by rule from the Unicode decomposition of
every Latin letter in U+00C0..U+024F and U+1E00..U+1EFF: a letter whose
canonical decomposition is one ASCII letter followed only by combining marks
folds to that ASCII letter.  A letter written as a base and combining marks
loses the marks.  Letters without such a decomposition that have a
conventional ASCII spelling are listed explicitly below.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with no canonical decomposition and their conventional
# one-letter ASCII spellings.
SINGLE_LETTER_EXTRAS = {
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d", "Ł": "L", "ł": "l",
    "Ħ": "H", "ħ": "h", "ſ": "s", "Ŧ": "T", "ŧ": "t", "ı": "i", "Ŀ": "L", "ŀ": "l", "ƒ": "f",
}

# Latin letters spelled with two ASCII letters.
EXPANSIONS = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe",
    "Þ": "TH", "þ": "th", "Ĳ": "IJ", "ĳ": "ij",
}

_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _decomposes_to_ascii(ch: str) -> str | None:
    decomposed = unicodedata.normalize("NFD", ch)
    base, marks = decomposed[0], decomposed[1:]
    base = SINGLE_LETTER_EXTRAS.get(base, base)
    if len(decomposed) > 1 and base.isascii() and base.isalpha():
        if all(unicodedata.category(m) == "Mn" for m in marks):
            return base
    return None


def _build_single_letter_table() -> dict[str, str]:
    table: dict[str, str] = {}
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            plain = _decomposes_to_ascii(ch)
            if plain is not None:
                table[ch] = plain
    table.update(SINGLE_LETTER_EXTRAS)
    return table


# Two-letter spellings with an accent, such as AE with acute.
ACCENTED_EXPANSIONS = {
    chr(cp): EXPANSIONS[unicodedata.normalize("NFD", chr(cp))[0]]
    for lo, hi in _LATIN_RANGES for cp in range(lo, hi + 1)
    if len(unicodedata.normalize("NFD", chr(cp))) > 1 and unicodedata.normalize("NFD", chr(cp))[0] in EXPANSIONS
}
SINGLE_LETTERS = _build_single_letter_table()
FOLD_FROM = "".join(SINGLE_LETTERS)
FOLD_TO = "".join(SINGLE_LETTERS.values())


def fold_accents(col: Column) -> Column:
    """Latin letters with diacritics become plain ASCII letters; case is kept."""
    out = col
    for src, dst in {**ACCENTED_EXPANSIONS, **EXPANSIONS}.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.regexp_replace(F.translate(out, FOLD_FROM, FOLD_TO), r"([A-Za-z])[\u0300-\u036F]+", "$1")


def fold_key(col: Column) -> Column:
    """Comparison key that ignores case and accents."""
    return F.lower(fold_accents(col))
