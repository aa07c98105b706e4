"""Text normalisation for lexicon matching: homoglyphs, styled letters, leetspeak and invisible characters.

Accented letters are preserved, because in many languages they distinguish an insult from a harmless word.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np

from ledgerspark.llm.text import to_code_points, collapse_spaces, drop_code_points

# Each pair maps the characters of its first string to the Latin letters of its second, by position.
CYRILLIC_HOMOGLYPHS = (
    "авекмнорстухѕіј",
    "abekmhopctyxsij",
)
GREEK_HOMOGLYPHS = (
    "αβεικνορτυχ",
    "abeikvoptux",
)
LEET_DIGITS = (
    "0134578",
    "oieastb",
)
LEET_SYMBOLS = (
    "!$@",
    "isa",
)
INVISIBLE_CATEGORIES = ("Mn", "Cf")
DELETED = 0
SPACE = ord(" ")


@cache
def folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalised lowercase letter or digit, a space, or `DELETED`."""
    homoglyphs = {**dict(zip(*CYRILLIC_HOMOGLYPHS)), **dict(zip(*GREEK_HOMOGLYPHS))}
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code, character in enumerate(map(chr, range(len(table)))):
        if character.isalnum():
            normalized = unicodedata.normalize("NFKC", character).lower()[0]
            table[code] = ord(homoglyphs.get(normalized, normalized))
        elif unicodedata.category(character) in INVISIBLE_CATEGORIES:
            table[code] = DELETED
    table[_codes(LEET_SYMBOLS[0])] = _codes(LEET_SYMBOLS[0])
    return table


def normalize_texts(texts: list[str], table: np.ndarray) -> list[str]:
    """Normalise each text to words separated and padded by single spaces: "St0p!t, 100" becomes " stopit 100 "."""
    codes, offsets = to_code_points(
        [unicodedata.normalize("NFC", text) for text in texts]
    )
    codes = table.take(codes)
    codes, offsets = drop_code_points(codes, offsets, codes == DELETED)
    _decode_leetspeak(codes)
    codes, offsets = collapse_spaces(codes, offsets)
    joined = codes.tobytes().decode("utf-32-le")
    return [joined[start:stop] for start, stop in pairwise(offsets.tolist())]


def _decode_leetspeak(codes: np.ndarray) -> None:
    """Decode leetspeak in place: digit runs adjacent to a letter, symbols inside a word, and a leading `$`."""
    replacements = np.arange(128, dtype=np.uint32)
    replacements[_codes(LEET_DIGITS[0] + LEET_SYMBOLS[0])] = _codes(
        LEET_DIGITS[1] + LEET_SYMBOLS[1]
    )
    non_letters = np.flatnonzero((codes > SPACE) & (codes < ord("a")))
    is_symbol = np.isin(codes[non_letters], _codes(LEET_SYMBOLS[0]))
    symbols = non_letters[is_symbol]
    digits = non_letters[~is_symbol]

    after_word, before_word = _is_adjacent_to_word(codes, symbols)
    is_letter = before_word & (after_word | (codes[symbols] == ord("$")))
    codes[symbols] = np.where(is_letter, replacements[codes[symbols]], SPACE)
    digits = digits[np.logical_or(*_is_adjacent_to_word(codes, digits))]
    codes[digits] = replacements[codes[digits]]


def _is_adjacent_to_word(
    codes: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over `indices`: whether a non-space precedes, and follows, each index's consecutive run."""
    is_run_start = np.diff(indices, prepend=-1) != 1
    is_run_end = np.diff(indices, append=-1) != 1
    run_ids = np.cumsum(is_run_start) - 1
    return (codes[indices[is_run_start] - 1] != SPACE)[run_ids], (
        codes[indices[is_run_end] + 1] != SPACE
    )[run_ids]


def _codes(characters: str) -> list[int]:
    return [ord(character) for character in characters]
