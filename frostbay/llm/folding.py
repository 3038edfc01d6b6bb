"""Normalize leetspeak and homoglyphs, so that `Id!0t` and `іdіоt` both become ` idiot `."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

# Placeholder for characters that resemble both `i` and `l`. Only a lexicon can disambiguate them.
AMBIGUOUS_STROKE = "\N{LATIN LETTER DENTAL CLICK}"
# Lower-case Cyrillic, Greek and other letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    AMBIGUOUS_STROKE: "ӏ",
}
# Leetspeak digits and symbols, mapped to the letters they replace inside a word.
SUBSTITUTIONS = {
    "0": "o",
    "1": AMBIGUOUS_STROKE,
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": AMBIGUOUS_STROKE,
}

# The combining marks that underline or strike through a letter.
_COMBINING_LINE_MARKS = range(0x332, 0x339)
_UNSEEN, _INVISIBLE, _SEPARATOR, _SYMBOL, _DIGIT, _LETTER = range(6)
_FOLDING_MAP = SUBSTITUTIONS | {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Character class and folded form of each code point, populated lazily.
_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)
_folded_code_cache = np.zeros(sys.maxunicode + 1, "<u4")


def fold(text: str) -> str:
    """Normalize text to lower-case words, with one space before, between and after them.

    Compatibility forms and homoglyphs map to the letters they resemble, or to `AMBIGUOUS_STROKE`.
    Invisible characters, underlines and strikethroughs are removed. Accents are kept because they
    distinguish words. Digits map to letters only in words that contain a letter, so numbers are
    preserved. A run of symbols maps to letters only between two letters or digits; elsewhere, or
    if it begins with `!!`, it is treated as punctuation.
    """
    normalized = unicodedata.normalize("NFKC", f" {text} ").lower()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)
    if not (is_visible := char_classes != _INVISIBLE).all():
        code_points = code_points[is_visible]
        char_classes = char_classes[is_visible]

    in_word = char_classes >= _DIGIT
    if len(symbol_indices := np.flatnonzero(char_classes == _SYMBOL)):
        in_word[symbol_indices] = _are_letter_substitutes(
            symbol_indices, code_points, in_word
        )
    folded = np.where(
        in_word, _folded_code_cache.take(code_points), np.uint32(ord(" "))
    )
    if (char_classes == _DIGIT).any():
        word_ids = np.cumsum(~in_word)
        in_number = (
            in_word & (np.bincount(word_ids, char_classes == _LETTER) == 0)[word_ids]
        )
        folded[in_number] = code_points[in_number]
    precedes_word_or_end = np.append(in_word[1:], True)
    return folded[in_word | precedes_word_or_end].tobytes().decode("utf-32-le")


def _are_letter_substitutes(
    symbol_indices: np.ndarray, code_points: np.ndarray, in_word: np.ndarray
) -> np.ndarray:
    """Return a mask of the symbols that replace letters, decided per run. Indices must be sorted."""
    is_boundary = symbol_indices[1:] - symbol_indices[:-1] > 1
    starts = symbol_indices[np.append(True, is_boundary)]
    ends = symbol_indices[np.append(is_boundary, True)]
    is_exclamation = (code_points[starts] == ord("!")) & (
        code_points[starts + 1] == ord("!")
    )
    return np.repeat(
        in_word[starts - 1] & in_word[ends + 1] & ~is_exclamation, ends - starts + 1
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    char_classes = _char_class_cache.take(code_points)
    if char_classes.all():
        return char_classes
    for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
        _folded_code_cache[code_point] = ord(
            _FOLDING_MAP.get(chr(code_point), chr(code_point))
        )
        _char_class_cache[code_point] = _classify_character(chr(code_point))
    return _char_class_cache.take(code_points)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in _COMBINING_LINE_MARKS:
        return _INVISIBLE
    if category[0] in "LM":
        return _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SYMBOL if character in SUBSTITUTIONS else _SEPARATOR
