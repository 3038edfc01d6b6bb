"""A weighted lexicon and a single-pass Aho-Corasick matcher for its entries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick

from frostbay.llm.folding import AMBIGUOUS_STROKE, fold

STEM_WILDCARD = "*"
# Added to every word count so that a single match cannot dominate a short text's score.
PADDING_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Word and phrase `weights`, plus `exceptions`: allowlisted phrases that suppress matches.

    An entry or exception ending in `*` is a stem and matches any word with that prefix. A text's
    log-odds are the `bias` plus the total weight of its matches per hundred words.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


class Match(NamedTuple):
    """The index of a matched entry and its `[start, end)` span in the folded text."""

    entry: int
    start: int
    end: int


class Matcher:
    """Finds entries in folded text, in time independent of the number of entries."""

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        self._entries = _build_automaton(entries)
        self._exceptions = _build_automaton(exceptions)

    def matches(self, folded: str) -> list[Match]:
        """Return all matches, including overlapping ones, that are not inside an exception."""
        candidates = _find_matches(self._entries, folded)
        exceptions = _find_matches(self._exceptions, folded) if candidates else []
        valid_matches, exception_start = [], math.inf
        for match in reversed(candidates):
            while exceptions and exceptions[-1].end >= match.end:
                exception_start = min(exception_start, exceptions.pop().start)
            if match.start < exception_start:
                valid_matches.append(match)
        return valid_matches[::-1]


def per_hundred_words(folded: str) -> float:
    """Return the smoothed rate per hundred words of a single match in a folded text."""
    return 100 / (folded.count(" ") - 1 + PADDING_WORDS)


def _build_automaton(entries: Iterable[str]) -> ahocorasick.Automaton:
    """Build an automaton of folded entries, padded with spaces to match at word boundaries.

    Entries with no words are skipped. Keys are skeletons, so an ambiguous stroke does not need a
    separate key for each letter it could represent.
    """
    automaton = ahocorasick.Automaton()
    for entry_index, entry in enumerate(entries):
        if phrase := fold(entry).strip():
            suffix = "" if entry.endswith(STEM_WILDCARD) else " "
            key = _to_skeleton(f" {phrase}{suffix}")
            _, spellings = automaton.get(key, (None, {}))
            automaton.add_word(key, (len(suffix), spellings | {phrase: entry_index}))
    automaton.make_automaton()
    return automaton


def _find_matches(automaton: ahocorasick.Automaton, folded: str) -> list[Match]:
    """Return the matches sorted by end offset."""
    candidates = automaton.iter(_to_skeleton(folded)) if len(automaton) else ()
    verified = sorted(
        (last_pos + 1 - suffix_length, len(phrase), entry_index)
        for last_pos, (suffix_length, spellings) in candidates
        for phrase, entry_index in spellings.items()
        if _verify_match(folded, last_pos + 1 - suffix_length, phrase)
    )
    return [
        Match(entry_index, end - length, end) for end, length, entry_index in verified
    ]


def _to_skeleton(folded: str) -> str:
    return folded.replace("l", "i").replace(AMBIGUOUS_STROKE, "i")


def _verify_match(folded: str, end: int, phrase: str) -> bool:
    """Verify a skeleton match ending at `end`, so that a literal `i` never matches an `l`."""
    text = folded[end - len(phrase) : end]
    return text == phrase or all(
        a == b or AMBIGUOUS_STROKE in (a, b) for a, b in zip(text, phrase)
    )
