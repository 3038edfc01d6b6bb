"""SentencePiece normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from frostbay.llm.ragged import concat_ranges

SPACE = ord(" ")
# The meta symbol that SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁".encode()


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class CharacterMap:
    """A precompiled SentencePiece character map.

    The binary layout is the trie size, a double-array trie, then null-terminated replacements.
    """

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def __bool__(self) -> bool:
        return len(self._label) > 0

    def longest_prefixes(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorised longest-prefix match from all `starts`, one byte per iteration.

        Returns the match length at each start (0 if no key matches), and the offset and length
        of its replacement.
        """
        match_lengths = np.zeros_like(starts)
        offsets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        padded = np.append(source, np.uint8(0))
        while len(active):
            byte = padded[starts[active] + depth]
            nodes, depth = nodes ^ byte, depth + 1
            has_transition = (self._label[nodes] == byte) & (byte != 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_key[nodes]
            nodes = nodes ^ self._children[nodes]
            match_lengths[active[is_match]], offsets[active[is_match]] = (
                depth,
                self._value[nodes[is_match]],
            )
        ends = self._terminators[np.searchsorted(self._terminators, offsets)]
        return match_lengths, offsets, ends - offsets


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation rules. User-defined pieces (`symbols`) are never rewritten."""

    character_map: CharacterMap
    symbols: Sequence[bytes]
    adds_leading_space: bool
    squeezes_spaces: bool

    @property
    def is_context_free(self) -> bool:
        """Whether every character is left unchanged, regardless of the adjacent characters."""
        return not self.character_map and not self.squeezes_spaces

    def normalize(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and their source offsets, including a final end offset.

        Spaces and space markers encode to the same pieces, so both are output as a plain space.
        """
        data, starts, sizes = self._rewrite(source)
        source_offsets = np.append(np.repeat(starts, sizes), np.int32(len(source)))
        if self.squeezes_spaces:
            is_space = (sizes == 1) & (
                np.append(data, 0)[np.cumsum(sizes) - sizes] == SPACE
            )
            starts = starts[~is_space]
            data, source_offsets = _collapse_spaces(data, source_offsets)
        data, source_offsets = _replace_space_markers(data, source_offsets)
        if self.adds_leading_space and len(starts):
            data = np.append(np.uint8(SPACE), data)
            source_offsets = np.append(starts[0], source_offsets)
        end = len(data.tobytes().rstrip(b" ")) if self.squeezes_spaces else len(data)
        return data[:end], source_offsets[: end + 1]

    def _rewrite(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the character map using longest-prefix matching.

        Returns the output bytes, and the source offset and output size of each consumed segment.
        """
        starts = np.flatnonzero(is_character_start(source)).astype(np.int32)
        input_sizes = np.diff(starts, append=len(source))
        if not self.character_map:
            return source, starts, input_sizes
        match_lengths, offsets, sizes = self.character_map.longest_prefixes(
            source, starts
        )
        symbol_lengths = self._symbol_lengths(source)[starts]
        is_mapped = (match_lengths > 0) & (symbol_lengths == 0)
        input_sizes = np.where(
            is_mapped, match_lengths, np.maximum(input_sizes, symbol_lengths)
        )
        offsets = np.where(is_mapped, offsets + np.int64(len(source)), starts)
        sizes = np.where(is_mapped, sizes, input_sizes)
        selected = _select_non_overlapping(starts, starts + input_sizes)
        buffer = np.concatenate([source, self.character_map.replacements])
        return (
            buffer[concat_ranges(offsets[selected], sizes[selected])],
            starts[selected],
            sizes[selected],
        )

    def _symbol_lengths(self, source: np.ndarray) -> np.ndarray:
        """Return the length of the longest user-defined symbol starting at each byte."""
        lengths = np.zeros(len(source), np.int32)
        text = source.tobytes()
        for symbol in sorted(
            (candidate for candidate in self.symbols if candidate in text), key=len
        ):
            matches = re.finditer(b"(?=%b)" % re.escape(symbol), text)
            lengths[[match.start() for match in matches]] = len(symbol)
        return lengths


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping matches, selected greedily from left to right."""
    selected = np.ones(len(starts), bool)
    for i in np.flatnonzero(ends[:-1] > starts[1:]):
        if selected[i]:
            selected[i + 1 : np.searchsorted(starts, np.int32(ends[i]))] = False
    return selected


def _collapse_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces. In other runs of spaces, keep those from the first source segment."""
    is_space = data == SPACE
    is_run_start = is_space & np.diff(is_space, prepend=False)
    run_start = np.maximum.accumulate(np.where(is_run_start, np.arange(len(data)), 0))
    drop_indices = np.flatnonzero(
        is_space
        & ((run_start == 0) | (source_offsets[run_start] != source_offsets[:-1]))
    )
    return np.delete(data, drop_indices), np.delete(source_offsets, drop_indices)


def _replace_space_markers(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text = data.tobytes()
    if SPACE_MARKER not in text:
        return data, source_offsets
    drop_indices = [
        i
        for match in re.finditer(SPACE_MARKER, text)
        for i in range(match.start() + 1, match.end())
    ]
    return np.frombuffer(text.replace(SPACE_MARKER, b" "), np.uint8), np.delete(
        source_offsets, drop_indices
    )
