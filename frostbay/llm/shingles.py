"""Sets of word shingles as 64-bit hashes, and exact threshold checks on their overlap."""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import transform, xxhash64

from frostbay.llm.ragged import RaggedArray, concat_ranges

SHINGLE_WORDS = 5

Counts = TypeVar("Counts", Column, np.ndarray)

# 2 ** 64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix an additional 64-bit value into each hash."""
    mixed = (hashes ^ values) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_words(words: Column) -> Column:
    """Hash each word to produce the input for `build_shingle_sets`."""
    return transform(words, lambda word: xxhash64(word))


def build_shingle_sets(
    hashed_words: pa.Array, width: int, padded_width: int | None = None
) -> RaggedArray:
    """Return each row's distinct shingle hashes in ascending order.

    A non-empty row with fewer than `width` words yields one shingle. With a larger `padded_width`,
    each shingle is zero-padded, so it hashes the same as a row of only its words at that width.
    """
    padded_width = padded_width or width
    words = RaggedArray.of_lists(hashed_words)
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    ends = np.minimum(ends, starts + width)
    values = np.append(words.values, np.zeros(padded_width, np.int64)).view(np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(padded_width):
        hashes = combine_hashes(
            hashes, values[starts + offset] * (starts + offset < ends)
        )
    shingles = RaggedArray.of_lengths(hashes.view(np.int64), counts)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.diff(shingles.values, prepend=0) != 0
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction, so floating-point error cannot reject ties."""
    if not 0 < threshold <= 1:
        raise ValueError("a threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def meets_threshold(count: Counts, total: Counts, threshold: float) -> Counts:
    """Check whether `count / total` is at least `threshold`, using 64-bit integer arithmetic."""
    ratio = threshold_to_fraction(threshold)
    return count * ratio.denominator >= total * ratio.numerator
