"""Suffix sampling that lets a sparse suffix array find every long repeat.

Each window of `length` bytes selects the position whose next `depth` bytes have the lowest hash:
its minimizer (Roberts et al., 2004). Selection depends only on the window's content, so identical
windows select the same position. Adjacent windows usually share a minimizer, so few are sampled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from frostbay.llm.shingles import combine_hashes

# An anchor's context, from `start` to `end`, is the union of the windows that selected it.
ANCHORS_SCHEMA = "anchors array<struct<start: int, position: int, end: int>>"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_POSITION_BITS = np.uint64(24)
MAX_SEGMENT_BYTES = 1 << 23


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for finding repeats of `length` bytes by comparing suffixes on `depth` bytes."""

    length: int = 200
    depth: int = 40

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.length <= MAX_SEGMENT_BYTES:
            raise ValueError(
                "the depth must be at least 8 bytes and at most the repeats' length"
            )

    def mark(self, segments: pa.Array) -> pa.Array:
        """Compute `anchors` and `echoes` for segments of at least `length` bytes.

        `echoes` holds spans that repeat with a short period. Such a span would produce an anchor
        in every period, so it is reported directly and only its beginning gets anchors.
        """
        anchors, periodic_spans = zip(*map(self._mark, segments.to_pylist()))
        columns = [
            _lists(anchors, "start", "position", "end"),
            _lists(periodic_spans, "start", "end"),
        ]
        return pa.StructArray.from_arrays(columns, ["anchors", "echoes"])

    def _mark(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        minimizers = self._elect(data)
        starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        ends = np.append(starts[1:], len(minimizers)) + self.length - 1
        hashes, positions = np.divmod(minimizers[starts], 1 << _POSITION_BITS)
        anchors = np.stack([starts, positions.astype(int), ends], axis=1)

        candidates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        periods = (positions[candidates] - positions[candidates - 1]).tolist()
        periodic_indices, periodic_spans = [], []
        for idx, period, (start, _, end) in zip(
            candidates, periods, anchors[candidates].tolist()
        ):
            if (
                start >= period
                and data[start - period : end - period] == data[start:end]
            ):
                periodic_indices.append(idx)
                if (
                    periodic_spans
                    and periodic_spans[-1][0] <= start - period <= periodic_spans[-1][1]
                ):
                    periodic_spans[-1][1] = end
                else:
                    periodic_spans.append([start - period, end])
        return np.delete(anchors, periodic_indices, axis=0), np.reshape(
            periodic_spans, (-1, 2)
        )

    def _elect(self, data: bytes) -> np.ndarray:
        """Return each window's minimizer: its lowest hash, with the position in the low bits."""
        n_positions = len(data) - self.depth + 1
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        hashes = np.ones(n_positions, np.uint64)
        for offset in range(0, self.depth - 7, 8):
            hashes = combine_hashes(hashes, words[offset : offset + n_positions])
        minima = hashes << _POSITION_BITS | np.arange(n_positions, dtype=np.uint64)
        width = 1
        target_width = self.length - self.depth + 1
        while step := min(width, target_width - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima


def _lists(matrices: tuple[np.ndarray, ...], *names: str) -> pa.Array:
    """Convert each matrix to an Arrow list of structs, with one field per matrix column."""
    structs = pa.StructArray.from_arrays(
        list(np.concatenate(matrices).astype(np.int32).T), names
    )
    offsets = np.cumsum([0, *map(len, matrices)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, structs)
