"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, whose coordinates are below `2 ** bits`.

    Consecutive indices map to adjacent cells, so an index range preserves locality in every
    dimension.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
