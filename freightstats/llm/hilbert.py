"""Positions of points on a Hilbert curve, which runs through space without jumps."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of ``cells`` (one column per dimension, values below ``2 ** bits``).

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all rows at
    once. Neighbours on the curve are neighbours in space. ``bits`` times the
    number of dimensions is at most 63.
    """
    x = cells.T.astype(np.int64).copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for k in range(len(x)):
            here = (x[k] & level) != 0
            swap = np.where(here, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(here, low, swap)
            x[k] ^= swap
        level >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            out = out << 1 | row >> bit & 1
    return out
