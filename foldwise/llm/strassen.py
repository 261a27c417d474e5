"""Exact inner products of integer vectors by Strassen's recursion, for use inside tasks."""

from __future__ import annotations

import numpy as np

# With a side this short, the additions of a further level cost more than the product they save.
LEAF_SIDE = 32


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """``left @ right.T`` for int64 matrices, from seven half-size products instead of eight.

    Odd sides are padded with zeros. The sums in between may wrap around, which does no harm: the
    identities hold modulo 2^64, so every product that fits into 64 bits comes out exactly.
    """
    if min(*left.shape, len(right)) <= leaf_side:
        return np.einsum("ik,jk->ij", left, right)
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    factors = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (inner_products(*pair, leaf_side) for pair in factors)
    padded = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return padded[: len(left), : len(right)]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    """The upper left, upper right, lower left and lower right part, all of one shape."""
    if any(side % 2 for side in matrix.shape):
        matrix = np.pad(matrix, [(0, side % 2) for side in matrix.shape])
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
