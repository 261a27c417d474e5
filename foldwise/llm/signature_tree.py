"""Signature trees over token bitmaps, with task-local dual-tree traversal."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

SETS_PER_LEAF = 32


@dataclass(frozen=True)
class Node:
    """A group of sets, summarised by the bitwise OR of their bitmaps and their size range."""

    rows: np.ndarray
    union: np.ndarray
    min_size: int
    max_size: int
    children: tuple[Node, ...]


class SignatureTree:
    """A binary tree that groups sets of similar size and content under the same nodes.

    Row i of ``bitmaps`` has one bit for each token of set i that could also occur in a matching
    set. ``sizes[i]`` is the total number of tokens in set i.
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self.bitmaps = bitmaps
        self.sizes = sizes
        self.threshold = threshold
        self.root = self._grow(np.arange(len(sizes)))

    def _grow(self, rows: np.ndarray) -> Node:
        bitmaps = self.bitmaps[rows]
        sizes = self.sizes[rows]
        size_range = int(sizes.min()), int(sizes.max())
        if len(rows) <= SETS_PER_LEAF:
            return Node(rows, np.bitwise_or.reduce(bitmaps), *size_range, ())
        split_by_size = size_range[0] < self.threshold * size_range[1]
        order = np.argsort(
            sizes if split_by_size else _popcount(bitmaps ^ bitmaps[0]), kind="stable"
        )
        left, right = map(self._grow, np.array_split(rows[order], 2))
        return Node(rows, left.union | right.union, *size_range, (left, right))

    def leaf_pairs(self, other: SignatureTree) -> list[tuple[Node, Node]]:
        """Return candidate leaf pairs, pruning node pairs whose maximum overlap is too small."""
        pairs, stack = [], [(self.root, other.root)]
        while stack:
            left, right = stack.pop()
            max_overlap = min(
                int(_popcount(left.union & right.union)), left.max_size, right.max_size
            )
            if not is_similar(
                max_overlap, left.min_size + right.min_size, self.threshold
            ):
                continue
            if left.children and len(left.rows) >= len(right.rows):
                stack += [(child, right) for child in left.children]
            elif right.children:
                stack += [(left, child) for child in right.children]
            else:
                pairs.append((left, right))
        return pairs

    def links(self, other: SignatureTree) -> np.ndarray:
        """Return a boolean matrix of the set pairs across both trees that meet the threshold."""
        adjacency = np.zeros((len(self.sizes), len(other.sizes)), bool)
        for left, right in self.leaf_pairs(other):
            shared_cols = np.flatnonzero(left.union & right.union)
            left_bits = self.bitmaps[left.rows][:, shared_cols]
            right_bits = other.bitmaps[right.rows][:, shared_cols]
            size_sum = self.sizes[left.rows, None] + other.sizes[right.rows]
            is_match = is_similar(
                _popcount(left_bits[:, None] & right_bits), size_sum, self.threshold
            )
            adjacency[left.rows[:, None], right.rows] = is_match
        return adjacency


def is_similar(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity meets ``threshold``. Accepts integers, arrays and columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)
