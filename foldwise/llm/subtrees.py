"""Serialise a block's subtrees as rows for shuffling, and run similarity joins between them.

The token sets in a subtree are mostly near-duplicates, so each is delta-encoded as its symmetric
difference from the subtree's ``centre``: the tokens present in a majority of the sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from foldwise.llm.signature_tree import SignatureTree
from foldwise.llm.words import sizes_to_offsets, run_starts

# ``lacking`` is the maximum number of centre tokens missing from any one set. ``claimed`` lists the
# earlier blocks shared by all sets, and ``is_first`` is true if no set is in an earlier block.
SUBTREE_SCHEMA = """
    block bigint, part bigint, parts bigint, open_parts bigint,
    root struct<
        first_id: bigint, copies: bigint, min_size: bigint, max_size: bigint, lacking: bigint,
        centre: array<bigint>, claimed: array<bigint>, is_first: boolean>,
    members array<struct<
        doc_id: bigint, copies: bigint, size: bigint, earlier: array<bigint>,
        changes: array<bigint>>>"""


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the index of each value's parent list."""
    parent_indices = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return lists.flatten().to_numpy(), parent_indices


def pack_subtree(sets: pa.StructArray) -> dict:
    """Build the ``root`` and ``members`` fields of ``SUBTREE_SCHEMA`` for one part of a block."""
    ids, copies, sizes = (
        sets.field(name).to_pylist() for name in ("doc_id", "copies", "size")
    )
    tokens = sets.field("tokens").flatten().to_numpy()
    earlier_blocks = sets.field("earlier").to_pylist()
    vocabulary, set_counts = np.unique(tokens, return_counts=True)
    centre = vocabulary[2 * set_counts > len(sets)]
    deltas = [
        np.setxor1d(set_tokens, centre, assume_unique=True)
        for set_tokens in np.split(tokens, sizes_to_offsets(sizes)[1:-1])
    ]
    root = {
        "first_id": min(ids),
        "copies": sum(copies),
        "min_size": min(sizes),
        "max_size": max(sizes),
        "lacking": max(
            len(delta) + len(centre) - size for delta, size in zip(deltas, sizes)
        )
        // 2,
        "centre": centre,
        "claimed": sorted(set(earlier_blocks[0]).intersection(*earlier_blocks)),
        "is_first": not any(earlier_blocks),
    }
    return {
        "root": root,
        "members": list(zip(ids, copies, sizes, earlier_blocks, deltas)),
    }


@dataclass(frozen=True)
class Subtree:
    """A packed subtree, deserialised inside a task."""

    centre: np.ndarray
    members: pa.StructArray

    def column(self, name: str) -> np.ndarray:
        """Return a numeric field of all members as a NumPy array."""
        return self.members.field(name).to_numpy()

    def vocabulary(self, min_sets: int) -> np.ndarray:
        """Return the centre tokens plus all other tokens found in at least ``min_sets`` sets."""
        delta_tokens, counts = np.unique(
            _flatten_lists(self.members.field("changes"))[0], return_counts=True
        )
        tokens = np.sort(
            np.concatenate([self.centre, delta_tokens[counts >= min_sets]])
        )
        return tokens[run_starts(tokens)]

    def tree(self, vocabulary: np.ndarray, threshold: Fraction) -> SignatureTree:
        """Build a signature tree whose bitmaps have one bit per token in ``vocabulary``."""
        centre_bitmap = _build_bitmaps(
            self.centre, np.zeros(len(self.centre), int), 1, vocabulary
        )
        delta_bitmaps = _build_bitmaps(
            *_flatten_lists(self.members.field("changes")),
            len(self.members),
            vocabulary,
        )
        return SignatureTree(
            centre_bitmap ^ delta_bitmaps, self.column("size"), threshold
        )


def _build_bitmaps(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int, vocabulary: np.ndarray
) -> np.ndarray:
    """Build one bitmap per row, marking its values' positions in the sorted ``vocabulary``."""
    positions = np.searchsorted(vocabulary, values)
    in_vocabulary = positions != np.searchsorted(vocabulary, values, side="right")
    positions = positions[in_vocabulary].astype(np.uint64)
    bitmaps = np.zeros((num_rows, len(vocabulary) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps, (row_indices[in_vocabulary], positions // 64), 1 << positions % 64
    )
    return bitmaps


def join_subtrees(
    left: Subtree, right: Subtree, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Similarity-join two subtrees, or self-join if ``left`` and ``right`` are the same object.

    Instead of pairs, returns each matched set's id, the smallest id in its local connected
    component, and the number of documents it matches. Pairs that share an earlier block are skipped
    because that block handles them.
    """
    if left is right:
        tree = left.tree(left.vocabulary(2), threshold)
        adjacency = tree.links(tree)
        np.fill_diagonal(adjacency, False)
    else:
        shared_tokens = np.intersect1d(
            left.vocabulary(1), right.vocabulary(1), assume_unique=True
        )
        adjacency = left.tree(shared_tokens, threshold).links(
            right.tree(shared_tokens, threshold)
        )
    (left_blocks, rows), (right_blocks, columns) = (
        _flatten_lists(side.members.field("earlier")) for side in (left, right)
    )
    for block in np.intersect1d(left_blocks, right_blocks):
        adjacency[
            np.ix_(rows[left_blocks == block], columns[right_blocks == block])
        ] = False

    ids = [left.column("doc_id"), right.column("doc_id")]
    degrees = [adjacency @ right.column("copies"), left.column("copies") @ adjacency]
    num_sides = 1 if left is right else 2
    ids, labels, degrees = (
        np.concatenate(values[:num_sides])
        for values in (ids, _propagate_min_labels(adjacency, *ids), degrees)
    )
    return ids[degrees > 0], labels[degrees > 0], degrees[degrees > 0]


def _propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> list[np.ndarray]:
    """Propagate the minimum label along the edges between rows and columns until convergence."""

    def update_labels(
        labels: np.ndarray, neighbour_labels: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        neighbour_min = np.broadcast_to(neighbour_labels, edges.shape).min(
            1, where=edges, initial=labels.max()
        )
        return np.minimum(labels, neighbour_min)

    while True:
        column_labels = update_labels(column_labels, row_labels, adjacency.T)
        previous_labels = row_labels
        row_labels = update_labels(row_labels, column_labels, adjacency)
        if np.array_equal(previous_labels, row_labels):
            return [row_labels, column_labels]
