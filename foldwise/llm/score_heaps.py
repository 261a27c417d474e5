"""Task-local top-k scoring of anchor tiles against candidate tiles."""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.arrow import to_padded_matrix
from foldwise.llm.strassen import inner_products

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1


class TopKHeaps:
    """Min-heaps that each keep the top ``size`` entries by score, breaking ties by smaller id.

    The result is independent of insertion order, so heaps are mergeable: the top-k of several
    heaps equals the top-k of all their inputs.
    """

    def __init__(self, num_heaps: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(num_heaps)]
        # The root of each full heap, which a new entry must outrank to be inserted.
        self.least_scores = np.full(num_heaps, LOWEST_SCORE)
        self._least_ids = np.zeros(num_heaps, np.int64)

    def offer(self, heap_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        min_scores = self.least_scores[heap_ids]
        is_better = (scores > min_scores) | (scores == min_scores) & (
            ids < self._least_ids[heap_ids]
        )
        for i, score, entry_id in zip(
            *(arr[is_better].tolist() for arr in (heap_ids, scores, ids))
        ):
            heap = self._heaps[i]
            (heappush if len(heap) < self._size else heappushpop)(
                heap, (score, -entry_id)
            )
        for i in np.unique(heap_ids[is_better]).tolist():
            if len(heap := self._heaps[i]) == self._size:
                self.least_scores[i], self._least_ids[i] = heap[0][0], -heap[0][1]

    def entries(self) -> np.ndarray:
        """Return the heap indices, scores and ids of all retained entries."""
        rows = [
            (i, score, -neg_id)
            for i, heap in enumerate(self._heaps)
            for score, neg_id in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 3).T.copy()


class Tile:
    """A batch of ``vec_id``, ``label`` and integer ``vector`` rows, zero-padded to equal length."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.width = pc.max(rows["vector"].value_lengths()).as_py()
        self.vectors = to_padded_matrix(rows["vector"], self.width, 0)
        self.longest = np.linalg.norm(self.vectors, axis=1).max()

    def scores(self, other: Tile) -> np.ndarray:
        """Return the pairwise inner products of this tile's vectors with those of ``other``."""
        if self.longest * other.longest >= HIGHEST_SCORE:
            raise OverflowError(
                "the vectors are too long for 64-bit scores; lower the scale"
            )
        min_width = min(self.width, other.width)
        return inner_products(self.vectors[:, :min_width], other.vectors[:, :min_width])


class AnchorTile(Tile):
    """Anchors with one top-k heap per score range (``low`` to ``high``) in their ``windows``.

    If ``same_label`` is true, the heaps accept other rows with the anchor's label. Otherwise they
    accept only rows with a different label.
    """

    def __init__(self, rows: pa.RecordBatch, heap_size: int, same_label: bool):
        super().__init__(rows)
        self._same_label = same_label
        self._windows = rows["windows"].flatten()
        self._owners = np.repeat(
            np.arange(len(rows)), rows["windows"].value_lengths().to_numpy()
        )
        self._lows, self._highs = (
            self._windows.field(bound).to_numpy() for bound in ("low", "high")
        )
        self._heaps = TopKHeaps(len(self._windows), heap_size)

    def meet(self, candidates: Tile) -> None:
        is_eligible = (self.labels[:, None] == candidates.labels) == self._same_label
        if not is_eligible.any():
            return
        is_eligible &= self.ids[:, None] != candidates.ids
        scores = self.scores(candidates)[self._owners]
        lower_bounds = np.maximum(self._lows, self._heaps.least_scores)
        in_range = (scores >= lower_bounds[:, None]) & (scores <= self._highs[:, None])
        flat_idx = np.flatnonzero(in_range & is_eligible[self._owners])
        heap_ids, candidate_idx = np.divmod(flat_idx, len(candidates.ids))
        self._heaps.offer(
            heap_ids, scores.take(flat_idx), candidates.ids[candidate_idx]
        )

    def best(self) -> pa.RecordBatch:
        """Return each heap's entries as ``anchor_id``, ``window``, ``vec_id`` and ``score``."""
        heap_ids, scores, ids = self._heaps.entries()
        columns = [
            self.ids[self._owners[heap_ids]],
            self._windows.take(heap_ids),
            ids,
            scores,
        ]
        return pa.record_batch(columns, ["anchor_id", "window", "vec_id", "score"])
