"""The passes over sparse 0/1 rows from which a wide lasso is solved.

Rows have a ``fold``, a ``target`` and the ``positions`` of their terms that are 1. Fit f learns
from all folds but f, and the last fit, whose number no fold has, from all rows.

Vectors with an entry per term are collected only once. The counts of pairs stay in the shared
folder, and a correlation matrix or a whole gradient exists only in the task that uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from foldwise.functions.arrow import from_matrix
from foldwise.models.sums import (
    SparseSum,
    iter_sparse_sums,
    sparse_sum_over_partitions,
    sum_over_partitions,
    summarise_sums,
)
from foldwise.operators.cleaning import union_all
from foldwise.operators.vocabulary import POSITIONS
from foldwise.runtime import materialize

_ROWS_PER_CHUNK = 2**11

# What a task makes of the counts of all pairs.
PairTask = Callable[[Iterable[SparseSum]], np.ndarray]
# The terms that a task picks, given all gradients of one fit's models.
TermSelector = Callable[[np.ndarray], np.ndarray]


class _SparseRows(NamedTuple):
    """Some rows, with the row and the term of each of their ones."""

    folds: np.ndarray
    targets: np.ndarray
    owners: np.ndarray
    terms: np.ndarray


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_SparseRows]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            own = batch.slice(start, _ROWS_PER_CHUNK)
            owners = np.repeat(
                np.arange(len(own)), own[POSITIONS].value_lengths().to_numpy()
            )
            terms = own[POSITIONS].flatten().to_numpy().astype(np.intp)
            yield _SparseRows(
                own["fold"].to_numpy(), own["target"].to_numpy(), owners, terms
            )


def _compute_selected_covariances(
    shares: np.ndarray, size: float, choose: TermSelector, sums: np.ndarray
) -> np.ndarray:
    """A row of chosen terms, and one per model with their covariances; "term" -1 is its error."""
    sums = sums.reshape(-1, len(shares) + 2)
    covariances = (sums[:, :-2] - shares * sums[:, -2:-1]) / max(size, 1)
    terms = choose(covariances)
    return np.vstack(
        [np.append(terms, -1), np.column_stack([covariances[:, terms], sums[:, -1]])]
    )


@dataclass(frozen=True)
class CorrelationContext:
    """What a task needs, besides the counts of pairs, to correlate some terms within one fit.

    ``places`` says where each counted term is among these, or -1. The key of a count is its place
    in an array of ``key_shape``: the later term, the earlier one and the fold.
    """

    fit: int
    size: float
    shares: np.ndarray
    places: np.ndarray
    key_shape: tuple[int, int, int]

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(self.shares * (1 - self.shares))

    def matrix(self, pairs: Iterable[SparseSum]) -> np.ndarray:
        """The correlations in single precision, filled in as the counts pass."""
        deviations = self.deviations
        ratios = self.shares / deviations
        matrix = np.outer(-ratios.astype(np.float32), ratios.astype(np.float32))
        for keys, together in pairs:
            later, earlier, folds = np.unravel_index(keys, self.key_shape)
            one = self.places.take(later)
            other = self.places.take(earlier)
            own = np.flatnonzero((one >= 0) & (other >= 0) & (folds != self.fit))
            one, other = one.take(own), other.take(own)
            starts = np.flatnonzero(
                np.diff(one, prepend=-1) | np.diff(other, prepend=-1)
            )
            one, other = one.take(starts), other.take(starts)
            both = np.add.reduceat(together.take(own), starts) / self.size
            values = (
                both / (deviations[one] * deviations[other])
                - ratios[one] * ratios[other]
            )
            matrix[one, other] = matrix[other, one] = values
        np.fill_diagonal(matrix, 1)
        return matrix


class IndicatorSums:
    """The stored ``rows``, their first moments per fit, and the pair counts gathered so far."""

    def __init__(self, rows: DataFrame, width: int, folds: int):
        def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            # A last term that is 1 in every row gives the count and the plain sum.
            sums = np.zeros((2, folds, width + 1))
            for own in _iter_chunks(batches):
                for total, amounts in zip(sums, (np.ones(len(own.folds)), own.targets)):
                    np.add.at(
                        total, (own.folds[own.owners], own.terms), amounts[own.owners]
                    )
                    np.add.at(total, (own.folds, width), amounts)
            yield sums

        by_fold = sum_over_partitions(rows, moments, (2, folds, width + 1))
        counts, products = (1 - np.eye(folds + 1, folds)) @ by_fold
        self.fold_sizes = by_fold[0, :, -1]
        self.sizes = counts[:, -1]
        if not self.sizes[-1]:
            raise ValueError("cannot fit a model on no rows")
        divisors = np.maximum(self.sizes, 1)[:, None]
        self.shares = counts[:, :-1] / divisors
        self.target_means = products[:, -1:] / divisors
        self.covariances = products[:, :-1] / divisors - self.shares * self.target_means

        self._rows = rows
        self._width = width
        self._key_shape = (width, width, folds)
        # The terms whose pairs are counted, numbered in the order in which they were asked for.
        self._slots = np.full(width, -1)
        self._pairs: list[DataFrame] = []

    def residual_sums(
        self,
        fits: np.ndarray,
        intercepts: np.ndarray,
        weights: np.ndarray,
        choices: Mapping[int, TermSelector],
    ) -> tuple[np.ndarray, np.ndarray]:
        """One pass for many models, each a row of ``weights`` that belongs to one of the ``fits``.

        Gives the terms' covariances with a model's residuals on the rows of its fit, and the
        model's summed squared error on all other rows. Tasks work out every covariance, but return
        only those that the fit's entry in ``choices`` picks. The others are given as 0.
        """
        used = np.flatnonzero(weights.any(axis=0))
        shape = (len(fits), self._width + 2)
        slots = np.full(self._width, -1)
        slots[used] = np.arange(len(used))
        models = list(zip(fits, intercepts, weights[:, used]))
        members = list(choices)

        def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            sums = np.zeros(shape)
            for own in _iter_chunks(batches):
                present, terms = np.unique(own.terms, return_inverse=True)
                is_used = slots[own.terms] >= 0
                owners = own.owners[is_used]
                own_slots = slots[own.terms[is_used]]
                for total, (fit, intercept, coefficients) in zip(sums, models):
                    margins = np.bincount(
                        owners, coefficients.take(own_slots), len(own.targets)
                    )
                    residuals = own.targets - intercept - margins
                    learnt = residuals * (own.folds != fit)
                    total[present] += np.bincount(terms, learnt.take(own.owners))
                    total[-2:] += learnt.sum(), np.square(residuals - learnt).sum()
            return (sums[fits == fit] for fit in members)

        summaries = [
            partial(
                _compute_selected_covariances, self.shares[fit], self.sizes[fit], choose
            )
            for fit, choose in choices.items()
        ]
        found = np.zeros((len(fits), self._width + 1))
        for fit, summary in zip(
            members, summarise_sums(self._rows, sums_of, summaries)
        ):
            table = summary.reshape(np.count_nonzero(fits == fit) + 1, -1)
            found[np.ix_(fits == fit, table[0].astype(np.intp))] = table[1:]
        return found[:, :-1], found[:, -1]

    def count_pairs(self, terms: np.ndarray) -> None:
        """Count how often any two of ``terms`` are 1 together, in a pass for those that are new."""
        known = self._slots.max(initial=-1) + 1
        new = terms[self._slots[terms] < 0]
        if not len(new):
            return
        self._slots[new] = known + np.arange(len(new))
        slots, shape = self._slots, self._key_shape

        def counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for own in _iter_chunks(batches):
                ones = (own.owners * shape[0] + slots[own.terms])[slots[own.terms] >= 0]
                owners, own_slots = np.divmod(np.sort(ones), shape[0])
                # Each new term is paired with those that stand before it in its row.
                later = np.flatnonzero(own_slots >= known)
                partners = later - np.searchsorted(owners, owners[later])
                earlier = np.arange(partners.sum()) + (
                    later - partners.cumsum()
                ).repeat(partners)
                later = later.repeat(partners)
                cells = own_slots[later], own_slots[earlier], own.folds[owners[later]]
                yield np.unique(np.ravel_multi_index(cells, shape), return_counts=True)

        self._pairs.append(
            materialize(sparse_sum_over_partitions(self._rows, counts, shape[-1]))
        )

    def correlations(self, fit: int, terms: np.ndarray) -> CorrelationContext:
        """The correlations of counted, varying ``terms`` in a fit, for a task to work out."""
        places = np.full(self._slots.max() + 1, -1, np.int32)
        places[self._slots[terms]] = np.arange(len(terms))
        return CorrelationContext(
            fit, self.sizes[fit], self.shares[fit, terms], places, self._key_shape
        )

    def over_pairs(self, tasks: Sequence[PairTask]) -> list[np.ndarray]:
        """Run ``tasks`` side by side on executors, and return the flattened result of each."""
        if not tasks:
            return []

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches)
            number = first["task"][0].as_py()
            found = tasks[number](iter_sparse_sums(chain([first], batches))).astype(
                float
            )
            yield pa.record_batch(
                {"task": [number], "found": from_matrix(found.reshape(1, -1))}
            )

        every_task = explode(sequence(lit(0), lit(len(tasks) - 1)))
        repeated = union_all(self._pairs).withColumn("task", every_task)
        dealt = repeated.repartitionById(len(tasks), "task")
        results = dealt.mapInArrow(run, "task bigint, found array<double>").toArrow()
        return [own.values.to_numpy() for own in results.sort_by("task")["found"]]
