"""What the linear models share: scoring, cross-validated accuracy and the L1 step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from foldwise.functions.arrow import to_matrix
from foldwise.functions.vectors import dot, sigmoid
from foldwise.models.sums import sum_over_batches, add_intercept_column
from foldwise.operators.encoding import FEATURES


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature. Scoring is a SQL expression."""

    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def from_weights(cls, weights: np.ndarray) -> LinearModel:
        """The model of a vector that starts with the intercept."""
        return cls(float(weights[0]), tuple(weights[1:].tolist()))

    @property
    def width(self) -> int:
        return len(self.coefficients)

    def margin(self) -> Column:
        """A regression's prediction, or a classifier's log-odds of label 1."""
        return self.intercept + dot(FEATURES, self.coefficients)

    def with_prediction(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.margin())

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", sigmoid(self.margin()))

    def to_document(self) -> dict:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping) -> LinearModel:
        return cls(document["intercept"], tuple(document["coefficients"]))


def cv_accuracies(
    rows: DataFrame, models: Sequence[Sequence[LinearModel]]
) -> list[float]:
    """Each candidate's mean accuracy over the non-empty folds, all in one pass.

    ``models[fold][candidate]`` is the candidate as fitted without that fold.
    """
    weights = np.array(
        [[(m.intercept, *m.coefficients) for m in fold] for fold in models]
    )
    folds, candidates, side = weights.shape

    def count_rows_and_hits(batch: pa.RecordBatch) -> np.ndarray:
        inputs = add_intercept_column(to_matrix(batch[FEATURES], side - 1))
        labels = batch["label"].to_numpy()
        fold_of_row = batch["fold"].to_numpy()
        counts = []
        for fold in range(folds):
            held_out = fold_of_row == fold
            hits = (inputs[held_out] @ weights[fold].T > 0) == labels[held_out, None]
            counts.append(add_intercept_column(hits).sum(axis=0))
        return np.stack(counts)

    labelled = rows.select(FEATURES, "label", "fold")
    counts = sum_over_batches(labelled, count_rows_and_hits, (folds, 1 + candidates))
    counts = counts[counts[:, 0] > 0]
    return (counts[:, 1:] / counts[:, :1]).mean(axis=0).tolist()


def minimise_l1_quadratic(
    curvature: np.ndarray, pull: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """The w that minimises w'Hw/2 - pull'w + penalty * |w|_1, for H the ``curvature``.

    This is the active-set method of Osborne, Presnell and Turlach (2000). It ends at the exact
    minimiser even for nearly collinear features, where coordinate descent crawls. A trace of
    damping keeps exactly collinear features solvable.
    """
    weights, signs = start.copy(), np.sign(start)
    damping = 1e-13 * np.abs(np.diag(curvature)) + 1e-100
    for _ in range(100 * len(pull)):
        active = np.flatnonzero(signs)
        current = weights[active]
        target = np.linalg.solve(
            curvature[np.ix_(active, active)] + np.diag(damping[active]),
            pull[active] - penalty * signs[active] + damping[active] * current,
        )
        flips = np.flatnonzero(target * signs[active] < 0)
        if len(flips):
            reach = current[flips] / (current[flips] - target[flips])
            weights[active] = current + reach.min() * (target - current)
            leaving = active[flips[reach.argmin()]]
            weights[leaving] = signs[leaving] = 0
            continue
        weights[active] = target
        residual = pull - target @ curvature[active]
        noise = 1e-11 * (np.abs(pull) + np.abs(target) @ np.abs(curvature[active]))
        excess = np.where(signs == 0, np.abs(residual) - penalty - noise, 0)
        if excess.max() <= 0:
            return weights
        signs[excess.argmax()] = np.sign(residual[excess.argmax()])
    raise ArithmeticError("the active set of the L1 problem did not settle")
