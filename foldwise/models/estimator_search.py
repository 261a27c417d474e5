"""Cross-validated grid search for any ``pyspark.ml`` estimator and evaluator.

Unlike ``CrossValidator``, it keeps per-fold scores, and a candidate that fails to fit ranks last
instead of aborting the search. Folds run as concurrent Spark jobs on the same materialized table.
Estimators can share work across candidates through ``fitMultiple``, and evaluators by subclassing
``BatchEvaluator``.
"""

from __future__ import annotations

import json
import logging
import math
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.models.tuning import first_best
from foldwise.runtime import run_concurrently
from foldwise.sources.tables import from_records

log = logging.getLogger(__name__)

ParamGrid = Sequence[Mapping[Param, Any]]


class BatchEvaluator(Evaluator):
    """An evaluator that scores multiple DataFrames in the same number of Spark jobs as one."""

    @abstractmethod
    def evaluate_all(self, datasets: Sequence[DataFrame]) -> list[float]:
        """Return one score per DataFrame in ``datasets``, which must not be empty."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return self.evaluate_all([dataset])[0]


class FoldScore(NamedTuple):
    """A candidate's result on one fold. ``score`` is None if undefined or if ``error`` is set."""

    score: float | None
    error: str | None = None


@dataclass(frozen=True)
class EstimatorSearchResult:
    """Per-fold scores for each candidate, and the best model refitted on the full dataset."""

    grid: ParamGrid
    scores: Sequence[Sequence[FoldScore]]
    larger_is_better: bool
    model: Transformer | None = None

    @property
    def means(self) -> list[float | None]:
        """Each candidate's unweighted mean score across folds, or None if any score is missing."""
        by_candidate = (
            [result.score for result in fold_scores] for fold_scores in self.scores
        )
        return [None if None in scores else fmean(scores) for scores in by_candidate]

    @property
    def ranking(self) -> list[int]:
        """Candidate indices, best first. Ties keep grid order, and unscored candidates are last."""
        sign = 1 if self.larger_is_better else -1
        signed_means = (
            -math.inf if mean is None else sign * mean for mean in self.means
        )
        remaining = dict(enumerate(signed_means))
        ranking = []
        while remaining:
            ranking.append(list(remaining)[first_best(list(remaining.values()))])
            del remaining[ranking[-1]]
        return ranking

    @property
    def best(self) -> int | None:
        """The grid index of the best candidate, or None if no candidate has a mean score."""
        best_idx = self.ranking[0]
        return None if self.means[best_idx] is None else best_idx

    def candidate_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, numbered from 1, with its parameters as JSON."""
        ranking, best = self.ranking, self.best
        params_json = [
            json.dumps({p.name: params[p] for p in params}, default=str)
            for params in self.grid
        ]
        rows = [
            (idx + 1, params_json[idx], mean, ranking.index(idx) + 1, idx == best)
            for idx, mean in enumerate(self.means)
        ]
        schema = "candidate_no int, parameters string, cv_score double, place int, is_best boolean"
        return from_records(spark, rows, schema)

    def fold_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold."""
        rows = [
            (candidate_no, fold, *result)
            for candidate_no, fold_scores in enumerate(self.scores, start=1)
            for fold, result in enumerate(fold_scores)
        ]
        return from_records(
            spark, rows, "candidate_no int, fold int, score double, error string"
        )


def evaluate_scores(
    evaluator: Evaluator, predictions: Sequence[DataFrame]
) -> list[float | None]:
    """Evaluate each DataFrame, mapping NaN (an undefined metric) to None."""
    use_batch = predictions and isinstance(evaluator, BatchEvaluator)
    scores = (
        evaluator.evaluate_all(predictions)
        if use_batch
        else map(evaluator.evaluate, predictions)
    )
    return [
        None if score is None or math.isnan(score) else float(score) for score in scores
    ]


def search_estimator(
    df: DataFrame,
    estimator: Estimator,
    grid: ParamGrid,
    evaluator: Evaluator,
    folds: int,
) -> EstimatorSearchResult:
    """Cross-validate every candidate in ``grid``, holding out each ``fold`` of ``df`` in turn.

    The best candidate is then refitted on all rows. ``df`` is read many times, so it should be
    materialized.
    """
    if not grid:
        raise ValueError("the grid has no candidates")

    def evaluate_fold(fold: int) -> list[FoldScore]:
        is_holdout, predictions, scores = col("fold") == fold, {}, {}
        for candidate, result in _fit_candidates(
            estimator, df.filter(~is_holdout), grid
        ):
            if isinstance(result, Exception):
                log.warning(
                    "candidate %d failed on fold %d: %s", candidate + 1, fold, result
                )
                scores[candidate] = FoldScore(
                    None, f"{type(result).__name__}: {result}"
                )
            else:
                predictions[candidate] = result.transform(df.filter(is_holdout))
        scores |= zip(
            predictions,
            map(FoldScore, evaluate_scores(evaluator, list(predictions.values()))),
        )
        return [scores[candidate] for candidate in range(len(grid))]

    by_fold = run_concurrently(
        df.sparkSession, *(partial(evaluate_fold, fold) for fold in range(folds))
    )
    search = EstimatorSearchResult(
        grid, list(zip(*by_fold)), evaluator.isLargerBetter()
    )
    best_model = (
        None if search.best is None else estimator.fit(df, dict(grid[search.best]))
    )
    return replace(search, model=best_model)


def _fit_candidates(
    estimator: Estimator, train_df: DataFrame, grid: ParamGrid
) -> Iterator[tuple[int, Transformer | Exception]]:
    """Yield each candidate's index with its fitted model, or with the exception its fit raised.

    A ``fitMultiple`` error does not identify the failing candidate, so the remaining candidates are
    then fitted individually.
    """
    pending = set(range(len(grid)))
    try:
        for candidate, model in estimator.fitMultiple(train_df, grid):
            pending.remove(candidate)
            yield candidate, model
    except Exception as error:
        log.info("fitting %d candidates singly after: %s", len(pending), error)
    for candidate in sorted(pending):
        try:
            yield candidate, estimator.fit(train_df, dict(grid[candidate]))
        except Exception as error:
            yield candidate, error
