"""Hyperparameter tuning for heart disease prediction with a custom estimator and evaluator."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, when

from foldwise.models.estimator_search import (
    BatchEvaluator,
    ParamGrid,
    evaluate_scores,
    search_estimator,
)
from foldwise.models.naive_bayes import LOG_ODDS, GaussianNaiveBayes
from foldwise.operators.cleaning import union_all
from foldwise.operators.roc import roc_auc, score_counts
from foldwise.plans.heart.prepare import NUM_FOLDS, HeartDataset
from foldwise.sources.outputs import OutputFolder

SMOOTHING_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)

# Round log-odds to this many decimals so ties do not depend on floating-point summation order.
_DECIMALS = 9


class LogOddsAucEvaluator(BatchEvaluator):
    """Evaluate the exact ROC AUC of ``log_odds`` for label 1; NaN if either class is absent."""

    def evaluate_all(self, datasets: Sequence[DataFrame]) -> list[float]:
        predictions = union_all(
            [df.withColumn("curve", lit(i)) for i, df in enumerate(datasets)]
        )
        counts = score_counts(
            predictions, F.round(LOG_ODDS, _DECIMALS), col("label") == 1, ["curve"]
        )
        auc_by_curve = dict(
            roc_auc(counts, ["curve"]).select("curve", "auc").dropna().collect()
        )
        return [
            auc_by_curve.get(curve_id, math.nan) for curve_id in range(len(datasets))
        ]


def run_custom_search(
    dataset: HeartDataset,
    estimator: Estimator,
    grid: ParamGrid,
    evaluator: Evaluator,
    folder: OutputFolder,
) -> DataFrame:
    """Tune on the training set's ``label`` and ``features``, then test the refitted best model.

    Writes ``fold_scores`` and ``candidates``, and returns ``candidates``. If the best model is
    writable, it is saved, and the ``best_model`` document records its path relative to the output
    folder and the feature encoding it expects.
    """
    spark = folder.spark
    search = search_estimator(
        dataset.folded_train(), estimator, grid, evaluator, NUM_FOLDS
    )
    test_score = None
    if search.model is not None:
        (test_score,) = evaluate_scores(
            evaluator, [search.model.transform(dataset.test)]
        )
    if isinstance(search.model, MLWritable):
        model_path = f"fitted/{uuid.uuid4().hex}"
        search.model.save(f"{folder.path}/{model_path}")
        folder.save(
            "best_model",
            {"place": model_path, "encoding": dataset.encoding.to_document()},
        )
    test_score_col = when(col("is_best"), test_score).cast("double")
    candidates = search.candidate_table(spark).withColumn("test_score", test_score_col)
    tables = {"fold_scores": search.fold_table(spark), "candidates": candidates}
    return folder.write_all({name: df.coalesce(1) for name, df in tables.items()})[
        "candidates"
    ]


def heart_custom_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothings: Sequence[float] = SMOOTHING_VALUES,
) -> DataFrame:
    """Tune the Gaussian naive Bayes smoothing parameter by five-fold cross-validated AUC."""
    folder = OutputFolder.for_job(spark, "heart_custom_search", output_dir)
    estimator = GaussianNaiveBayes()
    grid = ParamGridBuilder().addGrid(estimator.smoothing, list(smoothings)).build()
    candidates = run_custom_search(
        HeartDataset.read(spark, data_dir),
        estimator,
        grid,
        LogOddsAucEvaluator(),
        folder,
    )
    return candidates.select(
        "candidate_no",
        from_json("parameters", "smoothing double")["smoothing"].alias("smoothing"),
        col("cv_score").alias("cv_auc"),
        "is_best",
        col("test_score").alias("test_auc"),
    )
