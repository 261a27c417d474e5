"""Evaluate multiclass image classifiers from their logged probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.metrics import filter_valid_vectors, top_k_accuracy
from foldwise.operators.one_vs_rest import (
    approximate_auc_summary,
    auc_summary,
    class_areas,
    class_curves,
    extreme_classes,
    pooled_curve,
)
from foldwise.runtime import repartition_if_small
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table

BY_MODEL = ["model_id"]


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        filter_valid_vectors(read_table(spark, data_dir, "crop_scores"), "probs"),
        "score_id",
    )


def scores_top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's top-1, top-5 and top-10 accuracy."""
    return top_k_accuracy(_read_valid_scores(spark, data_dir), BY_MODEL)


def scores_class_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve for each model and class."""
    return class_curves(_read_valid_scores(spark, data_dir), BY_MODEL)


def scores_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest AUC and test sample counts for each model and class."""
    return class_areas(_read_valid_scores(spark, data_dir), BY_MODEL)


def scores_micro_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact micro-averaged ROC curve over all rows and classes."""
    return pooled_curve(_read_valid_scores(spark, data_dir), BY_MODEL)


def scores_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact micro- and macro-averaged AUC."""
    return auc_summary(_read_valid_scores(spark, data_dir), BY_MODEL)


def scores_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's micro AUC within 0.005 and macro AUC within 0.01, without sorting."""
    return approximate_auc_summary(_read_valid_scores(spark, data_dir), BY_MODEL)


def scores_extreme_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's five best and five worst classes by AUC. Also writes their ROC points."""
    folder = OutputFolder.for_job(spark, "scores_extreme_classes", output_dir)
    scores = _read_valid_scores(spark, data_dir)
    best_and_worst = folder.write("extreme_classes", extreme_classes(scores, BY_MODEL))
    folder.write("extreme_class_roc", class_curves(scores, BY_MODEL, best_and_worst))
    return best_and_worst
