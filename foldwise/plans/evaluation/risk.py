"""Evaluate the deployed heart-disease classifiers against ground-truth diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from foldwise.operators.joins import salted_join
from foldwise.operators.metrics import (
    binary_classification_metrics,
    classification_report,
    confusion_matrix,
    predicted_class,
)
from foldwise.operators.ordering import rank_results
from foldwise.operators.roc import classifier_summary, roc_curve, score_counts
from foldwise.plans.heart.prepare import CLASSES
from foldwise.runtime import materialize
from foldwise.sources.tables import read_table

BY_MODEL = ["model_id"]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores with a probability in [0, 1] and add the predicted class."""
    predicted = predicted_class(col("probability"), CLASSES).alias("predicted")
    valid_scores = scores.filter(col("probability").between(0, 1))
    return valid_scores.select(
        "score_id", "model_id", "patient_id", "probability", predicted
    )


def get_diagnoses(patients: DataFrame) -> DataFrame:
    """Return the ``actual`` class of every patient with a known diagnosis."""
    diagnosed = patients.filter(col("ahd").isin(*CLASSES))
    return diagnosed.select("patient_id", col("ahd").alias("actual"))


def join_ground_truth(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Join valid scores to known diagnoses, returning one row per ``score_id``.

    Redelivered scores are deduplicated first. The join is salted to spread frequently scored
    patients over several tasks.
    """
    key_counts = materialize(scores.groupBy("patient_id").count())
    deduplicated = filter_valid_scores(scores).distinct()
    labelled_scores = salted_join(
        deduplicated, get_diagnoses(patients), key_counts, "score_id", "inner"
    )
    return labelled_scores.select(
        "score_id", "model_id", "patient_id", "probability", "actual", "predicted"
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, patients = (
        read_table(spark, data_dir, name) for name in ("risk_scores", "patients")
    )
    return join_ground_truth(scores, patients)


def _read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    is_positive = col("actual") == CLASSES[1]
    return score_counts(
        _read_labelled_scores(spark, data_dir),
        col("probability"),
        is_positive,
        BY_MODEL,
    )


def risk_truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid score with the patient's diagnosis and an ``is_correct`` flag."""
    return _read_labelled_scores(spark, data_dir).withColumn(
        "is_correct", col("actual") == col("predicted")
    )


def risk_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 2x2 confusion matrix, including zero counts."""
    return confusion_matrix(_read_labelled_scores(spark, data_dir), CLASSES, BY_MODEL)


def risk_binary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity, precision and F1 per model."""
    return binary_classification_metrics(
        _read_labelled_scores(spark, data_dir), CLASSES, BY_MODEL
    )


def risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, with macro and weighted averages."""
    return classification_report(
        _read_labelled_scores(spark, data_dir), CLASSES, BY_MODEL
    )


def risk_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return roc_curve(_read_score_counts(spark, data_dir), BY_MODEL)


def risk_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by accuracy and then exact AUC, and flag the best one."""
    summary = classifier_summary(_read_score_counts(spark, data_dir), BY_MODEL)
    model_metrics = summary.select(*BY_MODEL, "n_cases", "accuracy", "auc")
    ranked = rank_results(
        model_metrics, [desc("accuracy"), desc_nulls_last("auc"), "model_id"]
    )
    return ranked.withColumn("is_best", col("place") == 1)
