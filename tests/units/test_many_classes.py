"""Test multiclass classifiers against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from foldwise.models import class_discriminant
from foldwise.models.class_discriminant import ClassDiscriminant, fit_class_discriminant
from foldwise.operators.metrics import accuracy, class_report
from foldwise.sources.tables import from_records
from tests.brute_force.classes import predict_labels, discriminant_probabilities
from tests.support import assert_same_rows, select_columns, collect_rows

LABELS = np.array([-5, 0, 1, 2, 7, 2**40, 2**40 + 1])
PREDICTION_COLUMNS = ("id", "predicted", "confidence", "p_true")


def generate_samples(seed, n_samples):
    """Generate rounded points around class centres, with a duplicate and a constant feature."""
    rng = np.random.default_rng(seed)
    class_indices = np.maximum(rng.integers(-3, len(LABELS), n_samples), 0)
    centres = np.random.default_rng(0).normal(size=(7, 3))
    x = (centres[class_indices] + rng.normal(size=(n_samples, 3))).round()
    return (
        np.column_stack([x, x[:, 0], np.full(n_samples, 1000)]),
        LABELS[class_indices],
    )


def table(spark, x, y):
    rows = zip(range(len(y)), x, y)
    return from_records(
        spark, rows, "id bigint, features array<double>, label bigint"
    ).coalesce(3)


TRAIN, (POINTS, TRUE_LABELS) = generate_samples(1, 200), generate_samples(2, 60)
TRUE_LABELS = [None, 99, *TRUE_LABELS[2:].tolist()]


def assert_predictions_match(spark, model, probabilities):
    actual = collect_rows(
        model.with_classes(table(spark, POINTS, TRUE_LABELS), col("label"))
    )
    expected = predict_labels(LABELS, probabilities, TRUE_LABELS)
    assert_same_rows(
        select_columns(actual, *PREDICTION_COLUMNS),
        [row | {"id": i} for i, row in enumerate(expected)],
    )


@pytest.mark.parametrize("estimate", ["unbiased", 0.3, "auto"])
def test_discriminant_with_batched_classes_matches_reference(
    spark, monkeypatch, estimate
):
    monkeypatch.setattr(class_discriminant, "_CLASSES_AT_ONCE", 2)
    model = fit_class_discriminant(table(spark, *TRAIN), 5, estimate)
    assert_predictions_match(
        spark, model, discriminant_probabilities(*TRAIN, POINTS, estimate)
    )


def test_single_sample_classes_break_ties_by_lowest_label(
    spark, folder, nothing_is_small
):
    fit_class_discriminant(table(spark, POINTS[:7], LABELS[::-1]), 5).save(
        folder, "model"
    )
    assert_predictions_match(
        spark, ClassDiscriminant.load(folder, "model"), np.full((60, 7), 1 / 7)
    )


def test_class_report_includes_all_actual_and_predicted_classes(spark):
    predictions_df = from_records(
        spark, [(1, 1), (1, 2), (3, 1), (1, 1)], "actual int, predicted int"
    )
    report = [tuple(row) for row in sorted(class_report(predictions_df).collect())]
    assert report == [
        pytest.approx((1, *[2 / 3] * 3, 3)),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 1),
    ]
    assert accuracy(predictions_df).first() == (4, 0.5)
