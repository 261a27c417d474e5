"""Job tests on small inputs with hand-computed expected results."""

from math import log, nan

import pytest

from foldwise.plans.evaluation.risk import risk_classification_report
from foldwise.plans.evaluation.scores import (
    scores_extreme_classes,
    scores_top_k_accuracy,
)
from foldwise.plans.evaluation.training_runs import (
    early_stopping,
    epoch_metrics,
    logits_softmax,
)
from foldwise.plans.glyphs.prepare import glyph_dedupe, glyph_split_counts
from tests.support import Tables, assert_same_rows, write_table

LOGITS = "epoch_logits", ("run_id", "epoch", "split", "label", "logits")
SCORES = "crop_scores", ("model_id", "label", "probs")
CROPS = "glyph_crops", ("crop_id", "font_id", "pixels")


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and compares its output with the expected tuples.

    Each input is given as ``((table, columns), rows)``.
    """

    def assert_job_output(job, *inputs, expected):
        for (name, columns), rows in inputs:
            write_table(
                tmp_path / f"{name}.parquet",
                name,
                [dict(zip(columns, row)) for row in rows],
            )
        result_df = Tables(spark, tmp_path).run(job)
        rows = [dict(zip(result_df.columns, row, strict=True)) for row in expected]
        assert_same_rows(result_df, rows, rel=1e-6)

    return assert_job_output


def make_crop_pixels(ink_count, grey=0):
    return bytes([grey]) * ink_count + b"\xff" * (1024 - ink_count)


def test_softmax(check):
    rows = [
        (1, 1, None, None, [0, log(3)]),
        (1, 2, "val", 9, [2000, 2000]),
        (1, 3, "val", 0, [nan]),
    ]
    expected = [(1, 1, None, 1, 0.75, [0.25, 0.75]), (1, 2, None, 0, 0.5, [0.5, 0.5])]
    check(logits_softmax, (LOGITS, rows), expected=expected)


def test_epoch_metrics(check):
    rows = [(1, 1, "train", label, [0, log(3)]) for label in (1, 1, 1, 0, 2, None)]
    rows += [(1, 1, "val", 1, [5000, 0]), (1, 1, "test", 1, [0, 0])]
    # The probabilities are 1/4 and 3/4; label smoothing moves 5% of the target to the other class.
    hit_loss = -0.95 * log(0.75) - 0.05 * log(0.25)
    miss_loss = -0.95 * log(0.25) - 0.05 * log(0.75)
    expected = [
        (1, 1, "train", 4, (3 * hit_loss + miss_loss) / 4, 75.0),
        (1, 1, "val", 1, 4750.0, 0.0),
    ]
    check(epoch_metrics, (LOGITS, rows), expected=expected)


def test_early_stopping(check):
    incorrect, tied, correct = [0, 1], [0, 0], [2, 0]
    # Run 1 stops one epoch before it would improve (epoch 10). Run 2 always has zero accuracy.
    rows = [
        (1, n, "val", 0, logits)
        for n, logits in enumerate([incorrect, *[tied] * 8, correct], start=1)
    ]
    rows += [(2, epoch, "val", 1, tied) for epoch in (1, 30)] + [
        (3, 1, "train", 0, correct)
    ]
    expected = [
        (1, "loss", 2, log(2), 9, True),
        (1, "accuracy", 2, 100.0, 9, True),
        (2, "loss", 1, log(2), 30, False),
        (2, "accuracy", None, None, 30, False),
    ]
    check(early_stopping, (LOGITS, rows), expected=expected)


def test_top_k_accuracy(check):
    # All twelve scores tie, so the label's rank is its position.
    rows = [(1, label, [0.1] * 12) for label in (0, 4, 5, 9, 10, 12)] + [
        (2, 0, [0.2, 0.8])
    ]
    expected = [(1, 5, 0.2, 0.4, 0.8), (2, 1, 0.0, 1.0, 1.0)]
    check(scores_top_k_accuracy, (SCORES, rows), expected=expected)


def test_extreme_classes(check):
    # Each class has two positive/negative pairs. Class 0 ranks both correctly, class 1 ranks one
    # correctly and ties the other, and class 2 ranks both incorrectly.
    rows = [
        (1, 0, [0.9, 0.5, 0.3, 0]),
        (1, 1, [0.1, 0.5, 0.3, 0]),
        (1, 2, [0.2, 0.1, 0.2, 0]),
    ]
    class_aucs = [(0, 1.0), (1, 0.75), (2, 0.0)]
    expected = [
        (1, "best", rank, *pair) for rank, pair in enumerate(class_aucs, start=1)
    ]
    expected += [
        (1, "worst", rank, *pair) for rank, pair in enumerate(class_aucs[::-1], start=1)
    ]
    check(scores_extreme_classes, (SCORES, rows), expected=expected)


def test_classification_report(check):
    patients = ("patients", ("patient_id", "ahd")), [(1, "Yes"), (2, "No"), (3, "yes")]
    # Two true positives, one false negative and one true negative. The remaining rows are
    # excluded as duplicate or invalid.
    rows = [(1, 7, 1, 0.9), (2, 7, 1, 0.6), (3, 7, 1, 0.5), (4, 7, 2, 0.0)]
    rows += [(1, 7, 1, 0.9), (5, 7, 3, 0.9), (6, 7, 2, 1.5)]
    scores = (
        "risk_scores",
        ("score_id", "model_id", "patient_id", "probability"),
    ), rows
    expected = [
        (7, "No", 1 / 2, 1.0, 2 / 3, 1, 3 / 4),
        (7, "Yes", 1.0, 2 / 3, 4 / 5, 3, 3 / 4),
        (7, "macro avg", 3 / 4, 5 / 6, 11 / 15, 4, 3 / 4),
        (7, "weighted avg", 7 / 8, 3 / 4, 23 / 30, 4, 3 / 4),
    ]
    check(risk_classification_report, patients, scores, expected=expected)


def test_glyph_deduplication(check):
    rows = [
        (1, 1, make_crop_pixels(19)),
        (2, 1, make_crop_pixels(20, 254)),
        (3, 1, make_crop_pixels(20, 254)),
        (4, 1, make_crop_pixels(20)),
    ]
    rows += [
        (5, None, make_crop_pixels(30)),
        (6, 1, b"\0" * 1023),
        (7, 2, make_crop_pixels(20)),
    ]
    rows += [(100 + n, 3, make_crop_pixels(100 + n)) for n in range(52)]
    expected = [(2, 1, 1, 20), (4, 1, 2, 20), (7, 2, 1, 20)]
    expected += [(100 + n, 3, n + 1, 100 + n) for n in range(50)]
    check(glyph_dedupe, (CROPS, rows), expected=expected)


def test_split_counts(check):
    rows = [(n, 1, make_crop_pixels(0)) for n in range(50)] + [
        (50, 2, make_crop_pixels(0)),
        (51, 3, None),
    ]
    expected = [(1, "train", 35, 50, 35), (1, "val", 7, 50, 7), (1, "test", 8, 50, 9)]
    expected += [(2, "train", 0, 1, 35), (2, "val", 0, 1, 7), (2, "test", 1, 1, 9)]
    check(glyph_split_counts, (CROPS, rows), expected=expected)
