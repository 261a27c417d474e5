"""Linear discriminant analysis for any number of classes, with class statistics stored in a table.

The first pass computes the class means and the second the within-class scatter, so only one
feature-by-feature matrix is collected to the driver. Scoring tasks read the class table in
bounded batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, struct

from foldwise.functions.arrow import from_matrix, to_matrix
from foldwise.models.discriminant import ClassMoments, Estimate, pseudo_inverse, shrink
from foldwise.models.sums import sum_over_batches, add_intercept_column
from foldwise.models.tuning import CLASS_FIELDS, TIE
from foldwise.operators.encoding import FEATURES
from foldwise.operators.joins import attach
from foldwise.sources.direct import StoredTable, rebatch_arrays
from foldwise.sources.outputs import OutputFolder

_ROWS_PER_CHUNK = 2**13
_CLASSES_AT_ONCE = 2**8


@dataclass(frozen=True)
class ClassDiscriminant:
    """A fitted multiclass LDA model.

    ``classes`` is a scan of a stored table (label, size, mean) sorted by label, and ``precision``
    is the pooled precision matrix. Scores are computed relative to ``centre``, which keeps them
    small without changing the probabilities.
    """

    classes: DataFrame
    precision: np.ndarray
    centre: np.ndarray

    def with_classes(self, df: DataFrame, true_label: Column) -> DataFrame:
        """Add the ``predicted`` label, its probability as ``confidence``, and ``p_true``.

        ``p_true`` is the probability of ``true_label``, or 0 if that label is null or unknown. Ties
        go to the lowest label. ``df`` may be a streaming DataFrame.
        """
        classes = StoredTable.of(self.classes)
        precision = self.precision
        centre = self.centre

        def iter_scores(
            features: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in classes.batches(["label", "size", "mean"], _CLASSES_AT_ONCE):
                means = to_matrix(batch["mean"], len(centre)) - centre
                weights = means @ precision
                intercepts = np.log(batch["size"]) - (weights * means).sum(axis=1) / 2
                yield batch["label"].to_numpy(), features @ weights.T + intercepts

        @arrow_udf(CLASS_FIELDS)
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in rebatch_arrays(batches, _ROWS_PER_CHUNK):
                features = to_matrix(chunk.field(FEATURES), len(centre)) - centre
                normaliser = _softmax_normaliser(iter_scores(features))
                yield _predict_from_scores(
                    iter_scores(features), *normaliser, chunk.field("truth")
                )

        prediction = classify(
            struct(FEATURES, true_label.cast("bigint").alias("truth"))
        )
        return df.withColumn("_outcome", prediction).select(*df.columns, "_outcome.*")

    def save(self, folder: OutputFolder, name: str) -> None:
        params = {"precision": self.precision.tolist(), "centre": self.centre.tolist()}
        folder.write(name, self.classes.orderBy("label"), params)

    @classmethod
    def load(cls, folder: OutputFolder, name: str) -> ClassDiscriminant:
        params = {key: np.array(values) for key, values in folder.load(name).items()}
        return cls(folder.read(name), **params)


def _softmax_normaliser(
    score_batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's maximum score and its sum of ``exp(score - max)`` (online softmax)."""
    row_max, exp_sum = -np.inf, 0
    for _, scores in score_batches:
        prev_max = row_max
        row_max = np.maximum(row_max, scores.max(axis=1, keepdims=True))
        exp_sum = exp_sum * np.exp(prev_max - row_max) + np.exp(scores - row_max).sum(
            axis=1, keepdims=True
        )
    return row_max, exp_sum


def _predict_from_scores(
    score_batches: Iterator[tuple[np.ndarray, np.ndarray]],
    row_max: np.ndarray,
    exp_sum: np.ndarray,
    y_true: pa.Array,
) -> pa.Array:
    predicted, (confidence, p_true) = np.zeros(len(y_true), np.int64), np.zeros(
        (2, len(y_true))
    )
    for labels, scores in score_batches:
        probabilities = np.exp(scores - row_max) / exp_sum
        is_top = probabilities >= 1 / exp_sum - TIE
        row_idx = np.flatnonzero(is_top.any(axis=1) & (confidence == 0))
        top_idx = is_top[row_idx].argmax(axis=1)
        predicted[row_idx], confidence[row_idx] = (
            labels[top_idx],
            probabilities[row_idx, top_idx],
        )
        p_true += probabilities.sum(
            axis=1, where=labels == y_true.fill_null(0).to_numpy()[:, None]
        )
    columns = [predicted, confidence, p_true * np.array(y_true.is_valid())]
    return pa.StructArray.from_arrays(columns, ["predicted", "confidence", "p_true"])


def fit_class_discriminant(
    rows: DataFrame, width: int, estimate: Estimate = "unbiased"
) -> ClassDiscriminant:
    """Fit LDA on ``id``, an integer ``label`` and ``features``, using class frequencies as priors.

    With K classes, the 'unbiased' estimate divides the pooled scatter by n - K. Zero-variance
    directions get zero weight.
    """
    mean = array(*(avg(col(FEATURES)[i]) for i in range(width))).alias("mean")
    rows = rows.select("id", col("label").cast("bigint"), FEATURES)
    class_stats_df = (
        rows.groupBy("label").agg(F.count("*").alias("size"), mean).orderBy("label")
    )
    classes = OutputFolder.scratch(rows.sparkSession, "discriminant").write(
        "classes", class_stats_df
    )

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch[FEATURES], width)
        residuals = features - to_matrix(batch["mean"], width)
        return np.append(
            add_intercept_column(features).sum(axis=0), residuals.T @ residuals
        )

    joined_df = attach(rows, classes, "label", "size", "id").select(
        "label", FEATURES, "mean"
    )
    totals = sum_over_batches(joined_df, compute_partial_sums, (1 + width + width**2,))
    (count,), feature_sums, scatter = np.split(totals, [1, 1 + width])
    if not count:
        raise ValueError("cannot fit a model on no rows")
    scatter = scatter.reshape(width, width)
    if estimate == "auto":
        scatter = _compute_shrunk_scatter(joined_df, width)
    elif estimate not in ("unbiased", "none"):
        scatter = shrink(scatter, estimate)
    divisor = max(count - classes.count(), 1) if estimate == "unbiased" else count
    return ClassDiscriminant(
        classes, pseudo_inverse(scatter / divisor), feature_sums / count
    )


def _compute_shrunk_scatter(joined_df: DataFrame, width: int) -> np.ndarray:
    """Compute the pooled scatter matrix, estimating each class's shrinkage on the executors."""
    gram_dim = 1 + 2 * width

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            residuals = to_matrix(batch[FEATURES], width) - to_matrix(
                batch["mean"], width
            )
            labels, starts = np.unique(batch["label"].to_numpy(), return_index=True)
            by_class = np.split(
                add_intercept_column(np.hstack([residuals, residuals**2])), starts[1:]
            )
            for label, class_rows in zip(labels, by_class):
                gram = from_matrix((class_rows.T @ class_rows).reshape(1, -1))
                yield pa.record_batch({"label": [label], "gram": gram})

    def shrink_class_scatter(
        partials: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = sum(
            to_matrix(batch["gram"], gram_dim**2).sum(axis=0) for batch in partials
        )
        moments = ClassMoments(gram.reshape(1, gram_dim, gram_dim))
        scatter = moments.size(0) * moments.covariance(0, "auto")
        yield pa.record_batch({"scatter": from_matrix(scatter.reshape(1, -1))})

    def sum_scatters(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["scatter"], width**2).sum(axis=0).reshape(width, width)

    sorted_df = joined_df.sortWithinPartitions("label")
    grams_df = sorted_df.mapInArrow(
        compute_partial_grams, "label bigint, gram array<double>"
    )
    scatter_df = grams_df.groupBy("label").applyInArrow(
        shrink_class_scatter, "scatter array<double>"
    )
    return sum_over_batches(scatter_df, sum_scatters, (width, width))
