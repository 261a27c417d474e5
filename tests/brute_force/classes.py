"""Textbook NumPy reference implementations of the multiclass classifiers."""

import numpy as np


def _shrink_covariance(cov, shrinkage):
    return (1 - shrinkage) * cov + shrinkage * cov.diagonal().mean() * np.eye(len(cov))


def _estimate_covariance(x, method):
    centred = x - x.mean(axis=0)
    if method != "auto":
        return _shrink_covariance(
            centred.T @ centred / len(x), 0 if method == "unbiased" else method
        )
    scale = np.where(centred.any(axis=0), x.std(axis=0), 1)
    z = centred / scale
    correlation = z.T @ z / len(z)
    delta = np.square(correlation - _shrink_covariance(correlation, 1)).sum()
    beta = (
        np.square(np.square(z).sum(axis=1)).mean() - np.square(correlation).sum()
    ) / len(z)
    return _shrink_covariance(correlation, min(beta, delta) / delta) * np.outer(
        scale, scale
    )


def discriminant_probabilities(x, y, queries, cov_method="unbiased"):
    """Return the LDA class probabilities for each query point, in ascending label order."""
    class_samples = [x[y == label] for label in np.unique(y)]
    scatter = sum(
        len(rows) * _estimate_covariance(rows, cov_method) for rows in class_samples
    )
    divisor = (
        max(len(y) - len(class_samples), 1) if cov_method == "unbiased" else len(y)
    )
    precision = np.linalg.pinv(scatter / divisor, 1e-12)
    means = np.array([rows.mean(axis=0) for rows in class_samples])
    log_priors = np.log([len(rows) / len(y) for rows in class_samples])
    scores = (
        queries @ precision @ means.T
        - (means @ precision * means).sum(axis=1) / 2
        + log_priors
    )
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def knn_probabilities(x, y, queries, k, distance_weighted=False):
    """Return k-NN class probabilities using Manhattan distance. Ties go to the earlier row."""
    probabilities = []
    for query in queries:
        distances = np.abs(x - query).sum(axis=1)
        nearest = np.argsort(distances, kind="stable")[:k]
        knn_distances = distances[nearest]
        weights = np.ones(len(nearest))
        if distance_weighted:
            weights = (
                1 / knn_distances
                if knn_distances.all()
                else weights * (knn_distances == 0)
            )
        probabilities.append(
            weights @ (y[nearest, None] == np.unique(y)) / weights.sum()
        )
    return np.array(probabilities)


def predict_labels(labels, probabilities, y_true):
    """Return each row's predicted label, its probability and the true label's probability.

    Ties go to the lowest label.
    """
    return [
        {
            "predicted": int(labels[best_idx]),
            "confidence": float(row_probs[best_idx]),
            "p_true": float(row_probs[labels == true_label].sum()),
        }
        for row_probs, true_label in zip(probabilities, y_true)
        for best_idx in [np.argmax(row_probs >= row_probs.max() - 1e-9)]
    ]
