"""Textbook NumPy reference models. A linear model is a weight vector with the intercept first."""

import numpy as np


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def auc(scores, y):
    diffs = scores[y == 1, None] - scores[y == 0]
    return float((diffs > 0).mean() + (diffs == 0).mean() / 2)


def _coordinate_descent(hessian, linear_term, l1, l2, weights, max_iter):
    """Minimise a batch of penalised quadratic objectives by cyclic coordinate descent."""
    for _ in range(max_iter):
        previous = weights.copy()
        for j in range(weights.shape[1]):
            diagonal = hessian[:, j, j]
            rho = (
                linear_term[:, j]
                - np.vecdot(hessian[:, j], weights)
                + diagonal * weights[:, j]
            )
            soft_thresholded = np.sign(rho) * np.maximum(np.abs(rho) - l1, 0)
            weights[:, j] = soft_thresholded / np.maximum(diagonal + l2, 1e-12)
        if np.abs(weights - previous).max() < 1e-8:
            break
    return weights


def sample_weights(y, balanced):
    return len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))


def fit_logistic(x, y, candidates):
    """Fit one weight vector per (c, balanced, penalty) by iteratively reweighted least squares."""
    x = add_intercept(x)
    loss_weights = np.array(
        [c * sample_weights(y, balanced) for c, balanced, _ in candidates]
    )
    l1 = np.array([penalty == "l1" for *_, penalty in candidates], float)
    weights = np.zeros((len(candidates), x.shape[1]))
    active = np.arange(len(candidates))
    while len(active):
        previous = weights[active]
        scale = loss_weights[active]
        is_l1 = l1[active]
        p = sigmoid(previous @ x.T)
        hessian = (x.T * (scale * p * (1 - p))[:, None]) @ x
        linear_term = np.einsum("mij,mj->mi", hessian, previous) + (scale * (y - p)) @ x
        weights[active] = _coordinate_descent(
            hessian, linear_term, is_l1, 1 - is_l1, previous.copy(), 200
        )
        active = active[np.abs(weights[active] - previous).max(axis=1) > 1e-7]
    return weights


def pooled_covariance(x, y, method):
    def shrink(cov, shrinkage):
        return (1 - shrinkage) * cov + shrinkage * np.trace(cov) / len(cov) * np.eye(
            len(cov)
        )

    def estimate_covariance(rows):
        if method != "auto":
            shrinkage = 0 if method in ("none", "unbiased") else float(method)
            return shrink(np.cov(rows.T, bias=True), shrinkage)
        scale = np.where(np.ptp(rows, axis=0) > 0, rows.std(axis=0), 1)
        z = (rows - rows.mean(axis=0)) / scale
        correlation = z.T @ z / len(z)
        beta = (((z**2).sum(axis=1) ** 2).mean() - (correlation**2).sum()) / len(z)
        delta = ((correlation - shrink(correlation, 1)) ** 2).sum()
        return shrink(correlation, min(beta, delta) / delta) * np.outer(scale, scale)

    scatter = sum(
        (y == label).sum() * estimate_covariance(x[y == label]) for label in (0, 1)
    )
    return scatter / (len(y) - 2 * (method == "unbiased"))


def discriminant(x, y, cov_method="unbiased"):
    neg_mean = x[y == 0].mean(axis=0)
    pos_mean = x[y == 1].mean(axis=0)
    coefs = np.linalg.pinv(pooled_covariance(x, y, cov_method), 1e-12) @ (
        pos_mean - neg_mean
    )
    return np.append(
        np.log(y.mean() / (1 - y.mean())) - coefs @ (neg_mean + pos_mean) / 2, coefs
    )


def nearest_neighbours(train, queries, metric, k):
    """Return each query's k nearest neighbour indices and distances. Ties go to the earlier row."""
    norm = 1 if metric == "manhattan" else 2
    distances = np.array(
        [np.linalg.norm(train - query, norm, axis=1) for query in queries]
    )
    indices = np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def knn_vote(labels, distances, weighting):
    probabilities = []
    for knn_labels, knn_distances in zip(labels, distances):
        if weighting == "uniform":
            probabilities.append(knn_labels.mean())
        elif (knn_distances == 0).any():
            probabilities.append(knn_labels[knn_distances == 0].mean())
        else:
            probabilities.append(np.average(knn_labels, weights=1 / knn_distances))
    return np.array(probabilities)


def predict_knn(x, y, queries, metric, k, weighting):
    indices, distances = nearest_neighbours(x, queries, metric, k)
    return knn_vote(y[indices], distances, weighting)


def fit_lasso(x, y, penalties):
    """Fit one lasso weight vector per penalty."""
    centred = x - x.mean(axis=0)
    n_models = len(penalties)
    hessian = np.broadcast_to(
        centred.T @ centred / len(y), (n_models, x.shape[1], x.shape[1])
    )
    linear_term = np.broadcast_to(centred.T @ y / len(y), (n_models, x.shape[1]))
    coefs = _coordinate_descent(
        hessian, linear_term, np.array(penalties), 0, 0 * linear_term, 20_000
    )
    return np.column_stack([y.mean() - coefs @ x.mean(axis=0), coefs])


def assert_l1_optimal(weights, gradient, penalty, slack):
    """Assert that the KKT conditions for loss + penalty * |w|_1 hold to within ``slack``."""
    assert (
        np.abs(gradient + penalty * np.sign(weights))[weights != 0].max(initial=0)
        <= slack
    )
    assert np.abs(gradient).max() <= penalty + slack


def greedy_tree_error(x, y, depth):
    """Return the sum of squared errors of a greedy regression tree with exhaustive split search."""
    if depth == 0 or len(y) < 2:
        return ((y - y.mean()) ** 2).sum()
    order = np.argsort(x, axis=0)
    values = np.take_along_axis(x, order, 0)
    sums = (y - y.mean())[order].cumsum(axis=0)[:-1]
    n_left = np.arange(1, len(y))[:, None]
    gains = sums**2 * (1 / n_left + 1 / (len(y) - n_left)) * (values[1:] > values[:-1])
    if gains.max() <= 0:
        return greedy_tree_error(x, y, 0)
    row, feature = np.unravel_index(gains.argmax(), gains.shape)
    left = x[:, feature] <= values[row, feature]
    return sum(greedy_tree_error(x[mask], y[mask], depth - 1) for mask in (left, ~left))


def sparse_lasso_optimality_gap(indices, targets, intercept, weights, penalty):
    """Return the mean residual and the largest KKT violation, relative to the penalty."""
    residuals = np.array(
        [y - intercept - weights[idx].sum() for idx, y in zip(indices, targets)]
    )
    covariances = np.zeros(len(weights))
    for idx, residual in zip(indices, residuals - residuals.mean()):
        covariances[idx] += residual / len(residuals)
    violations = np.abs(covariances / penalty - np.sign(weights)) - (weights == 0)
    return residuals.mean(), violations.max()
