"""Test distributed sums and solvers on degenerate input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from foldwise.models import sums
from foldwise.models.linear import minimise_l1_quadratic
from foldwise.sources.tables import from_records
from tests.brute_force import models


def table(spark, x, y):
    rows = zip(range(len(y)), x, (y > 0).astype(int), y)
    return from_records(
        spark, rows, "id bigint, features array<double>, label int, target double"
    )


@pytest.fixture(scope="module")
def degenerate():
    """Return linearly separable data with a duplicate, a constant and an all-zero feature."""
    x = np.random.default_rng(0).normal(size=(200, 2))
    return np.column_stack([x, x[:, 0], np.ones(200), np.zeros(200)]), x @ [2.0, -1.0]


def test_sliced_aggregation_exactly_matches_direct_aggregation(
    spark, degenerate, monkeypatch
):
    df = table(spark, *degenerate).repartition(12)
    x = models.add_intercept(degenerate[0])
    (direct_gram,) = sums.gram_by_group(df, col("features"), 5, lit(0), 1)
    monkeypatch.setattr(sums, "FAN_IN_BYTES", 200)
    (sliced_gram,) = sums.gram_by_group(df, col("features"), 5, lit(0), 1)
    assert np.array_equal(sliced_gram, direct_gram) and direct_gram == pytest.approx(
        x.T @ x
    )


@settings(deadline=None, max_examples=200, database=None)
@given(seed=st.integers(0, 10**6), rows=st.integers(2, 40), penalty=st.floats(1e-4, 3))
def test_l1_solution_is_optimal_for_collinear_features(seed, rows, penalty):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(rows, 8))
    y = rng.normal(size=rows)
    x = np.column_stack([base, base[:, 0], base[:, 1] + base[:, 2], np.zeros(rows)])
    weights = minimise_l1_quadratic(x.T @ x, x.T @ y, penalty, np.zeros(11))
    models.assert_l1_optimal(weights, x.T @ (x @ weights - y), penalty, slack=1e-7)
