"""Test grid search over a user-supplied estimator against a manual cross-validation loop."""

import math

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator, RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import LinearRegression

from foldwise.models.estimator_search import search_estimator
from foldwise.sources.tables import from_records
from tests.support import collect_rows


class ConstantEstimator(Estimator):
    """Predicts a constant ``value``. Fitting fails if it is None, or if it is 7 and fold 0 is absent."""

    value = Param(Params._dummy(), "value", "what to predict")

    def _fit(self, dataset):
        value = self.getOrDefault(self.value)
        if value is None or value == 7 and dataset.filter("fold = 0").isEmpty():
            raise ArithmeticError("no fit")
        return SQLTransformer(
            statement=f"SELECT double('{value}') AS guess FROM __THIS__"
        )


class FirstPredictionEvaluator(Evaluator):
    def _evaluate(self, dataset):
        return dataset.first().guess


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 3))
    records = zip(np.arange(40) % 2, x, x[:, 0] + rng.normal(size=40))
    df = from_records(spark, records, "fold int, features array<double>, label double")
    return df.withColumn("features", array_to_vector("features")).coalesce(1)


def test_mllib_estimator_search_matches_manual_cross_validation(rows):
    regression = LinearRegression()
    evaluator = RegressionEvaluator(metricName="mae")
    grid = [{regression.regParam: reg_param} for reg_param in (50.0, 0.1)]
    expected = [
        np.mean(
            [
                evaluator.evaluate(model.transform(rows.filter(f"fold = {fold}")))
                for fold in range(2)
                for model in [regression.fit(rows.filter(f"fold != {fold}"), candidate)]
            ]
        )
        for candidate in grid
    ]
    search = search_estimator(rows, regression, grid, evaluator, folds=2)
    assert (
        search.means == pytest.approx(expected)
        and search.best == np.argmin(expected) == 1
    )
    assert search.model.coefficients == regression.fit(rows, grid[1]).coefficients


def test_failed_and_unscored_candidates_rank_last(spark, rows):
    estimator = ConstantEstimator()
    grid = [
        {estimator.value: value} for value in (None, 7, -2, -2 + 1e-12, math.nan, -3)
    ]
    search = search_estimator(
        rows, estimator, grid, FirstPredictionEvaluator(), folds=2
    )
    candidates = collect_rows(search.candidate_table(spark), "place")
    assert [row["candidate_no"] for row in candidates] == [3, 4, 6, 1, 2, 5]
    assert [row["is_best"] for row in candidates] == [True] + [False] * 5
    assert sorted(search.fold_table(spark).filter("candidate_no = 2").collect()) == [
        (2, 0, None, "ArithmeticError: no fit"),
        (2, 1, 7, None),
    ]
    failed_search = search_estimator(
        rows, estimator, grid[:1], FirstPredictionEvaluator(), folds=2
    )
    assert failed_search.best is None and failed_search.model is None
