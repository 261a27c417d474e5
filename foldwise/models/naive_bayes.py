"""Gaussian naive Bayes for binary (0/1) labels, as a ``pyspark.ml`` estimator.

MLlib's Gaussian model ignores its smoothing parameter, which leaves no hyperparameter to tune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    lit,
    posexplode,
    transform,
    var_pop,
)

from foldwise.functions.vectors import array_literal
from foldwise.operators.encoding import FEATURES

LOG_ODDS = "log_odds"


class GaussianNaiveBayesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted model that adds the ``log_odds`` of label 1, computed from ``features``."""

    prior = Param(Params._dummy(), "prior", "the log-odds before any feature is seen")
    means = Param(Params._dummy(), "means", "per label, the mean of each feature")
    variances = Param(
        Params._dummy(), "variances", "per label, the variance of each feature"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def deviance(means: Sequence[float], variances: Sequence[float]) -> Column:
            """Return -2 times a row's log-likelihood under one class, up to a shared constant."""
            mu, var = (
                array_literal(values, "array<double>") for values in (means, variances)
            )
            squared_z_scores = transform(
                FEATURES, lambda x, i: (x - mu[i]) ** 2 / var[i]
            )
            log_det = lit(sum(map(math.log, variances)))
            return aggregate(squared_z_scores, log_det, lambda acc, x: acc + x)

        dev0, dev1 = map(
            deviance, self.getOrDefault(self.means), self.getOrDefault(self.variances)
        )
        return dataset.withColumn(
            LOG_ODDS, self.getOrDefault(self.prior) + (dev0 - dev1) / 2
        )


class GaussianNaiveBayes(Estimator):
    """Estimator that fits independent Gaussians per class, with class frequencies as priors."""

    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "what is added to every variance",
        TypeConverters.toFloat,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(smoothing=1e-9)

    def _fit(self, dataset: DataFrame) -> GaussianNaiveBayesModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping]
    ) -> Iterator[tuple[int, GaussianNaiveBayesModel]]:
        """Fit all candidates in a single pass, since they differ only in variance smoothing."""
        exploded_df = dataset.select(
            "label", posexplode(FEATURES).alias("position", "value")
        )
        stats_df = exploded_df.groupBy("label", "position").agg(
            count("*"), avg("value"), var_pop("value")
        )
        rows = sorted(stats_df.filter(col("label").isin(0, 1)).collect())
        if {row.label for row in rows} != {0, 1}:
            raise ValueError("cannot fit a model without rows of both classes")
        counts, means, variances = np.array([row[2:] for row in rows]).T.reshape(
            3, 2, -1
        )
        shared_params = {
            "prior": math.log(counts[1, 0] / counts[0, 0]),
            "means": means.tolist(),
        }
        for index, params in enumerate(paramMaps):
            smoothed = variances + self.copy(params).getOrDefault("smoothing")
            if not (smoothed > 0).all():
                raise ValueError("the smoothing leaves a variance that is not positive")
            yield index, GaussianNaiveBayesModel()._set(
                variances=smoothed.tolist(), **shared_params
            )
