"""Training run metrics computed from the logged logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.vectors import is_finite_vector
from foldwise.operators.learning_curves import (
    split_metrics,
    stopping_points,
    with_softmax,
)
from foldwise.operators.splits import VAL
from foldwise.sources.tables import read_table

BY_RUN = ["run_id"]


def logits_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute softmax probabilities and the predicted class for each finite logit vector."""
    logits_df = read_table(spark, data_dir, "epoch_logits").filter(
        is_finite_vector(col("logits"))
    )
    return with_softmax(logits_df.select("run_id", "epoch", "sample_id", "logits"))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label-smoothed loss and accuracy per run, epoch and split."""
    return split_metrics(read_table(spark, data_dir, "epoch_logits"), BY_RUN)


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best validation epoch and its early stopping epoch with a patience of 7."""
    val_df = read_table(spark, data_dir, "epoch_logits").filter(col("split") == VAL)
    return stopping_points(split_metrics(val_df, BY_RUN), BY_RUN)
