"""Classification and regression metrics. Use ``by`` to evaluate models, folds or splits in one job.

The classification operators read the ``actual`` and ``predicted`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from foldwise.functions.vectors import is_finite_vector, is_valid_index, rank_at_index

# True negatives, false positives, false negatives and true positives.
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

TOP_K = {"accuracy": 1, "top5_accuracy": 5, "top10_accuracy": 10}


def predicted_class(probability: Column, classes: Sequence) -> Column:
    """Return ``classes[1]`` if ``probability`` exceeds 0.5, otherwise ``classes[0]``."""
    return when(probability > 0.5, classes[1]).otherwise(classes[0])


def _count_confusion_cell(
    actual: object, predicted: object, weight: str | None = None
) -> Column:
    is_match = (col("actual") == actual) & (col("predicted") == predicted)
    return (
        F.sum(when(is_match, col(weight)).otherwise(0))
        if weight
        else count_if(is_match)
    )


def _harmonic_mean(a: Column, b: Column) -> Column:
    return try_divide(2 * a * b, a + b)


def confusion_matrix(
    df: DataFrame, classes: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` per (actual, predicted) pair, including zeros, for a few classes."""
    cells = [
        struct(
            lit(a).alias("actual"),
            lit(p).alias("predicted"),
            _count_confusion_cell(a, p).alias("n"),
        )
        for a, p in product(classes, repeat=2)
    ]
    return (
        df.groupBy(*by).agg(array(*cells).alias("cells")).select(*by, inline("cells"))
    )


def confusion_counts(
    df: DataFrame, classes: Sequence, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count tn, fp, fn and tp for (negative, positive) ``classes``, optionally weighting rows."""
    cells = [
        _count_confusion_cell(actual, predicted, weight)
        for actual, predicted in product(classes, repeat=2)
    ]
    return df.groupBy(*by).agg(*cells).toDF(*by, *CONFUSION_CELLS)


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add the metrics derived from the tn, fp, fn and tp columns; undefined metrics are null."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    sensitivity = try_divide(tp, tp + fn)
    precision = try_divide(tp, tp + fp)
    return counts_df.withColumns(
        {
            "accuracy": try_divide(tn + tp, tn + fp + fn + tp),
            "sensitivity": sensitivity,
            "specificity": try_divide(tn, tn + fp),
            "precision": precision,
            "f1": _harmonic_mean(precision, sensitivity),
        }
    )


def binary_classification_metrics(
    df: DataFrame, classes: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``confusion_counts`` and the metrics derived from them."""
    return with_rates(confusion_counts(df, classes, by))


def classification_report(
    df: DataFrame, classes: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``line`` per class plus macro and weighted averages; undefined metrics are 0."""
    counts = [
        struct(
            _count_confusion_cell(name, name).alias("hits"),
            count_if(col("actual") == name).alias("support"),
            count_if(col("predicted") == name).alias("claims"),
        )
        for name in classes
    ]
    per_class = [col("counts")[i] for i in range(len(classes))]
    precision = [zeroifnull(try_divide(c["hits"], c["claims"])) for c in per_class]
    recall = [zeroifnull(try_divide(c["hits"], c["support"])) for c in per_class]
    f1 = [zeroifnull(_harmonic_mean(*pair)) for pair in zip(precision, recall)]
    supports = [c["support"] for c in per_class]

    def build_row(name: str, weights: Mapping[int, Column], support: Column) -> Column:
        def weighted_mean(values: Sequence[Column]) -> Column:
            total = sum(weight * values[i] for i, weight in weights.items())
            return zeroifnull(try_divide(total, sum(weights.values())))

        return struct(
            lit(name).alias("line"),
            weighted_mean(precision).alias("precision"),
            weighted_mean(recall).alias("recall"),
            weighted_mean(f1).alias("f1"),
            support.alias("support"),
        )

    rows = [
        build_row(str(name), {i: lit(1)}, supports[i]) for i, name in enumerate(classes)
    ]
    rows.append(
        build_row(
            "macro avg", dict.fromkeys(range(len(classes)), lit(1)), sum(supports)
        )
    )
    rows.append(build_row("weighted avg", dict(enumerate(supports)), sum(supports)))
    accuracy = try_divide(sum(c["hits"] for c in per_class), sum(supports))
    return (
        df.groupBy(*by)
        .agg(array(*counts).alias("counts"))
        .select(*by, inline(array(*rows)), accuracy.alias("accuracy"))
    )


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and the fraction of correct predictions."""
    is_correct = col("actual").eqNullSafe(col("predicted")).cast("double")
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"), avg(is_correct).alias("accuracy")
    )


def class_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, f1 and support for each actual or predicted ``class``.

    Unlike ``classification_report``, this scales to any number of classes. Undefined metrics are 0.
    """
    is_correct = col("actual").eqNullSafe(col("predicted")).alias("is_right")
    exploded_labels = posexplode(array("actual", "predicted")).alias("role", "class")
    is_actual = col("role") == 0
    tp = count_if(is_actual & col("is_right"))
    support = count_if(is_actual)
    precision, recall = (
        try_divide(tp, total) for total in (count_if(~is_actual), support)
    )
    metrics = {
        "precision": precision,
        "recall": recall,
        "f1": _harmonic_mean(precision, recall),
    }
    metric_cols = [zeroifnull(metric).alias(name) for name, metric in metrics.items()]
    exploded_df = df.select(*by, is_correct, exploded_labels).filter(
        col("class").isNotNull()
    )
    return exploded_df.groupBy(*by, "class").agg(*metric_cols, support.alias("support"))


def filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose vector has only finite values and whose ``label`` is a valid index in it."""
    return df.filter(
        is_valid_index(col("label"), col(vector_col))
        & is_finite_vector(col(vector_col))
    )


def top_k_accuracy(
    scores_df: DataFrame, by: Sequence[str] = (), ks: Mapping[str, int] = TOP_K
) -> DataFrame:
    """For each k, compute the fraction of rows whose ``label`` ranks in the top k of ``probs``."""
    ranks_df = scores_df.select(
        *by, rank_at_index(col("label"), col("probs")).alias("rank")
    )
    accuracies = [
        avg((col("rank") < k).cast("double")).alias(name) for name, k in ks.items()
    ]
    return ranks_df.groupBy(*by).agg(count("*").alias("n_rows"), *accuracies)


def regression_error(
    df: DataFrame, target_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and the MSE and RMSE of ``prediction`` against ``target_col``."""
    mse = avg((col(target_col) - col("prediction")) ** 2)
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"), mse.alias("mse"), sqrt(mse).alias("rmse")
    )
