"""Streaming jobs that maintain metrics for deployed models and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, zeroifnull

from foldwise.operators.learning_curves import epoch_history
from foldwise.operators.metrics import CONFUSION_CELLS, confusion_counts, with_rates
from foldwise.plans.evaluation.risk import BY_MODEL, get_diagnoses, filter_valid_scores
from foldwise.plans.evaluation.training_runs import BY_RUN
from foldwise.plans.heart.prepare import CLASSES
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table, stream_table
from foldwise.streaming.redelivery import deduplicate_stream, state_on_disk
from foldwise.streaming.sinks import upsert_batches


def _upsert_changes(
    changes_df: DataFrame,
    batch_id: int,
    folder: OutputFolder,
    table: str,
    key_cols: list[str],
) -> None:
    versioned_df = changes_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    folder.upsert_unique(table, versioned_df, key_cols, ["batch_id"])


def _batch_confusion_counts(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute confusion counts per model, pre-aggregating to reduce join skew on ``patient_id``."""
    agg_df = scores_df.groupBy("patient_id", *BY_MODEL, "predicted").count()
    return confusion_counts(
        agg_df.join(labels_df, "patient_id"), CLASSES, BY_MODEL, weight="count"
    )


def _merge_counts(
    stored_df: DataFrame, counts_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the models in ``counts_df``, or no rows for a replayed batch."""
    totals = [
        (col(cell) + zeroifnull(f"stored.{cell}")).alias(cell)
        for cell in CONFUSION_CELLS
    ]
    return (
        counts_df.join(
            stored_df.select(*BY_MODEL, struct("*").alias("stored")), BY_MODEL, "left"
        )
        .filter(~col("stored.batch_id").eqNullSafe(batch_id))
        .select(*BY_MODEL, *totals)
    )


def risk_rates_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each deployed classifier's confusion counts and accuracy."""
    folder = OutputFolder.for_job(spark, "risk_rates_stream", output_dir)
    table = "model_rates"
    scores_df = filter_valid_scores(
        stream_table(spark, data_dir, "risk_scores", files_per_batch)
    )
    labels_df = get_diagnoses(read_table(spark, data_dir, "patients"))

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = _batch_confusion_counts(batch_df, labels_df)
        if folder.has(table):
            counts_df = _merge_counts(folder.read(table), counts_df, batch_id)
        metrics_df = with_rates(counts_df).select(
            *BY_MODEL, *CONFUSION_CELLS, "accuracy"
        )
        _upsert_changes(metrics_df, batch_id, folder, table, BY_MODEL)

    with state_on_disk(spark):
        rates_df = upsert_batches(
            deduplicate_stream(scores_df, "score_id"), folder, table, upsert
        )
    return rates_df.drop("batch_id")


def epoch_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each run's learning curves. State is limited to a few sums per epoch."""
    folder = OutputFolder.for_job(spark, "epoch_metrics_stream", output_dir)
    epochs_df = epoch_history(
        stream_table(spark, data_dir, "epoch_logits", files_per_batch), BY_RUN
    )

    def upsert(changes_df: DataFrame, batch_id: int) -> None:
        _upsert_changes(
            changes_df, batch_id, folder, "learning_curves", [*BY_RUN, "epoch"]
        )

    return upsert_batches(epochs_df, folder, "learning_curves", upsert).drop("batch_id")
