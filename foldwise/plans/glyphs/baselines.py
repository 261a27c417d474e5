"""LDA and KNN baseline font classifiers for comparison with the network on the same test set."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from foldwise.functions.arrow import from_matrix, to_images
from foldwise.models.class_discriminant import ClassDiscriminant, fit_class_discriminant
from foldwise.models.knn import KnnModel, KnnSettings
from foldwise.operators.cleaning import union_all
from foldwise.operators.encoding import FEATURES
from foldwise.operators.metrics import accuracy, class_report
from foldwise.operators.splits import TEST, TRAIN, VAL
from foldwise.plans.glyphs.prepare import CROP_SIZE, split_crops
from foldwise.runtime import run_concurrently, materialize
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table

NUM_NEIGHBOURS = 17


def _pixel_row_sums() -> Column:
    """Sum each pixel row of a crop to capture letter height and font weight."""

    @arrow_udf("array<double>")
    def row_sums(pixels: pa.Array) -> pa.Array:
        return from_matrix(
            to_images(pixels, CROP_SIZE, CROP_SIZE).sum(axis=2, dtype=float)
        )

    return row_sums("pixels").alias(FEATURES)


def glyph_baseline_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Predict the font of each test crop with LDA and KNN.

    Both models are fitted on the pixel row sums of the training crops. Writes ``predictions`` and
    the per-model ``accuracy`` and ``class_report``, and returns ``predictions``.
    """
    folder = OutputFolder.for_job(spark, "glyph_baseline_study", output_dir)
    crops = split_crops(read_table(spark, data_dir, "glyph_crops")).filter(
        col("split") != VAL
    )
    id_label_cols = col("crop_id").alias("id"), col("font_id").alias("label")
    features_df = materialize(crops.select(*id_label_cols, "split", _pixel_row_sums()))
    train_df, test_df = (
        features_df.filter(col("split") == name).drop("split") for name in (TRAIN, TEST)
    )

    def predict(model_name: str, model: ClassDiscriminant | KnnModel) -> DataFrame:
        return model.with_classes(test_df, col("label")).select(
            lit(model_name).alias("model"),
            col("id").alias("crop_id"),
            col("label").alias("font_id"),
            col("predicted").alias("predicted_font_id"),
            "confidence",
            "p_true",
        )

    prediction_dfs = run_concurrently(
        spark,
        lambda: predict("LDA", fit_class_discriminant(train_df, CROP_SIZE)),
        lambda: predict(
            "KNN", KnnModel(KnnSettings(k, "manhattan"), CROP_SIZE, train_df)
        ),
    )
    predictions = folder.write("predictions", union_all(prediction_dfs))
    eval_df = predictions.withColumnsRenamed(
        {"font_id": "actual", "predicted_font_id": "predicted"}
    )
    report = class_report(eval_df, ["model"]).withColumnRenamed("class", "font_id")
    folder.write_all({"accuracy": accuracy(eval_df, ["model"]), "class_report": report})
    return predictions
