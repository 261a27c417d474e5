"""Jobs that label, deduplicate, split, batch and augment the stored crops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, when

from foldwise.functions.paths import stem
from foldwise.functions.pixels import intensities
from foldwise.functions.seeded import random_bits, shuffle_key
from foldwise.operators.augment import (
    TRAINING_STEPS,
    Step,
    augment,
    random_jitter,
    random_rotation,
    random_translation,
    random_zoom,
)
from foldwise.operators.crops import thin_crops
from foldwise.operators.ordering import with_row_index
from foldwise.operators.splits import (
    TRAIN,
    assign_minibatches,
    three_way_counts,
    three_way_split,
    three_way_split_wide,
)
from foldwise.runtime import broadcast_if_small, materialize, repartition_if_small
from foldwise.sources.tables import read_table

CROP_SIZE = 32
SEED = 42
BATCH_SIZE = 64

# Epochs for which the batching and augmentation jobs generate rows.
EPOCHS = (1, 2)
# The brightness and contrast strengths, in percent, that the jitter job compares.
JITTER_STRENGTHS = (0, 20)


def is_valid_crop() -> Column:
    """Return whether a row holds exactly one 32x32 image. The result is never null."""
    return length("pixels").eqNullSafe(CROP_SIZE * CROP_SIZE)


def _filter_labelled_crops(crops: DataFrame) -> DataFrame:
    return crops.filter(is_valid_crop() & col("font_id").isNotNull())


def _split_shuffle_key() -> Column:
    return shuffle_key(SEED, "split", "crop_id")


def split_crops(crops: DataFrame) -> DataFrame:
    """Split the valid, labelled crops 70/15/15, stratified by font, keeping their pixels."""
    return three_way_split_wide(
        _filter_labelled_crops(crops), _split_shuffle_key(), "font_id"
    )


def _read_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "glyph_crops")


def _read_valid_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_crops(spark, data_dir).filter(is_valid_crop()), "crop_id"
    )


def _explode_epochs(crops: DataFrame) -> DataFrame:
    return crops.select(explode(lit(list(EPOCHS))).alias("epoch"), "*")


def _apply_augmentation(step: Step, crops: DataFrame) -> DataFrame:
    return augment(
        crops.select("crop_id", "pixels"), [step], CROP_SIZE, SEED, ["crop_id"]
    )


def glyph_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalog by file name and join each crop to its class id and font name."""
    catalog = read_table(spark, data_dir, "font_catalog").filter(
        col("file_name").isNotNull()
    )
    classes = with_row_index(catalog, ["file_name", "font_id"]).select(
        "font_id",
        col("place").cast("int").alias("class_id"),
        stem(col("file_name")).alias("font_name"),
    )
    crops = _read_crops(spark, data_dir).join(
        broadcast_if_small(materialize(classes)), "font_id"
    )
    return crops.select("crop_id", "font_id", "class_id", "font_name")


def glyph_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop near-blank crops, deduplicate within each font and keep the first 50 per font."""
    return thin_crops(
        _filter_labelled_crops(_read_valid_crops(spark, data_dir)), "font_id", "crop_id"
    )


def glyph_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each font's crops 70/15/15 for training, validation and testing."""
    # The split scans its input twice, so materialize it to check the pixel length only once.
    ids_df = materialize(
        _filter_labelled_crops(_read_crops(spark, data_dir)).drop("pixels")
    )
    return three_way_split(ids_df, _split_shuffle_key(), "font_id")


def glyph_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crops per font and split to identify fonts with no training or validation crops."""
    counts = three_way_counts(
        _filter_labelled_crops(_read_crops(spark, data_dir)), "font_id"
    )
    return counts.withColumnsRenamed({"n_rows": "n_crops", "group_total": "font_total"})


def glyph_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign crops to minibatches of 64 per split, reshuffling only training crops each epoch."""
    sort_key = when(
        col("split") == TRAIN, random_bits(SEED, "order", "crop_id", "epoch")
    )
    crops = _explode_epochs(glyph_split(spark, data_dir)).withColumn("draw", sort_key)
    batched_df = assign_minibatches(
        crops, ["draw", "font_id", "crop_id"], BATCH_SIZE, ["epoch", "split"]
    )
    return batched_df.select("epoch", "crop_id", "split", "batch_no", "slot")


def glyph_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate each crop by a random angle of up to 15 degrees."""
    return _apply_augmentation(random_rotation(), _read_valid_crops(spark, data_dir))


def glyph_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each crop by a random integer offset of up to 8 pixels on each axis."""
    return _apply_augmentation(random_translation(), _read_valid_crops(spark, data_dir))


def glyph_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoom each crop by a random factor from 0.9 to 1.1."""
    return _apply_augmentation(random_zoom(), _read_valid_crops(spark, data_dir))


def glyph_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply random brightness and contrast jitter to each crop at strengths of 0% and 20%."""
    strength_pct = explode(lit(list(JITTER_STRENGTHS))).alias("strength_pct")
    crops = _read_valid_crops(spark, data_dir).select("crop_id", strength_pct, "pixels")
    strength = col("strength_pct") / 100
    return augment(
        crops, [random_jitter(strength, strength)], CROP_SIZE, SEED, ["crop_id"]
    )


def glyph_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly rotate, translate and zoom training crops per epoch; other splits are unchanged."""
    crops = _explode_epochs(split_crops(_read_valid_crops(spark, data_dir)))
    is_train = col("split") == TRAIN
    return augment(
        crops, TRAINING_STEPS, CROP_SIZE, SEED, ["crop_id", "epoch"], is_train
    )


def glyph_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize pixel bytes to network inputs ranging from 0 (black) to 1 (white)."""
    intensities_col = intensities(col("pixels"), CROP_SIZE).alias("intensities")
    return _read_valid_crops(spark, data_dir).select(
        "crop_id", "font_id", intensities_col
    )
