"""Streaming job that extracts crops from font sheets as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from foldwise.operators.cleaning import REASON
from foldwise.plans.fonts.sheets import cut_sheets, listed, with_pixel_digest
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import stream_table
from foldwise.streaming.sinks import append_checked


def font_crops_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming sheet's crops to the output table and quarantine invalid sheets."""
    folder = OutputFolder.for_job(spark, "font_crops_stream", output_dir)
    sheets_df = cut_sheets(
        listed(stream_table(spark, data_dir, "font_files", files_per_batch))
    )
    exploded_df = sheets_df.select("path", inline_outer("crops"), REASON)
    crops_and_rejects_df = exploded_df.filter(
        col("crop_no").isNotNull() | col(REASON).isNotNull()
    )
    return with_pixel_digest(append_checked(crops_and_rejects_df, folder, "crop_log"))
