"""Input tables read directly from folders of raw files.

The binary file source lists the folder first and reads a file only if its content is used, so
counting or sampling paths opens no files. Each file is loaded as a single value of at most 2 GB;
for larger files, use ``foldwise.sources.large_archives`` or ``foldwise.sources.large_csv``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when, xxhash64
from pyspark.sql.types import DoubleType, StructType

from foldwise.functions.paths import file_name
from foldwise.operators.cleaning import REASON, align_columns, coerce_numeric
from foldwise.operators.ordering import latest_per_key
from foldwise.sources.large_archives import scan_archive
from foldwise.sources.outputs import LARGE_ROW_OPTIONS
from foldwise.sources.tables import escape_glob


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files of any size with a common header; infer the schema if omitted."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        nullValue="NA",
        escape='"',
    )


def records_in(
    spark: SparkSession, folder: str, schema: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a folder's well-formed CSV files, of any size, and deduplicate them by key.

    ``headers`` maps each column of ``schema`` to its CSV header; the first column is the key.
    Missing columns and values that cannot be cast to their numeric type become null.
    """
    fields = StructType.fromDDL(schema).fields
    # Spark names an unnamed first column "_c0".
    source_cols = [headers[field.name] or "_c0" for field in fields]
    aligned_df = align_columns(scan_csv(spark, f"{folder}/*.csv"), source_cols, None)
    double_cols = [field.name for field in fields if field.dataType == DoubleType()]
    coerced_df = coerce_numeric(
        aligned_df.toDF(*(field.name for field in fields)), double_cols
    )
    typed_df = coerced_df.select(
        *(col(field.name).try_cast(field.dataType) for field in fields)
    )
    key, *value_cols = typed_df.columns
    return latest_per_key(typed_df.dropna(subset=key), [key], value_cols)


def scan_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read name, modified_at and content of files directly in ``folder`` that end in ``suffix``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    return files_df.select(
        file_name(col("path")).alias("name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def csv_exports_in(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read a folder's CSV files with the ``csv_exports`` schema."""
    return scan_files(spark, folder, ".csv").select(
        xxhash64(lit(dataset), "name", "modified_at").alias("file_id"),
        lit(dataset).alias("dataset"),
        col("modified_at").alias("exported_at"),
        col("content").cast("string"),
    )


def font_archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ZIP files with the ``font_archives`` schema."""
    return scan_files(spark, folder, ".zip").select(
        xxhash64("name", "modified_at").alias("archive_id"),
        col("modified_at").alias("uploaded_at"),
        "content",
    )


def font_files_in(spark: SparkSession, folder: str, listed_as: str) -> DataFrame:
    """Read a folder's BMP files with the ``font_files`` schema and path prefix ``listed_as``."""
    return scan_files(spark, folder, ".bmp").select(
        concat_ws("/", lit(listed_as), "name").alias("path"), "modified_at", "content"
    )


def font_files_of(spark: SparkSession, archive: str) -> DataFrame:
    """Read one ZIP file of any size with the ``font_files`` schema, failing on corrupt data."""
    listing_df = spark.read.format("binaryFile").load(escape_glob(archive))
    modified_at = listing_df.select(
        F.max("modificationTime").cast("timestamp_ntz")
    ).scalar()
    member_error = raise_error(concat_ws(": ", "path", REASON))
    content = when(col(REASON).isNull(), col("content")).otherwise(member_error)
    members_df = scan_archive(spark, archive)
    return members_df.select(
        "path", modified_at.alias("modified_at"), content.alias("content")
    )


def append_new_rows(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` whose key (the first column) is not yet in the Parquet table."""
    key = df.columns[0]
    options = LARGE_ROW_OPTIONS if "content" in df.columns else {}
    df.limit(0).write.parquet(path, mode="ignore")
    existing_df = df.sparkSession.read.parquet(path).select(key)
    df.join(existing_df, key, "left_anti").write.options(**options).parquet(
        path, mode="append"
    )
