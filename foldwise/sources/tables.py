"""Schemas and readers for the input tables, and small DataFrames built from literal records."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.runtime import get_parallelism

_BATCH_BYTES_PER_TASK = 512 * 2**20

# Tables that store a whole file per row, and the Parquet reader batch size to use for them.
_FILE_TABLES = ("csv_exports", "font_archives", "font_files")
_FILES_PER_READ = 128
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"

SCHEMAS = {
    "patients": """
        patient_id bigint, age int, sex int, chest_pain string, rest_bp int, chol int, fbs int,
        rest_ecg int, max_hr int, ex_ang int, oldpeak double, slope int, ca string, thal string,
        ahd string""",
    "patient_intake": """
        request_id bigint, case_id bigint, received_at timestamp_ntz, age int, sex string,
        chest_pain string, rest_bp int, chol int, fbs string, rest_ecg string, max_hr int,
        ex_ang string, oldpeak double, slope string, ca string, thal string""",
    "credit_accounts": """
        account_id bigint, income double, credit_limit int, rating int, cards int, age int,
        education int, gender string, student string, married string, ethnicity string,
        balance double""",
    "credit_applicants": """
        application_id bigint, submitted_at timestamp_ntz, income double, credit_limit int,
        rating int, cards int, age int, education int,
        flags array<struct<name: string, value: int>>""",
    "csv_exports": "file_id bigint, dataset string, exported_at timestamp_ntz, content string",
    "font_archives": "archive_id bigint, uploaded_at timestamp_ntz, content binary",
    "font_files": "path string, modified_at timestamp_ntz, content binary",
    "font_catalog": "font_id bigint, file_name string",
    "glyph_crops": "crop_id bigint, font_id bigint, pixels binary",
    "risk_scores": """
        score_id bigint, model_id bigint, patient_id bigint, scored_at timestamp_ntz,
        probability double""",
    "crop_scores": "score_id bigint, model_id bigint, label int, probs array<double>",
    "epoch_logits": """
        run_id bigint, epoch int, split string, sample_id bigint, label int,
        logits array<float>""",
}


def configure_for_large_rows(spark: SparkSession) -> None:
    """Lower the session's Parquet batch size for rows that hold a whole file or image.

    Spark decodes 4,096 rows per batch, which for 160 KB sheets is 660 MB per task. There is no
    per-read option and the setting is read at execution time, so the old value is not restored.
    """
    batch_size = min(int(spark.conf.get(_READER_BATCH_SIZE_KEY)), _FILES_PER_READ)
    spark.conf.set(_READER_BATCH_SIZE_KEY, batch_size)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a single file or a folder of files."""
    if name in _FILE_TABLES:
        configure_for_large_rows(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up its files as they arrive.

    Each micro-batch is limited to ``files_per_batch`` files, or by default a few splits per task.
    """
    if name in _FILE_TABLES:
        configure_for_large_rows(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_TASK
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the source skips files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def from_records(
    spark: SparkSession, records: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal tuples or mappings keyed by column name."""
    struct = StructType.fromDDL(schema)
    rows = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(struct.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
