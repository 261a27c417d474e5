"""Column profiles of the raw tables: schemas, missing values, distributions and value counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from foldwise.operators.cleaning import union_all
from foldwise.operators.ordering import top_n
from foldwise.operators.profiling import (
    describe_categorical,
    describe_numeric,
    missing_profile,
    rank_levels,
    sketch_numeric,
    value_counts,
)
from foldwise.runtime import run_concurrently
from foldwise.sources.csv import infer_csv_schemas
from foldwise.sources.tables import read_table

CATEGORICAL_COLUMNS = {
    "patients": (
        "sex",
        "chest_pain",
        "fbs",
        "rest_ecg",
        "ex_ang",
        "slope",
        "thal",
        "ahd",
        "ca",
    ),
    "credit_accounts": (
        "cards",
        "education",
        "gender",
        "student",
        "married",
        "ethnicity",
    ),
}


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    def profile_table(table_name: str) -> DataFrame:
        profile_df = profile_fn(read_table(spark, data_dir, table_name), table_name)
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(profile_table, name) for name in CATEGORICAL_COLUMNS)
        )
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the leading id column."""
    return [
        field.name for field in df.schema[1:] if isinstance(field.dataType, NumericType)
    ]


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and missing count, and its table's complete row count."""
    return _profile_tables(spark, data_dir, lambda df, _: missing_profile(df))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of each numeric column."""
    return _profile_tables(
        spark, data_dir, lambda df, _: describe_numeric(df, _numeric_columns(df))
    )


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's quartiles and distinct count without shuffling values."""
    return _profile_tables(
        spark, data_dir, lambda df, _: sketch_numeric(df, _numeric_columns(df))
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each categorical column's values by frequency, including nulls for accounts only."""

    def count_values(df: DataFrame, table_name: str) -> DataFrame:
        return value_counts(
            df,
            CATEGORICAL_COLUMNS[table_name],
            keep_nulls=table_name == "credit_accounts",
        )

    return rank_levels(
        _profile_tables(spark, data_dir, count_values), by=["table_name", "column_name"]
    )


def patients_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column in ``patients``."""
    patients = read_table(spark, data_dir, "patients")
    string_cols = [name for name, data_type in patients.dtypes if data_type == "string"]
    return describe_categorical(patients, string_cols)


def patients_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw patient records with the lowest ids."""
    return top_n(read_table(spark, data_dir, "patients"), ["patient_id"])


def credit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw account records with the lowest ids."""
    return top_n(read_table(spark, data_dir, "credit_accounts"), ["account_id"])


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw CSV file's schema independently and count missing values per column."""
    return infer_csv_schemas(read_table(spark, data_dir, "csv_exports"))
