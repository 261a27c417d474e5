"""End-to-end profiling, from raw CSV files to summary statistics and value counts per dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from foldwise.operators.cleaning import union_all
from foldwise.operators.profiling import (
    describe_categorical,
    describe_numeric,
    missing_profile,
    rank_levels,
    value_counts,
)
from foldwise.plans.credit.prepare import load_accounts
from foldwise.plans.heart.prepare import load_patients
from foldwise.plans.profiles.columns import CATEGORICAL_COLUMNS
from foldwise.runtime import run_concurrently
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import read_table

# Maps each dataset to its loader function and the table whose schema it uses.
_DATASETS = {
    "heart": (load_patients, "patients"),
    "credit": (load_accounts, "credit_accounts"),
}


def _compute_summary_stats(records: DataFrame) -> DataFrame:
    """Return one row per column and statistic; only ``top_count`` has a ``level`` (the mode)."""

    def unpivot_stats(wide_df: DataFrame, *id_cols: str) -> DataFrame:
        stat_cols = wide_df.drop("column_name", *id_cols).columns
        cast_df = wide_df.withColumns(
            {name: col(name).cast("double") for name in stat_cols}
        )
        return cast_df.unpivot(
            ["column_name", *id_cols], stat_cols, "statistic", "value"
        )

    string_cols = [name for name, data_type in records.dtypes if data_type == "string"]
    missing_stats = unpivot_stats(
        missing_profile(records).select("column_name", "n_missing")
    )
    numeric_stats = unpivot_stats(
        describe_numeric(records, records.drop(*string_cols).columns)
    )
    string_stats = unpivot_stats(
        describe_categorical(records, string_cols), "top_value"
    )
    level = when(col("statistic") == "top_count", col("top_value")).alias("level")
    all_stats = string_stats.unionByName(
        missing_stats.union(numeric_stats), allowMissingColumns=True
    )
    return all_stats.select(
        "column_name", "statistic", lit(0).alias("place"), level, "value"
    )


def _profile_dataset(
    exports: DataFrame, dataset: str, folder: OutputFolder
) -> DataFrame:
    load_fn, table_name = _DATASETS[dataset]
    loaded_df = load_fn(exports, folder)
    records = loaded_df.drop(loaded_df.columns[0], "file_id")
    counts = value_counts(
        records, CATEGORICAL_COLUMNS[table_name], keep_nulls=dataset == "credit"
    )
    tables = {
        "summaries": _compute_summary_stats(records),
        "value_counts": rank_levels(counts),
    }
    if records.isEmpty():
        tables["summaries"] = tables["summaries"].limit(0)
    summaries, counts = folder.write_all(tables).values()
    frequencies = counts.select("column_name", lit("frequency"), "place", "level", "n")
    return summaries.union(frequencies).select(lit(dataset).alias("dataset"), "*")


def csv_profile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Load raw CSV files and report missing counts, numeric and string summaries and value counts.

    Profiles both datasets unless ``dataset`` is set to 'heart' or 'credit'. Writes each dataset's
    records, ``rejected_lines``, ``summaries`` and ``value_counts`` to its own subfolder.
    """
    folder = OutputFolder.for_job(spark, "csv_profile_report", output_dir)
    exports = read_table(spark, data_dir, "csv_exports")
    dataset_names = [dataset] if dataset else list(_DATASETS)
    tasks = [
        partial(_profile_dataset, exports, name, folder.subfolder(name))
        for name in dataset_names
    ]
    return union_all(run_concurrently(spark, *tasks))
