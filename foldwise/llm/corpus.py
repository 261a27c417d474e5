"""Corpus table reader, plus column expressions and joins shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, translate

from foldwise.runtime import broadcast_if_small, materialize, repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_texts(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``cols``; repartition if needed for parallelism."""
    return repartition_if_small(docs).select(
        col("doc_id").cast("bigint"), text_or_empty(), *cols
    )


def select_utf8_texts(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Like ``select_texts``, but replace invalid UTF-8 bytes with U+FFFD."""
    return select_texts(docs, *cols).withColumn("text", make_valid_utf8("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids`` (null-safe semi join)."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids`` (null-safe anti join)."""
    return _join_on_ids(docs, ids, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting ``ids`` if small and otherwise shuffling ``docs`` once."""
    lookup = broadcast_if_small(
        materialize(ids.select(col("doc_id").alias("listed_id")))
    )
    return docs.join(lookup, docs["doc_id"].eqNullSafe(lookup["listed_id"]), how)
