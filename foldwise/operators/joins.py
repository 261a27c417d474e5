"""Skew-aware lookup joins for data where one join key may account for a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foldwise.runtime import fits_broadcast, materialize, get_parallelism

# A key is hot if it holds more than 1 / _SHARES_PER_TASK of an average task's rows.
_SHARES_PER_TASK = 4


class KeyedTable:
    """A lookup table with one row per ``key``, materialized and sized once for reuse across joins.

    The column named by ``weight`` estimates how many rows on the other side have each key.
    """

    def __init__(self, lookup_df: DataFrame, key: str, weight: str):
        self.table = materialize(lookup_df)
        self._key = key
        self._weight = weight
        self._is_small = fits_broadcast(self.table)

    def attach(self, df: DataFrame, row_id_col: str, how: str = "left") -> DataFrame:
        """Join ``df`` to this table, using a broadcast join if it fits, else ``salted_join``."""
        if self._is_small:
            return df.join(broadcast(self.table), self._key, how)
        key_counts_df = self.table.select(self._key, self._weight)
        return salted_join(df, self.table, key_counts_df, row_id_col, how)


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    weight: str,
    row_id_col: str,
    how: str = "left",
) -> DataFrame:
    """Run a one-off skew-aware join through ``KeyedTable``; ``how`` is "left" or "inner"."""
    return KeyedTable(lookup_df, key, weight).attach(df, row_id_col, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    row_id_col: str,
    how: str = "left",
) -> DataFrame:
    """Run a salted shuffle join; ``key_counts_df`` holds each join key and its row count in ``df``.

    Rows with a hot key are spread across salts by hashing ``row_id_col``, and only those keys'
    lookup rows are replicated. The hot keys are broadcast, since there are at most four per task.
    """
    key, count_col = key_counts_df.columns
    total_rows = key_counts_df.agg(F.sum(count_col)).first()[0] or 0
    threshold = total_rows // (_SHARES_PER_TASK * get_parallelism(df.sparkSession)) + 1
    hot_keys_df = key_counts_df.filter(col(count_col) > threshold).select(
        key, ceil(col(count_col) / threshold).alias("_salts")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(broadcast(hot_keys_df), key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(row_id_col), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
