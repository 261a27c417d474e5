"""Column alignment, type coercion and filtering of invalid rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, transform, when
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from foldwise.functions.numbers import code_text, is_finite, parse_decimal

REASON = "reason"


def is_floating(df: DataFrame, column: str) -> bool:
    """Return whether the column is floating-point and can therefore hold NaN or infinity."""
    return isinstance(df.schema[column].dataType, (FloatType, DoubleType))


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null, NaN or infinity in ``columns`` (default: all)."""
    conditions = [
        is_finite(col(name)) if is_floating(df, name) else col(name).isNotNull()
        for name in columns or df.columns
    ]
    return reduce(operator.and_, conditions)


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``columns`` (default: all)."""
    return df.filter(is_complete(df, columns))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double; values that do not parse as a finite number become null."""
    return df.withColumns(
        {name: parse_decimal(col(name).cast("string")) for name in columns}
    )


def coerce_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise numeric category codes, stored as numbers or text, to canonical strings.

    Values that are not finite numbers become null.
    """
    exprs = {name: col(name).cast("string") for name in columns}
    non_integral = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, IntegralType)
    ]
    if len(non_integral) <= 2:
        return df.withColumns(
            exprs | {name: code_text(exprs[name]) for name in non_integral}
        )
    # Share one parser expression; more copies make the generated code too long for JVM compilation.
    normalised = transform(array(*(exprs[name] for name in non_integral)), code_text)
    exprs |= {name: get("_respelt", i) for i, name in enumerate(non_integral)}
    return df.withColumn("_respelt", normalised).withColumns(exprs).drop("_respelt")


def align_columns(
    df: DataFrame, columns: Sequence[str], fill_value: object = 0
) -> DataFrame:
    """Conform ``df`` to ``columns``: reorder them, drop extra ones and fill missing ones."""

    def column_or_default(name: str) -> Column:
        quoted = "`" + name.replace("`", "``") + "`"
        return col(quoted) if name in df.columns else lit(fill_value).alias(name)

    return df.select(*map(column_or_default, columns))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def invalid_measure_reason(columns: Sequence[str]) -> Column:
    """Return a rejection reason naming the first null, NaN or infinite column, or null if none."""
    return coalesce(
        *(
            when(~is_finite(col(name)), f"{name} is missing or not finite")
            for name in columns
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated_df.filter(col(REASON).isNull()).drop(REASON)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their rejection ``reason``."""
    return validated_df.filter(col(REASON).isNotNull())
