"""Exact-size holdout splits, folds, samples and batches.

Each operator orders the rows by a shuffle key (see ``foldwise.functions.seeded``), which must be
unique per row, so assignments are deterministic regardless of the cluster or input order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from foldwise.functions.numbers import integer_divide
from foldwise.functions.vectors import bind_once
from foldwise.operators.ordering import (
    SortOrder,
    top_n,
    shuffle_bucket,
    shuffle_bucket_count,
    with_row_index,
    with_shuffled_row_index,
)
from foldwise.runtime import broadcast_if_small, collect_bounded, materialize

TRAIN, VAL, TEST = "train", "val", "test"

# Percent of a group's rows for training and for validation; the rest are test rows.
THREE_WAY_PERCENTS = (70, 15)

MAX_STRATA = 64


def allocate_by_largest_remainder(total: int, sizes: Mapping) -> dict:
    """Allocate ``total`` rows to classes in proportion to size, breaking ties by lowest label."""
    num_rows = sum(sizes.values())
    allocations = {label: total * size // num_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total * sizes[label] % num_rows), label)
    )
    for label in by_remainder[: total - sum(allocations.values())]:
        allocations[label] += 1
    return allocations


def holdout_split(
    df: DataFrame, key: Column, test_fraction: Fraction, label_col: str | None = None
) -> DataFrame:
    """Add a ``split`` column that holds out exactly ``ceil(test_fraction * n)`` test rows.

    With ``label_col``, the split is stratified by class. The table is never shuffled: one pass
    counts the keys per bucket, a second finds each class's last test key within one bucket, and
    rows are then assigned by comparing against that cutoff.
    """
    stratum = col(label_col) if label_col else lit(0)
    num_buckets = shuffle_bucket_count(df.sparkSession)
    keys = df.select(stratum.alias("stratum"), key.alias("key")).withColumn(
        "slice", shuffle_bucket(col("key"), num_buckets)
    )
    bucket_counts = collect_bounded(
        keys.groupBy("stratum", "slice").count(),
        MAX_STRATA * num_buckets,
        "class slices to stratify by",
    )
    if any(row.stratum is None for row in bucket_counts):
        raise ValueError(f"cannot stratify by {label_col!r}, which has null values")

    cutoffs = _find_split_cutoffs(sorted(bucket_counts), test_fraction)
    window = Window.partitionBy("stratum", "slice").orderBy("key")
    last_test_keys = (
        keys.filter(
            col("slice")
            == _lookup_by_stratum({s: bucket for s, (bucket, _) in cutoffs.items()})
        )
        .withColumn("number", row_number().over(window))
        .filter(
            col("number")
            == _lookup_by_stratum({s: row_num for s, (_, row_num) in cutoffs.items()})
        )
        .select("stratum", "key")
    )
    is_test = key <= _lookup_by_stratum(dict(last_test_keys.collect()), stratum)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _find_split_cutoffs(
    bucket_counts: Sequence[tuple], test_fraction: Fraction
) -> dict:
    """Map each class to the bucket of its last test row and the row number within that bucket."""
    sizes = defaultdict(int)
    for stratum, _, num_rows in bucket_counts:
        sizes[stratum] += num_rows
    remaining = allocate_by_largest_remainder(
        math.ceil(test_fraction * sum(sizes.values())), sizes
    )
    cutoffs = {}
    for stratum, bucket, num_rows in bucket_counts:
        if 0 < remaining[stratum] <= num_rows:
            cutoffs[stratum] = (bucket, remaining[stratum])
        remaining[stratum] -= num_rows
    return cutoffs


def _lookup_by_stratum(values: Mapping, stratum: Column | None = None) -> Column:
    stratum = col("stratum") if stratum is None else stratum
    return coalesce(
        *(when(stratum == s, value) for s, value in values.items()), lit(None)
    )


def assign_folds(
    df: DataFrame, key: Column, num_folds: int, label_col: str | None = None
) -> DataFrame:
    """Assign rows round-robin to a zero-based ``fold``, stratified by ``label_col`` if given.

    Fold sizes differ by at most one, overall and within each class.
    """
    indexed = with_shuffled_row_index(df, key, strata=[label_col] if label_col else [])
    return indexed.select(
        *df.columns, (col("place") % num_folds).cast("int").alias("fold")
    )


def three_way_sizes(
    size: Column, percents: tuple[int, int] = THREE_WAY_PERCENTS
) -> dict:
    """Return each split's row count. Train and validation round down; test gets the remainder."""
    train_size, val_size = (integer_divide(size * percent, 100) for percent in percents)
    return {TRAIN: train_size, VAL: val_size, TEST: size - train_size - val_size}


def _split_for_index(index: Column, size: Column, percents: tuple[int, int]) -> Column:
    sizes = three_way_sizes(size, percents)
    return (
        when(index < sizes[TRAIN], TRAIN)
        .when(index < sizes[TRAIN] + sizes[VAL], VAL)
        .otherwise(TEST)
    )


def three_way_split(
    df: DataFrame,
    key: Column,
    group_col: str,
    percents: tuple[int, int] = THREE_WAY_PERCENTS,
) -> DataFrame:
    """Add a ``split`` column that divides every group into training, validation and test rows."""
    split = _split_for_index(col("place"), col("group_size"), percents)
    return with_shuffled_row_index(df, key, by=[group_col]).select(
        *df.columns, split.alias("split")
    )


def three_way_split_wide(
    df: DataFrame,
    key: Column,
    group_col: str,
    percents: tuple[int, int] = THREE_WAY_PERCENTS,
) -> DataFrame:
    """Like ``three_way_split``, but for wide rows such as labelled images.

    Only the keys are shuffled, to find each group's last training and last validation key. The full
    rows are then compared against these two cutoffs. ``group_col`` must be non-null.
    """
    keys = materialize(df.select(group_col, key.alias("key")))
    cutoff_exprs = [
        F.max(when(col("split") == split, col("key"))).alias(f"_last_{split}")
        for split in (TRAIN, VAL)
    ]
    cutoffs = (
        three_way_split(keys, col("key"), group_col, percents)
        .groupBy(group_col)
        .agg(*cutoff_exprs)
    )
    split = (
        when(key <= col(f"_last_{TRAIN}"), TRAIN)
        .when(key <= col(f"_last_{VAL}"), VAL)
        .otherwise(TEST)
    )
    with_cutoffs = df.join(broadcast_if_small(materialize(cutoffs)), group_col)
    return with_cutoffs.select(*df.columns, split.alias("split"))


def three_way_split_items(
    items: Column,
    key_fn: Callable[[Column], Column],
    percents: tuple[int, int] = THREE_WAY_PERCENTS,
) -> Column:
    """Like ``three_way_split``, but for a small group stored in one row as an array of structs.

    Adds a ``split`` field to every item without a shuffle.
    """
    keyed = transform(
        items, lambda item: struct(key_fn(item).alias("key"), item.alias("item"))
    )

    def assign_splits(shuffled: Column) -> Column:
        def with_split(entry: Column, index: Column) -> Column:
            return entry["item"].withField(
                "split", _split_for_index(index, F.size(shuffled), percents)
            )

        return transform(shuffled, with_split)

    return bind_once(sort_array(keyed), assign_splits)


def three_way_counts(
    df: DataFrame, group_col: str, percents: tuple[int, int] = THREE_WAY_PERCENTS
) -> DataFrame:
    """Derive ``three_way_split`` row counts per group and split from group sizes, keeping zeros."""
    sizes = three_way_sizes(col("group_total"), percents)
    group_sizes = df.groupBy(group_col).agg(count("*").alias("group_total"))
    totals = group_sizes.agg(
        struct(*(F.sum(n).alias(split) for split, n in sizes.items()))
    )
    split_structs = [
        struct(
            lit(split).alias("split"),
            n.alias("n_rows"),
            "group_total",
            col("totals")[split].alias("split_total"),
        )
        for split, n in sizes.items()
    ]
    return group_sizes.withColumn("totals", totals.scalar()).select(
        group_col, inline(array(*split_structs))
    )


def sample_exact(
    df: DataFrame, key: Column, n: int, index_col: str = "place"
) -> DataFrame:
    """Sample ``n`` rows without replacement, or all if there are fewer, indexed from 0."""
    sampled = top_n(df.withColumn("_key", key), ["_key"], n)
    index = row_number().over(Window.orderBy("_key")) - 1
    return sampled.withColumn(index_col, index.cast("bigint")).drop("_key")


def assign_minibatches(
    df: DataFrame, order: SortOrder, batch_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` columns. Only the last batch in a group can be partial."""
    return with_row_index(df, order, by).select(
        *df.columns,
        integer_divide(col("place"), batch_size).alias("batch_no"),
        (col("place") % batch_size).cast("int").alias("slot"),
    )
