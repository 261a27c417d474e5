"""Row indexing and running totals over groups of any size.

A plain window sorts a whole group in one task. Here each group is first divided into contiguous
buckets of its sort order. Window functions run within each bucket, and a table with one row per
bucket supplies the offsets from preceding buckets. The result matches a plain window's, but no
window partition holds more than one bucket of a group's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    desc_nulls_last,
    get,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from foldwise.functions.numbers import is_finite
from foldwise.functions.seeded import uniform
from foldwise.functions.vectors import array_literal
from foldwise.runtime import materialize, get_parallelism

GROUP_COL = "_group"
BUCKET_COL = "_slice"

# Buckets are hash-partitioned, so using several per task reduces skew from collisions.
_BUCKETS_PER_TASK = 4
_SAMPLES_PER_TASK = 64

SortOrder = Sequence[Column | str]


def shuffle_bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle key buckets, which scales with cluster size, not data size."""
    return _BUCKETS_PER_TASK * get_parallelism(spark)


def shuffle_bucket(key: Column, num_buckets: Column | int) -> Column:
    """Return the bucket of a hexadecimal shuffle key. Keys are uniform, so a prefix is enough."""
    leading_28_bits = conv(substring(key, 1, 7), 16, 10).cast("bigint")
    return shiftright(leading_28_bits * num_buckets, 28)


def bucket_by_range(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add group and bucket columns for any sort order, balanced by range partitioning.

    The boundaries are resampled on every evaluation, so materialize the result before reading
    it more than once.
    """
    partitioned = df.repartitionByRange(*by, *order)
    return partitioned.withColumns(
        {GROUP_COL: struct(*by), BUCKET_COL: spark_partition_id()}
    )


def bucket_by_value(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add group and bucket columns for a numeric sort key that is unique within its group.

    The bounds come from a fixed-size sample per task, so one shuffle gives every bucket its own
    partition. Small groups share a bucket, and large groups get buckets in proportion to size.
    """
    rows = materialize(df)
    num_tasks = get_parallelism(df.sparkSession)
    group_hash = xxhash64(lit(0), *by)
    is_sampled = (
        uniform(0, rows.count(), 0, "slices", *by, value)
        < _SAMPLES_PER_TASK * num_tasks
    )
    sample = sorted(
        rows.filter(is_sampled & is_finite(value)).select(group_hash, value).collect()
    )
    bounds = [
        sample[i * len(sample) // num_tasks] for i in range(1, num_tasks) if sample
    ]
    hashes = array_literal([bound[0] for bound in bounds], "array<bigint>")
    values = array_literal([float(bound[1]) for bound in bounds], "array<double>")

    # Binary search for the number of bounds below the row, with one projection per step.
    rows = rows.withColumns(
        {GROUP_COL: struct(*by), BUCKET_COL: lit(0), "_hash": group_hash}
    )
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        bound_hash, bound = (
            get(arr, col(BUCKET_COL) + (step - 1)) for arr in (hashes, values)
        )
        is_above = (col("_hash") > bound_hash) | (col("_hash") == bound_hash) & (
            value > bound
        )
        rows = rows.withColumn(
            BUCKET_COL, col(BUCKET_COL) + when(is_above, step).otherwise(0)
        )
    return rows.drop("_hash").repartitionById(num_tasks, BUCKET_COL)


def within_bucket_window(order: SortOrder) -> WindowSpec:
    """Return a window over the rows of one bucket."""
    return Window.partitionBy(GROUP_COL, BUCKET_COL).orderBy(*order)


def across_buckets_window() -> WindowSpec:
    """Return a window over a group's buckets, for a table with one row per bucket."""
    return Window.partitionBy(GROUP_COL).orderBy(BUCKET_COL)


def running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` up to and including the current row."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sum_of_preceding_buckets(value: Column | str) -> Column:
    """Sum a per-bucket ``value`` over the group's preceding buckets."""
    window = across_buckets_window().rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(window), lit(0))


def sum_of_all_buckets(value: Column | str) -> Column:
    """Sum a per-bucket ``value`` over the whole group."""
    window = across_buckets_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(window)


def with_row_index(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    weight_col: str | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``place``, each row's zero-based index in its group by ``order``, and ``group_size``.

    With ``weight_col``, a row spans as many indices as its weight, and ``place`` is the first.
    ``totals`` maps additional output columns to expressions to sum over each row's group.
    """
    bucketed = materialize(bucket_by_range(df, order, by))
    return _index_bucketed_rows(
        bucketed, order, col(weight_col) if weight_col else lit(1), totals or {}
    )


def with_shuffled_row_index(
    df: DataFrame, key: Column, by: Sequence[str] = (), strata: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_row_index``, but order by ``strata`` and then a shuffle key, in one shuffle."""
    keyed = df.withColumns({"_key": key, GROUP_COL: struct(*by)})
    num_buckets = lit(shuffle_bucket_count(df.sparkSession))
    if by:
        # Buckets are allocated by row share, so the broadcast has fewer than num_buckets rows.
        group_sizes = materialize(keyed.groupBy(GROUP_COL).count())
        fraction = col("count") / group_sizes.agg(F.sum("count")).scalar()
        large_groups = group_sizes.select(
            GROUP_COL, ceil(fraction * num_buckets).alias("_slices")
        ).filter("_slices > 1")
        keyed = keyed.join(broadcast(large_groups), GROUP_COL, "left")
        num_buckets = coalesce("_slices", lit(1))
    key_bucket = shuffle_bucket(col("_key"), num_buckets).alias(BUCKET_COL)
    bucketed = keyed.withColumn(BUCKET_COL, struct(*strata, key_bucket)).drop("_slices")
    return _index_bucketed_rows(bucketed, ["_key"], lit(1), {}).drop("_key")


def _index_bucketed_rows(
    bucketed: DataFrame, order: SortOrder, weight: Column, totals: Mapping[str, Column]
) -> DataFrame:
    totals = {"group_size": weight, **totals}
    bucket_totals = bucketed.groupBy(GROUP_COL, BUCKET_COL).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in totals.items())
    )
    bucket_offsets = bucket_totals.select(
        GROUP_COL,
        BUCKET_COL,
        sum_of_preceding_buckets("_group_size").alias("_start"),
        *(sum_of_all_buckets(f"_{name}").alias(name) for name in totals),
    )
    return (
        bucketed.withColumn(
            "place", running_sum(weight, within_bucket_window(order)) - weight
        )
        .join(bucket_offsets, [GROUP_COL, BUCKET_COL])
        .withColumn("place", col("_start") + col("place"))
        .drop(GROUP_COL, BUCKET_COL, "_start")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the window group limit on both sides of the shuffle, so even a huge group
    shuffles at most ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``recency_cols``. Nulls rank lowest."""
    if not recency_cols:
        return df.dropDuplicates(list(key_cols))
    newest_first = [desc_nulls_last(name) for name in recency_cols]
    return top_n_per_group(df, key_cols, newest_first, 1, "_recency").drop("_recency")


def top_n(df: DataFrame, order: SortOrder, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order`` without a full sort."""
    return df.orderBy(*order).limit(n)


def rank_results(results: DataFrame, order: SortOrder) -> DataFrame:
    """Add a one-based rank, ``place``, to a table of any size, such as one row per model."""
    ranked = with_row_index(results, order).drop("group_size")
    return ranked.withColumn("place", (col("place") + 1).cast("int"))
