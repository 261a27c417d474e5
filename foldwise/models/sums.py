"""Fixed-size array sums over a whole table, from which the models are solved."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from foldwise.functions.arrow import from_matrix, to_matrix

# No process receives more partial sums than this at once, unless a single one is larger.
FAN_IN_BYTES = 256 * 2**20

# Few enough rows for the intermediate arrays to stay in the CPU cache.
_ROWS_PER_CHUNK = 512

# Sparse sums are merged once this many more are waiting than the last merge left.
_MAX_PENDING_SUMS = 2**22
_SUMS_PER_ROW = 2**18

# Distinct integer keys and an integer for each.
SparseSum = tuple[np.ndarray, np.ndarray]


def sum_over_partitions(
    df: DataFrame,
    summands: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Add up the arrays that ``summands`` yields for each partition's Arrow batches.

    Every partition sends one array. If they are too many for one process, each is cut into slices,
    and one shuffle adds up every slice in a task of its own. Either way the partitions are added in
    their order, so the result is the same to the last bit.
    """
    size = math.prod(shape)
    partitions = df.rdd.getNumPartitions()
    slices = min(size, partitions * size * np.dtype(dtype).itemsize // FAN_IN_BYTES + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for summand in summands(batches):
            total += summand
        partition = TaskContext.get().partitionId()
        for number, own in enumerate(np.array_split(total.ravel(), slices)):
            yield pa.record_batch(
                {"slice": [number], "partition": [partition], "sum": [own.tobytes()]}
            )

    def add_slice(parts: pa.Table) -> pa.Table:
        in_order = (
            parts["sum"][row].as_buffer() for row in np.argsort(parts["partition"])
        )
        total = sum(np.frombuffer(own, dtype) for own in in_order)
        return pa.table({"slice": parts["slice"][:1], "sum": [total.tobytes()]})

    if not partitions:
        return np.zeros(shape, dtype)
    partials = df.mapInArrow(
        sum_partition, "slice bigint, partition bigint, sum binary"
    )
    if slices == 1:
        added = add_slice(partials.toArrow())
    else:
        by_slice = partials.groupBy("slice").applyInArrow(
            add_slice, "slice bigint, sum binary"
        )
        added = by_slice.toArrow()
    in_order = (added["sum"][row].as_buffer() for row in np.argsort(added["slice"]))
    return np.concatenate([np.frombuffer(own, dtype) for own in in_order]).reshape(
        shape
    )


def summarise_sums(
    df: DataFrame,
    partial_sums: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    summaries: Sequence[Callable[[np.ndarray], np.ndarray]],
) -> list[np.ndarray]:
    """Like ``sum_over_partitions`` for sums too large to collect, of which a summary will do.

    ``partial_sums`` gives a partition's array for each of the ``summaries``. One task per summary
    adds up its arrays as they pass, in the partitions' order. Sums and summaries are flattened.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, own in enumerate(partial_sums(batches)):
            yield pa.record_batch(
                {"slice": [number], "partition": [partition], "sum": [own.tobytes()]}
            )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            number = batch["slice"][0].as_py()
            total = sum((np.frombuffer(own.as_buffer()) for own in batch["sum"]), total)
        summary = summaries[number](total).astype(float)
        yield pa.record_batch({"slice": [number], "summary": [summary.tobytes()]})

    partials = df.mapInArrow(
        sum_partition, "slice bigint, partition bigint, sum binary"
    )
    dealt = partials.repartitionById(len(summaries), partials["slice"].cast("int"))
    in_order = dealt.sortWithinPartitions("partition")
    found = in_order.mapInArrow(summarise, "slice bigint, summary binary").toArrow()
    return [np.frombuffer(own.as_py()) for own in found.sort_by("slice")["summary"]]


def sparse_sum_over_partitions(
    df: DataFrame,
    summands: Callable[[Iterator[pa.RecordBatch]], Iterator[SparseSum]],
    run: int,
) -> DataFrame:
    """Like ``sum_over_partitions`` for counts of which most are zero, but the result is a table.

    Every partition sends its sums once, cut into slices by key, and a task adds up each slice. A
    row has some ascending ``keys`` and their ``sums``. Keys with the same quotient by ``run`` are
    always in the same row.
    """
    slices = math.isqrt(df.rdd.getNumPartitions()) + 1

    def row(number: int, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        lists = {"keys": from_matrix(keys[None]), "sums": from_matrix(sums[None])}
        return pa.record_batch({"slice": pa.array([number], pa.int32())} | lists)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = _merge_sparse_sums(summands(batches))
        slice_of = keys // run % slices
        yield from (
            row(n, keys[slice_of == n], sums[slice_of == n]) for n in range(slices)
        )

    def add_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = _merge_sparse_sums(iter_sparse_sums(batches))
        cuts = np.searchsorted(keys, keys[_SUMS_PER_ROW::_SUMS_PER_ROW] // run * run)
        yield from (
            row(0, *own) for own in zip(np.split(keys, cuts), np.split(sums, cuts))
        )

    schema = "slice int, keys array<bigint>, sums array<bigint>"
    by_slice = df.mapInArrow(sum_partition, schema).repartitionById(slices, "slice")
    return by_slice.mapInArrow(add_slice, schema).drop("slice")


def iter_sparse_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[SparseSum]:
    """Inside a task: the ``keys`` and ``sums`` of one row after the other."""
    for batch in batches:
        for keys, sums in zip(batch["keys"], batch["sums"]):
            yield keys.values.to_numpy(), sums.values.to_numpy()


def _merge_sparse_sums(parts: Iterable[SparseSum]) -> SparseSum:
    def merge(waiting: list[SparseSum]) -> SparseSum:
        keys, sums = map(np.concatenate, zip(*waiting))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order[starts]], np.add.reduceat(sums[order], starts)

    waiting, excess = [(np.zeros(0, np.int64),) * 2], 0
    for part in parts:
        waiting.append(part)
        if (excess := excess + len(part[0])) > _MAX_PENDING_SUMS + len(waiting[0][0]):
            waiting, excess = [merge(waiting)], 0
    return merge(waiting)


def sum_over_batches(
    df: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add up ``summand`` over all rows of ``df``, taken in small Arrow batches."""

    def summands(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                yield summand(batch.slice(start, _ROWS_PER_CHUNK))

    return sum_over_partitions(df, summands, shape)


def add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    """``matrix`` after a leading column of ones, which stands for the intercept."""
    return np.column_stack([np.ones(len(matrix)), matrix])


def gram_by_group(
    df: DataFrame,
    vector: Column,
    width: int,
    group: Column,
    groups: int,
    squares: bool = False,
    only: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Per ``group`` from 0, the sum of the outer products of the rows (1, x) or (1, x, x^2).

    The first row of a result holds the count and the plain sums. Results add up, so one pass gives
    the moments of every union of groups, such as all folds but one. ``only`` picks the elements
    of the vector that make up x.
    """

    def grams(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch["vector"], width)[:, only]
        rows = add_intercept_column(
            np.hstack([values, values**2]) if squares else values
        )
        group_of_row = batch["group"].to_numpy()
        members = (rows[group_of_row == number] for number in range(groups))
        return np.stack([block.T @ block for block in members])

    side = 1 + len(np.arange(width)[only]) * (2 if squares else 1)
    vectors = df.select(vector.alias("vector"), group.alias("group"))
    return sum_over_batches(vectors, grams, (groups, side, side))


def mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean and population covariance of the rows behind one result of ``gram_by_group``."""
    if gram[0, 0] == 0:
        raise ValueError(
            "cannot fit a model on no rows, or without rows of every class"
        )
    mean = gram[0, 1:] / gram[0, 0]
    return mean, gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)
