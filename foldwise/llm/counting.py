"""Count a corpus's words or n-grams as 64-bit keys, and sum their values per text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, floor, log2, xxhash64

from foldwise.llm.words import (
    run_starts,
    segment_sums,
    text_chunks,
    to_list_array,
    to_utf8,
)
from foldwise.runtime import materialize

# Maps UTF-8 texts to a flat array of their keys, in order, and each text's offsets into it.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# A task merges its buffered counts above this size, and flushes if over half this many remain.
_PENDING_COUNTS = 2**21


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return partial counts ``n`` of each ``key`` in the texts of each integer ``group``.

    Counts are pre-aggregated within each task, so frequent keys add very little shuffle data.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_counts: dict[int, list] = {}
        num_buffered = 0
        for chunk in text_chunks(map(_sort_by_group, batches), 2**20):
            groups = chunk["group"].to_numpy()
            for group in np.unique(groups).tolist():
                keys, _ = extract_keys(to_utf8(chunk["text"].filter(groups == group)))
                group_counts.setdefault(group, []).append(
                    np.unique(keys, return_counts=True)
                )
                num_buffered += len(group_counts[group][-1][0])
            if num_buffered > _PENDING_COUNTS:
                group_counts = {
                    group: [_merge(parts)] for group, parts in group_counts.items()
                }
                num_buffered = sum(
                    len(keys) for keys, _ in chain(*group_counts.values())
                )
                if 2 * num_buffered > _PENDING_COUNTS:
                    yield from _rows(group_counts)
                    group_counts, num_buffered = {}, 0
        yield from _rows(group_counts)

    return texts.select("group", "text").mapInArrow(
        count_partition, "group int, key bigint, n bigint"
    )


def _sort_by_group(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort by group. Texts in a group share keys, so single-group chunks yield fewer counts."""
    return batch.sort_by("group")


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def _rows(group_counts: dict[int, list]) -> Iterator[pa.RecordBatch]:
    for group, parts in group_counts.items():
        keys, counts = _merge(parts)
        groups = np.full(len(keys), group, np.int32)
        table = pa.table({"group": groups, "key": keys.astype(np.int64), "n": counts})
        yield from table.to_batches(2**16)


class _KeyIndex:
    """Multi-level hash index for vectorised lookups in keys sorted by descending frequency.

    On a collision the earliest key gets the slot, so a single probe resolves nearly all lookups.
    The remaining keys overflow into successively smaller tables.
    """

    def __init__(self, keys: np.ndarray):
        self._keys, self._tables = keys, []
        pending = np.arange(len(keys), dtype=np.int32)
        while len(pending):
            table = np.zeros(2 << len(pending).bit_length(), np.int32)
            slots = self._slots(keys[pending], len(self._tables), table)
            table[slots[::-1]] = pending[::-1]
            pending = pending[table[slots] != pending]
            self._tables.append(table)

    def places(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        if level == len(self._tables):
            return np.full(len(keys), -1)
        table = self._tables[level]
        indices = table.take(self._slots(keys, level, table)).astype(np.intp)
        if len(misses := np.flatnonzero(self._keys.take(indices) != keys)):
            indices[misses] = self.places(keys[misses], level + 1)
        return indices

    @staticmethod
    def _slots(keys: np.ndarray, level: int, table: np.ndarray) -> np.ndarray:
        hashes = keys * pow(0x9E3779B97F4A7C15, level + 1, 2**64)
        hashes >>= 65 - len(table).bit_length()
        return hashes.view(np.int64)


def sum_per_text(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    broadcast_keys: int,
) -> DataFrame:
    """Return, per text, ``n_keys`` and the sum of each ``lookup_df`` value column over its keys.

    ``lookup_df`` contains every ``key`` in the texts, its occurrence count ``n``, and value columns
    of type double. Up to ``broadcast_keys`` of the most frequent keys are broadcast and looked up
    map-side. The rest go through a shuffle join, which therefore has no hot keys.

    Rows with the same ``doc_id`` and text are deduplicated; ``text_key`` is a hash of the text.
    """
    lookup_df = materialize(lookup_df)
    value_cols = [name for name in lookup_df.columns if name not in ("key", "n")]
    is_frequent = F.col("n") > _find_rare_key_threshold(lookup_df, broadcast_keys)
    frequent = lookup_df.filter(is_frequent).toArrow().sort_by([("n", "descending")])
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        # Missing keys get index -1, which selects the zero appended to each column.
        (
            frequent["key"].to_numpy(),
            [np.append(frequent[name], 0.0) for name in value_cols],
        )
    )

    def sum_frequent_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (frequent_keys, arrays), key_index = frequent_broadcast.value, None
        for chunk in text_chunks(batches):
            key_index = key_index or _KeyIndex(frequent_keys.view(np.uint64))
            keys, offsets = extract_keys(to_utf8(chunk["text"]))
            indices = key_index.places(keys)
            misses = np.flatnonzero(indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_key": chunk["text_key"],
                    "n_keys": np.diff(offsets),
                    "rare": to_list_array(
                        keys[misses], np.searchsorted(misses, offsets)
                    ),
                }
                | {
                    col: segment_sums(arr[indices], offsets)
                    for col, arr in zip(value_cols, arrays)
                }
            )

    partial_df = texts.select(
        "doc_id", xxhash64("text").alias("text_key"), "text"
    ).mapInArrow(
        sum_frequent_keys,
        "doc_id bigint, text_key bigint, n_keys bigint, rare array<bigint>, "
        + ", ".join(f"{name} double" for name in value_cols),
    )
    partial_df = materialize(partial_df.dropDuplicates(["doc_id", "text_key"]))
    rare_df = partial_df.select("doc_id", "text_key", explode("rare").alias("key"))
    rare_df = rare_df.join(lookup_df.filter(~is_frequent), "key").drop("key", "n")
    return (
        partial_df.drop("rare")
        .unionByName(rare_df, allowMissingColumns=True)
        .groupBy("doc_id", "text_key")
        .agg(*(F.sum(name).alias(name) for name in ["n_keys", *value_cols]))
    )


def _find_rare_key_threshold(counts_df: DataFrame, max_keys: int) -> int:
    """Return a count that at most ``max_keys`` keys exceed, using a small log-scale histogram."""
    bins = counts_df.groupBy(floor(4 * log2("n"))).agg(
        F.max("n").alias("n"), count("*")
    )
    total_keys = 0
    for _, max_count, num_keys in sorted(bins.collect(), reverse=True):
        total_keys += num_keys
        if total_keys > max_keys:
            return max_count
    return 0
