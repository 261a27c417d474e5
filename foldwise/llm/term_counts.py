"""Exact term counts per group of documents, using length-bucketed packing.

A term of up to 8 bytes is packed into one 64-bit word, and a term of up to 16 bytes into two. These
two buckets are radix-sorted. Longer terms go into buckets of 4, 8, 16 or more words, which are
sorted bytewise. Runs of equal terms are then counted. Terms never contain a zero byte, so packing
is lossless: unlike hashing, it is reversible and collision-free.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import extend_schema
from foldwise.llm.words import ALPHABETIC, Words, sizes_to_offsets, text_chunks, to_utf8

_RADIX_SORTED_WORDS = 2
_CHUNK_BYTES = 2**20
# A task merges its buffered counts above this size, and flushes them if they still exceed half.
_MAX_PENDING_BYTES = 2**25
_ROWS_PER_BATCH = 2**16


def radix_argsort(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sort the row indices in ``order`` by unsigned ``keys``, last column most significant.

    The sort is stable. NumPy sorts each 16-bit digit with a counting sort, without comparisons.
    """
    for digits in np.ascontiguousarray(keys.view("<u2").T):
        if digits.any():
            order = order.take(np.argsort(digits.take(order), kind="stable"))
    return order


def _sort_and_mark_runs(
    terms: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order by (packed term, group) and a mask of where each run starts."""
    order = radix_argsort(groups[:, None], np.arange(len(groups)))
    width = terms.shape[1]
    if width <= _RADIX_SORTED_WORDS:
        order = radix_argsort(terms, order)
    else:
        order = order.take(
            np.argsort(terms.view(f"S{8 * width}").take(order), kind="stable")
        )
    terms = terms.take(order, axis=0)
    groups = groups.take(order)
    key_changed = (terms[1:] != terms[:-1]).any(axis=1) | (groups[1:] != groups[:-1])
    return order, np.append(True, key_changed)


class _BucketCounts(NamedTuple):
    """Term and document frequencies per (packed term, group) for one length bucket."""

    terms: np.ndarray
    groups: np.ndarray
    occurrences: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, groups: np.ndarray, text_indices: np.ndarray
    ) -> _BucketCounts:
        """Aggregate individual term occurrences, which must be ordered by ``text_indices``."""
        order, is_start = _sort_and_mark_runs(terms, groups)
        starts = np.flatnonzero(is_start)
        is_new_text = is_start | (np.diff(text_indices.take(order), prepend=-1) != 0)
        counts = np.diff(starts, append=len(order)), np.add.reduceat(
            is_new_text, starts
        )
        return cls(terms[order[starts]], groups[order[starts]], *counts)

    @classmethod
    def merged(cls, partials: Sequence[_BucketCounts]) -> _BucketCounts:
        terms, groups, *counts = map(np.concatenate, zip(*partials))
        order, is_start = _sort_and_mark_runs(terms, groups)
        starts = np.flatnonzero(is_start)
        sums = (np.add.reduceat(column.take(order), starts) for column in counts)
        return cls(terms[order[starts]], groups[order[starts]], *sums)

    def unpacked(self) -> pa.Array:
        """Decode the packed terms into an Arrow string array."""
        padded = self.terms.view(np.uint8)
        offsets = sizes_to_offsets(np.count_nonzero(padded, axis=1)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(padded[padded != 0])]
        return pa.Array.from_buffers(pa.string(), len(padded), buffers)


class _TermCounter:
    """A task's buffer of unflushed counts, bucketed by packed term width in 64-bit words."""

    def __init__(self, by: Sequence[str]):
        self._by = by
        self._groups: dict[tuple[bytes, ...], int] = {}
        self._buckets: dict[int, list[_BucketCounts]] = defaultdict(list)

    @property
    def size(self) -> int:
        all_counts = (
            counts for partials in self._buckets.values() for counts in partials
        )
        return sum(column.nbytes for counts in all_counts for column in counts)

    def add(self, chunk: pa.RecordBatch) -> None:
        keys = zip(*(to_utf8(chunk[name]) for name in self._by))
        groups = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in keys], "<u4"
        )
        words = Words.of(to_utf8(chunk["text"]), ALPHABETIC)
        text_indices = words.owners()
        _, log2_widths = np.frexp((words.ends - words.starts - 1) // 8)
        for log2_width in np.flatnonzero(np.bincount(log2_widths)).tolist():
            indices = np.flatnonzero(log2_widths == log2_width)
            width = 2**log2_width
            counts = _BucketCounts.of(
                words.packed(indices, width),
                groups[text_indices[indices]],
                text_indices[indices],
            )
            self._buckets[width].append(counts)

    def merge(self) -> None:
        for partials in self._buckets.values():
            if len(partials) > 1:
                partials[:] = [_BucketCounts.merged(partials)]

    def rows(self) -> Iterator[pa.RecordBatch]:
        self.merge()
        keys = [
            pa.array(values, pa.binary()).view(pa.string())
            for values in zip(*self._groups)
        ]
        for (counts,) in self._buckets.values():
            key_columns = {
                name: values.take(counts.groups) for name, values in zip(self._by, keys)
            }
            count_columns = {
                "term": counts.unpacked(),
                "n": counts.occurrences,
                "n_texts": counts.texts,
            }
            yield from pa.table(key_columns | count_columns).to_batches(_ROWS_PER_BATCH)


def partial_term_counts(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return partial counts per string columns ``by`` and ``term``, for the caller to sum.

    ``n`` is the term frequency and ``n_texts`` the document frequency. Terms are runs of letters
    and non-ASCII characters in ``text``, with A to Z lower-cased. No column may be null. Each task
    pre-aggregates its counts in bounded memory, so frequent terms add little to the shuffle.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TermCounter(by)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            counter.add(chunk)
            if counter.size > _MAX_PENDING_BYTES:
                counter.merge()
                if 2 * counter.size > _MAX_PENDING_BYTES:
                    yield from counter.rows()
                    counter = _TermCounter(by)
        yield from counter.rows()

    schema = extend_schema(texts.select(*by), "term string, n bigint, n_texts bigint")
    return texts.select(*by, "text").mapInArrow(count_partition, schema)
