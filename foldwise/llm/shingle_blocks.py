"""Blocking for the set similarity join: any two similar shingle sets share at least one block.

Both steps use prefix filtering. Sort all tokens in one global order. If a set can miss k tokens and
stay similar, then the first j tokens that it shares with a similar set are among its first k + j.

1. The prefilter orders long shingles first, which needs no counting, and drops the sets whose
   prefix shares too few tokens with all other prefixes combined. In most corpora few sets remain.
2. The tokens of the remaining sets are ordered by ascending document frequency, so that widely
   quoted passages come last. A set is assigned to the block of each token in that prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, pmod, posexplode, xxhash64

from foldwise.functions.seeded import mix64
from foldwise.llm.words import (
    Words,
    distinct_per_segment,
    concat_ranges,
    run_starts,
    text_chunks,
    to_list_array,
    to_utf8,
)
from foldwise.runtime import get_parallelism

_POSTINGS_PER_BUCKET = 2**19
_TEXT_BYTES_PER_FLUSH = 2**23

# Sentinel for a token that the map task has already seen in other sets.
_KNOWN_SHARED = 0


def _extract_shingle_sets(
    chunk: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_segment(*Words.of(to_utf8(chunk["text"])).shingles(width))


def build_shingle_sets(texts_df: DataFrame, width: int, with_tokens: bool) -> DataFrame:
    """Return each ``doc_id`` with its set's ``size``, 128-bit ``digest`` and optional ``tokens``."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens, offsets = _extract_shingle_sets(chunk, width)
            digests = [
                xxhash.xxh3_128_digest(tokens[start:end])
                for start, end in pairwise(offsets)
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "size": np.diff(offsets),
                "digest": digests,
            }
            if with_tokens:
                columns["tokens"] = to_list_array(tokens, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, size bigint, digest binary"
    return texts_df.mapInArrow(
        shingle_batches, f"{schema}, tokens array<bigint>" if with_tokens else schema
    )


def _max_missing_tokens(size, threshold: Fraction):
    """Return how many of a set's tokens a similar set can lack. Accepts arrays and columns."""
    return _floor_fraction(size, 1 - threshold)


def _extra_prefix_length(size, threshold: Fraction):
    """Return the prefilter's prefix length beyond ``_max_missing_tokens``, for arrays or columns."""
    return _floor_fraction(size, (1 - threshold) / 2) + 1


def _floor_fraction(size, fraction: Fraction):
    scaled = size * fraction.numerator
    if isinstance(size, np.ndarray):
        return scaled // fraction.denominator
    return floor(scaled / fraction.denominator)


def prefilter_candidates(
    texts_df: DataFrame, sets_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the rows of ``sets_df`` (``doc_id``, ``size``, ...) that may match in ``texts_df``."""
    size = col("size")
    num_postings = (
        sets_df.agg(
            F.sum(
                _max_missing_tokens(size, threshold)
                + _extra_prefix_length(size, threshold)
            )
        ).first()[0]
        or 0
    )
    num_buckets = max(
        num_postings // _POSTINGS_PER_BUCKET, get_parallelism(texts_df.sparkSession)
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, _TEXT_BYTES_PER_FLUSH):
            prefixes = [
                _extract_prefixes(chunk, width, threshold)
                for chunk in text_chunks([batch])
            ]
            tokens, owners = map(np.concatenate, zip(*prefixes))
            yield _partition_postings(tokens, owners, num_buckets)

    def count_shared(bucket: pa.Table) -> pa.Table:
        return _count_shared_tokens(bucket, num_buckets)

    shared_counts_df = (
        texts_df.where(col("doc_id").isNotNull())
        .mapInArrow(
            emit_postings, "bucket bigint, tokens array<bigint>, owners array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(
            count_shared, "bucket bigint, owners array<bigint>, shared array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(_sum_shared_counts, "doc_id bigint, shared bigint")
    )
    min_match_size = size - _max_missing_tokens(size, threshold)
    has_min_overlap = col("shared") >= least(
        _extra_prefix_length(min_match_size, threshold), min_match_size
    )
    return (
        sets_df.join(shared_counts_df, "doc_id").where(has_min_overlap).drop("shared")
    )


def _extract_prefixes(
    chunk: pa.RecordBatch, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = _extract_shingle_sets(chunk, width)
    sizes = np.diff(offsets)
    lengths = np.minimum(
        _max_missing_tokens(sizes, threshold) + _extra_prefix_length(sizes, threshold),
        sizes,
    )
    return tokens[concat_ranges(offsets[:-1], lengths)], np.repeat(
        chunk["doc_id"].to_numpy(), lengths
    )


def _partition_postings(
    tokens: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the postings into one row per bucket.

    At most two postings of a token go to that token's bucket. The rest are known to be shared and
    are partitioned by owner (document id), so even a token in a third of all documents causes no
    skew.
    """
    order = np.argsort(tokens)
    tokens[order[2:][tokens[order[2:]] == tokens[order[:-2]]]] = _KNOWN_SHARED
    partition_keys = np.where(tokens == _KNOWN_SHARED, owners.view(np.uint64), tokens)
    return _group_by_destination(
        "bucket", mix64(partition_keys) % num_buckets, tokens=tokens, owners=owners
    )


def _group_by_destination(
    name: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per destination, collecting each column's values into a list.

    Shuffling these lists is much cheaper than shuffling one row per token.
    """
    keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.record_batch({name: keys[order[starts]].astype(np.int64)} | list_columns)


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _count_shared_tokens(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Count each owner's postings that have a shared token, and repartition the counts by owner."""
    tokens, owners = _flatten_columns(bucket, "tokens", "owners")
    _, token_codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts[token_codes] > 1) | (tokens == _KNOWN_SHARED)
    owners, shared_counts = np.unique(owners[is_shared], return_counts=True)
    bucket_ids = mix64(owners.view(np.uint64)) % num_buckets
    return pa.table(
        _group_by_destination("bucket", bucket_ids, owners=owners, shared=shared_counts)
    )


def _sum_shared_counts(bucket: pa.Table) -> pa.Table:
    owners, shared_counts = _flatten_columns(bucket, "owners", "shared")
    codes, doc_ids = pd.factorize(owners)
    return pa.table(
        {
            "doc_id": doc_ids,
            "shared": np.bincount(codes, shared_counts).astype(np.int64),
        }
    )


def assign_blocks(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set (``doc_id``, ``size``) and ``block``, with its ``earlier`` blocks.

    A token's block id is the smallest document id that contains it. Near-duplicates share most of
    their rare tokens with the same few sets, so a set gets a few blocks rather than one per token.

    The sets are hash-partitioned by ``sender``. Each partition sends one request per distinct token
    to that token's bucket and gets responses for the shared tokens only, so frequent tokens do not
    cause skew.
    """
    total_tokens = sets_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        total_tokens // _POSTINGS_PER_BUCKET, get_parallelism(sets_df.sparkSession)
    )
    sender = pmod(xxhash64("doc_id"), lit(num_buckets)).alias("sender")
    partitioned_df = sets_df.select(sender, "doc_id", "tokens").repartition("sender")

    def build_requests(sets: pa.Table) -> pa.Table:
        return _build_token_requests(sets, num_buckets)

    stats_schema = "tokens array<bigint>, holders array<bigint>, blocks array<bigint>"
    responses_df = (
        partitioned_df.groupBy("sender")
        .applyInArrow(build_requests, f"bucket bigint, {stats_schema}, sender bigint")
        .groupBy("bucket")
        .applyInArrow(_build_token_responses, f"sender bigint, {stats_schema}")
    )
    blocks_df = (
        partitioned_df.groupBy("sender")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(
            lambda sets, responses: _find_prefix_blocks(sets, responses, threshold),
            "doc_id bigint, blocks array<bigint>, size bigint",
        )
    )
    return blocks_df.select("*", posexplode("blocks").alias("place", "block")).select(
        "doc_id", "size", "block", F.slice("blocks", 1, col("place")).alias("earlier")
    )


def _token_counts(table: pa.Table) -> np.ndarray:
    return pc.list_value_length(table["tokens"]).to_numpy().astype(np.int64)


def _aggregate_by_token(
    tokens: np.ndarray, holders: np.ndarray, ids: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return the sum of ``holders`` and minimum id per distinct token, and the inverse indices."""
    codes, unique_tokens = pd.factorize(tokens)
    blocks = np.full(len(unique_tokens), ids.max(initial=0))
    np.minimum.at(blocks, codes, ids)
    doc_freqs = np.bincount(codes, holders).astype(np.int64)
    return {"tokens": unique_tokens, "holders": doc_freqs, "blocks": blocks}, codes


def _build_token_requests(sets: pa.Table, num_buckets: int) -> pa.Table:
    (tokens,) = _flatten_columns(sets, "tokens")
    ids = np.repeat(sets["doc_id"].to_numpy(), _token_counts(sets))
    stats, _ = _aggregate_by_token(tokens, np.ones(len(tokens)), ids)
    requests = _group_by_destination(
        "bucket", mix64(stats["tokens"].view(np.uint64)) % num_buckets, **stats
    )
    return pa.table(requests).append_column(
        "sender", pa.repeat(sets["sender"][0], len(requests))
    )


def _build_token_responses(questions: pa.Table) -> pa.Table:
    stats, codes = _aggregate_by_token(
        *_flatten_columns(questions, "tokens", "holders", "blocks")
    )
    senders = np.repeat(questions["sender"].to_numpy(), _token_counts(questions))
    is_shared = stats["holders"][codes] > 1
    shared_stats = {name: values[codes[is_shared]] for name, values in stats.items()}
    return pa.table(_group_by_destination("sender", senders[is_shared], **shared_stats))


def _find_prefix_blocks(
    sets: pa.Table, responses: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the sorted block ids of each set's prefix tokens, omitting sets with no blocks."""
    if not len(responses):
        return pa.table({})
    tokens, doc_freqs, blocks = _flatten_columns(
        responses, "tokens", "holders", "blocks"
    )
    freq_desc_order = np.lexsort((blocks, doc_freqs))[::-1]
    ranks = pd.Index(tokens[freq_desc_order]).get_indexer(
        *_flatten_columns(sets, "tokens")
    )
    sizes = _token_counts(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    rows, ranks = np.divmod(
        np.sort((rows * len(tokens) + ranks)[ranks >= 0]), len(tokens)
    )
    shared_counts = np.bincount(rows, minlength=len(sets))
    num_rarer_tokens = sizes[rows] - concat_ranges(
        np.ones_like(shared_counts), shared_counts
    )
    in_prefix = num_rarer_tokens <= _max_missing_tokens(sizes, threshold)[rows]

    block_ids, codes = np.unique(
        blocks[freq_desc_order[ranks[in_prefix]]], return_inverse=True
    )
    rows, codes = np.divmod(
        np.unique(rows[in_prefix] * len(tokens) + codes), len(tokens)
    )
    grouped = _group_by_destination("row", rows, blocks=block_ids[codes])
    rows = grouped["row"].to_numpy()
    return pa.table(
        {
            "doc_id": sets["doc_id"].take(rows),
            "blocks": grouped["blocks"],
            "size": sizes[rows],
        }
    )
