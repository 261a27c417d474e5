"""Measure how each source's term distribution diverges from other sources in the same language.

A source that diverges from all others, or that overuses a few terms, is often spam, boilerplate or
mislabelled. Distances are chi-square divergences between smoothed term frequencies. They are
computed in integer parts per billion, so results are identical on any cluster.

The texts are scanned once, and only term counts are shuffled. The vocabulary is hash-partitioned
into blocks whose partial sums are aggregated, so no task holds an entire language or source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    struct,
    try_multiply,
    xxhash64,
    zeroifnull,
)

from foldwise.functions.numbers import integer_divide
from foldwise.llm.term_counts import partial_term_counts
from foldwise.llm.words import segment_sums
from foldwise.operators.joins import attach
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import materialize, get_parallelism, repartition_if_small

RATE_SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]
_RATE_BATCH_SIZE = 256


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    block_cells: int = 2**18,
) -> DataFrame:
    """Compare each (``lang``, ``source``) group's term frequencies with the rest of its language.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its rows. A
    vocabulary term with n of N total occurrences has the rate
    1 + floor(10^9 * (n + smoothing) / (N + smoothing * V)), and the divergence of a rate p from a
    rate q is floor((p - q)^2 / q). Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``, which is 1-based by descending value, with ties broken by the items' UTF-8 order:

    - Part "pair": each other source in the language, and the total divergence from that source.
    - Part "term": the ``top_terms`` most overused relative to the language, and their divergences.

    Null texts, languages and sources are treated as empty strings, and invalid UTF-8 as U+FFFD. A
    group without terms is still compared, with divergence 0 if its language's vocabulary is empty.
    Texts and terms are never truncated, and duplicate rows are all counted. Other columns are
    ignored, and empty input gives empty output. ``block_cells`` only controls task size and does
    not affect the result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    clean_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in (*_GROUP_COLUMNS, "text")
    ]
    counts = materialize(
        _count_vocabulary_terms(
            repartition_if_small(docs).select(clean_cols), min_documents
        )
    )
    groups = materialize(
        _groups(docs.select(clean_cols), counts, smoothing, block_cells)
    )

    keyed_counts = counts.withColumn("group", struct(*_GROUP_COLUMNS))
    group_stats = groups.withColumn("group", struct(*_GROUP_COLUMNS)).drop(
        *_GROUP_COLUMNS
    )
    term_rates = attach(
        keyed_counts, group_stats, "group", "n_cells", "term", "inner"
    ).withColumn("rate", _scaled_rate(col("n") + smoothing, col("mass")))
    unseen_rates = groups.withColumn("rate", _scaled_rate(lit(smoothing), col("mass")))

    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order))
    pairs = _pairwise_divergences(term_rates, unseen_rates).withColumns(
        {"part": lit("pair"), "rank": rank}
    )
    terms = top_n_per_group(
        _find_overused_terms(term_rates, smoothing),
        _GROUP_COLUMNS,
        order,
        top_terms,
        "rank",
    )
    combined = pairs.unionByName(terms.withColumn("part", lit("term")))
    return combined.select(*_GROUP_COLUMNS, "part", "item", "value", "rank")


def _count_vocabulary_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary ``term`` per group (``n``) and per language (``lang_n``).

    ``is_first`` is true for exactly one group per language and term. Both aggregations share one
    shuffle, which moves at most one row per term, task and source.
    """
    partial_counts = partial_term_counts(texts, _GROUP_COLUMNS).repartition(
        "lang", "term"
    )
    group_counts = partial_counts.groupBy(*_GROUP_COLUMNS, "term").agg(
        F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts")
    )
    term_window = Window.partitionBy("term", "lang")
    return (
        group_counts.select(
            *_GROUP_COLUMNS,
            "term",
            "n",
            F.sum("n").over(term_window).alias("lang_n"),
            F.sum("n_texts").over(term_window).alias("lang_texts"),
            (col("source") == first("source").over(term_window)).alias("is_first"),
        )
        .filter(col("lang_texts") >= min_documents)
        .drop("lang_texts")
    )


def _groups(
    docs: DataFrame, counts: DataFrame, smoothing: int, block_cells: int
) -> DataFrame:
    """Return each group's smoothed total, plus its language's smoothed total and block count."""
    aggregates = {
        "n": F.sum("n"),
        "n_cells": F.count("n"),
        "n_terms": count_if("is_first"),
    }
    group_rows = (
        docs.select(*_GROUP_COLUMNS)
        .distinct()
        .unionByName(counts, allowMissingColumns=True)
    )
    totals = group_rows.groupBy(*_GROUP_COLUMNS).agg(
        *(zeroifnull(aggregate).alias(name) for name, aggregate in aggregates.items())
    )
    lang_totals = {
        name: F.sum(name).over(Window.partitionBy("lang")) for name in aggregates
    }
    pseudocounts = smoothing * greatest(lang_totals["n_terms"], lit(1))
    return totals.select(
        *_GROUP_COLUMNS,
        "n_cells",
        (col("n") + pseudocounts).alias("mass"),
        (lang_totals["n"] + pseudocounts).alias("lang_mass"),
        (integer_divide(lang_totals["n_cells"], block_cells) + 1).alias("blocks"),
    )


def _scaled_rate(count: Column, total: Column) -> Column:
    """Return 1 + floor(RATE_SCALE * count / total), using slow decimals only on bigint overflow."""
    bigint_rate = integer_divide(
        try_multiply(count.cast("bigint"), lit(RATE_SCALE)), total
    )
    return 1 + coalesce(
        bigint_rate, integer_divide(count.cast("decimal(20, 0)") * RATE_SCALE, total)
    )


def _find_overused_terms(term_rates: DataFrame, smoothing: int) -> DataFrame:
    with_baseline = term_rates.withColumn(
        "usual", _scaled_rate(col("lang_n") + smoothing, col("lang_mass"))
    )
    excess = col("rate") - col("usual")
    divergence = integer_divide(excess * excess, col("usual")).alias("value")
    return with_baseline.filter(excess > 0).select(
        *_GROUP_COLUMNS, col("term").alias("item"), divergence
    )


def _pairwise_divergences(term_rates: DataFrame, unseen_rates: DataFrame) -> DataFrame:
    """Compute each group's divergence from every other source, summed over vocabulary blocks.

    Each block also receives one null-term row per source, holding its rate for unseen terms.
    """
    term_block = pmod(xxhash64("term"), "blocks").alias("block")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    block_rows = term_rates.select(
        *_GROUP_COLUMNS, term_block, "rate", "term"
    ).unionByName(
        unseen_rates.select(*_GROUP_COLUMNS, all_blocks, "rate"),
        allowMissingColumns=True,
    )

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_block(pa.concat_batches(list(batches)))

    return (
        block_rows.repartition(
            get_parallelism(term_rates.sparkSession), "lang", "block"
        )
        .groupBy("lang", "block")
        .applyInArrow(
            compare_sources, "lang string, source string, item string, value bigint"
        )
        .filter(col("source") != col("item"))
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _chi_square_terms(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.square(observed - expected) // expected


def _compare_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one batch per source with its divergence from every source over the block's terms.

    The source-term matrix is sparse. Each source is therefore compared against the other sources'
    unseen-term rates, which takes one step per distinct rate, with a correction applied only for
    the cells that are present.
    """
    sources = block.filter(block["term"].is_null())
    cells = block.drop_null()
    source_indices = pc.index_in(cells["source"], sources["source"]).to_numpy()
    source_order = np.argsort(source_indices)
    offsets = np.searchsorted(source_indices[source_order], np.arange(len(sources) + 1))
    encoded_terms = cells["term"].dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()[source_order]
    rates = cells["rate"].to_numpy()[source_order]
    unseen_rates = sources["rate"].to_numpy()
    default_rates = unseen_rates.repeat(np.diff(offsets))

    for index, source in enumerate(sources["source"]):
        source_slice = slice(*offsets[index : index + 2])
        source_rates = np.full(len(encoded_terms.dictionary), unseen_rates[index])
        source_rates[term_ids[source_slice]] = rates[source_slice]
        observed = source_rates.take(term_ids)
        divergences = segment_sums(
            _chi_square_terms(observed, rates)
            - _chi_square_terms(observed, default_rates),
            offsets,
        )
        distinct_rates, rate_counts = np.unique(source_rates, return_counts=True)
        for start in range(0, len(distinct_rates), _RATE_BATCH_SIZE):
            batch_slice = slice(start, start + _RATE_BATCH_SIZE)
            divergences += rate_counts[batch_slice] @ _chi_square_terms(
                distinct_rates[batch_slice, None], unseen_rates
            )
        yield pa.record_batch(
            [
                sources["lang"],
                pa.repeat(source, len(sources)),
                sources["source"],
                divergences,
            ],
            ["lang", "source", "item", "value"],
        )
