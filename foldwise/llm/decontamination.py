"""Benchmark decontamination by word n-gram matching, using only DataFrame operations.

The benchmark's normalised n-grams are hashed into a blocked Bloom filter of bounded size, which is
broadcast. Every word position of every document is probed during the scan, and misses are dropped.
The few remaining candidates are verified by exact match. The same plan therefore works for any
benchmark size, and only the candidates and one row per document are shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from foldwise.functions.vectors import bind_once
from foldwise.llm.corpus import ascii_lower, text_or_empty, select_texts, exclude_by_ids
from foldwise.operators.joins import attach
from foldwise.runtime import broadcast_if_small, materialize

# Words are separated by all ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_WORD_WITH_TRAILING_SEPARATORS = f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"

# First words are hashed into this many slots to bound the size of the n-gram length lookup table.
_FIRST_WORD_SLOTS = 2**15

# The Bloom filter has at most 2^17 rows of 16 integers, or 17 MB. Its false positive rate is about
# 1 in 200 positions for a 50 MB benchmark, and negligible for a 5 MB one.
_ROW_BITS = 17
_CELL_BITS = 4
_MARKS_PER_WINDOW = 6

_DOCUMENT_COLUMNS = ["doc_id", "text_key", "n_words"]


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD), 0)


def _hash_slot(word: Column) -> Column:
    return pmod(xxhash64(word), lit(_FIRST_WORD_SLOTS))


def build_benchmark_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Return the distinct n-grams of ``width`` words, with the ``item_ids`` that contain each.

    A shorter item yields a single n-gram, and an item without words yields none.
    """
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words().alias("words")
    )
    last_start = greatest(size("words") - width + 1, lit(1))
    starts = items.filter(size("words") > 0).withColumn(
        "start", explode(sequence(lit(1), last_start))
    )
    return starts.groupBy(F.slice("words", "start", width).alias("window")).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` (as sorted strings), the
    matched ``spans`` as half-open ranges of word offsets, ``contaminated`` (at least one word and
    at least ``min_share`` of all words match) and ``text_key``, a hash that distinguishes different
    texts with the same id.

    Null and empty texts have no words, and run time is linear in a text's length and match count.
    Duplicate rows produce one row, null ids are preserved, and empty input gives empty output.
    Duplicate items count once; an item with a null id still matches but is omitted from
    ``item_ids``. An empty benchmark matches nothing.
    """
    ngrams = materialize(build_benchmark_windows(benchmark, width))
    scanned = materialize(_scan(docs, ngrams))
    candidates = scanned.filter(col("phrase").isNotNull())
    phrases = ngrams.select(array_join("window", " ").alias("phrase"), "item_ids")
    verified = (
        candidates.groupBy("phrase").count().join(phrases.hint("merge"), "phrase")
    )
    hits = attach(candidates, verified, "phrase", "count", "doc_id", "inner")
    spans = hits.select(
        *_DOCUMENT_COLUMNS, struct("start", "end").alias("span"), "item_ids"
    )
    all_docs = scanned.filter(col("start") == 0).select(*_DOCUMENT_COLUMNS)
    combined = spans.unionByName(all_docs, allowMissingColumns=True)
    per_doc = combined.groupBy(*_DOCUMENT_COLUMNS).agg(
        _merge_spans(collect_set("span")).alias("spans"),
        flatten(collect_set("item_ids")).alias("item_ids"),
    )
    hit_count = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    n_hit = col("n_hit")
    meets_threshold = (
        n_hit * min_share.denominator >= col("n_words") * min_share.numerator
    )
    return per_doc.withColumn("n_hit", hit_count.cast("bigint")).select(
        "doc_id",
        "n_words",
        "n_hit",
        sort_array(array_distinct("item_ids")).alias("item_ids"),
        "spans",
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
        "text_key",
    )


def _with_hash_bits(df: DataFrame, ngram: Column) -> DataFrame:
    """Add an n-gram's bit mask as ``marks``, and its ``row`` and ``cell`` in the Bloom filter."""

    def hash_bits(offset: int, count: int) -> Column:
        return shiftright("hash", offset).bitwiseAND(2**count - 1).cast("int")

    bit_positions = (
        hash_bits(_ROW_BITS + _CELL_BITS + 6 * i, 6) for i in range(_MARKS_PER_WINDOW)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    return df.withColumn("hash", xxhash64(ngram)).withColumns(
        {
            "row": hash_bits(0, _ROW_BITS),
            "cell": hash_bits(_ROW_BITS, _CELL_BITS),
            "marks": reduce(lambda acc, mask: acc.bitwiseOR(mask), masks),
        }
    )


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return each ``phrase`` that passes the Bloom filter, with its span.

    Each text's first position is always included. A position is probed once for each length of
    the n-grams that may start with its word.
    """
    lengths = ngrams.select(
        _hash_slot(col("window")[0]).alias("slot"), size("window").alias("length")
    ).distinct()
    cell = col("cell")
    mask = col("marks")
    start = zeroifnull("start")
    cells = (bit_or(when(cell == i, mask)) for i in range(2**_CELL_BITS))
    by_row = _with_hash_bits(ngrams, col("window")).groupBy("row")
    bloom_filter = by_row.agg(array(*cells).alias("cells"))

    tokenised = select_texts(docs).select(
        "doc_id", xxhash64("text").alias("text_key"), _extract_words().alias("words")
    )
    positions = tokenised.select("*", posexplode_outer("words").alias("start", "word"))
    probes = positions.join(
        broadcast(lengths), _hash_slot(col("word")) == col("slot"), "left"
    )
    ngram = F.slice("words", start + 1, col("length"))
    end = start + col("length")
    is_candidate = (end <= size("words")) & (
        col("cells")[cell].bitwiseAND(mask) == mask
    )
    return (
        _with_hash_bits(probes, ngram)
        .join(broadcast(bloom_filter), "row", "left")
        .filter(is_candidate | (start == 0))
        .select(
            "doc_id",
            "text_key",
            size("words").cast("bigint").alias("n_words"),
            start.alias("start"),
            end.alias("end"),
            when(is_candidate, array_join(ngram, " ")).alias("phrase"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that are adjacent or overlap.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous
    end.
    """

    def merge(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(bounds.starts, i) > get(bounds.ends, i - 1), lit(True))

        return zip_with(
            F.filter(bounds.starts, lambda _, i: has_gap_before(i)),
            F.filter(bounds.ends, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = (
        sort_array(spans[name]).alias(f"{name}s") for name in ("start", "end")
    )
    return bind_once(struct(*sorted_bounds), merge)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Drop contaminated documents. Rows that share an id are kept or dropped together."""
    contamination = find_contamination(docs, benchmark, width, min_share)
    return exclude_by_ids(docs, contamination.filter("contaminated"))


def remove_spans(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each matched word and its trailing separators removed."""
    matched_docs = find_contamination(docs, benchmark, width).filter(col("n_hit") > 0)
    spans = materialize(
        matched_docs.select(struct("doc_id", "text_key").alias("key"), "spans")
    )
    keyed = select_texts(docs).withColumn(
        "key", struct("doc_id", xxhash64("text").alias("text_key"))
    )

    def drop_matched_words(words: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", size(words))
        return flatten(
            zip_with(starts, ends, lambda lo, hi: F.slice(words, lo + 1, hi - lo))
        )

    clean_words = bind_once(
        regexp_extract_all("text", lit(_WORD_WITH_TRAILING_SEPARATORS), 0),
        drop_matched_words,
    )
    clean_text = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0), array_join(clean_words, "")
    )
    return keyed.join(broadcast_if_small(spans), "key", "left").select(
        "doc_id",
        when(col("spans").isNull(), col("text")).otherwise(clean_text).alias("text"),
    )
