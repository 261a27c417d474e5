"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored cell by cell, one bit per language, so ANDing an n-gram's cells gives a bitmask of all
languages that contain it. A text's hit count for each language is corrected for that filter's false
positive rate, and the language with the most hits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bit_or, col, expr, lower, shiftright

from foldwise.functions.vectors import array_literal
from foldwise.llm.corpus import text_or_empty, select_texts
from foldwise.llm.counting import count_keys
from foldwise.llm.words import (
    byte_ngrams,
    sizes_to_offsets,
    collapse_spaces,
    text_chunks,
    to_utf8,
)
from foldwise.runtime import collect_bounded, materialize, repartition_if_small

UNDETERMINED = "und"

_GRAM_BYTES = 4
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)

# The filters are broadcast, so their total size is capped at this many bits (128 MB).
_MAX_FILTER_BITS = 2**30

# ``bytes.translate`` table that replaces non-letter ASCII characters with spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _extract_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams and per-text offsets, keeping only letters and single spaces around words."""
    data = collapse_spaces(
        b"\0".join(b" %s " % text.translate(_LETTERS_ONLY) for text in texts)
    )
    ends = np.append(np.flatnonzero(data == 0), len(data))
    starts = np.append(0, ends[:-1] + 1)
    ngrams = byte_ngrams(data, _GRAM_BYTES)
    counts = np.maximum(ends - starts - _GRAM_BYTES + 1, 0)
    ngrams_per_text = [
        ngrams[start : start + count] for start, count in zip(starts, counts)
    ]
    return np.concatenate(ngrams_per_text), sizes_to_offsets(counts)


def _hash_to_cells(ngrams: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Map n-grams to cells with each multiplicative hash. ``n_cells`` must be a power of two."""
    return [
        ngrams * multiplier >> 33 - n_cells.bit_length()
        for multiplier in _HASH_MULTIPLIERS
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit j of ``planes[i, cell]`` holds that cell of the filter for ``languages[8 * i + j]``.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` per row, in one scan without a shuffle.

        ``score`` estimates the fraction of the text's n-grams that are typical of the language.
        Ties go to the language with more training documents. Null texts and texts without letters
        get "und" with score 0, as do all texts if no language was learned. Long texts are not
        truncated. Null ids and duplicate rows are preserved, and empty input gives empty output.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates
        broadcast_planes = docs.sparkSession.sparkContext.broadcast(self.planes)

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                hits, ngram_counts = _count_hits(
                    to_utf8(chunk["text"]), broadcast_planes.value
                )
                # Correct for false positives: a known fraction of absent n-grams hit the filter.
                misses = (ngram_counts - hits[:, : len(fp_rates)]) / (1 - fp_rates)
                scores = np.maximum(ngram_counts - np.rint(misses), 0) / np.maximum(
                    ngram_counts, 1
                )
                scores = np.pad(scores, [(0, 0), (0, 1)])
                has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
                best_indices = np.where(
                    has_letter, scores.argmax(axis=1), len(fp_rates)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": pc.take(labels, best_indices),
                        "score": scores[np.arange(len(best_indices)), best_indices],
                    }
                )

        texts = select_texts(docs, text_or_empty().rlike(r"\p{L}").alias("has_letter"))
        return texts.withColumn("text", lower("text")).mapInArrow(
            predict_batches, "doc_id bigint, lang_pred string, score double"
        )


def _count_hits(
    texts: list[bytes], planes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hit counts per text and filter, and a column vector of n-gram counts per text."""
    ngrams, offsets = _extract_ngrams(texts)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), np.diff(offsets))
    first_cells, second_cells = _hash_to_cells(ngrams, planes.shape[1])
    hits = np.zeros((len(texts), len(planes), 8))
    for plane_index, plane in enumerate(planes):
        masks = plane.take(first_cells) & plane.take(second_cells)
        mask_counts = np.bincount(bin_offsets + masks, minlength=256 * len(texts))
        hits[:, plane_index] = mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    return hits.reshape(len(texts), 8 * len(planes)), np.diff(offsets)[:, None]


def fit_language_filters(
    labelled_docs: DataFrame, cell_bits: int = 21, min_frequency_ratio: float = 0.25
) -> LanguageFilters:
    """Fit one Bloom filter of ``2 ** cell_bits`` cells per ``lang`` value from its ``text`` rows.

    An n-gram is typical of a language if its relative frequency there is at least
    ``min_frequency_ratio`` times its maximum across languages. This stops quotations and
    mislabelled rows from adding every n-gram to every filter, however large the corpus is.

    Rows with a null ``lang`` are ignored, null texts are treated as empty, and duplicate rows are
    all counted. Raises an error if the filters would exceed 128 MB (512 languages by default);
    lower ``cell_bits`` to fit more.
    """
    n_cells = 2**cell_bits
    labelled_docs = labelled_docs.filter(col("lang").isNotNull())
    doc_counts = collect_bounded(
        labelled_docs.groupBy("lang").count(), _MAX_FILTER_BITS // n_cells, "languages"
    )
    languages = [
        lang
        for lang, _ in sorted(doc_counts, key=lambda row: (-row["count"], row.lang))
    ]

    lang_index = (
        array_position(array_literal(languages, "array<string>"), col("lang")) - 1
    )
    texts = repartition_if_small(labelled_docs).select(
        lang_index.alias("group"), lower(text_or_empty()).alias("text")
    )
    ngram_counts = materialize(
        count_keys(texts, _extract_ngrams)
        .groupBy("key", "group")
        .agg(F.sum("n").alias("n"))
    )
    totals = dict(ngram_counts.groupBy("group").agg(F.sum("n")).collect())
    totals_array = array_literal(
        [totals.get(group, 1) for group in range(len(languages))], "array<bigint>"
    )
    frequency = col("n") / totals_array[col("group")]
    is_typical = frequency >= min_frequency_ratio * F.max(frequency).over(
        Window.partitionBy("key")
    )
    typical_ngrams = (
        ngram_counts.withColumn("is_typical", is_typical)
        .filter("is_typical")
        .select("group", "key")
    )

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in _hash_to_cells(
                batch["key"].to_numpy().astype(np.uint32), n_cells
            ):
                yield pa.record_batch(
                    {"group": batch["group"], "cell": cells.astype(np.int32)}
                )

    set_bits = (
        typical_ngrams.mapInArrow(hash_batches, "group int, cell int")
        .groupBy("group", shiftright("cell", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, cell % 64)")).alias("bits"))
        .toArrow()
    )
    filters = np.zeros((len(languages), n_cells // 64), "<i8")
    filters[set_bits["group"].to_numpy(), set_bits["word"].to_numpy()] = set_bits[
        "bits"
    ].to_numpy()
    return _bit_slice_filters(languages, filters.view(np.uint8))


def _bit_slice_filters(languages: list[str], filters: np.ndarray) -> LanguageFilters:
    """Transpose per-language bit arrays into planes of eight languages, with one byte per cell."""
    n_cells = 8 * filters.shape[1]
    planes = np.zeros((-(-len(languages) // 8), n_cells), np.uint8)
    for lang_index, bits in enumerate(filters):
        planes[lang_index // 8] |= (
            np.unpackbits(bits, bitorder="little") << lang_index % 8
        )
    # Count one extra empty cell so that a saturated filter's false positive rate stays below 1.
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / (n_cells + 1)
    return LanguageFilters(languages, planes, fill_ratios ** len(_HASH_MULTIPLIERS))
