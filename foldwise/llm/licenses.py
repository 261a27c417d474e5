"""Detect licence texts and notices in documents.

The templates' word trigrams are winnowed into an inverted index of fingerprints. Every trigram of a
document is looked up in it, so a template becomes a candidate wherever the document shares six
consecutive words with it, or contains it in full. Each hit defines an alignment diagonal. If the
template's required phrases (name and version) match exactly there, a banded alignment measures the
coverage of the rest. Without that check, licences in the same family would be confused, since their
notices differ in little else.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.alignment import Alignment, banded_alignment, winnow
from foldwise.llm.corpus import select_texts
from foldwise.llm.license_templates import TEMPLATES
from foldwise.llm.words import ALPHANUMERIC, Words, text_chunks, to_utf8

_GRAM_WORDS, _WINNOW_WINDOW = 3, 4

# Suffixes that indicate a different licence or version, e.g. "2.5" vs "2" or "MIT-0" vs "MIT".
_VERSION_SUFFIX_PATTERN = re.compile(rb"(?:\.0)*\.0*[1-9]|-[0-9]")

# Typographic quotes, dashes, the no-break space and the copyright sign also separate words.
_SEPARATORS = [mark.encode() for mark in "“”‘’–— ©"]

_SCHEMA = """
    doc_id bigint, matches array<struct<license: string, coverage: double, start: int, end: int>>"""


def _tokenise(texts: list[bytes]) -> Words:
    for separator in _SEPARATORS:
        texts = [
            (
                text.replace(separator, b" " * len(separator))
                if separator[0] in text
                else text
            )
            for text in texts
        ]
    return Words.of(texts, ALPHANUMERIC)


class _HashedText:
    """A text stored as word hashes, with a cache of phrase positions."""

    def __init__(self, text: bytes):
        self.words = _tokenise([text])
        self._hashes = self.words.hashes()
        self._places = {}
        self.hashes = self._hashes.tolist()

    def has(self, phrase: tuple[int, ...], min_start: int, max_start: int) -> bool:
        """Return whether ``phrase`` starts at a word position in ``[min_start, max_start]``."""
        if phrase not in self._places:
            self._places[phrase] = [
                pos
                for pos in np.flatnonzero(self._hashes == phrase[0]).tolist()
                if tuple(self.hashes[pos : pos + len(phrase)]) == phrase
                and not _VERSION_SUFFIX_PATTERN.match(
                    self.words.data, self.words.ends[pos + len(phrase) - 1]
                )
            ]
        positions = self._places[phrase]
        return bisect_left(positions, min_start) < bisect_left(positions, max_start + 1)


class _LicenseTemplate:
    """A licence template stored as word hashes, with the positions of its required phrases."""

    def __init__(self, name: str, template_text: str, min_coverage: float, band: int):
        words = _tokenise([template_text.encode()])
        if len(words.starts) < _GRAM_WORDS:
            raise ValueError(f"a template of {name} has fewer than {_GRAM_WORDS} words")
        self.name = name
        self.hashes = words.hashes().tolist()
        self.grams, _ = words.shingles(_GRAM_WORDS)
        byte_spans = [
            phrase.span()
            for phrase in re.finditer(rb"\{\{.*?\}\}", words.data, re.DOTALL)
        ]
        word_spans = np.searchsorted(words.starts, byte_spans).tolist()
        self._required = [
            (start, tuple(self.hashes[start:end]))
            for start, end in word_spans
            if start < end
        ]
        self._min_coverage = min_coverage
        self._band = min(band, int((1 - min_coverage) * len(self.hashes)))

    def may_be_in(self, text: _HashedText) -> bool:
        return all(
            text.has(phrase, 0, len(text.hashes)) for _, phrase in self._required
        )

    def alignments(
        self, text: _HashedText, hits: dict[int, int]
    ) -> Iterator[Alignment]:
        """Yield the alignments near ``hits``, which maps each diagonal to one hit position."""
        last_end = 0
        band = self._band
        n_words = len(self.hashes)
        for diagonal, hit_pos in sorted(hits.items(), key=lambda hit: hit[1]):
            expected_positions = (
                (phrase, diagonal + offset) for offset, phrase in self._required
            )
            if hit_pos < last_end or not all(
                text.has(phrase, pos - band, pos + band)
                for phrase, pos in expected_positions
            ):
                continue
            nearby_words = set(
                text.hashes[max(diagonal - band, 0) : diagonal + n_words + band]
            )
            if (
                sum(word in nearby_words for word in self.hashes) / n_words
                >= self._min_coverage
            ):
                alignment = banded_alignment(self.hashes, text.hashes, diagonal, band)
                if alignment.matched / n_words >= self._min_coverage:
                    last_end = alignment.end
                    yield alignment


class LicenseIndex:
    """Inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, band: int
    ):
        self._templates = [
            _LicenseTemplate(*entry, min_coverage, band) for entry in templates
        ]
        postings = defaultdict(list)
        for template_id, template in enumerate(self._templates):
            for pos in winnow(template.grams, _WINNOW_WINDOW).tolist():
                postings[template.grams[pos]].append((template_id, pos))
        self._fingerprints = pd.Index(np.array(list(postings), np.uint64))
        self._postings = list(postings.values())

    def scan(self, texts: list[bytes]) -> list[list[dict]]:
        """Return the licence matches for each text."""
        ngrams, offsets = _tokenise(texts).shingles(_GRAM_WORDS)
        fingerprint_ids = self._fingerprints.get_indexer(ngrams)
        ids_per_text = (
            fingerprint_ids[start:end] for start, end in pairwise(offsets.tolist())
        )
        return [
            self._matches(text, ids) if ids.max(initial=-1) >= 0 else []
            for text, ids in zip(texts, ids_per_text)
        ]

    def _candidates(
        self, text: _HashedText, fingerprint_ids: np.ndarray
    ) -> dict[int, dict[int, int]]:
        """Return, for each candidate template, a mapping from diagonal to one hit position."""
        hit_positions = defaultdict(list)
        candidates = defaultdict(dict)
        for pos in np.flatnonzero(fingerprint_ids >= 0).tolist():
            hit_positions[fingerprint_ids[pos]].append(pos)
        template_ids = {
            template_id
            for fingerprint_id in hit_positions
            for template_id, _ in self._postings[fingerprint_id]
        }
        eligible_ids = {
            template_id
            for template_id in template_ids
            if self._templates[template_id].may_be_in(text)
        }
        for fingerprint_id, positions in hit_positions.items():
            for template_id, template_pos in self._postings[fingerprint_id]:
                if template_id in eligible_ids:
                    candidates[template_id].update(
                        (pos - template_pos, pos) for pos in positions
                    )
        return candidates

    def _matches(self, raw_text: bytes, fingerprint_ids: np.ndarray) -> list[dict]:
        """Align every candidate template, keeping the highest-scoring match where they overlap."""
        text = _HashedText(raw_text)
        alignments = [
            (alignment, template_id)
            for template_id, hits in self._candidates(text, fingerprint_ids).items()
            for alignment in self._templates[template_id].alignments(text, hits)
        ]
        # Map byte offsets to character offsets, skipping UTF-8 continuation bytes (top bits 10).
        char_offsets = (
            np.cumsum(np.frombuffer(b" " + raw_text, np.uint8) & 0xC0 != 0x80) - 1
        )
        is_covered = np.zeros(len(text.hashes), bool)
        matches = []
        for alignment, template_id in sorted(
            alignments, key=lambda pair: (-pair[0].score, pair[1])
        ):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                matches.append(
                    {
                        "license": self._templates[template_id].name,
                        "coverage": alignment.matched
                        / len(self._templates[template_id].hashes),
                        "start": char_offsets[text.words.starts[alignment.start] - 1],
                        "end": char_offsets[text.words.ends[alignment.end - 1] - 1],
                    }
                )
        return sorted(matches, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.7,
    band: int = 12,
) -> DataFrame:
    """Match ``templates``, given as (licence name, text) pairs, in one scan without a shuffle.

    Returns each row's ``doc_id``, sorted distinct ``licenses``, and ``matches`` in text order. A
    match has a ``license``, a ``coverage`` (the fraction of template words matched, at least
    ``min_coverage``) and character offsets ``start`` and ``end`` (exclusive). Case, punctuation and
    line breaks are ignored. Phrases in {{double braces}} must match word for word. The rest may
    shift by as many words as ``min_coverage`` allows to be missing, up to ``band``. Where matches
    overlap, the highest-scoring one is kept, with ties broken by template order.

    Null and empty texts have no matches, and long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    index = LicenseIndex(templates, min_coverage, band)
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], index.scan(to_utf8(chunk["text"]))], schema
            )

    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, _SCHEMA)
        .select("doc_id", licenses, "matches")
    )
