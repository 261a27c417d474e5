"""Property-based tests comparing the vectorized text kernels with pure Python."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.words import Words, distinct_per_segment, text_chunks

TEXTS = st.lists(st.text("abAB \n\t\x00é\x1c", max_size=40).map(str.encode), max_size=6)


def is_same_partition(left, right):
    """Return whether two label sequences group items into the same equivalence classes."""
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    texts = [*texts, b"a" * 30 + b" " + b"a" * 31 + b" " + b"A" * 30]
    words = Words.of(texts)
    expected = [text.lower().split() for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert is_same_partition(words.hashes().tolist(), sum(expected, []))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_match_reference_for_each_text(texts, width):
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in (text.lower().split() for text in texts)
    ]
    tokens, offsets = Words.of(texts).shingles(width)
    assert is_same_partition(tokens.tolist(), sum(expected, []))
    distinct, distinct_offsets = distinct_per_segment(tokens, offsets)
    assert [
        distinct[start:end].tolist() for start, end in pairwise(distinct_offsets)
    ] == [sorted(set(tokens[start:end].tolist())) for start, end in pairwise(offsets)]


def test_chunking_does_not_split_texts():
    texts = ["x" * size for size in (0, 3, 50, 2, 2, 9, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in text_chunks([pa.record_batch({"text": texts})], 8)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2
