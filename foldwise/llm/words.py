"""Splitting and hashing many texts at once with NumPy, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.seeded import mix64
from foldwise.llm.worker_memory import release_freed_memory

# Texts are worked on in chunks of about this size, which keeps arrays with an entry per byte small.
CHUNK_BYTES = 2**18

# Tables for ``bytes.translate`` that give 1 for the bytes inside a word.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``max_bytes`` of ``text``; no text is cut.

    After the last one, the worker hands back the memory that it has freed along the way.
    """
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        cuts = run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)
    release_freed_memory()


def to_utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``sizes`` integers from ``starts``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, which is 0 for an empty one."""
    is_filled = offsets[1:] > offsets[:-1]
    filled = np.add.reduceat(values, offsets[:-1][is_filled])
    sums = np.zeros(len(is_filled), filled.dtype)
    sums[is_filled] = filled
    return sums


def byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` (up to 8) bytes as a number, its first byte being the lowest."""
    size = 4 if length <= 4 else 8
    count = max(len(data) - length + 1, 0)
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    grams = np.ndarray(count, f"<u{size}", padded, strides=(1,)).copy()
    if length < size:
        grams &= 256**length - 1
    return grams


def collapse_spaces(data: bytes) -> np.ndarray:
    """The bytes without each space that follows another."""
    values = np.frombuffer(data, np.uint8)
    is_space = values == ord(" ")
    return np.delete(values, np.flatnonzero(is_space[1:] & is_space[:-1]))


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words of several texts, as byte ranges of one buffer that holds them all."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    # Text i has the words from offsets[i] up to offsets[i + 1].
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE) -> Words:
        """The longest runs of ``word_bytes`` in the texts, with A to Z lower-cased."""
        data = b" ".join([b"", *texts, b" " * 8]).lower()
        inside = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a number, the first byte being the lowest."""
        return self._load(self.starts, self.ends)

    def packed(self, chosen: np.ndarray, width: int) -> np.ndarray:
        """A row of ``width`` numbers for each ``chosen`` word: its bytes, filled up with zeros."""
        ends = self.ends[chosen, None]
        return self._load(
            np.minimum(self.starts[chosen, None] + 8 * np.arange(width), ends), ends
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads()) + lengths.astype(np.uint64)
        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        word = np.repeat(long, more)
        block = concat_ranges(np.ones_like(more), more)
        blocks = self._load(self.starts[word] + 8 * block, self.ends[word])
        hashes[long] += segment_sums(
            mix64(blocks ^ mix64(block.astype(np.uint64))), sizes_to_offsets(more)
        )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit tokens of all runs of ``width`` words, and each text's offsets into them.

        A text with fewer words is one shingle, and one without words has none. The top byte of a
        token falls with the shingle's length, so that the long and mostly rare ones sort first.
        """
        counts = self.counts()
        # Zeros after each text fill up its shingle if it is short.
        padded_starts = sizes_to_offsets(counts + width)
        places = concat_ranges(padded_starts[:-1], counts)
        hashes, lengths = np.zeros((2, padded_starts[-1] + width), np.uint64)
        hashes[places], lengths[places] = self.hashes(), self.ends - self.starts
        combined, length = np.zeros((2, padded_starts[-1]), np.uint64)
        for shift in range(width):
            combined *= _GOLDEN_RATIO
            combined += hashes[shift : shift + len(combined)]
            length += lengths[shift : shift + len(combined)]
        tokens = (255 - np.minimum(length, 255)) << 56 | mix64(combined) >> 8
        sizes = np.maximum(counts - width + 1, counts > 0)
        return tokens[concat_ranges(padded_starts[:-1], sizes)], sizes_to_offsets(sizes)

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            _sliding_uint64_view(self.data)[starts]
            & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
        )


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    kept = np.flatnonzero(is_new)
    return values[kept[:-1]], np.searchsorted(kept, offsets)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Segments of 64-bit values as an ``array<bigint>`` column."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )
