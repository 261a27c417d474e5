"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from foldwise.llm.corpus import select_texts
from foldwise.llm.words import text_chunks, to_utf8
from foldwise.llm.worker_memory import release_freed_memory

ID_BYTES = 4

_MAX_CACHED_WORDS = 690_000

# Match Latin-1 letters, then any punctuation that cannot start a contraction or a special token.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f'([{_LETTERS}]+)([.,;:!?")#$%&*]*)')

_PROBE_TEXT = (
    "It's  a TEST,\tdon't\n\nstop: Über-größe été... 12.5% (naïve)! ideas?* x ".encode()
)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIdCache(dict):
    """A cache of packed token ids per word, for tokenizers that discard whitespace.

    Normalisation and pre-tokenisation dominate a tokenizer's runtime. For a plain word both reduce
    to a per-character mapping, so the mapped word is passed directly to the subword model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        letters = re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1"))
        normalised = map(tokenizer.normalizer.normalize_str, letters)
        pre_tokenised = [
            tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in normalised
        ]
        self._spelling = str.maketrans(dict(zip(letters, pre_tokenised)))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = _PLAIN_WORD.fullmatch(text)
        if plain_match is None:
            ids = _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain_match[2]:
            ids = self[plain_match[1].encode()] + self[plain_match[2].encode()]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Encode ``text`` word by word and return its packed token ids."""
        return b"".join(map(self.__getitem__, text.split()))


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build an encoder from UTF-8 text to little-endian uint32 ids that adds no special tokens.

    If word-by-word encoding matches the tokenizer's own output on a probe text, the encoder caches
    the ids of each distinct word, which is several times faster.
    """

    def encode_uncached(text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return _pack_ids(tokenizer.encode(decoded, add_special_tokens=False).ids)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_uncached
    if not all(re.fullmatch(r"[<\[]\S*", token) for token in added_tokens):
        return encode_uncached
    encode_cached = _WordIdCache(tokenizer).encode
    return (
        encode_cached
        if encode_cached(_PROBE_TEXT) == encode_uncached(_PROBE_TEXT)
        else encode_uncached
    )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split only sequences longer than ``max_length``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian 32-bit integers. ``tokenizer_path`` is a JSON file for the
    ``tokenizers`` library; it only needs to be readable on the driver.

    A null or empty text yields the single id ``end_id``, and invalid UTF-8 is treated as U+FFFD.
    Rows are encoded independently, so null ids and duplicate rows pass through. Other columns are
    ignored, and empty input gives empty output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in text_chunks(batches, 2**20):
            encode = encode or make_text_encoder(
                Tokenizer.from_str(tokenizer_broadcast.value)
            )
            release_freed_memory()
            yield _build_piece_batch(chunk, encode, max_length, end_id)
        del encode
        release_freed_memory()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(docs).mapInArrow(tokenise_partition, schema)


def _build_piece_batch(
    texts: pa.RecordBatch,
    encode: Callable[[bytes], bytes],
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    pieces = [
        (
            row_index,
            piece_index,
            start // ID_BYTES,
            ids[start : start + ID_BYTES * max_length],
        )
        for row_index, text in enumerate(to_utf8(texts["text"]))
        for ids in [encode(text) + _pack_ids([end_id])]
        for piece_index, start in enumerate(range(0, len(ids), ID_BYTES * max_length))
    ]
    row_indices, piece_indices, starts, ids = map(list, zip(*pieces))
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(row_indices),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": starts,
            "length": [len(piece_ids) // ID_BYTES for piece_ids in ids],
            "ids": ids,
        }
    )
