"""Test tokenization and sequence packing using exact round trips and sequence counts."""

import math
import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm.bin_search import best_fit, improve
from foldwise.llm.packing import assemble_sequences, pack_pieces, pack_sequences
from foldwise.llm.queries import TOKENIZER_FILE, packed_pieces, training_sequences
from foldwise.llm.tokens import make_text_encoder, token_pieces
from foldwise.sources.tables import from_records
from tests.llm.corpus import documents, generate_text, sample_dir, read_sample_rows

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *"aZéÜßÿ09 \n\t.,!'#)<Σİ中\u0301\u00a0\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "ing",
]


def unpacked(packed_ids):
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, make_text_encoder(tokenizer)


@settings(deadline=None, max_examples=500)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
def test_encoder_matches_tokenizer_ids(encoders, text):
    tokenizer, encode = encoders
    assert (
        unpacked(encode(text.encode()))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(encoders):
    # The input deliberately contains invalid UTF-8.
    _, encode = encoders
    assert encode(b"caf\xe9 au \xff lait\xc3") == encode(
        "caf\ufffd au \ufffd lait\ufffd".encode()
    )


@pytest.mark.parametrize(
    ("sizes", "before", "n_after"),
    [
        ([6, 4], [[0], [1]], 1),
        ([4, 4, 3, 3, 3, 3], [[0, 1], [2, 3, 4], [5]], 2),
        ([5, 2, 2, 5, 6], [[0, 1, 2], [3], [4]], 2),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_each_local_search_move_empties_a_bin(sizes, before, n_after):
    improve(before, sizes, 10)
    assert [sum(sizes[item] for item in items) for items in before if items] == [
        10
    ] * n_after


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    def get_bin_loads():
        return [sum(sizes[item] for item in items) for items in bins]

    bins = best_fit(sizes, 40)
    initial_objective = sum(load**2 for load in get_bin_loads())
    improve(bins, sizes, 40)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert (
        max(get_bin_loads(), default=0) <= 40
        and sum(load**2 for load in get_bin_loads()) >= initial_objective
    )


def test_sharded_packing_outperforms_best_fit_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sizes = [rng.randint(200, 450) for _ in range(1500)]
    pieces = from_records(
        spark, [(n, 0, size) for n, size in enumerate(sizes)], PIECES_SCHEMA
    )
    first, second = (
        sorted(pack_pieces(pieces.repartition(n), 1000, shard_pieces=300).collect())
        for n in (1, 5)
    )
    assert first == second and [row.length for row in first] == sizes
    assert count_gapless_sequences(first, 1000) < 0.97 * len(best_fit(sizes, 1000))


def pack_and_assemble(pieces, capacity):
    return assemble_sequences(pack_pieces(pieces, capacity))


@pytest.mark.parametrize("pack", [pack_and_assemble, pack_sequences])
def test_edge_case_rows_round_trip_through_packing(spark, pack):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(1, 20_000)),
    ]
    rows += [(6, "twice"), (6, "twice"), (None, "nameless")]
    pieces = token_pieces(
        documents(spark, rows, "ids", "length"), TOKENIZER_PATH, 64, 1
    )
    colliding_columns = [f"0 AS {name}" for name in ("offset", "fill", "row", "number")]
    actual = [
        (
            piece.doc_id,
            piece.piece,
            unpacked(sequence.ids)[piece.offset :][: piece.length],
        )
        for sequence in pack(pieces.selectExpr("*", *colliding_columns), 64).collect()
        for piece in sequence.pieces
    ]
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = [
        (doc_id, start // 64, ids[start : start + 64])
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [1]]
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(token_pieces(documents(spark, []), TOKENIZER_PATH, 8, 1), 8).count()
        == 0
    )
    assert (
        pack_sequences(
            token_pieces(documents(spark, []), TOKENIZER_PATH, 8, 1), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            from_records(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA), 8
        )


def test_sample_packs_into_minimum_number_of_sequences(spark):
    rows = packed_pieces(spark, sample_dir()).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = [
        (
            doc["doc_id"],
            start // 4096,
            start,
            len(piece_tokens),
            zlib.crc32(np.array(piece_tokens, "<u4")),
        )
        for doc in read_sample_rows("documents")
        for ids in [tokenizer.encode(doc["text"], add_special_tokens=False).ids + [1]]
        for start in range(0, len(ids), 4096)
        for piece_tokens in [ids[start : start + 4096]]
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 4096) == math.ceil(
        sum(row.length for row in rows) / 4096
    )


def test_sample_sequence_tokens_match_packing_layout(spark):
    actual = [
        (piece.doc_id, piece.piece, sequence.sequence_id, piece.offset, zlib.crc32(ids))
        for sequence in training_sequences(spark, sample_dir()).collect()
        for piece in sequence.pieces
        for ids in [sequence.ids[4 * piece.offset :][: 4 * piece.length]]
    ]
    layout_df = packed_pieces(spark, sample_dir())
    expected = layout_df.select(
        "doc_id", "piece", "sequence_id", "offset", "ids_crc32"
    ).collect()
    assert sorted(actual) == sorted(expected)
