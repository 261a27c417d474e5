"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Pieces are hash-partitioned into shards of bounded size, each with a representative sample of
lengths. A task packs its shard using best fit, then improves the packing by swapping pieces.
Underfilled sequences are repartitioned into new shards, so the local search can continue across
sequences from different shards.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from foldwise.llm.bin_search import best_fit, improve
from foldwise.runtime import broadcast_if_small, materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PIECE_ORDER = [(name, "ascending") for name in ("doc_id", "piece", "length")]


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 2**14, max_rounds: int = 3
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    A sequence holds at most ``capacity`` tokens, without gaps. Other columns are preserved, and the
    two new columns overwrite any with the same names. Ties are broken by id, so the result does not
    depend on partitioning. Each task handles about ``shard_pieces`` pieces, and packing runs for up
    to ``max_rounds`` rounds.

    Null ids and duplicate rows are packed like any other row, and empty input gives empty output.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    null_columns = [
        lit(None).cast("bigint").alias(name) for name in (*_PLACEMENT_COLUMNS, "fill")
    ]
    pending = materialize(
        pieces.select(
            "doc_id", "piece", "length", struct("*").alias("row"), *null_columns
        )
    )
    n_pending, n_valid = pending.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pending:
        raise ValueError(
            f"{n_pending - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    completed_dfs = []
    shard_hash = xxhash64("doc_id", "piece", "length")
    for round_index in range(max_rounds):
        n_shards = n_pending // shard_pieces + 1
        pending = _pack_shards(pending, pmod(shard_hash, lit(n_shards)), capacity)
        if n_shards == 1 or round_index == max_rounds - 1:
            break
        pending = materialize(pending)
        completed_dfs.append(pending.filter(col("fill") == capacity))
        pending = pending.filter(col("fill") < capacity)
        n_pending = pending.count()
        shard_hash = xxhash64("sequence_id", lit(round_index))
    return reduce(DataFrame.union, completed_dfs, pending).select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def _pack_shards(df: DataFrame, shard_id: Column, capacity: int) -> DataFrame:
    def pack_group(pieces: pa.Table) -> pa.Table:
        return _pack_shard(pieces, capacity)

    return (
        df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_group, df.schema)
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, starting from its existing sequence assignments if it has any."""
    shard = shard.sort_by(_PIECE_ORDER)
    lengths = shard["length"].to_pylist()
    if shard["sequence_id"].null_count:
        sequences = dict(
            enumerate(best_fit(lengths, capacity), shard["shard"][0].as_py() << 32)
        )
    else:
        sequences = {}
        for index, sequence_id in enumerate(shard["sequence_id"].to_pylist()):
            sequences.setdefault(sequence_id, []).append(index)
    improve(list(sequences.values()), lengths, capacity)

    sequence_ids, offsets, sequence_lengths = np.zeros((3, len(lengths)), np.int64)
    for sequence_id, indices in sequences.items():
        boundaries = np.cumsum([0, *(lengths[index] for index in indices)])
        sequence_ids[indices], offsets[indices], sequence_lengths[indices] = (
            sequence_id,
            boundaries[:-1],
            boundaries[-1],
        )
    passthrough_columns = {
        name: shard[name] for name in ("doc_id", "piece", "length", "row")
    }
    return pa.table(
        passthrough_columns
        | {"sequence_id": sequence_ids, "offset": offsets, "fill": sequence_lengths}
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``ids`` and ``pieces``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces and their token ``ids`` into sequences, as returned by ``assemble_sequences``.

    The input is materialized once, and the packing search uses the lengths without the token ids.
    Edge cases are handled as in ``pack_pieces``, and other columns are ignored.
    """
    row_id = monotonically_increasing_id().alias("number")
    indexed_pieces = materialize(
        pieces.select(row_id, "doc_id", "piece", "length", "ids")
    )
    placements = materialize(
        pack_pieces(indexed_pieces.drop("ids"), capacity).select(
            "number", *_PLACEMENT_COLUMNS
        )
    )
    return assemble_sequences(
        indexed_pieces.join(broadcast_if_small(placements), "number")
    )
