"""Prediction by partial matching (PPM) over bytes, pretrained on a corpus.

A byte is predicted from the longest context in which it was seen. Each longer context that lacks it
costs an escape, estimated by method C (the number of distinct bytes against their total count), and
excludes its own bytes from the shorter contexts, as they would have been coded there.

The trie is stored as a table. An n-gram is a context plus the next byte, packed into an integer
whose lowest byte is the oldest, so shifting right by eight bits gives the parent context. All
contexts that end in the same two bytes form a subtrie. A task scores a whole subtrie or, for a
skewed one, a salted subset of its branches together with its root. The top two trie levels have at
most 65,792 entries and are broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
)

from foldwise.llm.words import byte_ngrams, run_starts, collapse_spaces
from foldwise.runtime import materialize, get_parallelism

MAX_ORDER = 6

# Target number of trie splits per task. Using several evens out skew from hash collisions.
_SHARES_PER_TASK = 4

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256
_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def text_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and per end-of-text marker, and the offsets of each text.

    Texts are normalised first: A to Z are lower-cased and words are separated by single spaces.
    The texts must be valid UTF-8, which guarantees that they do not contain the boundary byte.
    """
    trimmed = (text.translate(_NORMALISATION_TABLE).strip() for text in texts)
    data = collapse_spaces(
        _BOUNDARY * order + (_BOUNDARY * (order + 1)).join(trimmed) + _BOUNDARY
    )
    # Each separator is one text's end marker plus the next text's padding. Padding is not coded.
    boundaries = np.flatnonzero(data[order:] == ord(_BOUNDARY))
    ends = boundaries[:: order + 1]
    ngrams = np.delete(
        byte_ngrams(data, order + 1), np.setdiff1d(boundaries, ends, True)
    )
    offsets = np.append(0, ends + 1 - order * np.arange(len(ends)))
    return ngrams.astype(np.uint64, copy=False), offsets


def score_ngrams(counts_df: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's ``key``, ``n`` and ``score``, the log10 probability of its last byte.

    ``counts_df`` has one row per n-gram, with its count in the training texts as ``trained``.
    """
    train_sum = F.sum("trained").alias("trained")
    num_tasks = get_parallelism(counts_df.sparkSession)
    trigram_key = shiftright("key", 8 * (order - 2)).alias("key")
    roots_df = materialize(
        counts_df.groupBy(trigram_key).agg(train_sum, F.count("*").alias("grams"))
    )
    bigrams = (
        roots_df.groupBy(shiftright("key", 8).alias("key"))
        .agg(train_sum, F.sum("grams"))
        .toArrow()
    )
    bigram_counts = np.zeros(_ALPHABET_SIZE**2, np.int64)
    bigram_counts[bigrams["key"].to_numpy()] = bigrams["trained"].to_numpy()
    bigram_matrix = bigram_counts.reshape(_ALPHABET_SIZE, _ALPHABET_SIZE)
    top_levels_bc = counts_df.sparkSession.sparkContext.broadcast(
        (bigram_matrix, bigram_matrix.sum(axis=1))
    )

    def score_subtrie(table: pa.Table) -> pa.Table:
        subtrie = table.drop_null()
        root = table.filter(table["n"].is_null())
        if not len(subtrie):
            return pa.table({})
        ngrams = subtrie["key"].to_numpy()
        train_counts = subtrie["trained"].to_numpy()
        order1_counts, order0_counts = top_levels_bc.value
        prev_byte = ngrams[0] >> 8 * (order - 1) & 255
        alphabet = np.arange(_ALPHABET_SIZE)
        levels = [
            _TrieLevel(ngrams >> 8 * i, train_counts, order - i)
            for i in range(order - 2)
        ]
        levels.append(_TrieLevel(root["key"].to_numpy(), root["trained"].to_numpy(), 2))
        levels.append(
            _TrieLevel(alphabet << 8 | prev_byte, order1_counts[:, prev_byte], 1)
        )
        levels.append(_TrieLevel(alphabet, order0_counts, 0))
        return pa.table(
            {
                "key": ngrams,
                "n": subtrie["n"],
                "score": _log_probabilities(ngrams, levels),
            }
        )

    split_size = (
        int(np.sum(bigrams["sum(grams)"].to_numpy())) // (_SHARES_PER_TASK * num_tasks)
        + 1
    )
    num_salts = least(ceil(F.sum("grams") / split_size), lit(_ALPHABET_SIZE)).alias(
        "salts"
    )
    salts_df = broadcast(
        roots_df.groupBy((col("key") % 2**16).alias("subtrie")).agg(num_salts)
    )

    def add_salt(df: DataFrame, root_key: Column, salt: Column) -> DataFrame:
        joined_df = df.withColumn("subtrie", root_key % 2**16).join(salts_df, "subtrie")
        return joined_df.withColumn("salt", salt).drop("salts", "grams")

    branch = shiftright("key", 8 * max(order - 3, 0)) % _ALPHABET_SIZE
    salted_df = add_salt(counts_df, trigram_key, branch % col("salts")).unionByName(
        add_salt(roots_df, col("key"), explode(sequence(lit(0), col("salts") - 1))),
        allowMissingColumns=True,
    )
    grouped = salted_df.repartition(num_tasks, "subtrie", "salt").groupBy(
        "subtrie", "salt"
    )
    return grouped.applyInArrow(score_subtrie, "key bigint, n bigint, score double")


class _KeyedSums:
    """Lookup table of values summed by key. Missing keys return 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        self.keys = keys[order[starts]]
        self.sums = np.add.reduceat(values[order], starts)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.append(self.sums, 0)[indices] * (
            np.append(self.keys, -1)[indices] == keys
        )


class _TrieLevel:
    """The trie nodes for one context length, with their next-byte counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, length: int):
        self.counts = _KeyedSums(ngrams[counts > 0], counts[counts > 0])
        self._context_bits = 2 ** (8 * length) - 1

    def per_context(self, values: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """For each of ``ngrams``, sum ``values`` over the seen n-grams with the same context."""
        return _KeyedSums(self.counts.keys & self._context_bits, values)[
            ngrams & self._context_bits
        ]


def _log_probabilities(ngrams: np.ndarray, levels: list[_TrieLevel]) -> np.ndarray:
    """Compute log10 probabilities, backing off from the longest context to a uniform distribution.

    A context has seen every byte that a longer one has, so the bytes excluded at each level are
    exactly those seen at the previous level.
    """
    probability = np.ones(len(ngrams))
    is_unresolved = np.ones(len(ngrams), bool)
    excluded_bytes = excluded_count = np.zeros(len(ngrams), np.int64)
    for level, parent in zip(levels, [*levels[1:], None]):
        count = level.counts[ngrams]
        seen_bytes = level.per_context(np.ones_like(level.counts.sums), ngrams)
        escapes = seen_bytes - excluded_bytes
        total = level.per_context(level.counts.sums, ngrams) - excluded_count + escapes
        # A context with no bytes left after exclusion is skipped without an escape cost.
        is_active = is_unresolved & (escapes > 0)
        probability[is_active] *= (
            np.where(count > 0, count, escapes)[is_active] / total[is_active]
        )
        is_unresolved &= count == 0
        excluded_bytes = seen_bytes
        if parent is not None:
            excluded_count = level.per_context(
                parent.counts[level.counts.keys >> 8], ngrams
            )
        ngrams = ngrams >> 8
    probability[is_unresolved] /= _ALPHABET_SIZE - excluded_bytes[is_unresolved]
    return np.log10(probability)
