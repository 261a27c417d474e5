"""Score documents with count-based language models trained on the corpus itself."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    signum,
    struct,
    when,
)

from foldwise.llm import ppm
from foldwise.llm.corpus import select_utf8_texts
from foldwise.llm.counting import KeyExtractor, count_keys, sum_per_text
from foldwise.llm.words import Words
from foldwise.runtime import materialize

_END_OF_TEXT = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    smoothing: float = 0.1,
    broadcast_keys: int = 2**20,
) -> DataFrame:
    """Score every document with a PPM model and a unigram baseline fitted on the training rows.

    Text is split on ASCII whitespace, with A to Z lowercased, and an end-of-text token is appended.
    The result contains ``doc_id`` and these columns:

    - ``score``: the log10 probability under PPM with contexts of up to ``order`` bytes.
    - ``bits_per_byte``: the PPM code length per encoded byte. Use this metric for filtering.
    - ``base_score``: the log10 probability under the unigram model with additive ``smoothing``.
    - ``n_tokens`` and ``n_known``: the document's token count, and how many were seen in training.
    - ``train_tokens``: the total number of training tokens.

    Neither model is pruned. ``broadcast_keys`` limits how much of each is broadcast and does not
    affect the result. Words are compared by 64-bit hash.

    A null text is treated as empty and has only the end-of-text token. Long texts are not
    truncated, and invalid UTF-8 is read as U+FFFD. Rows where ``is_training`` is null are excluded
    from training. Duplicate rows all count in training but produce one output row; null ids are
    preserved. With no training rows every byte has probability 1/256. Empty input gives empty
    output.
    """
    if not 2 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 2 to {ppm.MAX_ORDER}")
    texts = select_utf8_texts(docs, when(is_training, 1).otherwise(0).alias("group"))

    word_counts = _count_ngrams(texts, _tokenise_texts)
    train_count = col("trained")
    train_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    probability = (train_count + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    word_scores = word_counts.select(
        "key",
        "n",
        log10(probability).alias("base_score"),
        signum(train_count).alias("n_known"),
    )
    unigram_doc_scores = sum_per_text(
        texts, _tokenise_texts, word_scores, broadcast_keys
    )

    extract_ngrams = partial(ppm.text_grams, order=order)
    ngram_scores = ppm.score_ngrams(_count_ngrams(texts, extract_ngrams), order)
    ppm_doc_scores = sum_per_text(texts, extract_ngrams, ngram_scores, broadcast_keys)

    join_key = struct("doc_id", "text_key").alias("row")
    bits_per_byte = -col("score") * math.log2(10) / col("n_keys")
    return (
        unigram_doc_scores.select(join_key, "*")
        .join(
            ppm_doc_scores.select(
                join_key, "score", bits_per_byte.alias("bits_per_byte")
            ),
            "row",
        )
        .select(
            "doc_id",
            col("n_keys").alias("n_tokens"),
            col("n_known").cast("bigint"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def _tokenise_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    tokens = np.insert(words.hashes(), words.offsets[1:], _END_OF_TEXT)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count_ngrams(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``n``) and training texts (``trained``)."""
    grouped_counts = count_keys(texts, extract_keys).groupBy("key")
    return materialize(
        grouped_counts.agg(
            F.sum("n").alias("n"), F.sum(col("n") * col("group")).alias("trained")
        )
    )
