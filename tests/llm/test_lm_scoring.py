"""Test language-model scoring against reference PPM and unigram implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foldwise.llm import counting, ppm
from foldwise.llm.lm_scoring import score_documents
from foldwise.llm.queries import language_model_scores
from foldwise.sources.tables import from_records
from tests.llm.corpus import (
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_invalid_utf8,
)
from tests.support import assert_same_rows

END_SYMBOL = 255


def context_symbol_pairs(text, order):
    symbols = [END_SYMBOL] * order + [
        *b" ".join((text or "").encode().lower().split()),
        END_SYMBOL,
    ]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def make_ppm_scorer(train_texts, order):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in context_symbol_pairs(text, order)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                s: n
                for s, n in counts_by_context[context[backoff:]].items()
                if s not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*pair))
        for pair, n in Counter(context_symbol_pairs(text, order)).items()
    )


def expected_rows(rows, order):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    counts = Counter(t for text in train_texts for t in tokenize(text))
    score = make_ppm_scorer(train_texts, order)
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[t] + 0.1) / denominator) for t in tokenize(text)
            ),
            "score": score(text),
            "bits_per_byte": -score(text)
            * math.log2(10)
            / len(context_symbol_pairs(text, order)),
        }
        for doc_id, text in set(rows)
    ]


ROWS = [
    *((doc_id, generate_text(doc_id, 5 * doc_id)) for doc_id in range(20)),
    (21, "Never SEEN: 0123 ☃ kalo"),
    (22, None),
    (24, None),
    (25, " \t KA  lo\nka "),
    (25, " \t KA  lo\nka "),
    (26, generate_text("long", 30_000)),
    (None, "ka lo"),
    (None, "mi"),
]


@pytest.mark.parametrize(("order", "broadcast_keys"), [(4, 2**20), (2, 0), (6, 500)])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    spark, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr(counting, "_PENDING_COUNTS", 100 * order**4)
    docs = documents(spark, ROWS, "group", "key", "score", "text_key")
    result_df = score_documents(
        docs, col("doc_id") % 3 > 0, order, broadcast_keys=broadcast_keys
    )
    assert_same_rows(result_df, expected_rows(ROWS, order))


def test_invalid_utf8_does_not_affect_other_scores(spark):
    rows = [*ROWS[:5], (30, "¤ka ¤¤ lo¤¤"), *ROWS[5:10]]
    docs = with_invalid_utf8(documents(spark, rows, partitions=1))
    sanitized_rows = [(doc_id, text.replace("¤", "\ufffd")) for doc_id, text in rows]
    assert_same_rows(
        score_documents(docs, col("doc_id") % 3 > 0), expected_rows(sanitized_rows, 4)
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    train_counts = Counter(
        ppm.text_grams([generate_text(1, 300).encode()], 3)[0].tolist()
    )
    contexts = [
        int.from_bytes(context, "little")
        for context in (b"kal", b"qal", b"qql", b"qqq")
    ]
    ngrams = {
        *train_counts,
        *(context | symbol << 24 for context in contexts for symbol in range(256)),
    }
    rows = [(ngram, 1, train_counts[ngram]) for ngram in ngrams]
    scores_df = ppm.score_ngrams(
        from_records(spark, rows, "key bigint, n bigint, trained bigint"), 3
    )
    totals = dict(
        scores_df.groupBy(col("key") % 2**24).agg(F.sum(10 ** col("score"))).collect()
    )
    assert [totals[context] for context in contexts] == pytest.approx([1] * 4)


def test_byte_distribution_is_uniform_without_training_rows(spark):
    (row,) = score_documents(documents(spark, ["abc"]), lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.bits_per_byte) == (
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(documents(spark, []), lit(True)).count() == 0


def test_held_out_sample_has_low_bits_per_byte(spark):
    rows = language_model_scores(spark, sample_dir()).collect()
    assert len(rows) == len(read_sample_rows("documents"))
    held_out_bpb, train_bpb = (
        [r.bits_per_byte for r in rows if r.held_out == is_held_out]
        for is_held_out in (True, False)
    )
    assert np.median(train_bpb) < np.median(held_out_bpb) < 3
