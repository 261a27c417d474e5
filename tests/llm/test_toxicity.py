"""Test toxicity features against hand-computed values and model accuracy on held-out data."""

import math
import random
import re
import string

import numpy as np
import pandas as pd
import pytest

from foldwise.llm.queries import toxicity_scores
from foldwise.llm.toxicity import _fit_lexicon, fit_toxicity
from foldwise.llm.toxicity_features import FEATURES, TextBatch
from foldwise.sources.tables import from_records
from tests.llm.corpus import (
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
    collect_tuples,
    with_invalid_utf8,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


# The insults are made up for the test.
def make_toxic_text(seed, suffix="s"):
    return f"{generate_text(seed, 20)} you grobnik{suffix} {generate_text(f'{seed} more', 20)} snarf"


def test_features_match_hand_computed_values():
    # The first word is deliberately obfuscated.
    batch = TextBatch([b"Sn4rf, snarf and YOU grobniks!", b"you", b"", b"snarf"])
    word = TextBatch([b"snarf"]).terms()[0, 0]
    stem = TextBatch([b"grobnik"]).terms()[0, 2]
    tiers = np.array([[3, 0], [1, 0], [0, 0]])
    rows = batch.features(pd.Index([word, stem]), tiers, np.array([0, 0, 0, 1]))
    assert dict(zip(FEATURES, rows[0], strict=True)) == pytest.approx(
        {
            "tier_1_distinct": 2,
            "tier_1_density": 3 / 5,
            "tier_2_distinct": 1,
            "tier_2_density": 2 / 5,
            "tier_3_distinct": 1,
            "tier_3_density": 2 / 5,
            "second_person_rate": 1 / 5,
            "second_person_proximity": 1,
            "capitals_rate": 4 / 31,
            "punctuation_rate": 2 / 31,
            "exclamation_rate": 1 / 31,
            "obfuscation_rate": 1 / 31,
            "log_words": math.log(5),
        }
    )
    assert rows[1:].sum(axis=1).tolist() == [1, 0, 0]


def expected_features(text, lexicon):
    obfuscation_pattern = r"(?<=[A-Za-z])[013457@$!](?=[A-Za-z])"
    normalized = re.sub(
        obfuscation_pattern,
        lambda match: "oieastasi"["013457@$!".index(match[0])],
        text,
    )
    words = re.findall("[a-z0-9]+", normalized.lower())
    word_count, features = len(words) or 1, []
    for tier in (3, 2, 1):
        hits = [word for word in words if lexicon.get(word, 0) >= tier]
        features += [len(set(hits)), len(hits) / word_count]
    pronoun_positions = [i for i, word in enumerate(words) if word == "you"]
    distances = [
        abs(i - j)
        for i, word in enumerate(words)
        if word in lexicon
        for j in pronoun_positions
    ]
    features += [
        len(pronoun_positions) / word_count,
        1 / min(distances, default=math.inf),
    ]
    char_patterns = (
        "[A-Z]",
        f"[{re.escape(string.punctuation)}]",
        "[!?]",
        obfuscation_pattern,
    )
    features += [
        len(re.findall(pattern, text)) / (len(text) + 1) for pattern in char_patterns
    ]
    return [*features, math.log(word_count)]


def test_features_match_reference_on_random_texts():
    # The insults and their obfuscated spellings are made up for the test.
    lexicon = {"snarf": 3, "grob": 2, "nik": 1}
    rng = random.Random(0)
    fragments = ["snarf", "SN4RF", "gr0b", "n!k", "You", "calm", "7", *"   ,!?"]
    texts = ["".join(rng.choices(fragments, k=count)) for count in range(80)]
    terms = pd.Index(TextBatch([" ".join(lexicon).encode()]).terms()[:, 0])
    tiers = np.array([*lexicon.values(), 0])[:, None]
    actual = TextBatch([text.encode() for text in texts]).features(
        terms, tiers, np.zeros(80, int)
    )
    assert actual == pytest.approx(
        np.array([expected_features(text, lexicon) for text in texts])
    )


def test_lexicon_keeps_all_terms_that_meet_a_tier_threshold(spark):
    toxic_text = " ".join(map(str, range(10**7, 10**7 + 120_000)))
    rows = [(toxic_text, 1, fold) for fold in range(5)] + [("calm", 0, 0)]
    sample_df = from_records(spark, rows, "text string, label int, fold int").coalesce(
        1
    )
    expected = TextBatch([toxic_text.encode()]).terms().ravel().tolist()
    assert set(
        _fit_lexicon(sample_df, np.array([0.3, 0.5, 0.7])).terms.tolist()
    ) == set(expected)


@pytest.fixture(scope="module")
def model(spark):
    """Fit on edge-case labels; 300 duplicates of a toxic text must not make its benign words toxic."""
    texts = [
        make_toxic_text(n) if n % 4 == 0 else generate_text(n, n % 60)
        for n in range(400)
    ]
    texts += [make_toxic_text("copied") + " harmless"] * 300 + [None]
    labels = [(n, int("snarf" in (text or ""))) for n, text in enumerate(texts)]
    edge_cases = [(None, 1), (1, None), (0, 0), (5000, 1), (2, 7)]
    docs = documents(spark, texts, "label", "fold", "features", "family")
    return fit_toxicity(
        docs, from_records(spark, labels + edge_cases, LABELS_SCHEMA), n_trees=4
    )


def test_scores_and_filters_unseen_texts_and_edge_cases(spark, model):
    rows = [
        (1, make_toxic_text("new", "ette").upper()),
        (2, make_toxic_text("other").replace("snarf", "sn@rf").replace("grob", "gr0b")),
        (3, generate_text("clean", 40) + " harmless"),
        (3, generate_text("clean", 40) + " harmless"),
        (4, None),
        (5, ""),
        (6, generate_text("long", 100_000)),
        (None, make_toxic_text("nameless") + " ¤"),
    ]
    docs = with_invalid_utf8(
        documents(spark, rows, "score", "prediction", "probability")
    )
    scores = collect_tuples(model.score(docs), "doc_id", "score")
    assert [round(score) for _, score in scores] == [1, 1, 0, 0, 0, 0, 0, 1]
    assert scores[4][1] == scores[5][1] and all(0 <= score <= 1 for _, score in scores)
    assert collect_tuples(model.drop_toxic(docs), "doc_id", "score") == [
        (n, "junk") for n in (3, 3, 4, 5, 6)
    ]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 1), (1, 1)], 1)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, ["a", "b"])
    model = fit_toxicity(docs, from_records(spark, labels, LABELS_SCHEMA))
    assert collect_tuples(model.score(docs), "doc_id", "score") == [
        (0, score),
        (1, score),
    ]


def test_fits_with_only_two_labelled_documents(spark):
    docs = documents(spark, ["a", "b"])
    model = fit_toxicity(
        docs, from_records(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), n_trees=2
    )
    assert collect_tuples(model.score(docs), "score") == [(0.5,), (0.5,)]


def test_held_out_precision_and_recall_on_sample_data(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = toxicity_scores(spark, sample_dir("sf0.1")).collect()
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert len(rows) == len(read_sample_rows("documents", "sf0.1"))
    assert tp >= 0.9 * (tp + fn) and tp >= 0.97 * (tp + fp) > 0
