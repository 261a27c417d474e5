"""Test language identification on held-out data and edge-case rows."""

from collections import Counter

import pytest

from foldwise.llm.language_id import fit_language_filters
from foldwise.llm.queries import document_languages
from foldwise.sources.tables import from_records
from tests.llm.corpus import (
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
    collect_tuples,
)

# Ten synthetic languages with shared vowels, enough that the bitmask needs more than one byte.
LANGUAGES = {
    f"l{i}": [consonant + vowel for consonant in consonants for vowel in "aeio"]
    for i, consonants in enumerate("bc cd df gh jk lm np rs tv жщ".split())
}


def make_labelled_df(spark, rows):
    return from_records(spark, rows, "lang string, text string").selectExpr(
        "*", "1 AS group"
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(n, 300, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in (1, 2)
    ]
    mislabelled_row = ("l3", generate_text(3, 20, LANGUAGES["l5"]))
    return fit_language_filters(
        make_labelled_df(spark, [*rows, mislabelled_row, (None, "x"), ("l3", None)])
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    texts = [
        generate_text("new", 12, syllables).upper() for syllables in LANGUAGES.values()
    ]
    actual = collect_tuples(
        filters.identify(documents(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in actual] == list(LANGUAGES)
    assert all(0.8 < row[2] <= 1 for row in actual)


def test_filter_predictions_match_exact_ngram_sets(spark):
    def extract_ngrams(text):
        data = f" {text} ".encode()
        return [data[i : i + 4] for i in range(len(data) - 3)]

    rows = [
        (lang, generate_text(lang, 200, LANGUAGES[lang])) for lang in ("l0", "l1", "l2")
    ]
    lang_freqs = [
        {g: n / len(extract_ngrams(t)) for g, n in Counter(extract_ngrams(t)).items()}
        for _, t in rows
    ]
    profiles = [
        {g for g in freqs if 4 * freqs[g] >= max(f.get(g, 0) for f in lang_freqs)}
        for freqs in lang_freqs
    ]
    texts = [generate_text(n, 9, LANGUAGES["l0"] + LANGUAGES["l2"]) for n in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = [
            sum(ngram in profile for ngram in extract_ngrams(text))
            for profile in profiles
        ]
        expected.append(
            (doc_id, f"l{hits.index(max(hits))}", max(hits) / len(extract_ngrams(text)))
        )
    result_df = fit_language_filters(make_labelled_df(spark, rows)).identify(
        documents(spark, texts)
    )
    assert collect_tuples(result_df, "doc_id", "lang_pred", "score") == expected


def test_edge_case_rows(spark, filters):
    long_text = generate_text(1, 300, LANGUAGES["l7"]).split()[0] + " 1" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ☃"),
        (4, "zzz"),
        (4, "zzz"),
        (None, long_text),
    ]
    result_df = filters.identify(
        documents(spark, rows, "lang_pred", "score", "has_letter")
    )
    assert collect_tuples(result_df, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        *[(4, "l3", 0)] * 2,
        (None, "l7", 1),
    ]
    assert filters.identify(documents(spark, [])).count() == 0


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rich_syllables = [a + b for a in "bcdfghjklmn" for b in "aeiou"]
    rows = [
        ("rich", generate_text(1, 700, rich_syllables)),
        ("poor", generate_text(2, 60, LANGUAGES["l8"])),
    ]
    filters = fit_language_filters(make_labelled_df(spark, rows), cell_bits=11)
    (prediction,) = filters.identify(
        documents(spark, [generate_text(3, 400, LANGUAGES["l8"])])
    ).collect()
    assert (
        prediction.lang_pred == "poor"
        and prediction.score < filters.false_positive_rates.max()
    )


def test_language_is_undetermined_without_training_labels(spark):
    result_df = fit_language_filters(make_labelled_df(spark, [])).identify(
        documents(spark, ["word"])
    )
    assert collect_tuples(result_df, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy_on_sample(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = document_languages(spark, sample_dir()).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.99 * len(is_correct) > 100
