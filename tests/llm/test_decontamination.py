"""Test benchmark decontamination against hand-computed matches and a brute-force search."""

import random
import re
from itertools import groupby

import pytest

from foldwise.llm import decontamination
from foldwise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from foldwise.llm.queries import decontaminated_texts
from foldwise.sources.tables import from_records
from tests.llm.corpus import (
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
    collect_tuples,
    with_invalid_utf8,
)
from tests.support import get_physical_plan

QUESTION = [f"q{i}" for i in range(15)]
ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[2:])),
    (3, "Über_short, item"),
    (3, "Über_short, item"),
    (4, "?!"),
    (5, None),
    (None, "nameless"),
]
ROWS = [
    (0, "Start: " + "-".join(QUESTION).upper() + "; end"),
    (1, " ".join(QUESTION[:12])),
    (2, " ".join(QUESTION[:13]) + " x" * 247),
    (3, " ".join(QUESTION[:13]) + " x" * 248),
    (4, "Über short item and über short item, Über short item"),
    (4, "Über short item and über short item, Über short item"),
    (5, None),
    (6, " ... "),
    (7, generate_text(1, 50_000) + " Über short item"),
    (None, "nameless"),
]
EXPECTED = [
    (0, 17, 15, ["10", "9"], [(1, 16)], True),
    (1, 12, 0, [], [], False),
    (2, 260, 13, ["9"], [(0, 13)], True),
    (3, 261, 13, ["9"], [(0, 13)], False),
    (4, 10, 6, ["3"], [(0, 3), (7, 10)], True),
    (5, 0, 0, [], [], False),
    (6, 0, 0, [], [], False),
    (7, 50_003, 3, ["3"], [(50_000, 50_003)], False),
    (None, 1, 1, [], [(0, 1)], True),
]
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated")


@pytest.fixture
def benchmark(spark):
    return from_records(spark, ITEMS, "item_id bigint, text string")


def test_finds_contamination_in_edge_case_rows(spark, benchmark):
    result_df = find_contamination(
        documents(spark, ROWS, "words", "start", "spans"), benchmark
    )
    assert collect_tuples(result_df, *COLUMNS) == EXPECTED
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_result_is_unchanged_without_broadcast(spark, benchmark, nothing_is_small):
    assert (
        collect_tuples(find_contamination(documents(spark, ROWS), benchmark), *COLUMNS)
        == EXPECTED
    )


def test_matches_are_exact_with_saturated_hash_set(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_ROW_BITS", 0)
    monkeypatch.setattr(decontamination, "_CELL_BITS", 1)
    rng = random.Random(0)
    items, texts = (
        [rng.choices("abcd¤", k=2 + n % k) for n in range(25)] for k in (7, 25)
    )
    ngrams = [
        (n, w[i : i + 4]) for n, w in enumerate(items) for i in range(len(w[3:]) or 1)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        positions = range(len(words))
        hits = [
            (n, i, len(w))
            for n, w in ngrams
            for i in positions
            if words[i:][: len(w)] == w
        ]
        covered = {
            pos for _, start, length in hits for pos in range(start, start + length)
        }
        runs = [
            list(run)
            for is_hit, run in groupby(positions, covered.__contains__)
            if is_hit
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        item_ids = sorted({str(h[0]) for h in hits})
        expected.append(
            (doc_id, len(words), len(covered), item_ids, spans, bool(covered))
        )
    docs, benchmark = (
        with_invalid_utf8(documents(spark, map(" ".join, x))) for x in (texts, items)
    )
    result_df = find_contamination(
        docs, benchmark.withColumnRenamed("doc_id", "item_id"), width=4
    )
    assert collect_tuples(result_df, *COLUMNS) == expected


def test_handles_many_matches_in_one_document(spark, benchmark):
    cleaned_df = remove_spans(documents(spark, ["nameless x " * 100_000]), benchmark)
    assert collect_tuples(cleaned_df, "text") == [("x " * 100_000,)]


def test_drops_only_contaminated_documents(spark, benchmark):
    filtered_df = drop_contaminated(documents(spark, ROWS, "contaminated"), benchmark)
    assert collect_tuples(filtered_df, "doc_id", "contaminated") == [
        (n, "junk") for n in (1, 3, 5, 6, 7)
    ]


def test_removes_spans_from_original_text(spark, benchmark):
    cleaned = dict(remove_spans(documents(spark, ROWS, "key"), benchmark).collect())
    assert [cleaned[n] for n in (0, 4, 5, None)] == [
        "Start: end",
        "and über short item, ",
        "",
        "",
    ]
    assert cleaned[1] == ROWS[1][1]


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    result_df = find_contamination(documents(spark, ROWS[:2]), benchmark.limit(0))
    assert collect_tuples(result_df, "n_words", "n_hit") == [(12, 0), (17, 0)]


def test_removes_exactly_the_benchmark_ngrams_from_sample(spark):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    items = [
        words
        for item in read_sample_rows("benchmark")
        if (words := tokenize(item["text"]))
    ]
    ngrams = {words[i : i + 13] for words in items for i in range(len(words[12:]) or 1)}
    lengths = set(map(len, ngrams))
    expected = {}
    n_changed = 0
    for doc in read_sample_rows("documents"):
        words = tokenize(doc["text"])
        spans = (range(i, i + n) for n in lengths for i in range(len(words) - n + 1))
        covered = {
            i for span in spans if words[span.start : span.stop] in ngrams for i in span
        }
        expected[doc["doc_id"]] = tuple(
            word for i, word in enumerate(words) if i not in covered
        )
        n_changed += bool(covered)
    cleaned = decontaminated_texts(spark, sample_dir()).collect()
    assert {row.doc_id: tokenize(row.text) for row in cleaned} == expected and n_changed
