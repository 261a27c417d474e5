"""Test exact deduplication against hand-computed duplicate groups."""

import hashlib

import pytest
from pyspark.sql.functions import length

from foldwise.llm.exact_dedup import drop_copies, find_copies
from tests.llm.corpus import documents, generate_text, collect_tuples
from tests.support import get_physical_plan

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    (1, "a b"),
    (2, "a \t\r\n b"),
    (3, "a b "),
    (4, "A b"),
    (5, None),
    (6, ""),
    (7, "twice"),
    (7, "twice"),
    (8, LONG_TEXT),
    (9, LONG_TEXT.replace(" ", "\n")),
    (10, LONG_TEXT + "x"),
    (11, "a\u00a0b"),
    (None, "a\x0bb"),
    (None, "alone"),
]
EXPECTED = [
    (1, 1, 3, True),
    (2, 1, 3, False),
    (3, 3, 1, True),
    (4, 4, 1, True),
    (5, 5, 2, True),
    (6, 5, 2, False),
    (7, 7, 2, True),
    (7, 7, 2, True),
    (8, 8, 2, True),
    (9, 8, 2, False),
    (10, 10, 1, True),
    (11, 11, 1, True),
    (None, 1, 3, False),
    (None, None, 1, True),
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_groups_edge_case_rows_by_normalized_text(spark):
    result_df = find_copies(documents(spark, ROWS, "digest", "content", "salt", "kept"))
    assert collect_tuples(result_df, *COLUMNS) == EXPECTED
    assert (
        result_df.filter("doc_id = 2").first().digest
        == hashlib.sha256(b"a b").hexdigest()
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    assert (
        collect_tuples(find_copies(documents(spark, ROWS), digest=length), *COLUMNS)
        == EXPECTED
    )


def test_groups_skewed_texts_without_broadcast(spark, nothing_is_small):
    texts = ["hot" if i % 3 == 1 else f"text {i // 2}" for i in range(600)]
    result_df = find_copies(documents(spark, texts, partitions=6), salts=4)
    assert collect_tuples(result_df, "doc_id", "keep_id", "group_size") == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS, "content", "row", "place", "listed_id")
    deduplicated_df = drop_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "row") == [
        (n, "junk") for n in (1, 3, 4, 5, 7, 8, 10, 11, None)
    ]


@pytest.mark.parametrize("operator", [find_copies, drop_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
