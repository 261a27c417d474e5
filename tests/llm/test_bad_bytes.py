"""Check that rows with invalid UTF-8 are processed and do not affect other rows."""

import pytest
from pyspark.sql.functions import col, inline

from foldwise.llm.exact_dedup import find_copies
from foldwise.llm.jaccard_join import find_similarity_classes
from foldwise.llm.language_id import fit_language_filters
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.url_filter import UrlModel, classify_urls
from tests.llm.corpus import documents, collect_tuples, with_invalid_utf8


@pytest.fixture
def docs(spark):
    texts = [
        "kalo mi",
        "¤ All rights reserved ¤¤",
        "kalo mi",
        "¤ All rights reserved  ¤¤",
    ]
    return with_invalid_utf8(documents(spark, texts, partitions=1))


def test_deduplication_handles_invalid_utf8(docs):
    expected = [(0, 0), (1, 1), (2, 0), (3, 1)]
    assert collect_tuples(find_copies(docs), "doc_id", "keep_id") == expected
    assert (
        collect_tuples(
            find_similarity_classes(docs, count_links=False), "doc_id", "component_id"
        )
        == expected
    )


def test_license_scan_handles_invalid_utf8(docs):
    matches_df = scan_licenses(docs).select("doc_id", inline("matches"))
    assert collect_tuples(matches_df, "doc_id", "start", "end") == [
        (1, 2, 21),
        (3, 2, 21),
    ]


def test_language_id_handles_invalid_utf8(docs):
    filters = fit_language_filters(
        docs.withColumn("lang", (col("doc_id") % 2).cast("string"))
    )
    assert collect_tuples(filters.identify(docs), "doc_id", "lang_pred") == list(
        enumerate("0101")
    )


def test_url_filter_handles_invalid_utf8(docs):
    pages_df = docs.selectExpr("doc_id AS page_id", "'http://a.test/' || text AS url")
    classified_df = classify_urls(pages_df, UrlModel([0.0], -1.0))
    assert collect_tuples(classified_df, "host", "verdict") == [("a.test", "allow")] * 4
