"""Check that queries return the same rows as their reference SQL on the sample tables."""

import pytest

from foldwise.llm import queries, sql
from tests.llm.corpus import sample_dir, run_sample_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.exact_copies: sql.EXACT_DUPLICATES,
    queries.similar_documents: sql.SIMILAR_DOCUMENTS,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.source_divergence: sql.SOURCE_DIVERGENCE,
    queries.hard_negatives: sql.TRAINING_TRIPLES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    assert_same_rows(query(spark, sample_dir()), run_sample_sql(SQL_BY_QUERY[query]))


def test_pattern_based_secret_detection_matches_reference_sql(spark):
    result_df = queries.secret_spans(spark, sample_dir()).drop("spans", "n_live")
    assert_same_rows(result_df, run_sample_sql(sql.BASE_SECRET_SPANS))
