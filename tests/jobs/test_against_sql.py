"""Tests that compare job results with DuckDB reference queries."""

import pytest
from foldwise.plans.evaluation import scores
from foldwise.plans.evaluation import sql as evaluation_sql
from foldwise.plans.heart import prepare as heart
from foldwise.plans.profiles import columns
from tests.support import assert_same_rows


def test_approximate_summary_is_within_error_bounds(tables):
    summary = tables.run(columns.numeric_summary_approx).collect()
    assert len(summary) == 17
    for row in summary:
        name = row.column_name
        query = f"SELECT {name} FROM {row.table_name} WHERE isfinite({name}) ORDER BY 1"
        values = [record[name] for record in tables.sql(query)]
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=1)
        for quantile, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [rank for rank, other in enumerate(values) if other == value]
            assert (
                min(abs(rank - quantile * row.n) for rank in ranks) <= 0.001 * row.n + 1
            )


@pytest.mark.also_on_sample
def test_approximate_auc_is_within_tolerance(tables):
    exact = tables.sql(
        f"""SELECT model_id, sum(n_positive + n_negative)::BIGINT AS n_entries, micro_auc, macro_auc
        FROM ({evaluation_sql.AUC_SUMMARY}) JOIN ({evaluation_sql.CLASS_AUC}) USING (model_id)
        GROUP BY ALL"""
    )
    assert_same_rows(tables.run(scores.scores_auc_approx), exact, absolute=0.005)


def test_extreme_classes_writes_roc_curves(odd, folder):
    odd.run(scores.scores_extreme_classes, folder)
    expected_sql = f"""SELECT * FROM ({evaluation_sql.CLASS_ROC})
        SEMI JOIN ({evaluation_sql.EXTREME_CLASSES}) USING (model_id, class_id)"""
    assert_same_rows(folder.read("extreme_class_roc"), odd.sql(expected_sql))


def test_cleaning_reports_row_counts(odd, folder):
    clean_count = odd.run(heart.patients_clean, folder).count()
    expected = {
        "before_cleaning": len(odd.rows("patients")),
        "after_cleaning": clean_count,
    }
    assert folder.load("row_counts") == expected
