"""Tests of the font baselines and the naive Bayes search against NumPy and SQL references."""

import numpy as np
import pytest

from foldwise.models.naive_bayes import GaussianNaiveBayesModel
from foldwise.plans.glyphs import sql as glyph_sql
from foldwise.plans.glyphs.baselines import glyph_baseline_study
from foldwise.plans.heart import sql as heart_sql
from foldwise.plans.heart.custom_search import LogOddsAucEvaluator, heart_custom_search
from foldwise.plans.heart.prepare import HeartDataset
from tests.brute_force.classes import predict_labels, discriminant_probabilities
from tests.support import assert_same_rows, collect_rows


@pytest.mark.also_on_sample
def test_knn_and_lda_font_baselines_match_reference(tables, folder):
    result_df = tables.run(glyph_baseline_study, folder)
    assert_same_rows(
        result_df.filter("model = 'KNN'"), tables.sql(glyph_sql.NEIGHBOUR_BASELINE)
    )

    def load_split(split):
        query = (
            f"FROM ({glyph_sql.CROP_SPLIT}) JOIN glyph_crops USING (crop_id, font_id)"
        )
        rows = tables.sql(f"{query} WHERE split = '{split}'")
        pixels = np.frombuffer(b"".join(row["pixels"] for row in rows), np.uint8)
        ids, fonts = np.array([(row["crop_id"], row["font_id"]) for row in rows]).T
        return pixels.reshape(-1, 32, 32).sum(axis=2, dtype=float), fonts, ids.tolist()

    (x, y, _), (x_test, y_test, ids) = load_split("train"), load_split("test")
    expected = predict_labels(
        np.unique(y), discriminant_probabilities(x, y, x_test), y_test
    )
    lda_df = result_df.filter("model = 'LDA'").selectExpr(
        "crop_id", "predicted_font_id AS predicted", "confidence", "p_true"
    )
    expected_with_ids = [
        row | {"crop_id": crop_id} for row, crop_id in zip(expected, ids)
    ]
    assert_same_rows(lda_df, expected_with_ids, absolute=1e-7)

    accuracy = np.mean([row["predicted"] for row in expected] == y_test)
    assert folder.read("accuracy").filter(
        "model = 'LDA'"
    ).first().accuracy == pytest.approx(accuracy)
    assert sum(
        row["support"] for row in collect_rows(folder.read("class_report"))
    ) == 2 * len(ids)


def test_naive_bayes_search_matches_sql_and_saves_best_model(spark, tables, folder):
    results = collect_rows(tables.run(heart_custom_search, folder))
    assert_same_rows(results, tables.sql(heart_sql.NAIVE_BAYES_SEARCH))
    assert folder.read("fold_scores").count() == 35

    model = GaussianNaiveBayesModel.load(
        f"{folder.path}/{folder.load('best_model')['place']}"
    )
    test_df = HeartDataset.read(spark, str(tables.path)).test
    (best_row,) = (row for row in results if row["is_best"])
    assert (
        LogOddsAucEvaluator().evaluate(model.transform(test_df)) == best_row["test_auc"]
    )
