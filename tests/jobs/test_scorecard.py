"""Tests that the scorecard study's output satisfies its optimality and consistency conditions."""

import numpy as np
import pytest

from foldwise.plans.credit import sql
from foldwise.plans.credit.prepare import read_complete_accounts
from foldwise.plans.credit.scorecard import credit_scorecard_study, score_accounts
from tests.brute_force.models import sparse_lasso_optimality_gap
from tests.support import collect_rows


def test_scorecard_is_optimal_lasso_at_best_penalty(spark, tables, folder):
    results = collect_rows(tables.run(credit_scorecard_study, folder), "position")
    summary = results[0]
    weights = np.array([row["coefficient"] for row in results])
    accounts = tables.sql(
        f"FROM ({sql.SCORECARD_TERMS}) JOIN credit_accounts USING (account_id)"
    )
    assert [row["position"] for row in results] == list(range(accounts[0]["n_terms"]))

    train = list(
        zip(
            *[(a["positions"], a["balance"]) for a in accounts if a["split"] == "train"]
        )
    )
    mean_residual, gap = sparse_lasso_optimality_gap(
        *train, summary["intercept"], weights, summary["penalty"]
    )
    assert abs(mean_residual) < 1e-6 and gap <= 0.01
    max_penalty = 1 + sparse_lasso_optimality_gap(*train, 0, 0 * weights, 1)[1]
    assert summary["penalty"] == pytest.approx(
        max_penalty * 10 ** (-3 * summary["step"] / 99)
    )

    errors = [
        row["mse"] for row in collect_rows(folder.read("fold_errors"), "step", "fold")
    ]
    cv_mse = np.reshape(errors, (100, 5)).mean(axis=1)
    assert (summary["step"], summary["cv_mse"]) == (
        cv_mse.argmin(),
        pytest.approx(cv_mse.min()),
    )
    assert folder.read("scorecard").filter(
        "level IS NOT NULL"
    ).count() == np.count_nonzero(weights)

    scores = dict(
        score_accounts(
            read_complete_accounts(spark, str(tables.path)), folder
        ).collect()
    )
    intercept = summary["intercept"]
    expected = {
        a["account_id"]: intercept + weights[a["positions"]].sum() for a in accounts
    }
    residuals = [
        a["balance"] - expected[a["account_id"]]
        for a in accounts
        if a["split"] == "test"
    ]
    assert scores == pytest.approx(expected)
    assert summary["test_mse"] == pytest.approx(np.mean(np.square(residuals)))
