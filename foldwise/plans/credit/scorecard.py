"""Card balance scorecard that assigns points to binned features and their pairwise interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, when, zeroifnull

from foldwise.models.wide_lasso import SparseLinearModel, search_wide_lasso
from foldwise.operators.metrics import regression_error
from foldwise.operators.splits import TEST, TRAIN
from foldwise.operators.vocabulary import POSITIONS, Vocabulary, fit_vocabulary
from foldwise.plans.credit.lasso import fold_error_table
from foldwise.plans.credit.prepare import (
    CATEGORICAL_COLUMNS,
    NUM_FOLDS,
    NUMERIC_COLUMNS,
    TARGET,
    read_complete_accounts,
    with_folds,
    with_split,
)
from foldwise.runtime import materialize, repartition_if_small
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import from_records

_VOCABULARY = "vocabulary"
_MODEL = "models/scorecard"


def _bin_accounts(accounts: DataFrame) -> DataFrame:
    """Bin income into whole thousands, credit limit into hundreds and rating into tens."""
    income = col("income")
    # Larger doubles are already integral and could overflow the bigint that ``floor`` returns.
    income_bin = when(F.abs(income) < 2**53, floor(income)).otherwise(income)
    bin_widths = {"credit_limit": 100, "rating": 10}
    binned_cols = {name: floor(col(name) / width) for name, width in bin_widths.items()}
    return repartition_if_small(accounts, "account_id").withColumns(
        {"income": income_bin} | binned_cols
    )


def _load_vocabulary(accounts: DataFrame, folder: OutputFolder) -> Vocabulary:
    train = _bin_accounts(accounts.filter(col("split") == TRAIN))
    fit_vocabulary(train, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS], pairs=True).save(
        folder, _VOCABULARY
    )
    return Vocabulary.load(folder, _VOCABULARY)


def score_accounts(accounts: DataFrame, model_folder: OutputFolder) -> DataFrame:
    """Predict each account's balance using the scorecard saved by ``credit_scorecard_study``."""
    encoded = Vocabulary.load(model_folder, _VOCABULARY).transform(
        _bin_accounts(accounts), "account_id"
    )
    scored = SparseLinearModel.from_document(model_folder.load(_MODEL)).with_prediction(
        encoded
    )
    return scored.select("account_id", col("prediction").alias("predicted_balance"))


def credit_scorecard_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each account's bins and bin pairs as sparse features, and save the ``vocabulary``."""
    folder = OutputFolder.for_job(spark, "credit_scorecard_terms", output_dir)
    accounts = with_split(read_complete_accounts(spark, data_dir))
    vocabulary = _load_vocabulary(accounts, folder)
    n_terms = lit(vocabulary.terms.count()).alias("n_terms")
    encoded = vocabulary.transform(_bin_accounts(accounts), "account_id")
    return encoded.select("account_id", "split", n_terms, POSITIONS)


def credit_scorecard_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the bins and bin pairs that predict the balance, using a cross-validated lasso.

    Returns every term's coefficient. Writes the ``vocabulary`` and model for ``score_accounts``,
    the ``fold_errors`` table, and the selected terms with their coefficients as ``scorecard``.
    """
    folder = OutputFolder.for_job(spark, "credit_scorecard_study", output_dir)
    accounts = with_split(read_complete_accounts(spark, data_dir))
    vocabulary = _load_vocabulary(accounts, folder)
    encoded = vocabulary.transform(_bin_accounts(with_folds(accounts)), "account_id")
    rows = materialize(encoded.select("split", "fold", TARGET, POSITIONS))
    train, test = (rows.filter(col("split") == split) for split in (TRAIN, TEST))

    search = search_wide_lasso(train, vocabulary.terms.count(), TARGET, NUM_FOLDS)
    model = search.refit()
    folder.save(_MODEL, model.to_document())
    selected_terms = zip(model.positions, model.coefficients)
    # Safe to broadcast: the lasso's working set limit bounds the size of this table.
    coefficients = broadcast(
        from_records(spark, selected_terms, "position int, coefficient double")
    )
    scorecard = vocabulary.terms.join(coefficients, "position")
    folder.write_all(
        {"scorecard": scorecard, "fold_errors": fold_error_table(spark, search)}
    )
    fit_summary = {
        "penalty": float(search.penalties[search.best]),
        "intercept": model.intercept,
        "cv_mse": float(search.mean_errors[search.best]),
        "test_mse": regression_error(model.with_prediction(test), TARGET).first().mse,
    }
    return vocabulary.terms.join(coefficients, "position", "left").select(
        "position",
        zeroifnull("coefficient").alias("coefficient"),
        lit(search.best).alias("step"),
        *(lit(value).cast("double").alias(name) for name, value in fit_summary.items()),
    )
