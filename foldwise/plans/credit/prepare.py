"""Load, split and encode credit accounts, and apply the same encoding to applications."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.seeded import shuffle_key
from foldwise.operators.cleaning import (
    REASON,
    accepted,
    drop_missing,
    invalid_measure_reason,
)
from foldwise.operators.encoding import (
    FEATURES,
    Encoding,
    fit_encoding,
    interaction_names,
    explode_features,
    with_interactions,
)
from foldwise.operators.splits import TEST, TRAIN, holdout_split, assign_folds
from foldwise.runtime import repartition_if_small
from foldwise.sources.csv import load_csv
from foldwise.sources.large_csv import load_large_csv
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import SCHEMAS, read_table

NUMERIC_COLUMNS = ("income", "credit_limit", "rating", "cards", "age", "education")
CATEGORICAL_COLUMNS = ("gender", "student", "married", "ethnicity")
TARGET = "balance"

SEED = 0
TEST_FRACTION = Fraction(3, 10)
NUM_FOLDS = 5

# Maps each column name to its header in the CSV exports.
CSV_HEADERS = {
    "account_id": "ID",
    "income": "Income",
    "credit_limit": "Limit",
    "rating": "Rating",
    "cards": "Cards",
    "age": "Age",
    "education": "Education",
    "gender": "Gender",
    "student": "Student",
    "married": "Married",
    "ethnicity": "Ethnicity",
    "balance": "Balance",
}


def load_accounts(exports: DataFrame, folder: OutputFolder) -> DataFrame:
    """Upsert the credit files in ``exports`` into the folder's ``credit_accounts`` table."""
    files = exports.filter(col("dataset") == "credit")
    table = "credit_accounts"
    return load_csv(files, SCHEMAS[table], CSV_HEADERS, "account_id", folder, table)


def load_account_file(location: str, folder: OutputFolder) -> DataFrame:
    """Parse and validate one credit CSV file of any size, tracking every line by line number."""
    table = "credit_accounts"
    return load_large_csv(
        location, SCHEMAS[table], CSV_HEADERS, "account_id", folder, table
    )


def read_complete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts from ``data_dir``, dropping rows with missing values."""
    return drop_missing(read_table(spark, data_dir, "credit_accounts"))


def with_split(complete_accounts: DataFrame) -> DataFrame:
    """Add the train/test ``split`` column shared by all credit jobs."""
    return holdout_split(
        complete_accounts, shuffle_key(SEED, "split", "account_id"), TEST_FRACTION
    )


def with_folds(complete_accounts: DataFrame) -> DataFrame:
    """Add the cross-validation ``fold`` column shared by all credit jobs."""
    return assign_folds(
        complete_accounts, shuffle_key(SEED, "fold", "account_id"), NUM_FOLDS
    )


def validate_applications(applications: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null if the application can be scored."""
    return applications.withColumn(REASON, invalid_measure_reason(NUMERIC_COLUMNS))


@dataclass(frozen=True)
class CreditDataset:
    """Accounts with no missing values, and the encoding fitted to them.

    The model terms are the encoded features and their pairwise interactions. They are added last,
    so that splitting and fold assignment shuffle only the narrow raw rows.
    """

    encoding: Encoding
    complete: DataFrame

    @classmethod
    def of(cls, accounts: DataFrame) -> CreditDataset:
        complete_accounts = drop_missing(accounts)
        return cls(
            fit_encoding(complete_accounts, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS),
            complete_accounts,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CreditDataset:
        return cls.of(read_table(spark, data_dir, "credit_accounts"))

    @property
    def terms(self) -> list[str]:
        return interaction_names(self.encoding.names)

    @property
    def width(self) -> int:
        return len(self.terms)

    @property
    def rows(self) -> DataFrame:
        return self._with_terms(repartition_if_small(self.complete, "account_id"))

    @property
    def folded(self) -> DataFrame:
        return self._with_terms(with_folds(self.complete))

    @cached_property
    def split(self) -> DataFrame:
        return self._with_terms(with_split(self.complete))

    @property
    def train(self) -> DataFrame:
        return self.split.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return repartition_if_small(self.split.filter(col("split") == TEST), "id")

    def _with_terms(self, accounts: DataFrame) -> DataFrame:
        encoded = self.encoding.transform(accounts).drop(
            *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
        )
        terms = with_interactions(encoded, len(self.encoding.names))
        return terms.withColumn("id", col("account_id"))


def credit_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw credit CSV files and write a table of the latest record for each account."""
    folder = OutputFolder.for_job(spark, "credit_csv_load", output_dir)
    return load_accounts(read_table(spark, data_dir, "csv_exports"), folder)


def credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 30% of the complete accounts."""
    return with_split(read_complete_accounts(spark, data_dir).select("account_id"))


def credit_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all complete accounts to five evenly sized folds."""
    return with_folds(read_complete_accounts(spark, data_dir).select("account_id"))


def credit_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each complete account's standardised and one-hot features, and save the encoding."""
    dataset = CreditDataset.read(spark, data_dir)
    encoding = dataset.encoding
    folder = OutputFolder.for_job(spark, "credit_features", output_dir)
    folder.save("encoding", encoding.to_document())
    features = explode_features(encoding.transform(dataset.complete), encoding.names)
    return features.select("account_id", "position", "feature", "value")


def credit_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete account's features, pairwise interactions and balance."""
    dataset = CreditDataset.read(spark, data_dir)
    features = explode_features(dataset.rows, dataset.terms)
    return features.select(
        "account_id", "position", col("feature").alias("term"), "value", TARGET
    )


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid applications with the same feature scaling, names and order as the accounts."""
    encoding = CreditDataset.read(spark, data_dir).encoding
    applications = accepted(
        validate_applications(read_table(spark, data_dir, "credit_applicants"))
    )
    encoded = encoding.transform(applications, flags="flags").select(
        "application_id", FEATURES
    )
    features = explode_features(
        encoded.dropDuplicates(["application_id"]), encoding.names
    )
    return features.select("application_id", "position", "feature", "value")
