"""Jobs that load, clean, split and encode patient records."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from foldwise.functions.seeded import shuffle_key
from foldwise.operators.cleaning import (
    REASON,
    accepted,
    coerce_categorical,
    drop_missing,
    is_complete,
    invalid_measure_reason,
)
from foldwise.operators.encoding import (
    FEATURES,
    Encoding,
    with_balanced_weights,
    encode_label,
    fit_encoding,
    explode_features,
)
from foldwise.operators.splits import TEST, TRAIN, holdout_split, assign_folds
from foldwise.runtime import materialize
from foldwise.sources.csv import load_csv
from foldwise.sources.large_csv import load_large_csv
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = ("age", "rest_bp", "chol", "max_hr", "oldpeak")
CATEGORICAL_COLUMNS = (
    "sex",
    "chest_pain",
    "fbs",
    "rest_ecg",
    "ex_ang",
    "slope",
    "thal",
    "ca",
)
# Categorical columns whose levels are numeric codes.
CODED_COLUMNS = ("sex", "fbs", "rest_ecg", "ex_ang", "slope", "ca")
# The diagnoses in ``ahd``, encoded as labels 0 and 1 respectively.
CLASSES = ("No", "Yes")

SEED = 42
TEST_FRACTION = Fraction(1, 4)
NUM_FOLDS = 5

# Maps each column name to its header in the CSV exports.
CSV_HEADERS = {
    "patient_id": "",
    "age": "Age",
    "sex": "Sex",
    "chest_pain": "ChestPain",
    "rest_bp": "RestBP",
    "chol": "Chol",
    "fbs": "Fbs",
    "rest_ecg": "RestECG",
    "max_hr": "MaxHR",
    "ex_ang": "ExAng",
    "oldpeak": "Oldpeak",
    "slope": "Slope",
    "ca": "Ca",
    "thal": "Thal",
    "ahd": "AHD",
}


def load_patients(exports: DataFrame, folder: OutputFolder) -> DataFrame:
    """Upsert the heart CSV files in ``exports`` into the output folder's ``patients`` table."""
    files = exports.filter(col("dataset") == "heart")
    return load_csv(
        files, SCHEMAS["patients"], CSV_HEADERS, "patient_id", folder, "patients"
    )


def load_patient_file(location: str, folder: OutputFolder) -> DataFrame:
    """Parse and validate one patient CSV file of any size, tracking each line by line number."""
    table_name = "patients"
    return load_large_csv(
        location, SCHEMAS[table_name], CSV_HEADERS, "patient_id", folder, table_name
    )


def _coerce_types(patients: DataFrame) -> DataFrame:
    return coerce_categorical(patients, CODED_COLUMNS).withColumn(
        "label", encode_label(col("ahd"), CLASSES)
    )


def clean(patients: DataFrame) -> DataFrame:
    """Coerce codes to categories, add ``label``, and drop incomplete rows and unknown diagnoses."""
    return drop_missing(_coerce_types(patients))


def split(patients: DataFrame) -> DataFrame:
    """Clean the patient records and add a train/test ``split`` column, stratified by label."""
    sort_key = shuffle_key(SEED, "split", "patient_id")
    return holdout_split(clean(patients), sort_key, TEST_FRACTION, "label")


def _filter_split(patients: DataFrame, split_name: str) -> DataFrame:
    return patients.filter(col("split") == split_name)


def _with_folds(train_df: DataFrame) -> DataFrame:
    return assign_folds(
        train_df, shuffle_key(SEED, "fold", "patient_id"), NUM_FOLDS, "label"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each raw request, or null if it can be scored."""
    return requests.withColumn(REASON, invalid_measure_reason(NUMERIC_COLUMNS))


def encode_requests(requests: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``features`` to raw requests after normalizing categorical codes such as '1.0'."""
    return encoding.transform(coerce_categorical(requests, CODED_COLUMNS))


def build_request_features(requests: DataFrame, encoding: Encoding) -> DataFrame:
    """Return ``request_id`` and ``features`` for deduplicated requests with valid measurements."""
    valid_df = accepted(validate_requests(requests)).select(
        "request_id", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
    )
    return encoding.transform(
        coerce_categorical(valid_df, CODED_COLUMNS).distinct()
    ).select("request_id", FEATURES)


@dataclass(frozen=True)
class HeartDataset:
    """Training and test patients with ``features`` from an encoding fitted on the training set."""

    encoding: Encoding
    rows: DataFrame

    @classmethod
    def of(cls, patients: DataFrame) -> HeartDataset:
        split_df = split(patients)
        encoding = fit_encoding(
            _filter_split(split_df, TRAIN),
            NUMERIC_COLUMNS,
            CATEGORICAL_COLUMNS,
            ("num__", "cat__"),
        )
        encoded_df = encoding.transform(split_df).withColumn("id", col("patient_id"))
        return cls(
            encoding, encoded_df.select("patient_id", "id", "label", "split", FEATURES)
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> HeartDataset:
        return cls.of(read_table(spark, data_dir, "patients"))

    @property
    def width(self) -> int:
        return len(self.encoding.names)

    @property
    def train(self) -> DataFrame:
        return _filter_split(self.rows, TRAIN)

    @property
    def test(self) -> DataFrame:
        return _filter_split(self.rows, TEST)

    def materialized(self) -> HeartDataset:
        """Return a materialized copy of the dataset for jobs that read it repeatedly."""
        return HeartDataset(self.encoding, materialize(self.rows))

    def folded_train(self) -> DataFrame:
        """Assign each training row a cross-validation ``fold`` and materialize the result."""
        return materialize(
            _with_folds(self.train).select("id", "label", "fold", FEATURES)
        )


def heart_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw patient CSV files into a stored table of each patient's latest record."""
    folder = OutputFolder.for_job(spark, "heart_csv_load", output_dir)
    return load_patients(read_table(spark, data_dir, "csv_exports"), folder)


def patients_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the patient records for modelling and report the row counts before and after."""
    patients = read_table(spark, data_dir, "patients")
    coerced_df = _coerce_types(patients)
    raw_count, clean_count = coerced_df.agg(
        count("*"), count_if(is_complete(coerced_df))
    ).first()
    log.info("patients: %d rows before cleaning, %d after", raw_count, clean_count)
    folder = OutputFolder.for_job(spark, "patients_clean", output_dir)
    folder.save(
        "row_counts", {"before_cleaning": raw_count, "after_cleaning": clean_count}
    )
    return clean(patients)


def patients_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly a quarter of the cleaned patients as a test set, stratified by label."""
    return split(read_table(spark, data_dir, "patients")).select(
        "patient_id", "label", "split"
    )


def patients_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training patients to five stratified cross-validation folds."""
    return _with_folds(
        _filter_split(patients_split(spark, data_dir), TRAIN).drop("split")
    )


def heart_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights to the training set so both classes have equal total weight."""
    return with_balanced_weights(
        _filter_split(patients_split(spark, data_dir), TRAIN).drop("split"), "label"
    )


def patients_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the encoding on the training set, save it and return every patient's feature values."""
    dataset = HeartDataset.read(spark, data_dir)
    folder = OutputFolder.for_job(spark, "patients_features", output_dir)
    folder.save("encoding", dataset.encoding.to_document())
    features_df = explode_features(dataset.rows, dataset.encoding.names)
    return features_df.select("patient_id", "feature", "split", "value")


def intake_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new requests using the scaling and category levels fitted on the training set."""
    encoding = HeartDataset.read(spark, data_dir).encoding
    requests = build_request_features(
        read_table(spark, data_dir, "patient_intake"), encoding
    )
    return explode_features(requests, encoding.names).select(
        "request_id", "feature", "value"
    )
