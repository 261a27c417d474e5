"""Test helpers for running jobs on a directory of tables and comparing their results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.sources.tables import SCHEMAS


class Tables:
    """A directory of input tables, accessible from Spark, DuckDB and plain Python."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, Path(path)

    def run(self, job, output_folder=None, **options):
        output_options = {"output_dir": output_folder.path} if output_folder else {}
        return job(self.spark, str(self.path), **output_options, **options)

    def rows(self, table_name):
        return pq.read_table(self.path / f"{table_name}.parquet").to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(str(self.path / f"{name}.parquet")).create_view(
                    name
                )
            return connection.sql(query).to_arrow_table().to_pylist()


def write_table(path, table_name, rows):
    """Write ``rows`` as one Parquet file with the schema of the input table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def collect_rows(df, *order):
    """Collect a DataFrame as a list of dicts, sorted by the columns in ``order``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order]
    )


def select_columns(rows, *columns):
    """Return the rows with only the given columns."""
    return [{name: row[name] for name in columns} for row in rows]


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point noise cannot reorder rows."""
    exact, inexact = [], []
    for value in row.values():
        if isinstance(value, (float, list)):
            numbers = value if isinstance(value, list) else [value]
            inexact += [
                0.0 if math.isnan(number) else round(number, 6) for number in numbers
            ]
        else:
            exact.append(repr(value))
    return exact, inexact


def _values_match(a, b, rel, absolute):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(*pair, rel, absolute) for pair in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-9):
    """Assert that both inputs are non-empty and have the same columns and rows, ignoring order."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected) > 0
    assert sorted(actual[0]) == sorted(expected[0])
    expected = select_columns(expected, *actual[0])
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(row[name], expected_row[name], rel, absolute) for name in row
        ), (row, expected_row)


def get_physical_plan(df):
    """Return the physical plan of ``df`` as text (the final plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_checkpoints(spark):
    """Return the directories of all checkpoints stored for the session."""
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config values and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jobs_of(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
