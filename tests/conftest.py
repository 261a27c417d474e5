"""Shared fixtures for the Spark session and the input datasets used by the job tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldwise.runtime import BROADCAST_BYTES_KEY
from foldwise.sources.outputs import OutputFolder
from tests.odd_tables import write_edge_case_tables
from tests.support import Tables, settings

MADE_UP, SAMPLE = "made-up", "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"a subfolder of TEST_DATA_DIR to test the jobs on, or {MADE_UP}; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        extra_datasets = (
            [SAMPLE] if metafunc.definition.get_closest_marker("also_on_sample") else []
        )
        datasets = metafunc.config.getoption("tables") or [MADE_UP, *extra_datasets]
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark):
    """Sample tables that are large enough to train models on."""
    return Tables(spark, Path(os.environ["TEST_DATA_DIR"], SAMPLE))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties, hot keys and corrupt files."""
    return Tables(spark, write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def tables(request, spark):
    if request.param == MADE_UP:
        return request.getfixturevalue("odd")
    return Tables(spark, Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")


@pytest.fixture
def like_a_cluster(spark):
    """Simulate large inputs with many uncoalesced partitions and no automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def nothing_is_small(spark):
    """Disable size-based broadcasting so that operators use their large-table code paths."""
    with settings(
        spark, {BROADCAST_BYTES_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
