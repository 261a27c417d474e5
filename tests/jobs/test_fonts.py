"""Tests of font sheet extraction, decoding and cropping against the brute-force reference."""

import numpy as np
import pytest
from foldwise.sources.tables import read_table, stream_table
from tests.brute_force import images as plain
from tests.brute_force.records import md5
from tests.support import collect_rows, settings

CROP_COLUMNS = ("path", "crop_no", "band", "x", "ink")


@pytest.fixture(scope="session")
def images(tables):
    return plain.decode_listed_images(tables.rows("font_files"))


def read_quarantined_keys(folder, table, key_col="path"):
    rows = collect_rows(folder.read(table), key_col)
    assert all(row["reason"] for row in rows)
    return [row[key_col] for row in rows]


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_reading_font_files_reduces_parquet_batch_size(spark, odd, read):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    with settings(spark, {conf_key: 4096}):
        read(spark, odd.path, "font_files")
        assert spark.conf.get(conf_key) == "128"
