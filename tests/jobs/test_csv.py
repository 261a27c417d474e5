"""Tests of raw CSV loading and profiling, using Python's ``csv`` module as the reference."""

from collections import Counter

import numpy as np
import pytest

from foldwise.plans.credit.prepare import credit_csv_load
from foldwise.plans.heart.prepare import heart_csv_load, load_patients
from foldwise.plans.profiles.columns import CATEGORICAL_COLUMNS, csv_schema_inference
from foldwise.plans.profiles.report import csv_profile_report
from foldwise.sources.tables import read_table
from tests.brute_force.records import (
    NULL_VALUES,
    parse_csv,
    is_decimal,
    is_integer,
    load_csv,
)
from tests.odd_tables import CREDIT_HEADER, HEART_HEADER
from tests.support import (
    Tables,
    assert_same_rows,
    select_columns,
    collect_rows,
    write_table,
)


@pytest.mark.parametrize(
    ("job", "dataset", "header"),
    [
        (heart_csv_load, "heart", HEART_HEADER),
        (credit_csv_load, "credit", CREDIT_HEADER),
    ],
    ids=["heart", "credit"],
)
def test_load_keeps_latest_records_and_quarantines_bad_lines(
    tables, folder, job, dataset, header
):
    loaded_df = tables.run(job, folder)
    records, rejects = load_csv(
        tables.rows("csv_exports"), dataset, header, loaded_df.dtypes
    )
    assert_same_rows(loaded_df, records)
    quarantined = collect_rows(folder.read("rejected_lines"))
    assert_same_rows(select_columns(quarantined, "file_id", "line_no"), rejects)
    assert all(row["reason"] and row["line"] for row in quarantined)


def test_load_is_order_independent_and_idempotent(spark, odd, folder):
    exports_df = read_table(spark, odd.path, "csv_exports")
    for predicate in ("file_id = 2", "file_id > 2", "file_id <= 2", "file_id = 1"):
        loaded_df = load_patients(exports_df.filter(predicate), folder)
    records, rejects = load_csv(
        odd.rows("csv_exports"), "heart", HEART_HEADER, loaded_df.dtypes
    )
    assert_same_rows(loaded_df, records)
    assert_same_rows(
        folder.read("rejected_lines").select("file_id", "line_no"), rejects
    )


def _infer_type(values):
    if not values or not all(
        value in NULL_VALUES or is_decimal(value) for value in values
    ):
        return "string"
    return "bigint" if all(map(is_integer, values)) else "double"


@pytest.mark.also_on_sample
def test_schema_inference(tables):
    expected = []
    for file in tables.rows("csv_exports"):
        header, records = parse_csv(file["content"])
        for position, name in enumerate(header):
            values = [
                fields[position] for _, fields in records if len(fields) == len(header)
            ]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "position": position,
                    "column_name": name or f"Unnamed: {position}",
                    "inferred_type": _infer_type(values),
                    "n_rows": len(values),
                    "n_missing": sum(value in NULL_VALUES for value in values),
                }
            )
    assert_same_rows(tables.run(csv_schema_inference), expected)


def _column_stats(values, data_type, is_category, include_nulls):
    """Yield the expected (statistic, rank, level, value) rows for one column."""

    def count_values(items):
        counts = Counter(None if value is None else str(value) for value in items)
        return sorted(
            counts.items(), key=lambda pair: (-pair[1], pair[0] is None, pair[0])
        )

    non_null = [value for value in values if value is not None]
    stats = {"n_missing": len(values) - len(non_null), "n": len(non_null)}
    if data_type == "string":
        stats["n_distinct"] = len(set(non_null))
        yield "top_count", 0, *count_values(non_null)[0]
    else:
        stats |= {"mean": np.mean(non_null), "std": np.std(non_null, ddof=1)}
        quartiles = np.quantile(non_null, [0, 0.25, 0.5, 0.75, 1])
        stats |= dict(zip(("minimum", "q25", "q50", "q75", "maximum"), quartiles))
    yield from ((statistic, 0, None, value) for statistic, value in stats.items())
    if is_category:
        for rank, pair in enumerate(
            count_values(values if include_nulls else non_null), start=1
        ):
            yield "frequency", rank, *pair


def test_profile_report(tables, folder, tmp_path):
    result_df = tables.run(csv_profile_report, folder)
    exports, expected = tables.rows("csv_exports"), []
    datasets = [
        ("heart", "patients", HEART_HEADER),
        ("credit", "credit_accounts", CREDIT_HEADER),
    ]
    for dataset, table, header in datasets:
        dtypes = read_table(tables.spark, tables.path, table).dtypes
        records, _ = load_csv(exports, dataset, header, dtypes)
        for name, data_type in dtypes[1:]:
            values = [row[name] for row in records]
            is_category = name in CATEGORICAL_COLUMNS[table]
            for *key, value in _column_stats(
                values, data_type, is_category, dataset == "credit"
            ):
                expected.append(
                    dict(zip(result_df.columns, (dataset, name, *key, float(value))))
                )
        assert folder.subfolder(dataset).has(
            "rejected_lines", "summaries", "value_counts"
        )
    assert_same_rows(result_df, expected)

    heart_files = [file for file in exports if file["dataset"] == "heart"]
    write_table(tmp_path / "csv_exports.parquet", "csv_exports", heart_files)
    heart_only_df = Tables(tables.spark, tmp_path).run(csv_profile_report)
    assert_same_rows(
        heart_only_df, [row for row in expected if row["dataset"] == "heart"]
    )
