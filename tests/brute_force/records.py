"""Reference implementations of record loading, cleaning, splitting and encoding."""

import csv
import hashlib
import math
import re
from itertools import combinations

import numpy as np

NULL_VALUES = ("", "NA", "N/A", "NaN", "null")


def md5(data):
    return hashlib.md5(data.encode() if isinstance(data, str) else data).hexdigest()


def is_decimal(text):
    return bool(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
    )


def is_integer(text, bits=64):
    match = re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
    return bool(match) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def is_usable(value):
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


def deduplicate(rows, key):
    return list({row[key]: row for row in rows}.values())


def parse_csv(content):
    """Return the CSV header and the remaining non-empty lines as (line number, fields)."""
    lines = re.split(r"\r?\n", (content or "").removeprefix("\ufeff"))
    records = [
        (line_no, next(csv.reader([line])))
        for line_no, line in enumerate(lines, 1)
        if line
    ]
    return (records[0][1], records[1:]) if records else ([], [])


def _parse_value(text, data_type):
    if text in NULL_VALUES:
        return None
    if data_type == "string":
        return text
    if data_type == "double" and is_decimal(text) and math.isfinite(float(text)):
        return float(text)
    if data_type != "double" and is_integer(text, 64 if data_type == "bigint" else 32):
        return int(text)
    raise ValueError(text)


def load_csv(exports, dataset, header_line, dtypes):
    """Return the latest record per id, and the (file_id, line_no) of each rejected line."""
    latest, rejects = {}, []
    for file in sorted(
        exports, key=lambda file: (file["exported_at"], file["file_id"])
    ):
        header, records = parse_csv(
            file["content"] if file["dataset"] == dataset else None
        )
        for line_no, fields in records:
            try:
                raw_values = dict(zip(header, fields, strict=True))
                row = {
                    name: _parse_value(raw_values.get(source_name, ""), data_type)
                    for source_name, (name, data_type) in zip(
                        header_line.split(","), dtypes
                    )
                }
                latest[int(row[dtypes[0][0]])] = row | {"file_id": file["file_id"]}
            except (TypeError, ValueError):
                rejects.append({"file_id": file["file_id"], "line_no": line_no})
    return list(latest.values()), rejects


class Encoder:
    """Standardise numeric columns and one-hot encode categorical ones, dropping the first level."""

    def __init__(self, rows, numeric_cols, categorical_cols):
        columns = {
            name: np.array([row[name] for row in rows], float) for name in numeric_cols
        }
        self.scales = {name: (x.mean(), x.std() or 1.0) for name, x in columns.items()}
        self.levels = [
            (c, v)
            for c in categorical_cols
            for v in sorted({row[c] for row in rows})[1:]
        ]

    def scaled(self, row):
        return [(row[name] - mean) / std for name, (mean, std) in self.scales.items()]

    def matrix(self, rows):
        return np.array(
            [self.scaled(row) + [row[c] == v for c, v in self.levels] for row in rows]
        )

    def scorable(self, rows, key):
        valid_rows = [
            row for row in rows if all(is_usable(row[name]) for name in self.scales)
        ]
        return deduplicate(valid_rows, key)


def _normalize_codes(row):
    def to_code(value):
        if is_decimal(str(value)) and math.isfinite(float(value)):
            return np.format_float_positional(float(value) + 0.0, trim="-")

    return row | {
        c: to_code(row[c]) for c in ("sex", "fbs", "rest_ecg", "ex_ang", "slope", "ca")
    }


class HeartDataset:
    """Cleaned patients sorted by id: features ``x``, labels ``y``, train/test split and folds."""

    def __init__(self, patients):
        rows = sorted(
            map(_normalize_codes, patients), key=lambda row: row["patient_id"]
        )
        rows = [
            r
            for r in rows
            if all(map(is_usable, r.values())) and r["ahd"] in ("No", "Yes")
        ]
        self.ids = np.array([row["patient_id"] for row in rows])
        self.y = np.array([row["ahd"] == "Yes" for row in rows], int)

        scaled_counts = math.ceil(len(rows) / 4) * np.bincount(self.y)
        quotas = scaled_counts // len(rows)
        quotas[(scaled_counts % len(rows)).argmax()] += (
            math.ceil(len(rows) / 4) - quotas.sum()
        )
        order = np.argsort([md5(f"42:split:{id_}") for id_ in self.ids])
        self.test = np.sort(
            np.hstack([order[self.y[order] == c][: quotas[c]] for c in (0, 1)])
        )
        self.train = np.setdiff1d(order, self.test)
        sort_keys = [
            f"{self.y[idx]}{md5(f'42:fold:{self.ids[idx]}')}" for idx in self.train
        ]
        fold = np.argsort(np.argsort(sort_keys)) % 5
        self.folds = [(self.train[fold != n], self.train[fold == n]) for n in range(5)]

        self.encoder = Encoder(
            [rows[idx] for idx in self.train],
            ("age", "rest_bp", "chol", "max_hr", "oldpeak"),
            ("sex", "chest_pain", "fbs", "rest_ecg", "ex_ang", "slope", "thal", "ca"),
        )
        self.names = [f"num__{name}" for name in self.encoder.scales]
        self.names += [f"cat__{name}_{level}" for name, level in self.encoder.levels]
        self.x = self.encoder.matrix(rows)

    def requests(self, intake):
        """Return the scorable requests and their feature matrix."""
        rows = self.encoder.scorable(intake, "request_id")
        return rows, self.encoder.matrix(map(_normalize_codes, rows))


def _with_interactions(x):
    return np.column_stack([x, *(a * b for a, b in combinations(x.T, 2))])


class CreditDataset:
    """Complete accounts: design matrix ``x``, balances ``y``, train/test split and folds."""

    def __init__(self, accounts):
        rows = [row for row in accounts if all(map(is_usable, row.values()))]
        self.ids = np.array([row["account_id"] for row in rows])
        self.y = np.array([row["balance"] for row in rows])
        order = np.argsort([md5(f"0:split:{id_}") for id_ in self.ids])
        self.test, self.train = np.split(order, [-(-3 * len(rows) // 10)])
        order = np.argsort([md5(f"0:fold:{id_}") for id_ in self.ids])
        self.folds = [(np.setdiff1d(order, order[n::5]), order[n::5]) for n in range(5)]

        self.encoder = Encoder(
            rows,
            ("income", "credit_limit", "rating", "cards", "age", "education"),
            ("gender", "student", "married", "ethnicity"),
        )
        self.flags = [f"{name}_{level}" for name, level in self.encoder.levels]
        features = [*self.encoder.scales, *self.flags]
        self.terms = features + [" ".join(pair) for pair in combinations(features, 2)]
        self.x = _with_interactions(self.encoder.matrix(rows))

    def applications(self, applicants):
        """Return the ids and design matrix of the scorable applications."""
        rows = self.encoder.scorable(applicants, "application_id")
        features = []
        for row in rows:
            flags = {flag["name"]: flag["value"] for flag in row["flags"] or [] if flag}
            features.append(
                self.encoder.scaled(row) + [flags.get(f) or 0 for f in self.flags]
            )
        return [row["application_id"] for row in rows], _with_interactions(
            np.array(features)
        )
