"""Test license detection on known notices, and banded alignment against full Smith-Waterman."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.alignment import banded_alignment, winnow
from foldwise.llm.license_templates import TEMPLATES
from foldwise.llm.licenses import LicenseIndex, scan_licenses
from foldwise.llm.queries import license_matches
from tests.llm.corpus import (
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
    collect_tuples,
)

WORDS = st.lists(st.integers(0, 3), max_size=14)


@settings(deadline=None)
@given(WORDS, WORDS)
def test_wide_band_finds_optimal_local_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            gap_score = max(scores[i, j + 1], scores[i + 1, j]) - 1
            scores[i + 1, j + 1] = max(
                0, scores[i, j] + (2 if a == b else -1), gap_score
            )
    assert banded_alignment(template, text, 0, 14).score == scores.max()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=30))
def test_winnowing_selects_a_fingerprint_in_every_window(hashes):
    assert np.diff([-1, *winnow(np.array(hashes), 4), len(hashes)]).max() <= 4


def test_detects_every_template_with_correct_license_and_span(spark):
    plain_templates = [re.sub("[{}]", "", text) for _, text in TEMPLATES]
    notices = [
        " \n# ".join(text.upper().rstrip("./").split()) for text in plain_templates
    ]
    texts = [
        f"Ünïcödé ☃ {generate_text(n, 30)} “{notice}” {generate_text(-n, 30)}"
        for n, notice in enumerate(notices)
    ]
    actual = collect_tuples(scan_licenses(documents(spark, texts)), "doc_id", "matches")
    assert [
        [
            (match.license, match.coverage, texts[doc_id][match.start : match.end])
            for match in matches
        ]
        for doc_id, matches in actual
    ] == [[(name, 1.0, notice)] for (name, _), notice in zip(TEMPLATES, notices)]


def test_coverage_counts_matched_template_words(spark):
    words = [f"w{i}" for i in range(40)]
    edited = [
        *words[:10],
        "other",
        *words[11:20],
        "put",
        "in",
        *words[20:28],
        *words[31:],
    ]
    texts = [" ".join(edited), " ".join(words[:25])]
    result_df = scan_licenses(documents(spark, texts), [("Own", " ".join(words))])
    assert collect_tuples(result_df, "doc_id", "matches") == [
        (0, [("Own", 0.9, 0, len(texts[0]))]),
        (1, []),
    ]


def test_index_matches_brute_force_alignment():
    rng = random.Random(0)
    templates = [[rng.randrange(300) for _ in range(60)] for _ in range(4)]
    index = LicenseIndex(
        [(str(n), str(template)) for n, template in enumerate(templates)], 0.7, band=12
    )
    for trial in range(40):
        text = templates[trial % 4][: rng.randint(30, 60)]
        for _ in range(4):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(3)] = [999] * rng.randrange(3)
        coverages = [
            banded_alignment(template, text, 0, 99).matched / 60
            for template in templates
        ]
        (matches,) = index.scan([str(text).encode()])
        expected = [
            (str(n), coverage)
            for n, coverage in enumerate(coverages)
            if coverage >= 0.7
        ]
        assert [(match["license"], match["coverage"]) for match in matches] == expected


def detect_licenses(text):
    return {
        match["license"] for match in LicenseIndex(TEMPLATES, 0.7, 12).scan([text])[0]
    }


@pytest.mark.parametrize(
    "file",
    "Apache-2.0 Artistic BSD CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3".split()
    + "LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split(),
)
def test_detects_full_license_text_without_false_positives(file):
    if not (path := Path("/usr/share/common-licenses", file)).exists():
        pytest.skip("this system does not ship the text")
    name = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}.get(file)
    expected = {name or (file if "." in file else f"{file}.0")}
    if b"all rights reserved" in b" ".join(path.read_bytes().lower().split()):
        expected.add("LicenseRef-All-Rights-Reserved")
    assert detect_licenses(path.read_bytes()) == expected


@pytest.mark.parametrize("version", ["4", "2.5", "30"])
def test_unknown_license_version_is_not_matched(version):
    notices = " ".join(
        re.sub("[{}]", "", text) for name, text in TEMPLATES if name == "GPL-2.0"
    )
    text = (
        re.sub(r"\b2(\.0)?\b", version, notices)
        + " SPDX-License-Identifier: MIT-0 \xff"
    )
    assert detect_licenses(notices.encode()) == {"GPL-2.0"} and not detect_licenses(
        text.encode("latin-1")
    )


def test_edge_case_rows(spark):
    notices = "Released under the MIT License. All rights reserved. all rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "Released under the Zlib License"),
        (4, "all rights"),
    ]
    rows += [
        (5, "reserved"),
        (6, notices),
        (6, notices),
        (None, f"{generate_text(1, 100_000)} {notices}"),
    ]
    result_df = scan_licenses(documents(spark, rows, "matches", "licenses"))
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert collect_tuples(
        result_df.selectExpr("*", "size(matches) AS n"), "doc_id", "licenses", "n"
    ) == [
        *((doc_id, [], 0) for doc_id in range(1, 6)),
        *((doc_id, expected_licenses, 3) for doc_id in (6, 6, None)),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_license_notices_in_sample(spark):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    assert collect_tuples(
        license_matches(spark, sample_dir()), "doc_id", "licenses"
    ) == sorted(
        (
            row["doc_id"],
            [name for name, phrase in phrases.items() if phrase in row["text"]],
        )
        for row in read_sample_rows("documents")
    )
