"""Test secret spans and owner counts against a pure-Python regex reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, inline

from foldwise.llm.queries import secret_spans
from foldwise.llm.secret_scan import BASE_PATTERNS, scan_secrets
from foldwise.sources.tables import from_records
from tests.llm.corpus import generate_text, collect_tuples, with_invalid_utf8
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]

# Every credential in this file is made up for the tests.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADE0UP1" * 2
OPAQUE = "m4de5up6" * 3
FRAGMENTS = [
    *(
        "token",
        "PassWd",
        "API_KEY",
        "apikey",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "AKIA",
    ),
    *(HEX, HEX[:12], HEX[:23], ACCESS, ACCESS[:19], "abcde", "😀", "é"),
    *" \n\"'==::-",
]


def table(spark, rows):
    docs = from_records(
        spark, rows, "doc_id bigint, repo string, source string, text string"
    )
    return docs.selectExpr(
        "*", "1 AS row", "1 AS matches", "1 AS owner", "1 AS findings"
    )


def scan(docs, **options):
    return scan_secrets(docs, col("repo"), col("source"), **options)


def expected_findings(rows):
    def find_matches(text):
        matches = [
            (match.start(group), rule_index, kind, match.end(group), match[group])
            for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        ]
        return [
            (start, kind, end, secret)
            for start, _, kind, end, secret in sorted(matches)
        ]

    repositories = defaultdict(set)
    owners = defaultdict(set)
    for _, repository, owner, text in rows:
        for *_, secret in find_matches(text):
            repositories[secret].add((owner, repository))
            owners[secret].add(owner or (repository,))
    return [
        (
            row[0],
            [
                (*span, len(repositories[s]), len(owners[s]))
                for *span, s in find_matches(row[3])
            ],
        )
        for row in rows
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_spans_and_counts_match_reference_on_edge_cases(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice([None, *"abcdef"]),
            rng.choice([None, *"xyz"]),
            "".join(fragments),
        )
        for n in range(300)
        for fragments in [rng.choices(FRAGMENTS, k=n % 40)]
    ]
    rows += [
        (300, "a", "x", None),
        (301, "a", "x", "token:token: abcdefg"),
        rows[39],
        rows[39],
    ]
    rows += [
        (
            None,
            None,
            None,
            f"{generate_text(1, 100_000)} {HEX} {generate_text(2, 100_000)}",
        )
    ]
    scanned = scan(table(spark, rows), kinds=BASE_PATTERNS).collect()
    actual = [
        (row.doc_id, [finding[:5] for finding in row.findings]) for row in scanned
    ]
    assert sorted(actual, key=str) == sorted(expected_findings(rows), key=str)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = "secret = " + HEX[::-1].upper()[:12]
    live_secret = "secret: s3cr3t-value"
    rows = [(n, "docs", f"owner {n}", example_secret) for n in range(3)]
    rows += [(n, f"service {n}", "one owner", live_secret) for n in range(3, 9)]
    rows += [(9, "a", "b", "password=changeme"), (10, "a", "b", "password=aaaaaaaa")]
    findings_df = scan(table(spark, rows)).select("doc_id", inline("findings"))
    assert collect_tuples(
        findings_df, "doc_id", "n_repositories", "n_owners", "verdict"
    ) == [
        *((n, 3, 3, "example") for n in range(3)),
        *((n, 6, 1, "live") for n in range(3, 9)),
        *((n, 1, 1, "placeholder") for n in (9, 10)),
    ]


def test_query_adds_live_spans_only_for_secrets_with_few_owners(spark, tmp_path):
    texts = [
        f"é token='{HEX}'",
        f"key {OPAQUE}.",
        "db://me:m4de-up@host",
        "ghp_" + "MadeUp" * 6,
    ]
    texts += [f"{ACCESS} {OPAQUE[::-1]}"] * 3 + [
        "Donaudampfschifffahrtsgesellschaft 2024",
        None,
    ]
    rows = [(n, None, f"source {n}", text) for n, text in enumerate(texts)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans_df = secret_spans(spark, str(tmp_path))
    rows = sorted(spans_df.collect())
    assert [row.spans for row in rows] == [
        "assign:2:33,hex:9:33,live:9:33",
        *("live:4:28", "live:8:15", "live:0:40"),
        *["access:0:20"] * 3,
        *("", ""),
    ]
    assert rows[0][1:5] == (
        1,
        0,
        1,
        hashlib.sha256(b"assign:2:33,hex:9:33").hexdigest(),
    )
    assert "Python" not in get_physical_plan(
        spans_df
    ) and "Arrow" not in get_physical_plan(spans_df)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = ["password = abcde", f'😀 "Api_Key" : "{ACCESS}"', f"{HEX}apikey=aaaaaa"]
    rows = [(n, None, "one owner", text) for n, text in enumerate(texts)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(
        secret_spans(spark, str(tmp_path)), "doc_id", "n_assign", "spans"
    ) == [
        (0, 0, ""),
        (1, 1, "assign:3:35,access:15:35,live:15:35"),
        (2, 1, "hex:0:25,live:0:25,assign:24:37"),
    ]


def test_handles_many_secrets_in_one_document(spark):
    text = "".join(f"é token={number:08d}\n" for number in range(100_000))
    (row,) = (
        scan(table(spark, [(1, "a", "b", text)])).select("findings.start").collect()
    )
    assert row.start == list(range(8, len(text), 17))


def test_invalid_utf8_byte_counts_as_one_character(spark):
    scanned_df = scan(with_invalid_utf8(table(spark, [(1, "a", "b", f"¤¤ {ACCESS}")])))
    assert collect_tuples(scanned_df.select(inline("findings")), "start", "end") == [
        (3, 23)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan(table(spark, [])).count() == 0
