"""Test URL rules against hand-written cases and the URL model on unseen URLs."""

from functools import partial
from itertools import product

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import lit

from foldwise.llm.corpus import read_table
from foldwise.llm.queries import URL_RULES, url_verdicts
from foldwise.llm.starter_urls import starter_urls
from foldwise.llm.url_filter import (
    UrlRule,
    UrlModel,
    fit_url_model,
    hash_ngrams,
    classify_urls,
)
from foldwise.runtime import run_concurrently
from foldwise.sources.tables import from_records
from tests.llm.corpus import generate_text, sample_dir, read_sample_rows, collect_tuples
from tests.support import get_physical_plan

BLOCK_ALL_MODEL = UrlModel([0.0], 9.0)
TOPICS = {
    "block": ("casino", "pills", "warez"),
    "allow": ("library", "recipes", "museum"),
}
LONG_PATH = "/" + "ab/" * 20_000

CASES = [
    (
        "http://A.Example.COM/en/X?q=/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "block"),
    ("ftp://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
    ("http://É.org#/es/", "É.org", "", None, "block"),
    ("http://a.com" + LONG_PATH, "a.com", LONG_PATH, "com/", "allow"),
    ("example.com/en/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
]


def pages(spark, rows):
    return from_records(spark, rows, "page_id bigint, url string").withColumn(
        "host", lit(1)
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)] + [
        (None, None)
    ] * 2
    classified_df = classify_urls(pages(spark, rows), BLOCK_ALL_MODEL, URL_RULES)
    assert collect_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == [
        *((page_id, *case[1:]) for page_id, case in enumerate(CASES)),
        *[(None, "", "", None, "block")] * 2,
    ]
    assert classify_urls(pages(spark, []), BLOCK_ALL_MODEL).count() == 0


def test_rule_selection_and_tie_breaking_match_linear_search(spark):
    hosts = ["a", "b.a", "c.b.a", "bb.a", "ba"]
    paths = ["", "/", "/x/", "/x/y/", "/xy"]
    rule_keys = list(product(hosts[:3], paths[1:4]))[1:-1] + [("b.a", "/")]
    rules = [
        UrlRule(("allow", "block")[n % 2], *key)
        for n, key in enumerate(rule_keys)
        if n != 3
    ]
    expected = []
    for host, path in product(hosts, paths):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best = max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), len(r.host)),
            default=None,
        )
        expected.append(
            (best.host + best.path, best.verdict) if best else (None, "block")
        )
    urls = (f"http://{host}{path}" for host, path in product(hosts, paths))
    classified_df = classify_urls(pages(spark, enumerate(urls)), BLOCK_ALL_MODEL, rules)
    assert [
        row[1:] for row in collect_tuples(classified_df, "page_id", "rule", "verdict")
    ] == expected


def test_model_trained_on_starter_urls_generalizes_to_unseen_hosts(spark):
    rows = starter_urls(spark).collect()

    def count_correct(fold):
        train_df = make_labelled_urls(
            spark, [row for n, row in enumerate(rows) if n % 5 != fold]
        )
        held_out_df = pages(
            spark, [(n, row.url) for n, row in enumerate(rows) if n % 5 == fold]
        )
        predictions = classify_urls(held_out_df, fit_url_model(train_df)).collect()
        return sum(row.verdict == rows[row.page_id].verdict for row in predictions)

    correct_counts = run_concurrently(
        spark, *(partial(count_correct, fold) for fold in range(5))
    )
    assert sum(correct_counts) >= 0.8 * len(rows)

    # These URLs are made up for the test.
    expected = {
        "https://royal-casino-bonus.test/play": "block",
        "http://buy.viagra-shop.test/": "block",
        "http://files.test/keygen/warez.zip": "block",
        "https://xxx-webcams.test/live": "block",
        "https://city-library.test/opening-hours": "allow",
        "https://docs.python.test/3/tutorial/": "allow",
        "https://www.qorvandel.test/de/1234": "allow",
        "https://m.huxtiby.test/": "allow",
    }
    classified_df = url_verdicts(pages(spark, enumerate(expected)), starter_urls(spark))
    assert collect_tuples(classified_df, "page_id", "verdict") == list(
        enumerate(expected.values())
    )


def make_site_urls(seeds):
    """Generate synthetic (url, verdict) pairs with the topic keyword in either the host or the path."""
    return [
        (
            template.format(
                name=generate_text(seed, 1), topic=topics[seed % len(topics)]
            ),
            verdict,
        )
        for seed in seeds
        for verdict, topics in TOPICS.items()
        for template in (
            "https://{topic}-{name}.test/",
            "http://www.{name}.test/{topic}/1",
        )
    ]


def make_labelled_urls(spark, rows):
    return from_records(spark, rows, "url string, verdict string").coalesce(1)


def test_model_classifies_held_out_sites_by_host_and_path(spark):
    urls, verdicts = zip(*make_site_urls(range(100, 130)))
    edge_cases = [
        (None, "allow"),
        ("", "allow"),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    train_df = make_labelled_urls(spark, make_site_urls(range(30)) + edge_cases)
    classified_df = url_verdicts(pages(spark, enumerate(urls)), train_df)
    assert collect_tuples(classified_df, "page_id", "verdict") == list(
        enumerate(verdicts)
    )


def test_scoring_and_training_use_same_hash_buckets(spark):
    model = UrlModel([n / 4000 for n in range(64)], -0.5)
    host = lit("a.bc")
    path = lit("/dé/f")
    row = spark.range(1).select(
        hash_ngrams(host, path).alias("grams"),
        model.block_probability(host, path).alias("p"),
    )
    (row,) = (
        HashingTF(numFeatures=64, inputCol="grams", outputCol="x")
        .transform(row)
        .collect()
    )
    assert row.p / (1 - row.p) == pytest.approx(
        2.718281828 ** (row.x.dot(model.weights) - 0.5)
    )


@pytest.mark.parametrize(
    ("verdicts", "expected"), [([], "allow"), (["block", None], "block")]
)
def test_empty_or_single_class_labels_give_constant_model(spark, verdicts, expected):
    train_df = make_labelled_urls(spark, [(None, verdict) for verdict in verdicts])
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/")]), fit_url_model(train_df)
    )
    assert classified_df.first().verdict == expected


def test_classifies_sample_data_without_shuffles_or_python_udfs(spark):
    train_df = make_labelled_urls(spark, make_site_urls(range(3)))
    classified_df = url_verdicts(read_table(spark, sample_dir(), "pages"), train_df)
    assert len(classified_df.collect()) == len(read_sample_rows("pages"))
    assert not any(
        op in get_physical_plan(classified_df)
        for op in ("Exchange", "Python", "Arrow", "UDF")
    )
