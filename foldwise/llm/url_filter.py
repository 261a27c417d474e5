"""URL filtering with explicit rules and logistic regression, without Python UDFs.

The longest matching rule takes precedence. URLs that match no rule are classified by logistic
regression on hashed character n-grams of the host and path. Rules and weights are embedded as
literals in one projection, so classifying a table takes a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from foldwise.functions.vectors import array_literal
from foldwise.llm.corpus import ascii_lower
from foldwise.runtime import cached

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)

# Intercept magnitude used when the training data has fewer than two classes.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        # Most buckets are empty. Store them as nulls, which unlike zeros are free to deserialize.
        weights = array_literal(
            [weight or None for weight in self.weights], "array<double>"
        )

        def add_weight(acc: Column, ngram: Column) -> Column:
            # Matches the bucket that HashingTF assigns to a bigint.
            return acc + zeroifnull(
                weights[pmod(F.hash(ngram), lit(len(self.weights)))]
            )

        margin = aggregate(hash_ngrams(host, path), lit(self.intercept), add_weight)
        return 1 / (1 + exp(-margin))


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first '://' up to '/', '?' or '#'; empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def hash_ngrams(host: Column, path: Column) -> Column:
    """Hash all character n-grams, using separate namespaces for the host and the path."""

    def hash_part(part: str, text: Column, length: int) -> Column:
        # Use one delimiter for both ends and all punctuation, so that a word produces the same
        # n-grams in any position.
        normalized = regexp_replace(
            concat(lit("."), text, lit(".")), r"\p{Punct}+", "."
        )
        ngrams = regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(part), ngram))

    parts = {"host": host, "path": ascii_lower(path)}
    return concat(
        *(
            hash_part(*part, length)
            for part in parts.items()
            for length in _GRAM_LENGTHS
        )
    )


def fit_url_model(
    labelled_df: DataFrame, num_buckets: int = 2**16, reg_param: float = 0.003
) -> UrlModel:
    """Fit an L2-regularized logistic regression on a DataFrame of ``url`` and ``verdict``.

    Rows whose verdict is neither "allow" nor "block" are ignored. If only one class is present, the
    model always predicts it. With no usable rows, the model allows every URL.
    """
    url = col("url")
    train_df = labelled_df.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        hash_ngrams(extract_host(url), extract_path(url)).alias("grams"),
        (col("verdict") == BLOCK).cast("double").alias("label"),
    )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="grams", outputCol="features"
    )
    with cached(hashing_tf.transform(train_df).drop("grams")) as features_df:
        block_rate = features_df.agg(avg("label")).first()[0]
        if block_rate in (None, 0, 1):
            return UrlModel([0.0], _MAX_LOG_ODDS if block_rate else -_MAX_LOG_ODDS)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        model = estimator.fit(features_df)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` as its host and path (or null),
    the ``verdict`` and the model's ``block_probability``. Ties between rules of equal length are
    broken by the longer host, then by input order.

    A URL that is null or has no '://' gets an empty host and path and falls back to the model. Long
    URLs are not truncated. Rows are classified independently, so null ids and duplicate rows are
    preserved, and empty input produces empty output.
    """
    host = col("host")
    path = col("path")
    url = col("url")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    matching_rules = F.filter(
        array_literal(
            [asdict(rule) for rule in sorted_rules],
            "array<struct<verdict: string, host: string, path: string>>",
        ),
        lambda rule: path.startswith(rule.path)
        & concat(lit("."), host).endswith(concat(lit("."), rule.host)),
    )
    parsed_df = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    scored_df = parsed_df.withColumns(
        {
            "best": get(matching_rules, 0),
            "block_probability": model.block_probability(host, path),
        }
    )
    model_verdict = when(col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id",
        "host",
        "path",
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )
