"""Detect credentials and distinguish live ones from examples, using only DataFrame operations.

A regex cannot distinguish a leaked key from a tutorial example, but corpus statistics can: an
example is copied by many unrelated owners, while a real key has one owner, however many of their
repositories contain it. Candidates are hashed in a single scan of the texts and classified from the
distinct repository and owner counts per hash. Raw secrets are never shuffled, stored or returned,
only their hashes and positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from foldwise.functions.vectors import bind_once
from foldwise.llm.corpus import select_texts
from foldwise.operators.joins import attach
from foldwise.operators.ordering import running_sum
from foldwise.runtime import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a candidate if it has at least ``min_length`` characters.

    The group must end where the match ends, and the regex must not produce empty matches.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Service tokens with well-known prefixes, JSON Web Tokens, and any long alphanumeric string with
# three or more groups of digits.
_TOKEN_REGEXES = (
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}",
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    "(?=[A-Za-z0-9]{24})(?:[A-Za-z]*+[0-9]++){3}[A-Za-z0-9]*+",
)

# Patterns too common in manuals and logs to report unless ownership counts suggest a live secret.
EXTENDED_PATTERNS = (
    SecretPattern(
        "token", rf"(?<![\w-])(?=[\w.-]{{20}})(?:{'|'.join(_TOKEN_REGEXES)})"
    ),
    SecretPattern(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=6
    ),
)

# Common placeholder values, and the minimum number of distinct characters in a real secret.
_PLACEHOLDER_REGEX = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|passw|x{4}|^[$<{%]"
)
_MIN_DISTINCT_CHARS = 5


def scan_secrets(
    docs_df: DataFrame,
    repository: Column,
    owner: Column,
    max_owners: int = 2,
    kinds: Sequence[SecretPattern] = BASE_PATTERNS + EXTENDED_PATTERNS,
) -> DataFrame:
    """Find candidate secrets in ``text`` and classify them by their number of distinct owners.

    Returns ``doc_id`` and ``findings`` for each row. A finding has ``start``, ``kind``, ``end``,
    the candidate's corpus-wide ``n_repositories`` and ``n_owners``, and a ``verdict``. The verdict
    is "example" if there are more than ``max_owners`` owners (the default allows for one mirror).
    Otherwise it is "live", or "placeholder" if the value does not look like a real secret.

    Each kind yields its leftmost non-overlapping matches, and a match below the minimum length
    still consumes its text. Spans are end-exclusive code point offsets, ordered by start and then
    by position in ``kinds``. ``start`` is the offset of the secret itself, and ``match_start`` is
    the offset of the full match, which may include the name the secret is assigned to.

    Null and empty texts have no findings, and long texts are not truncated. Invalid UTF-8 bytes
    are read as U+FFFD. A repository with a null owner counts as its own owner, and an owner's rows
    with a null repository count as one repository. Null ids and duplicate rows are preserved, and
    duplicates do not affect the counts. Other columns are ignored. Empty input gives empty output.
    """
    texts_df = select_texts(
        docs_df, repository.alias("repository"), owner.alias("owner")
    )
    matches = concat(*(_matches(kind, i) for i, kind in enumerate(kinds)))
    scanned_df = texts_df.withColumns(
        {"row": monotonically_increasing_id(), "matches": matches}
    )
    scanned_df = materialize(scanned_df.drop("text"))

    candidates_df = scanned_df.select(
        "row", "doc_id", "repository", "owner", inline("matches")
    )
    repeated_df = aggregate_ownership(candidates_df).filter(col("n_matches") > 1)
    enriched_df = attach(
        candidates_df.drop("repository", "owner"),
        repeated_df,
        "digest",
        "n_matches",
        "row",
    )
    findings_df = _build_findings(
        enriched_df.fillna(1, ["n_repositories", "n_owners"]), kinds, max_owners
    )
    return findings_df.union(
        scanned_df.filter(size("matches") == 0).select("doc_id", array())
    )


def _matches(kind: SecretPattern, kind_idx: int) -> Column:
    """Extract the matches of one kind. ``stride`` is the distance between successive match ends."""

    def build_match(secret: Column, idx: Column, context: Column) -> Column:
        has_enough_distinct = (
            size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS
        )
        return struct(
            lit(kind_idx).alias("kind_no"),
            idx.alias("number"),
            F.length(context.with_gaps[idx]).alias("stride"),
            F.length(context.whole[idx]).alias("match_length"),
            F.length(secret).alias("length"),
            unhex(sha2(secret, 256)).alias("digest"),
            (has_enough_distinct & ~secret.rlike(_PLACEHOLDER_REGEX)).alias(
                "looks_real"
            ),
        )

    def build_matches(secrets: Column) -> Column:
        # Spark does not return match offsets, so capture the text preceding each match as well.
        # The running sum of these lengths gives the end offsets.
        with_gaps = regexp_extract_all("text", lit(rf"\G(?s:.*?)(?:{kind.pattern})"), 0)
        full_matches = (
            regexp_extract_all("text", lit(kind.pattern), 0) if kind.group else secrets
        )
        match_context = struct(
            with_gaps.alias("with_gaps"), full_matches.alias("whole")
        )
        return bind_once(
            when(size(secrets) > 0, match_context),
            lambda context: transform(
                secrets, lambda secret, i: build_match(secret, i, context)
            ),
        )

    return bind_once(
        regexp_extract_all("text", lit(kind.pattern), kind.group), build_matches
    )


def aggregate_ownership(candidates_df: DataFrame) -> DataFrame:
    """Count matches, repositories and owners per ``digest`` from (digest, owner, repository) rows.

    All three steps use map-side partial aggregation and collect no sets, so even a hot key, such as
    an example found in a third of all repositories, reaches the last step as one row per task.
    """
    total_matches = F.sum("n_matches").alias("n_matches")
    owner_count = when(col("owner").isNull(), col("n_repositories")).otherwise(1)
    return (
        candidates_df.groupBy("digest", "owner", "repository")
        .agg(count("*").alias("n_matches"))
        .groupBy("digest", "owner")
        .agg(total_matches, count("*").alias("n_repositories"))
        .groupBy("digest")
        .agg(total_matches, F.sum("n_repositories"), F.sum(owner_count))
        .toDF("digest", "n_matches", "n_repositories", "n_owners")
    )


def _build_findings(
    matches_df: DataFrame, kinds: Sequence[SecretPattern], max_owners: int
) -> DataFrame:
    """Compute match offsets and verdicts, and collect them per row, in a single shuffle."""
    kind_idx = col("kind_no")
    length = col("length")
    match_window = Window.partitionBy("row", "kind_no").orderBy("number")
    verdict = (
        when(col("n_owners") > max_owners, EXAMPLE)
        .when(col("looks_real"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    start = (col("end") - length).alias("start")
    kind_name = lit([kind.name for kind in kinds])[kind_idx].alias("kind")
    match_start = (col("end") - col("match_length")).alias("match_start")
    finding = struct(
        start,
        kind_name,
        "end",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
        match_start,
    )
    is_long_enough = length >= lit([kind.min_length for kind in kinds])[kind_idx]
    sortable = when(is_long_enough, struct(start, kind_idx, finding.alias("finding")))
    return (
        matches_df.repartition("row")
        .withColumn("end", running_sum("stride", match_window))
        .groupBy("row", "doc_id")
        .agg(sort_array(collect_list(sortable))["finding"].alias("findings"))
        .drop("row")
    )


def spans_to_mask(
    findings: Column, always_mask: Sequence[SecretPattern] = BASE_PATTERNS
) -> Column:
    """Return ``start``, ``kind`` and ``end`` of all ``always_mask`` matches and all live secrets.

    Spans for ``always_mask`` kinds cover the full match. A live secret gets a single span of kind
    "live" covering only the secret, even if several kinds matched it. Spans with the same start
    follow the order of ``always_mask``, with live spans last.
    """
    kind_names = [kind.name for kind in always_mask]

    def build_span(finding: Column, start: Column, kind: Column) -> Column:
        start = start.alias("start")
        rank = array_position(lit([*kind_names, LIVE]), kind)
        span = struct(start, kind.alias("kind"), finding.end.alias("end"))
        return struct(start, rank.alias("place"), span.alias("span"))

    pattern_findings = F.filter(findings, lambda finding: finding.kind.isin(kind_names))
    live_findings = F.filter(findings, lambda finding: finding.verdict == LIVE)
    all_spans = concat(
        transform(pattern_findings, lambda x: build_span(x, x.match_start, x.kind)),
        transform(live_findings, lambda x: build_span(x, x.start, lit(LIVE))),
    )
    # Deduplicate by sorting and comparing neighbours; ``array_distinct`` is quadratic on structs.
    return bind_once(
        sort_array(all_spans)["span"],
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1))
        ),
    )
